"""How far hourly forecasts lie from the values of the day itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.casts import minute_to_ts
from quarry.functions.evaluation import with_columns_once
from quarry.operators.flatten import flatten_forecast


def forecast_accuracy(valid_docs: DataFrame) -> DataFrame:
    """Error of the forecasts of accepted documents by site and days ahead.

    ``valid_docs`` has the parsed ``doc``. A forecast made one or more days ahead
    is compared with the newest forecast made on the day itself for the same
    site and hour. The first hour of a document is found before its hours
    become rows, so that these are shuffled once, by site and hour.
    """
    times = F.filter(F.transform("doc.hourly.time", minute_to_ts), lambda t: t.isNotNull())
    rows = flatten_forecast(with_columns_once(valid_docs, {"first_time": F.array_min(times)}), keep=["first_time"])
    hours = rows.select(
        "location_id", minute_to_ts("time").alias("hour"), "temperature_2m", F.struct("imported_at", "doc_id", "temperature_2m").alias("made"),
        F.datediff(F.to_date(minute_to_ts("time")), F.to_date("first_time")).alias("lead_day"),
    ).filter(F.col("hour").isNotNull() & F.col("temperature_2m").isNotNull())
    same_day = F.max(F.when(F.col("lead_day") == 0, F.col("made"))).over(Window.partitionBy("location_id", "hour"))
    compared = hours.withColumn("actual", same_day["temperature_2m"]).filter("lead_day >= 1 AND actual IS NOT NULL")
    error = F.col("temperature_2m") - F.col("actual")
    return compared.groupBy("location_id", "lead_day").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.avg("temperature_2m").alias("mean_forecast_f"),
        F.avg("actual").alias("mean_same_day_f"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )
