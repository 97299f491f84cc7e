"""Report queries over scored anomaly rows, and display-text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.formatting import billions, fahrenheit, fixed, or_na, percent
from quarry.operators.ranking import global_rank


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """n_anomalies, n_total and their ratio (0 when nothing was scored)."""
    agg = anomalies.agg(
        F.count_if("is_anomaly").cast("bigint").alias("n_anomalies"),
        F.count(F.lit(1)).cast("bigint").alias("n_total"),
    )
    rate = F.coalesce(F.try_divide(F.col("n_anomalies").cast("double"), F.col("n_total")), F.lit(0.0))
    return agg.withColumn("contamination_rate", rate)


def ranked_anomalies(anomalies: DataFrame) -> DataFrame:
    """Flagged first, then lowest score, then ticker and year; rank is the 1-based position."""
    order = [
        F.col("is_anomaly").desc_nulls_last(),
        F.col("anomaly_score").asc_nulls_last(),
        F.col("ticker").asc_nulls_last(),
        F.col("fiscal_year").asc_nulls_last(),
    ]
    base = anomalies.select(
        "ticker", "fiscal_year", "is_anomaly", "anomaly_score", "revenue_yoy_pct", "net_income_yoy_pct"
    )
    return global_rank(base, order, "rank")


def anomaly_points(anomalies: DataFrame) -> DataFrame:
    """Scatter points: revenue growth against net income growth, split by flag."""
    return anomalies.select(
        "ticker",
        "fiscal_year",
        F.when(F.col("is_anomaly"), "Anomaly").otherwise("Normal").alias("series"),
        F.concat_ws(" ", F.col("ticker"), F.col("fiscal_year").cast("string")).alias("point_label"),
        F.col("revenue_yoy_pct").alias("x"),
        F.col("net_income_yoy_pct").alias("y"),
    )


def format_anomaly_table(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "rank",
        "ticker",
        F.col("fiscal_year").cast("string").alias("year_text"),
        percent("revenue_yoy_pct").alias("revenue_growth_text"),
        percent("net_income_yoy_pct").alias("net_income_growth_text"),
        F.when(F.col("is_anomaly"), "Yes").otherwise("No").alias("anomaly_text"),
        or_na(fixed("anomaly_score", 3), F.col("anomaly_score")).alias("score_text"),
    )


def format_company_stats(latest: DataFrame) -> DataFrame:
    return latest.select(
        "ticker",
        or_na(F.col("revenue_year").cast("string"), F.col("revenue_year")).alias("year_text"),
        billions("revenue").alias("revenue_text"),
        billions("net_income").alias("net_income_text"),
    )


def format_weather_stats(stats: DataFrame) -> DataFrame:
    lat, lon, elev = F.col("latitude"), F.col("longitude"), F.col("elevation")
    location = F.concat(fixed(lat, 1), F.lit("°N, "), fixed(lon, 1), F.lit("°E"))
    return stats.select(
        "location_id",
        fahrenheit("current_temp_f").alias("current_text"),
        fahrenheit("min_temp_f").alias("min_text"),
        fahrenheit("max_temp_f").alias("max_text"),
        F.when(lat.isNull() | lon.isNull(), F.lit("N/A")).otherwise(location).alias("location_text"),
        or_na(F.concat(fixed(elev, 0), F.lit(" m")), elev).alias("elevation_text"),
        F.coalesce(F.col("timezone"), F.lit("None")).alias("timezone_text"),
    )
