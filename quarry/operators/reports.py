"""Report queries over the marts: series for charts, latest figures, status-page profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.catalog import (
    FINANCIALS_STALE_HOURS,
    NET_INCOME_CONCEPT,
    REVENUE_CONCEPT,
    WEATHER_STALE_HOURS,
)
from quarry.functions.casts import date_to_ts, hours_between


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def financial_series(fct: DataFrame, ticker: str | None = None, revenue_concept: str = REVENUE_CONCEPT) -> DataFrame:
    """Annual revenue and net income per company in billions, ranked by period end."""
    rows = fct.filter((F.col("fiscal_period") == "FY") & F.col("metric").isin(revenue_concept, NET_INCOME_CONCEPT))
    if ticker is not None:
        rows = rows.filter(F.col("ticker") == ticker)
    rows = rows.select(
        "ticker",
        F.when(F.col("metric") == revenue_concept, "revenue").otherwise("net_income").alias("series"),
        "period_end",
        "fiscal_year",
        (F.col("value") / F.lit(1e9)).alias("value_billions"),
    )
    w = Window.partitionBy("ticker", "series").orderBy(F.col("period_end").asc_nulls_last())
    return rows.withColumn("pos", F.row_number().over(w))


def latest_financials(fct: DataFrame, revenue_concept: str = REVENUE_CONCEPT) -> DataFrame:
    """Per company: latest annual revenue (with its year) and latest net income, chosen independently."""
    rows = fct.filter(
        (F.col("fiscal_period") == "FY")
        & F.col("metric").isin(revenue_concept, NET_INCOME_CONCEPT)
        & F.col("period_end").isNotNull()
    )
    is_rev = F.col("metric") == revenue_concept
    is_ni = F.col("metric") == NET_INCOME_CONCEPT
    rev = F.max_by(F.when(is_rev, F.struct(F.col("value"), F.col("fiscal_year"))), F.when(is_rev, F.col("period_end")))
    ni = F.max_by(F.when(is_ni, F.col("value")), F.when(is_ni, F.col("period_end")))
    agg = rows.groupBy("ticker").agg(rev.alias("r"), ni.alias("net_income"))
    return agg.select("ticker", F.col("r.fiscal_year").alias("revenue_year"), F.col("r.value").alias("revenue"), "net_income")


def recent_weather(fct_weather: DataFrame, as_of: str) -> DataFrame:
    """Mart rows from seven days before ``as_of`` onward (no upper bound), ranked per site."""
    rows = fct_weather.filter(F.col("observation_time") >= _ts(as_of) - F.expr("INTERVAL 7 DAYS"))
    w = Window.partitionBy("location_id").orderBy("observation_time")
    return rows.select(
        "location_id", "observation_time", "temperature_f", "latitude", "longitude", "elevation", "timezone",
        "imported_at",
    ).withColumn("pos", F.row_number().over(w))


def weather_stats(recent: DataFrame) -> DataFrame:
    """Per site: the latest reading, and min/max over the 24 hours ending at it (both ends included)."""
    w = Window.partitionBy("location_id")
    rows = recent.withColumn("last_time", F.max("observation_time").over(w)).filter(
        F.col("observation_time") >= F.col("last_time") - F.expr("INTERVAL 24 HOURS")
    )
    cur = F.max_by(F.struct("temperature_f", "latitude", "longitude", "elevation", "timezone"), "observation_time")
    agg = rows.groupBy("location_id").agg(
        F.max("last_time").alias("last_time"),
        cur.alias("c"),
        F.min("temperature_f").alias("min_temp_f"),
        F.max("temperature_f").alias("max_temp_f"),
        F.count(F.lit(1)).alias("n_points"),
    )
    return agg.select(
        "location_id",
        "last_time",
        F.col("c.temperature_f").alias("current_temp_f"),
        "min_temp_f",
        "max_temp_f",
        "n_points",
        F.col("c.latitude").alias("latitude"),
        F.col("c.longitude").alias("longitude"),
        F.col("c.elevation").alias("elevation"),
        F.col("c.timezone").alias("timezone"),
    )


def _top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based position (a distributed top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def latest_rows(fct: DataFrame, fct_weather: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest rows of each fact mart, with a fixed tiebreak."""
    fin = _top(
        fct.select(
            F.col("ticker").alias("entity"),
            "metric",
            date_to_ts("period_end").alias("at"),
            "value",
            "ticker",
        ),
        [F.col("at").desc_nulls_last(), F.col("ticker").asc_nulls_last(), F.col("metric").asc_nulls_last()],
        n,
    ).select(F.lit("fct_company_financials").alias("mart"), "pos", "entity", "metric", "at", "value")
    wea = _top(
        fct_weather.select(
            F.col("location_id"),
            F.col("location_id").cast("string").alias("entity"),
            F.lit(None).cast("string").alias("metric"),
            F.col("observation_time").alias("at"),
            F.col("temperature_f").alias("value"),
        ),
        [F.col("at").desc_nulls_last(), F.col("location_id").asc_nulls_last()],
        n,
    ).select(F.lit("fct_weather_hourly").alias("mart"), "pos", "entity", "metric", "at", "value")
    return fin.unionByName(wea)


def table_profile(tables: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """table_name, row_count, latest for each (frame, latest-value expression)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.max(latest).cast("string").alias("latest")).select(
            F.lit(name).alias("table_name"), "row_count", "latest"
        )
        for name, (df, latest) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def freshness(
    fct: DataFrame,
    fct_weather: DataFrame,
    as_of: str,
    financials_hours: float = FINANCIALS_STALE_HOURS,
    weather_hours: float = WEATHER_STALE_HOURS,
) -> DataFrame:
    """Age of the newest filing date and newest weather import against their thresholds."""
    fin = fct.agg(F.max(date_to_ts("filed_date")).alias("latest")).select(
        F.lit("company_financials").alias("table_name"), "latest", F.lit(float(financials_hours)).alias("threshold_hours")
    )
    wea = fct_weather.agg(F.max("imported_at").alias("latest")).select(
        F.lit("weather_hourly").alias("table_name"), "latest", F.lit(float(weather_hours)).alias("threshold_hours")
    )
    both = fin.unionByName(wea).withColumn("age_hours", hours_between(_ts(as_of), F.col("latest")))
    status = (
        F.when(F.col("latest").isNull(), "no_data")
        .when(F.col("age_hours") > F.col("threshold_hours"), "stale")
        .otherwise("fresh")
    )
    return both.select("table_name", "latest", "age_hours", "threshold_hours", status.alias("status"))


def validate_schema(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    expected: Mapping[str, list[str]],
    latest: Mapping[str, str],
) -> DataFrame:
    """One row per expected table: exists, missing columns, row count, newest value, status."""
    parts = []
    for name, cols in expected.items():
        df = tables.get(name)
        if df is None:
            parts.append(
                spark.createDataFrame(
                    [(name, False, sorted(c.lower() for c in cols), None, None, "failed")],
                    "table_name string, exists boolean, missing_columns array<string>, row_count bigint, "
                    "latest string, status string",
                )
            )
            continue
        have = {c.lower() for c in df.columns}
        missing = sorted(c.lower() for c in cols if c.lower() not in have)
        latest_expr = F.col(latest[name]) if latest[name].lower() in have else F.lit(None).cast("string")
        agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.max(latest_expr).alias("latest"))
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"),
                F.lit(True).alias("exists"),
                F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"),
                F.col("row_count").cast("bigint"),
                F.col("latest").cast("string"),
                F.lit("ok" if not missing else "failed").alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
