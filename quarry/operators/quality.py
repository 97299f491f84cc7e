"""Data checks on staging views and marts.

A check returns its failing rows and passes when there are none. Not-null
checks on one model are computed together in a single aggregation pass;
key checks pre-aggregate by value before anything is joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.catalog import NEGATIVE_ALLOWED_METRICS
from quarry.operators.union import union_batches

# Not-null checks per model, in report order.
NOT_NULL_CHECKS: list[tuple[str, list[str]]] = [
    ("stg_company_financials", ["ticker", "metric", "period_end", "value"]),
    ("stg_weather_hourly", ["observation_time", "temperature_f"]),
    ("fct_company_financials", ["ticker", "metric", "period_end"]),
    ("dim_company", ["ticker", "cik", "entity_name"]),
    ("fct_weather_hourly", ["observation_time", "temperature_f"]),
]

WEATHER_MODELS = {"stg_weather_hourly", "fct_weather_hourly"}


def not_null_counts(model: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """model, column_name, failing_rows for ``columns`` of one model, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.unpivot([], list(columns), "column_name", "failing_rows")
    return stacked.select(F.lit(model).alias("model"), "column_name", F.col("failing_rows").cast("bigint"))


def check_not_null(models: Mapping[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    parts = [not_null_counts(m, models[m], cols) for m, cols in checks if m in models]
    return union_batches(parts).withColumn("passed", F.col("failing_rows") == 0)


def repeated_values(df: DataFrame, value) -> DataFrame:
    """value, n for every non-NULL value occurring more than once."""
    counted = df.select(value.alias("value")).filter(F.col("value").isNotNull()).groupBy("value").count()
    return counted.filter(F.col("count") > 1).select("value", F.col("count").alias("n"))


def site_hour():
    """'location_id|YYYY-MM-DD HH:MM:SS', NULL when either part is NULL."""
    return F.when(
        F.col("location_id").isNotNull() & F.col("observation_time").isNotNull(),
        F.concat_ws(
            "|",
            F.col("location_id").cast("string"),
            F.date_format("observation_time", "yyyy-MM-dd HH:mm:ss"),
        ),
    )


def check_unique(dim_company: DataFrame, fct_weather: DataFrame) -> DataFrame:
    """Repeated tickers of the dimension and repeated site-hours of the hourly mart."""
    tickers = repeated_values(dim_company, F.col("ticker"))
    hours = repeated_values(fct_weather, site_hour())
    return tickers.select(F.lit("dim_company").alias("model"), "value", "n").unionByName(
        hours.select(F.lit("fct_weather_hourly").alias("model"), "value", "n")
    )


def check_accepted_values(models: Mapping[str, DataFrame], accepted: DataFrame, column: str = "ticker") -> DataFrame:
    """model, value, n for non-NULL values outside ``accepted`` (one column of allowed values).

    Rows are counted per value first, so the anti-join sees one row per
    distinct value rather than every fact row.
    """
    allowed = accepted.select(F.col(accepted.columns[0]).alias(column)).distinct()
    parts = []
    for model, df in models.items():
        counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        bad = counts.join(allowed, column, "left_anti")
        parts.append(bad.select(F.lit(model).alias("model"), F.col(column), "n"))
    return union_batches(parts)


def check_no_duplicate_facts(fct: DataFrame) -> DataFrame:
    """(ticker, metric, period_end) groups of the fact mart holding more than one row."""
    return (
        fct.groupBy("ticker", "metric", "period_end")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


def check_non_negative(fct: DataFrame) -> DataFrame:
    """Negative values of metrics that cannot be losses."""
    return fct.filter((F.col("value") < 0) & ~F.col("metric").isin(NEGATIVE_ALLOWED_METRICS)).select(
        "ticker", "metric", "period_end", "value"
    )


def check_report(
    models: Mapping[str, DataFrame],
    accepted: DataFrame | None,
    domains: Sequence[str] = ("stocks", "weather"),
) -> DataFrame:
    """check_name, domain, failures, status for every check of the chosen domains."""
    want_stocks = "stocks" in domains
    want_weather = "weather" in domains
    nn_checks = [
        (m, cols)
        for m, cols in NOT_NULL_CHECKS
        if (m in WEATHER_MODELS and want_weather) or (m not in WEATHER_MODELS and want_stocks)
    ]
    parts = [
        check_not_null(models, nn_checks).select(
            F.concat(F.lit("not_null_"), F.col("model"), F.lit("_"), F.col("column_name")).alias("check_name"),
            F.when(F.col("model").isin(list(WEATHER_MODELS)), "weather").otherwise("stocks").alias("domain"),
            F.col("failing_rows").alias("failures"),
        )
    ]

    def counted(name: str, domain: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check_name"), F.lit(domain).alias("domain"), "failures"
        )

    if want_stocks:
        for m in ("stg_company_financials", "fct_company_financials"):
            bad = check_accepted_values({m: models[m]}, accepted)
            parts.append(counted(f"accepted_values_{m}_ticker", "stocks", bad))
        parts.append(counted("unique_dim_company_ticker", "stocks", repeated_values(models["dim_company"], F.col("ticker"))))
        parts.append(counted("assert_fct_financials_no_duplicate_rows", "stocks",
                             check_no_duplicate_facts(models["fct_company_financials"])))
        parts.append(counted("assert_financials_value_not_negative", "stocks",
                             check_non_negative(models["fct_company_financials"])))
    if want_weather:
        uniq = repeated_values(models["fct_weather_hourly"], site_hour())
        parts.append(counted("unique_fct_weather_hourly_observation_time", "weather", uniq))
    return union_batches(parts).withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )
