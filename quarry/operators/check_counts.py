"""Data checks kept up to date by adding counts, for marts that grow batch by batch.

Every check of :mod:`quarry.operators.quality` is counted over disjoint sets of
rows whose counts add up: the parts of a mart, or the batches of a raw table.
A batch counts what it changed and the report adds up the stored counts. Tickers
are counted one by one, and judged by the accepted list only when the report is
made, so a later list applies to old rows too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.catalog import NEGATIVE_ALLOWED_METRICS
from quarry.operators import quality
from quarry.operators.union import union_batches

NO_DUPLICATES = "assert_fct_financials_no_duplicate_rows"
NOT_NEGATIVE = "assert_financials_value_not_negative"
UNIQUE_HOURS = "unique_fct_weather_hourly_observation_time"
UNIQUE_TICKERS = "unique_dim_company_ticker"
CHECKED_TICKERS = ("stg_company_financials", "fct_company_financials")


def partial_counts(model: str, df: DataFrame, part: Column | None = None) -> DataFrame:
    """Failures of ``model``'s checks in the rows of ``df``, for each ``part``.

    Returns ``model``, ``part`` as text, ``check_name``, ``value`` and
    ``failures``. Rows with a ``value`` count the rows of one ticker, whether accepted or not. Rows that a
    check compares with one another must lie in one part. Every part of ``df``
    has rows in the result.
    """
    rows = df.withColumn("part", F.lit("") if part is None else F.coalesce(part.cast("string"), F.lit("")))
    counts = {f"not_null_{model}_{c}": F.count_if(F.col(c).isNull()) for c in dict(quality.NOT_NULL_CHECKS)[model]}
    if model == "fct_company_financials":
        loss = (F.col("value") < 0) & ~F.col("metric").isin(NEGATIVE_ALLOWED_METRICS)
        counts[NOT_NEGATIVE] = F.count_if(loss)
    totals = rows.groupBy("part").agg(*[c.alias(name) for name, c in counts.items()])
    found = [totals.unpivot(["part"], list(counts), "check_name", "failures")]

    def repeated(name: str, keys: Sequence[str]) -> DataFrame:
        groups = rows.groupBy("part", *keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        return groups.groupBy("part").agg(F.count(F.lit(1)).alias("failures")).withColumn("check_name", F.lit(name))

    if model == "fct_company_financials":
        found.append(repeated(NO_DUPLICATES, ["ticker", "metric", "period_end"]))
    if model == "fct_weather_hourly":
        rows = rows.filter(F.col("location_id").isNotNull() & F.col("observation_time").isNotNull())
        found.append(repeated(UNIQUE_HOURS, ["location_id", "observation_time"]))
    found = [f.withColumn("value", F.lit(None).cast("string")) for f in found]
    if model in CHECKED_TICKERS:
        tickers = rows.filter(F.col("ticker").isNotNull()).groupBy("part", F.col("ticker").alias("value"))
        found.append(tickers.agg(F.count(F.lit(1)).alias("failures")).withColumn("check_name", F.lit(f"accepted_values_{model}_ticker")))
    columns = [F.lit(model).alias("model"), "part", "check_name", "value", F.col("failures").cast("bigint")]
    return union_batches([f.select(*columns) for f in found])


def latest_counts(counts: DataFrame, order: str) -> DataFrame:
    """Of several counts of the same part of a model, those with the largest ``order``."""
    newest = counts.groupBy("model", "part").agg(F.max(order).alias(order))
    return counts.join(newest, ["model", "part", order])


def expected_checks(domains: Sequence[str]) -> list[tuple[str, str]]:
    """Name and domain of every check of ``domains``."""
    names = [(f"not_null_{m}_{c}", "weather" if m in quality.WEATHER_MODELS else "stocks")
             for m, columns in quality.NOT_NULL_CHECKS for c in columns]
    names += [(f"accepted_values_{m}_ticker", "stocks") for m in CHECKED_TICKERS]
    names += [(UNIQUE_TICKERS, "stocks"), (NO_DUPLICATES, "stocks"), (NOT_NEGATIVE, "stocks"), (UNIQUE_HOURS, "weather")]
    return [(n, d) for n, d in names if d in domains]


def counted_report(
    counts: DataFrame, dim_company: DataFrame | None, accepted: DataFrame | None, domains: Sequence[str]
) -> DataFrame:
    """The report of :func:`quarry.operators.quality.check_report` from stored counts.

    ``dim_company`` has one row per company and is checked as a whole; it and
    ``accepted`` are needed for stocks only.
    """
    counts = counts.select("check_name", "value", "failures")
    found = [counts.filter(F.col("value").isNull()).select("check_name", "failures")]
    if "stocks" in domains:
        allowed = accepted.select(F.col(accepted.columns[0]).alias("value")).distinct()
        tickers = counts.filter(F.col("value").isNotNull()).select("check_name", "value").distinct()
        found.append(tickers.join(allowed, "value", "left_anti").select("check_name", F.lit(1).cast("bigint").alias("failures")))
        companies = quality.not_null_counts("dim_company", dim_company, dict(quality.NOT_NULL_CHECKS)["dim_company"])
        found.append(companies.select(F.concat(F.lit("not_null_dim_company_"), "column_name").alias("check_name"),
                                      F.col("failing_rows").alias("failures")))
        repeated = quality.repeated_values(dim_company, F.col("ticker"))
        found.append(repeated.select(F.lit(UNIQUE_TICKERS).alias("check_name"), F.lit(1).cast("bigint").alias("failures")))
    totals = union_batches(found).groupBy("check_name").agg(F.sum("failures").alias("failures"))
    names = counts.sparkSession.createDataFrame(expected_checks(domains), "check_name string, domain string")
    report = names.join(totals, "check_name", "left").withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
