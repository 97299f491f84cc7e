"""Keep-latest deduplication and the marts built on it.

``keep_first`` is one generic operator: the first row per key under a total
order. It is written as ``row_number() = 1`` so Spark plans it as a partial
``WindowGroupLimit`` before the shuffle and a final one after it; each task
keeps only its local winner per key, so a key holding a large share of the
rows (a heavily amended filing history) never moves more than one row per
input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


# Order that picks the latest filing of a reported fact; the trailing columns
# make the choice total, so the mart never depends on input order.
def fact_order() -> list[Column]:
    return [
        F.col("filed_date").desc_nulls_last(),
        F.col("frame").asc_nulls_last(),
        F.col("value").desc_nulls_last(),
        F.col("fiscal_year").desc_nulls_last(),
        F.col("cik").asc_nulls_last(),
        F.col("entity_name").asc_nulls_last(),
        F.col("label").asc_nulls_last(),
        F.col("form_type").asc_nulls_last(),
    ]


FACT_KEYS = ["ticker", "metric", "period_end", "fiscal_period"]


def weather_order() -> list[Column]:
    return [
        F.col("imported_at").desc_nulls_last(),
        F.col("temperature_f").desc_nulls_last(),
        F.col("latitude").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(),
        F.col("elevation").asc_nulls_last(),
        F.col("timezone").asc_nulls_last(),
    ]


WEATHER_KEYS = ["location_id", "observation_time"]


def fact_part() -> Column:
    """The part in which a fact is stored: the year its period ends in."""
    return F.year("period_end")


def hour_part() -> Column:
    """The part in which an hour is stored: the Monday of its week, as forecasts reach a week ahead."""
    return F.trunc("observation_time", "week")


def fct_company_financials(stg: DataFrame) -> DataFrame:
    """Annual fact mart: among 'FY' rows, the latest filing of each fact."""
    annual = stg.filter(F.col("fiscal_period") == "FY")
    return keep_first(annual, FACT_KEYS, fact_order()).select(stg.columns)


def fct_weather_hourly(stg: DataFrame, keys: Sequence[str] = WEATHER_KEYS) -> DataFrame:
    """Hourly mart: per site and hour, the latest import."""
    return keep_first(stg, keys, weather_order()).select(stg.columns)


def fct_filed_dates(stg: DataFrame) -> DataFrame:
    """``filed_date`` of each row of the annual fact mart, one row per fact.

    The mart's order leads with ``filed_date`` descending, nulls last, so the
    kept row carries its fact's largest filing date: a hash aggregate with
    map-side combining gives the same column without sorting whole rows.
    """
    annual = stg.filter(F.col("fiscal_period") == "FY")
    return annual.groupBy(*FACT_KEYS).agg(F.max("filed_date").alias("filed_date"))


def fct_import_times(stg: DataFrame, keys: Sequence[str] = WEATHER_KEYS) -> DataFrame:
    """``imported_at`` of each row of the hourly mart (its key's latest import), as above."""
    return stg.groupBy(*keys).agg(F.max("imported_at").alias("imported_at"))


def dim_company(fct: DataFrame) -> DataFrame:
    """Distinct (ticker, cik, entity_name) of the fact mart, compared exactly."""
    return fct.select("ticker", "cik", "entity_name").distinct()


def company_years(fct: DataFrame) -> DataFrame:
    """The companies of each year of the fact mart, from which :func:`dim_company` can be made."""
    return fct.select(fact_part().alias("year"), "ticker", "cik", "entity_name").distinct()
