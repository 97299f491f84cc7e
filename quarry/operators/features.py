"""Model features: annual revenue and net income, pivoted per company-year, and growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.catalog import NET_INCOME_CONCEPT, REVENUE_CONCEPT


def select_model_metrics(fct: DataFrame, revenue_concept: str = REVENUE_CONCEPT) -> DataFrame:
    """Annual revenue and net income rows, metric names matched case-insensitively."""
    wanted = [revenue_concept.upper(), NET_INCOME_CONCEPT.upper()]
    return fct.filter((F.col("fiscal_period") == "FY") & F.upper("metric").isin(wanted)).select(
        "ticker",
        "fiscal_year",
        "period_end",
        "filed_date",
        F.lower("metric").alias("metric"),
        "value",
    )


def latest_value(metric: str) -> Column:
    """Value of the candidate of ``metric`` with the latest period end, then filing, then value."""
    is_metric = F.col("metric") == metric
    order = F.struct(
        F.col("period_end").isNotNull(),
        F.col("period_end"),
        F.col("filed_date").isNotNull(),
        F.col("filed_date"),
        F.col("value"),
    )
    return F.max_by(F.when(is_metric, F.col("value")), F.when(is_metric, order))


def pivot_metrics(selected: DataFrame, revenue_concept: str = REVENUE_CONCEPT) -> DataFrame:
    """One row per (ticker, fiscal_year) with revenue and net income.

    A single aggregation with map-side partial aggregation: the hot ticker is
    reduced to one buffer per task before the shuffle.
    """
    cands = selected.filter(
        F.col("ticker").isNotNull() & F.col("fiscal_year").isNotNull() & F.col("value").isNotNull()
    )
    return cands.groupBy("ticker", "fiscal_year").agg(
        latest_value(revenue_concept.lower()).alias("revenue"),
        latest_value(NET_INCOME_CONCEPT.lower()).alias("net_income"),
    )


def growth(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], suffix: str = "_yoy_pct") -> DataFrame:
    """``current / previous - 1`` per key along ``order``; NULL without a usable baseline."""
    w = Window.partitionBy(*keys).orderBy(order)
    out = df
    for c in cols:
        prev = F.lag(c).over(w)
        out = out.withColumn(c + suffix, F.try_divide(F.col(c), prev) - F.lit(1.0))
    return out


def yoy_growth(pivot: DataFrame) -> DataFrame:
    """Year-over-year growth fractions against the previous available fiscal year."""
    g = growth(pivot, ["ticker"], "fiscal_year", ["revenue", "net_income"])
    return g.select(
        "ticker",
        "fiscal_year",
        "revenue",
        "net_income",
        F.col("revenue_yoy_pct"),
        F.col("net_income_yoy_pct"),
    )


def complete_features(df: DataFrame) -> DataFrame:
    """Rows where both growth values are present."""
    return df.filter(F.col("revenue_yoy_pct").isNotNull() & F.col("net_income_yoy_pct").isNotNull())
