"""History reports: restated facts and holes in the stored hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.casts import epoch_to_ts

FACT_KEY = ["ticker", "metric", "period_end", "fiscal_period", "three_month"]

# Hours per block of the gap report. A block holds at most this many distinct
# hours, which bounds every aggregation buffer whatever the skew across sites.
BLOCK_HOURS = 720

# Frame of a three-month duration (``CY2023Q2``); instant frames end in ``I``.
QUARTER_FRAME = "^CY[0-9]{4}Q[1-4]$"


def filing_restatements(stg: DataFrame) -> DataFrame:
    """Facts whose value differs between their first and their latest filing.

    A fact is one (ticker, metric, period end, fiscal period) as staged, split
    by whether the filing tagged it with a three-month frame, so the quarter
    figure an annual filing repeats is not read as a restatement of the year.
    Rows without period end, filing date or number are left out. The first
    filing is the earliest filing date (the lowest value on a tie), the latest
    the last one (the highest value on a tie); both must be on different days.

    One groupBy on the fact key with a map-side partial aggregate: a company
    with a long, heavily amended history is combined in each map task before
    the shuffle, so no task receives its raw rows.
    """
    three_month = F.coalesce(F.col("frame").rlike(QUARTER_FRAME), F.lit(False))
    facts = stg.where(
        F.col("period_end").isNotNull() & F.col("filed_date").isNotNull() & F.col("value").isNotNull()
    ).select(
        "ticker",
        "metric",
        "period_end",
        "fiscal_period",
        three_month.alias("three_month"),
        F.struct("filed_date", "value").alias("filing"),
    )
    per_fact = facts.groupBy(*FACT_KEY).agg(
        F.min("filing").alias("first"),
        F.max("filing").alias("latest"),
        F.count(F.lit(1)).alias("reported_rows"),
    )
    return per_fact.where(
        (F.col("first.filed_date") < F.col("latest.filed_date")) & (F.col("first.value") != F.col("latest.value"))
    ).select(
        *FACT_KEY,
        F.col("first.filed_date").alias("first_filed_date"),
        F.col("first.value").alias("first_value"),
        F.col("latest.filed_date").alias("latest_filed_date"),
        F.col("latest.value").alias("latest_value"),
        (F.col("latest.value") - F.col("first.value")).alias("change"),
        "reported_rows",
    )


def weather_gaps(raw: DataFrame, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Per site, the hours missing between its first and last stored hour.

    Stored hours are the distinct wall-clock hours of the raw table (rows
    without a time are ignored). Hours are grouped into fixed blocks of
    ``block_hours``: each block's distinct hours are collected map-side
    (at most ``block_hours`` values per buffer), sorted, and the steps between
    neighbours give the gaps inside the block. Block summaries (a few per site
    and month) are then chained per site to count the gaps across block edges.
    A site with a third of all rows still spreads over its blocks.
    """
    hour = F.floor(F.col("time") / F.lit(3600)).cast("long")
    hours = raw.where(F.col("time").isNotNull()).select(
        "location_id", hour.alias("hour"), F.floor(hour / F.lit(block_hours)).cast("long").alias("block")
    )
    blocks = hours.groupBy("location_id", "block").agg(F.array_sort(F.collect_set("hour")).alias("hs"))
    steps = F.expr("transform(slice(hs, 2, size(hs) - 1), (h, i) -> h - hs[i])")
    holes = F.filter(steps, lambda s: s > 1)
    blocks = blocks.select(
        "location_id",
        "block",
        F.col("hs")[0].alias("lo"),
        F.element_at("hs", -1).alias("hi"),
        F.size("hs").cast("long").alias("stored"),
        F.size(holes).cast("long").alias("gaps"),
        F.array_max(F.transform(holes, lambda s: s - 1)).alias("longest"),
    )
    edge = F.col("lo") - F.lag("hi").over(Window.partitionBy("location_id").orderBy("block"))
    edged = blocks.withColumn("edge", edge)
    sites = edged.groupBy("location_id").agg(
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.sum("stored").alias("stored"),
        (F.sum("gaps") + F.count(F.when(F.col("edge") > 1, 1))).alias("gaps"),
        F.max("longest").alias("inner_longest"),
        F.max(F.when(F.col("edge") > 1, F.col("edge") - 1)).alias("edge_longest"),
    )
    expected = F.col("hi") - F.col("lo") + 1
    return sites.select(
        "location_id",
        epoch_to_ts(F.col("lo") * 3600).alias("first_hour"),
        epoch_to_ts(F.col("hi") * 3600).alias("last_hour"),
        expected.alias("expected_hours"),
        F.col("stored").alias("stored_hours"),
        (expected - F.col("stored")).alias("missing_hours"),
        F.col("gaps").alias("gap_count"),
        F.coalesce(F.greatest("inner_longest", "edge_longest"), F.lit(0).cast("long")).alias("longest_gap_hours"),
    )
