"""Daily write gate: admit only the first non-empty batch per dataset and day.

Empty, NULL and undecodable messages neither pass nor close the gate. The
ledger of (dataset, write_date, run_id) records closed days; it is appended
only after the admitted batch has been written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.dedup import keep_first
from quarry.sources.topics import STATUS_OK

LEDGER = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("write_date", T.DateType()),
        T.StructField("run_id", T.StringType()),
    ]
)


def admitted(status: DataFrame, ledger: DataFrame | None = None, day: F.Column | None = None) -> DataFrame:
    """dataset, day, partition, offset, run_id of the admitted messages.

    ``status`` holds topic, partition, offset, timestamp, run_id, status and
    n_records per message. ``day`` defaults to the message date, which makes
    replays repeatable; pass a processing date to gate by the day of processing.
    """
    day = day if day is not None else F.to_date("timestamp")
    cands = status.filter((F.col("status") == STATUS_OK) & (F.col("n_records") > 0)).select(
        F.col("topic").alias("dataset"), day.alias("day"), "timestamp", "partition", "offset", "run_id"
    )
    first = keep_first(cands, ["dataset", "day"], [F.col("timestamp"), F.col("partition"), F.col("offset")])
    if ledger is not None:
        closed = ledger.select("dataset", F.col("write_date").alias("day")).distinct()
        first = first.join(closed, ["dataset", "day"], "left_anti")
    return first.select("dataset", "day", "partition", "offset", "run_id")


def ledger_rows(gated: DataFrame) -> DataFrame:
    return gated.select("dataset", F.col("day").alias("write_date"), "run_id")
