"""Structured Streaming consumers of the two topics and of task status events.

Every consumer is ``readStream`` -> ``foreachBatch`` with a checkpoint, run
with ``trigger(availableNow=True)``: it reads everything new, then stops, and
a restart resumes from the last committed offsets. Offsets are committed
only after the batch function returns, i.e. after its writes.

Writes inside a batch are idempotent: each micro-batch writes its rows to a
folder named by the batch id in overwrite mode, so a batch replayed after a
failure replaces its own earlier partial output instead of adding to it.
Reads of "what is stored" exclude the current batch's folder for the same
reason.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.catalog import FILINGS_TOPIC, FORECAST_TOPIC
from quarry.functions.evaluation import spread_by_size
from quarry.operators import alerts, check_counts, dedup, gate, staging, weather_ingest
from quarry.operators.union import union_batches
from quarry.plans import layers
from quarry.schemas import FACT_COLUMNS, RAW_WEATHER
from quarry.sources import topics
from quarry.sources.sinks import Warehouse
from quarry.sources.tables import path_exists, read_table_or_empty

# Bytes of message texts that one task decodes and keeps while a batch is handled.
TASK_TEXT = 64 << 20


def messages_of(df: DataFrame, topic: str) -> DataFrame:
    """The messages of ``topic`` in a batch, in shares that do not grow with the batch."""
    return spread_by_size(df.filter(F.col("topic") == topic), "value", ["partition", "offset"], TASK_TEXT)


def _epoch_path(location: str, batch_id: int) -> str:
    return f"{location}/batch_id={batch_id}"


def write_batch(df: DataFrame, location: str, batch_id: int) -> None:
    """Idempotent per-batch write: the batch's own folder, replaced on replay."""
    df.write.mode("overwrite").parquet(_epoch_path(location, batch_id))


def read_batches(spark: SparkSession, location: str, before: int | None = None) -> DataFrame | None:
    """All rows written by :func:`write_batch` (optionally only earlier batches); None when nothing yet."""
    if not path_exists(spark, location):
        return None
    df = spark.read.parquet(location)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def _is_first(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether no earlier batch has stored check counts."""
    held = read_batches(spark, f"{root}/check_counts", before=batch_id)
    return held is None or held.isEmpty()


@dataclass
class StreamRun:
    """What one run of a consumer did: batch ids processed and rows per batch."""

    batches: list[int] = field(default_factory=list)
    rows: dict[int, int] = field(default_factory=dict)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], int], checkpoint: str, name: str) -> StreamRun:
    """Process everything available through ``handler``, then stop."""
    run = StreamRun()

    def batch(df: DataFrame, batch_id: int) -> None:
        n = handler(df, batch_id)
        run.batches.append(batch_id)
        run.rows[batch_id] = n

    q = (
        stream.writeStream.queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
        .foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return run


# --- incremental consume -----------------------------------------------------


def incremental_consume(stream: DataFrame, root: str) -> StreamRun:
    """Record every message's status exactly once in ``root``/messages."""
    out = f"{root}/messages"

    def handle(df: DataFrame, batch_id: int) -> int:
        write_batch(topics.message_status(df).drop("timestamp"), out, batch_id)
        status = df.sparkSession.read.parquet(_epoch_path(out, batch_id))
        quarantined = status.filter(F.col("status") == topics.STATUS_QUARANTINED).select(
            "topic", "partition", "offset", F.lit("not_a_json_array").alias("reason")
        )
        write_batch(quarantined, f"{root}/quarantine", batch_id)
        return -1

    return run_available(stream, handle, f"{root}/checkpoint", "incremental_consume")


# --- weather ---------------------------------------------------------------


class RawHourly:
    """The raw hourly table: stored base rows plus rows appended by the consumer.

    Appended rows keep their message's coordinates. Where a message turns up
    after later ones, the rows that it should have kept out are still stored,
    but :meth:`added` leaves them out, so the order of arrival changes nothing.
    """

    def __init__(self, spark: SparkSession, base_path: str | None, root: str):
        self.spark = spark
        self.base_path = base_path
        self.appended = f"{root}/appended"

    def base(self) -> DataFrame:
        if self.base_path is None:
            return self.spark.createDataFrame([], RAW_WEATHER)
        return read_table_or_empty(self.spark, self.base_path, RAW_WEATHER)

    def added(self) -> DataFrame | None:
        """Appended rows with their coordinates, each site-hour from its earliest message; None when nothing yet."""
        app = read_batches(self.spark, self.appended)
        return None if app is None else weather_ingest.first_message_rows(app)

    def rows(self) -> DataFrame:
        base, added = self.base(), self.added()
        if added is None:
            return base
        return union_batches([base, added.select(*[f.name for f in RAW_WEATHER.fields])])


def weather_consumer(
    stream: DataFrame,
    raw: RawHourly,
    wh: Warehouse,
    root: str,
    build_mart: bool = True,
    use_gate: bool = False,
) -> StreamRun:
    """Append unseen site-hours of forecast messages; bring the hourly mart up to date after each non-empty batch."""
    spark = stream.sparkSession

    def handle(df: DataFrame, batch_id: int) -> int:
        decoded = topics.check_forecast_messages(messages_of(df, FORECAST_TOPIC)).persist()
        try:
            write_batch(topics.quarantine(decoded), f"{root}/quarantine", batch_id)
            admitted = _gated(decoded, wh, root, batch_id) if use_gate else decoded
            records = topics.explode_records(admitted, topics.FORECAST_FIELDS)
            encoded = weather_ingest.encode_raw_rows(
                records, upper=False, keep=["timestamp", "partition", "offset", "pos"]
            )
            firsts = weather_ingest.first_message_rows(encoded).persist()
            try:
                new = weather_ingest.unseen_rows(firsts, raw.base())
                held = read_batches(spark, raw.appended, before=batch_id)
                write_batch(new if held is None else weather_ingest.earlier_rows(new, held), raw.appended, batch_id)
            finally:
                firsts.unpersist()
            n = read_batches(spark, raw.appended).filter(F.col("batch_id") == batch_id).count()
            if n > 0 and build_mart:
                added = read_batches(spark, raw.appended).filter(F.col("batch_id") == batch_id)
                weeks = layers.refresh_weather(wh, raw.rows(), added.select(*[f.name for f in RAW_WEATHER.fields]))
                if weeks:
                    counts = _weather_counts(wh, raw, weeks, first=_is_first(spark, root, batch_id))
                    _report(spark, root, batch_id, counts, "weather")
            if use_gate:
                _close_gate(wh, root, batch_id)
            return n
        finally:
            decoded.unpersist()

    return run_available(stream, handle, f"{root}/checkpoint", "weather_consumer")


def _report(spark: SparkSession, root: str, batch_id: int, counts: list[DataFrame], domain: str,
            dim_company: DataFrame | None = None, accepted: DataFrame | None = None) -> None:
    """Store the check counts of the parts that a batch changed, and the report over all parts."""
    write_batch(union_batches(counts), f"{root}/check_counts", batch_id)
    held = read_batches(spark, f"{root}/check_counts").filter(F.col("batch_id") <= batch_id)
    latest = check_counts.latest_counts(held, "batch_id")
    write_batch(check_counts.counted_report(latest, dim_company, accepted, (domain,)), f"{root}/check_runs", batch_id)


def _weather_counts(wh: Warehouse, raw: RawHourly, weeks: list, first: bool) -> list[DataFrame]:
    """Check counts of the hours of ``weeks``, and in the first batch those of the stored base rows."""
    part = dedup.hour_part()
    # The range of hours reaches the scan, which the weeks themselves would not.
    bounds = [dt.datetime.combine(d, dt.time(), dt.UTC) for d in (min(weeks), max(weeks) + dt.timedelta(days=7))]
    near = F.col("time").between(*[int(b.timestamp()) for b in bounds])
    added = staging.stg_weather_hourly(raw.added().filter(near)).filter(part.isin(weeks))
    found = [
        check_counts.partial_counts("fct_weather_hourly", wh.read("fct_weather_hourly", weeks), part),
        check_counts.partial_counts("stg_weather_hourly", added, part),
    ]
    if first:
        found.append(check_counts.partial_counts("stg_weather_hourly", staging.stg_weather_hourly(raw.base()), F.lit("base")))
    return found


# --- financials ------------------------------------------------------------


def financials_consumer(
    stream: DataFrame,
    wh: Warehouse,
    root: str,
    accepted: DataFrame | None = None,
    use_gate: bool = False,
) -> StreamRun:
    """Load decoded filing records into the raw table; update the marts and run checks after each non-empty batch."""
    spark = stream.sparkSession
    raw_loc = f"{root}/raw_company_financials"

    def handle(df: DataFrame, batch_id: int) -> int:
        decoded = topics.decode_filings(messages_of(df, FILINGS_TOPIC)).persist()
        try:
            write_batch(topics.quarantine(decoded), f"{root}/quarantine", batch_id)
            admitted = _gated(decoded, wh, root, batch_id) if use_gate else decoded
            records = topics.explode_records(admitted, FACT_COLUMNS)
            write_batch(records.select(*FACT_COLUMNS), raw_loc, batch_id)
            n = read_batches(spark, raw_loc).filter(F.col("batch_id") == batch_id).count()
            if n > 0:
                raw = read_batches(spark, raw_loc).select(*FACT_COLUMNS)
                added = read_batches(spark, raw_loc).filter(F.col("batch_id") == batch_id).select(*FACT_COLUMNS)
                years = layers.refresh_stocks(wh, raw, added)
                if accepted is not None:
                    first, part = _is_first(spark, root, batch_id), dedup.fact_part()
                    changed = wh.read("fct_company_financials", None if first else years)
                    staged = staging.stg_company_financials(raw if first else added)
                    counts = [
                        check_counts.partial_counts("fct_company_financials", changed, part),
                        check_counts.partial_counts("stg_company_financials", staged, F.lit(f"batch {batch_id}")),
                    ]
                    _report(spark, root, batch_id, counts, "stocks", wh.read("dim_company"), accepted)
            if use_gate:
                _close_gate(wh, root, batch_id)
            return n
        finally:
            decoded.unpersist()

    return run_available(stream, handle, f"{root}/checkpoint", "financials_consumer")


def replace_mode_consumer(stream: DataFrame, wh: Warehouse, root: str, processing_date: str | None = None) -> StreamRun:
    """Each admitted message replaces the raw table; the gate is keyed by processing date."""
    def handle(df: DataFrame, batch_id: int) -> int:
        decoded = topics.decode_filings(messages_of(df, FILINGS_TOPIC)).persist()
        try:
            write_batch(topics.quarantine(decoded), f"{root}/quarantine", batch_id)
            day = F.lit(processing_date).cast("date") if processing_date else F.current_date()
            ledger = read_batches(wh.spark, f"{root}/gate_ledger")
            admitted = gate.admitted(decoded, ledger, day=day)
            keep = decoded.join(admitted.select("partition", "offset"), ["partition", "offset"], "left_semi")
            records = topics.explode_records(keep, FACT_COLUMNS)
            n = wh.load("raw_company_financials", records.select(*FACT_COLUMNS))
            if n > 0:
                layers.publish_stocks(wh, wh.read("raw_company_financials"))
                write_batch(gate.ledger_rows(admitted), f"{root}/gate_ledger", batch_id)
            return n
        finally:
            decoded.unpersist()

    return run_available(stream, handle, f"{root}/checkpoint", "replace_mode_consumer")


def _gated(decoded: DataFrame, wh: Warehouse, root: str, batch_id: int) -> DataFrame:
    """The decoded messages that the daily gate admits; undecodable ones neither pass nor close it."""
    ledger = read_batches(wh.spark, f"{root}/gate_ledger", before=batch_id)
    admitted = gate.admitted(decoded, ledger)
    write_batch(admitted, f"{root}/gate_admitted", batch_id)
    return decoded.join(admitted.select(F.col("dataset").alias("topic"), "partition", "offset"),
                        ["topic", "partition", "offset"], "left_semi")


def _close_gate(wh: Warehouse, root: str, batch_id: int) -> None:
    admitted = wh.spark.read.parquet(_epoch_path(f"{root}/gate_admitted", batch_id))
    write_batch(gate.ledger_rows(admitted), f"{root}/gate_ledger", batch_id)


# --- task alerts -------------------------------------------------------------


def task_alerts_consumer(stream: DataFrame, wh: Warehouse, root: str, cooldown_minutes: int = 60) -> StreamRun:
    """Keep the notification table equal to the batch alert machine over every event received.

    Each batch stores its events. A success clears a task's state, so only a
    task's events after its last stored success before the batch's earliest
    event can change; those tails are recomputed (in parallel, by segment)
    and swapped into the table, and everything else keeps its rows. Late and
    redelivered events therefore give the same final table as in-order ones.
    """
    spark = stream.sparkSession
    events_loc = f"{root}/events"
    keys = ["dag_id", "task_id"]
    order = F.struct("ts", "event_id")

    def handle(df: DataFrame, batch_id: int) -> int:
        if df.isEmpty():
            return 0
        write_batch(df, events_loc, batch_id)
        stored = read_batches(spark, events_loc)
        new = stored.filter(F.col("batch_id") == batch_id)
        first_new = new.groupBy(*keys).agg(F.min(order).alias("_first"))
        older = stored.filter(F.col("batch_id") < batch_id)
        bounds = (
            older.filter(F.col("status") == "success")
            .join(first_new, keys)
            .filter(order < F.col("_first"))
            .groupBy(*keys)
            .agg(F.max(order).alias("_after"))
        )
        touched = first_new.join(bounds, keys, "left").select(*keys, "_after", F.lit(True).alias("_touched"))
        after = F.col("_after").isNull() | (order > F.col("_after"))
        tail = stored.drop("batch_id").join(touched, keys).filter(after).drop("_after", "_touched")
        acts, recs = alerts.task_alerts(tail, cooldown_minutes)
        fresh = alerts.notifications(acts, recs)
        if wh.exists("task_notifications"):
            old = wh.read("task_notifications").join(touched, keys, "left")
            unchanged = F.col("_touched").isNull() | (F.col("_after").isNotNull() & (order <= F.col("_after")))
            fresh = old.filter(unchanged).drop("_after", "_touched").unionByName(fresh)
        return wh.replace("task_notifications", fresh)

    return run_available(stream, handle, f"{root}/checkpoint", "task_alerts")
