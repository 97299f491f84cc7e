"""End-to-end batch jobs and the producers that publish landed documents to the topics.

Financials: documents -> validation and ticker resolution (rejects kept with
reasons) -> annual facts -> raw table replaced -> staging view, marts ->
stocks checks -> anomaly scoring only when every check passes. The job stops
after the load when no row was written.

Weather: documents -> validation -> hourly rows -> unseen site-hours appended
to the raw table -> staging view, hourly mart -> weather checks; it stops
when nothing new was appended.

Every job works in the warehouse it is given, so that raw tables, marts and run
records carry over from run to run; without one it starts a fresh warehouse.
Producers append to a topic folder, which the streaming consumers can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.catalog import DEFAULT_RUN_ID, FILINGS_TOPIC, FORECAST_TOPIC
from quarry.operators import dedup, flatten, lookup, quality, staging, validate, weather_ingest
from quarry.plans import anomaly, bus, ingest, layers, marts
from quarry.schemas import FACT_COLUMNS, RAW_WEATHER
from quarry.session import new_run_dir
from quarry.sources import documents, topics
from quarry.sources.sinks import Warehouse
from quarry.sources.tables import read_table_or_empty, table_path


def screen_filings(
    spark: SparkSession, data_dir: str, wh: Warehouse, strict: bool = False, docs: DataFrame | None = None
) -> DataFrame:
    """Accepted filing documents (of all, or of ``docs``); every other one is written to ``rejects`` with one reason."""
    docs = ingest.filing_docs(spark, data_dir) if docs is None else docs
    reason = F.coalesce(validate.facts_reject_reason(), F.when(F.col("cik").isNull(), F.lit("unknown_ticker")))
    judged = lookup.with_cik(docs, ingest.read_ticker_directory(spark, data_dir)).withColumn("reject_reason", reason)
    wh.replace("rejects", judged.filter(F.col("reject_reason").isNotNull()).select("doc_id", "reject_reason"))
    if strict and wh.exists("rejects"):
        validate.raise_if_rejected(wh.read("rejects"))
    return judged.filter(F.col("reject_reason").isNull()).drop("reject_reason", "cik")


def financials_producer(
    spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, chunk_size: int = 1000, strict: bool = False,
    wh: Warehouse | None = None, topic_folder: str | None = None,
) -> DataFrame:
    """Flatten accepted documents' annual facts and publish them in run-keyed chunks; the records sent."""
    wh = wh or Warehouse(spark)
    accepted = screen_filings(spark, data_dir, wh, strict)
    wh.replace("published_records", flatten.flatten_company_facts(accepted, annual_only=True))
    if not wh.exists("published_records"):
        return flatten.flatten_company_facts(accepted.limit(0), annual_only=True)
    records = wh.read("published_records")
    topics.send(topics.pack_records(records, FACT_COLUMNS, run_id, chunk_size), FILINGS_TOPIC,
                folder=topic_folder or new_run_dir(spark, "topics"))
    return records


def forecast_messages(records: DataFrame, run_id: str | None = None) -> DataFrame:
    """One message per document: its hourly records as a JSON array (NULLs kept), keyed by the run id.

    Without a run id each document is a run of its own, named by its import time and number, and the messages
    are in the order of these runs.
    """
    rec = F.struct(
        "time",
        "temperature_2m",
        "latitude",
        "longitude",
        "elevation",
        "timezone",
        "utc_offset_seconds",
        F.date_format("imported_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("imported_at"),
        "location_id",
    )
    per_doc = records.groupBy("doc_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_records"),
        F.to_json(F.collect_list(rec), {"ignoreNullFields": "false"}).alias("value"),
        F.first("imported_at").alias("imported_at"),
    )
    if run_id is not None:
        return per_doc.select(F.lit(run_id).alias("key"), "doc_id", "n_records", "value")
    ordered = per_doc.repartitionByRange("imported_at", "doc_id").sortWithinPartitions("imported_at", "doc_id")
    return ordered.select(F.format_string("replay__%s__%d", F.col("imported_at").cast("string"), "doc_id").alias("key"),
                          "doc_id", "n_records", "value")


def forecast_records(spark: SparkSession, data_dir: str, wh: Warehouse, strict: bool = False) -> DataFrame:
    """Hourly records of the accepted forecast documents, stored as ``published_records``; the others go to ``rejects``."""
    parsed = documents.parse_forecasts(ingest.forecast_docs(spark, data_dir))
    accepted, rejects = validate.split_valid(parsed, validate.forecast_reject_reason())
    wh.replace("rejects", rejects)
    if strict and wh.exists("rejects"):
        validate.raise_if_rejected(wh.read("rejects"))
    wh.replace("published_records", flatten.flatten_forecast(accepted))
    return wh.read("published_records")


def weather_producer(
    spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, strict: bool = False,
    wh: Warehouse | None = None, topic_folder: str | None = None,
) -> DataFrame:
    """Publish each accepted forecast document as one message; the records sent."""
    wh = wh or Warehouse(spark)
    records = forecast_records(spark, data_dir, wh, strict)
    topics.send(forecast_messages(records, run_id), FORECAST_TOPIC, folder=topic_folder or new_run_dir(spark, "topics"))
    return records


def financials_end_to_end(spark: SparkSession, data_dir: str, strict: bool = False, wh: Warehouse | None = None) -> DataFrame:
    """The financials job; returns this run's stocks check report (no rows after an early stop)."""
    wh = wh or Warehouse(spark)
    accepted = screen_filings(spark, data_dir, wh, strict)
    n = wh.load("raw_company_financials", flatten.flatten_company_facts(accepted).select(*FACT_COLUMNS))
    if n == 0:
        return spark.createDataFrame([], "check_name string, failures bigint, status string")
    layers.publish_stocks(wh, wh.read("raw_company_financials"))
    report = quality.check_report(layers.models(wh, ("stocks",)), layers.accepted_tickers(spark, data_dir), ("stocks",))
    wh.replace("check_report", report)
    result = wh.read("check_report")
    if result.filter(F.col("status") != "pass").isEmpty():
        anomaly.run_model(marts.growth_features_from_fct(wh.read("fct_company_financials")), wh)
    return result.select("check_name", "failures", "status")


def weather_end_to_end(spark: SparkSession, data_dir: str, strict: bool = False, wh: Warehouse | None = None) -> DataFrame:
    """The weather job; returns the hourly mart over stored plus appended rows.

    Hours that an earlier run appended to the same warehouse count as stored.
    """
    wh = wh or Warehouse(spark)
    parsed = documents.parse_forecasts(ingest.forecast_docs(spark, data_dir))
    accepted, rejects = validate.split_valid(parsed, validate.forecast_reject_reason())
    wh.replace("rejects", rejects)
    if strict and wh.exists("rejects"):
        validate.raise_if_rejected(wh.read("rejects"))
    stored = read_table_or_empty(spark, table_path(data_dir, "weather_hourly"), RAW_WEATHER)
    if wh.exists("raw_weather_appended"):
        stored = stored.unionByName(wh.read("raw_weather_appended"))
    batch = weather_ingest.encode_flattened(flatten.flatten_forecast(accepted))
    new = weather_ingest.unseen_rows(batch, stored).select(*[f.name for f in RAW_WEATHER.fields])
    n = wh.append("raw_weather_appended", new)
    if n == 0:
        return dedup.fct_weather_hourly(staging.stg_weather_hourly(stored))
    base = read_table_or_empty(spark, table_path(data_dir, "weather_hourly"), RAW_WEATHER)
    layers.publish_weather(wh, base.unionByName(wh.read("raw_weather_appended")))
    wh.replace("check_report", quality.check_report(layers.models(wh, ("weather",)), None, ("weather",)))
    return wh.read("fct_weather_hourly")


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

RESOLVED_FACTS_SQL = f"""
SELECT * FROM ({ingest.FLATTEN_COMPANY_FACTS_SQL})
WHERE doc_id IN (SELECT doc_id FROM ({ingest.RESOLVE_CIK_SQL}) WHERE matched)
"""

FINANCIALS_PRODUCER_SQL = RESOLVED_FACTS_SQL

WEATHER_PRODUCER_SQL = ingest.FLATTEN_FORECAST_SQL

FINANCIALS_END_TO_END_SQL = (
    "WITH reported_facts AS (SELECT "
    + ", ".join(FACT_COLUMNS)
    + f" FROM ({RESOLVED_FACTS_SQL})) SELECT check_name, failures, status FROM ("
    + layers.RUN_CHECKS_SQL
    + ") WHERE domain = 'stocks'"
)

WEATHER_END_TO_END_SQL = (
    "WITH weather_hourly AS ("
    "SELECT \"time\", temperature_2m, latitude, longitude, elevation, timezone, utc_offset_seconds, imported_at, "
    "location_id FROM weather_hourly UNION ALL "
    "SELECT \"time\", temperature_2m, latitude, longitude, elevation, timezone, utc_offset_seconds, imported_at, "
    "location_id FROM ("
    + bus.NEW_WEATHER_ROWS_SQL
    + ")) SELECT * FROM ("
    + marts.FCT_WEATHER_HOURLY_SQL
    + ")"
)
