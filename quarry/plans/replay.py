"""Operations that send landed documents through producer, topic and consumer into one lasting warehouse.

The topic and the consumers' checkpoints lie in the warehouse's folder, so a
later run on the same folder goes on where the last one stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.catalog import FILINGS_TOPIC, FORECAST_TOPIC
from quarry.operators import dedup, flatten, quality, staging
from quarry.plans import anomaly, ingest, jobs, layers, marts
from quarry.schemas import FACT_COLUMNS
from quarry.session import new_run_id
from quarry.sources import topics
from quarry.sources.sinks import Warehouse
from quarry.streaming.consumers import RawHourly, run_available, weather_consumer, write_batch
from quarry.streaming.source import topic_stream


def weather_replay(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Rebuild the hourly history from all landed forecasts; returns the hourly mart.

    Each accepted document is one message, sent in the order in which the
    documents were fetched. The consumer keeps an hour from the first message that
    has it, so a repeated replay adds nothing. Rejected documents are in
    ``rejects``; undecodable messages and check reports are in the consumer's folder.
    """
    wh = wh or Warehouse(spark)
    folder, root = f"{wh.root}/topics", f"{wh.root}/weather_consumer"
    records = jobs.forecast_records(spark, data_dir, wh)
    topics.send(jobs.forecast_messages(records), FORECAST_TOPIC, folder=folder)
    weather_consumer(topic_stream(spark, [FORECAST_TOPIC], folder=folder), RawHourly(spark, None, root), wh, root)
    if not wh.exists("fct_weather_hourly"):
        return dedup.fct_weather_hourly(staging.stg_weather_hourly(RawHourly(spark, None, root).rows()))
    return wh.read("fct_weather_hourly")


# Companies are stored in this many parts, so that a refresh rewrites only those of the companies it covers.
COMPANY_PARTS = 64

# Days of fetched documents in one run of the catch-up; a daily schedule has one.
RUN_DAYS = 28


def company() -> Column:
    return F.upper("ticker")


def company_part() -> Column:
    return F.pmod(F.xxhash64(company()), F.lit(COMPANY_PARTS))


def publish_latest_filings(spark: SparkSession, data_dir: str, docs: DataFrame, wh: Warehouse, run: str, folder: str) -> None:
    """Publish the annual facts of each company's latest document that has any; rejects are kept for each run."""
    accepted = jobs.screen_filings(spark, data_dir, wh, docs=docs)
    wh.replace_parts("rejected_filings", wh.read("rejects"), F.lit(run))
    wh.replace("flattened_filings", flatten.flatten_company_facts(accepted, annual_only=True))
    facts = wh.read("flattened_filings")
    held = docs.select("doc_id", "fetched_at", company().alias("company")).join(facts.select("doc_id"), "doc_id", "left_semi")
    latest = held.groupBy("company").agg(F.max(F.struct("fetched_at", "doc_id"))["doc_id"].alias("doc_id"))
    records = facts.join(latest.select("doc_id"), "doc_id", "left_semi")
    topics.send(topics.pack_records(records, FACT_COLUMNS, f"refresh__{run}__{new_run_id()}"), FILINGS_TOPIC, folder=folder)


def refresh_companies(wh: Warehouse, records: DataFrame) -> None:
    """Let ``records`` take the place of all raw rows of their companies, and bring the stocks marts up to date."""
    parts, fresh = layers.part_values(company_part(), records), records
    if wh.exists("raw_company_financials"):
        covered = records.select(company().alias("company")).distinct()
        held = wh.read("raw_company_financials", parts)
        fresh = held.join(covered, F.upper(held["ticker"]) == covered["company"], "left_anti").unionByName(records)
    wh.replace_parts("raw_company_financials", fresh, company_part())
    wh.view("stg_company_financials", staging.stg_company_financials(wh.read("raw_company_financials")))

    mart = dedup.fct_company_financials(staging.stg_company_financials(wh.read("raw_company_financials", parts)))
    if set(parts) == set(layers.part_values(company_part(), mart)):
        wh.replace_parts("fct_company_financials", mart, company_part())
    else:  # A part without annual facts any more would keep its old rows.
        whole = dedup.fct_company_financials(staging.stg_company_financials(wh.read("raw_company_financials")))
        wh.replace("fct_company_financials", whole, company_part())
    wh.replace("dim_company", dedup.dim_company(wh.read("fct_company_financials")))


def consume_filings(spark: SparkSession, data_dir: str, wh: Warehouse, folder: str, root: str) -> None:
    """Load what is new on the topic; where two runs cover a company, the one sent last counts.

    Check reports are kept by batch, and anomalies are scored only when every check passes.
    """
    def handle(df: DataFrame, batch_id: int) -> int:
        good, bad = topics.consume_filings(df)
        write_batch(bad, f"{root}/quarantine", batch_id)
        write_batch(good, f"{root}/records", batch_id)
        records = spark.read.parquet(f"{root}/records/batch_id={batch_id}").withColumn("company", company())
        if records.isEmpty():
            return 0
        last = records.groupBy("company").agg(F.max(F.struct("timestamp", "run_id"))["run_id"].alias("run_id"))
        refresh_companies(wh, records.join(last, ["company", "run_id"], "left_semi").select(*FACT_COLUMNS))
        report = quality.check_report(layers.models(wh, ("stocks",)), layers.accepted_tickers(spark, data_dir), ("stocks",))
        write_batch(report, f"{root}/check_runs", batch_id)
        if spark.read.parquet(f"{root}/check_runs/batch_id={batch_id}").filter("status != 'pass'").isEmpty():
            anomaly.run_model(marts.growth_features_from_fct(wh.read("fct_company_financials")), wh)
        return records.count()

    run_available(topic_stream(spark, [FILINGS_TOPIC], folder=folder), handle, f"{root}/checkpoint", "financials_refresh")


def financials_refresh(
    spark: SparkSession, data_dir: str, wh: Warehouse | None = None, run_days: int = RUN_DAYS
) -> DataFrame:
    """Publish and consume the filing documents of the days not covered yet; returns the annual fact mart.

    A document holds its company's whole history, so its records replace all
    rows of the company. The days are taken in runs of ``run_days``, from the
    last covered day on, which is repeated as it may have been incomplete; how
    they are cut does not change the result.
    """
    wh = wh or Warehouse(spark)
    folder, root = f"{wh.root}/topics", f"{wh.root}/financials_refresh"
    docs, day = ingest.filing_docs(spark, data_dir), F.to_date("fetched_at")
    first, last = docs.agg(F.min(day), F.max(day)).first()
    if wh.exists("refreshed_days"):
        first = wh.read("refreshed_days").agg(F.max("last_day")).first()[0]
    while first is not None and first <= last:
        end = first + dt.timedelta(days=run_days)
        publish_latest_filings(spark, data_dir, docs.filter((day >= F.lit(first)) & (day < F.lit(end))), wh, first.isoformat(), folder)
        consume_filings(spark, data_dir, wh, folder, root)
        done = min(end - dt.timedelta(days=1), last)
        wh.append("refreshed_days", spark.createDataFrame([(first, done)], "first_day date, last_day date"))
        first = end
    if not wh.exists("fct_company_financials"):
        return layers.empty_model(spark, "fct_company_financials")
    return wh.read("fct_company_financials")


FINANCIALS_REFRESH_SQL = f"""
WITH f AS (
  SELECT r.*, rank() OVER (PARTITION BY upper(r.ticker) ORDER BY d.fetched_at DESC, doc_id DESC) AS newest
  FROM ({jobs.RESOLVED_FACTS_SQL}) r JOIN filing_docs d USING (doc_id)),
reported_facts AS (SELECT {", ".join(FACT_COLUMNS)} FROM f WHERE newest = 1)
SELECT * FROM ({marts.FCT_COMPANY_FINANCIALS_SQL})
"""

WEATHER_REPLAY_SQL = f"""
WITH f AS (
  SELECT *, try_strptime("time", ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']) AS hour FROM ({ingest.FLATTEN_FORECAST_SQL})),
g AS (
  SELECT *, rank() OVER (PARTITION BY location_id, hour ORDER BY imported_at, doc_id) AS run
  FROM f WHERE doc_id NOT IN (SELECT doc_id FROM f WHERE "time" IS NOT NULL AND hour IS NULL)),
weather_hourly AS (
  SELECT CAST(epoch(hour) AS BIGINT) AS "time", temperature_2m, latitude, longitude, elevation, timezone, utc_offset_seconds,
         CAST(floor(epoch(imported_at)) AS BIGINT) AS imported_at, location_id
  FROM g WHERE run = 1)
SELECT * FROM ({marts.FCT_WEATHER_HOURLY_SQL})
"""
