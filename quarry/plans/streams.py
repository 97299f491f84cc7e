"""Streaming jobs over a data folder: the topic table is landed as files and consumed as a stream.

On a cluster the same consumers read Kafka (see
:func:`quarry.streaming.source.topic_stream`); here the messages of the data
folder are delivered to a landing folder first, and each job runs in a fresh
folder under the shared root with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.catalog import FILINGS_TOPIC, FORECAST_TOPIC
from quarry.operators import dedup, staging
from quarry.plans import bus, layers, marts
from quarry.schemas import FACT_COLUMNS
from quarry.session import new_run_dir
from quarry.sources.sinks import Warehouse
from quarry.sources.tables import read_table, table_path
from quarry.streaming import consumers
from quarry.streaming.source import land, table_stream, topic_stream

RAW_HOURLY_COLUMNS = [
    "time", "temperature_2m", "latitude", "longitude", "elevation", "timezone",
    "utc_offset_seconds", "imported_at", "location_id",
]


def _landed_topics(spark: SparkSession, data_dir: str, job: str, topics: list[str]) -> tuple[str, DataFrame]:
    root = new_run_dir(spark, job)
    land(read_table(spark, data_dir, "topic_messages"), f"{root}/landing")
    return root, topic_stream(spark, topics, folder=f"{root}/landing")


def incremental_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every message on both topics, consumed once from the earliest offset."""
    root, stream = _landed_topics(spark, data_dir, "incremental_consume", [FILINGS_TOPIC, FORECAST_TOPIC])
    run = consumers.incremental_consume(stream, root)
    rows = consumers.read_batches(spark, f"{root}/messages")
    if rows is None:
        return spark.createDataFrame([], "topic string, partition int, offset long, run_id string, status string, "
                                         "n_records int")
    return rows.filter(F.col("batch_id").isin(run.batches)).drop("batch_id")


def _weather(spark: SparkSession, data_dir: str, job: str) -> tuple[consumers.RawHourly, Warehouse, str]:
    root, stream = _landed_topics(spark, data_dir, job, [FORECAST_TOPIC])
    wh = Warehouse(spark, root=f"{root}/warehouse")
    raw = consumers.RawHourly(spark, table_path(data_dir, "weather_hourly"), root)
    consumers.weather_consumer(stream, raw, wh, root)
    return raw, wh, root


def stream_dedup_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records appended to the raw hourly table from the forecast stream, with their coordinates."""
    raw, _, _ = _weather(spark, data_dir, "stream_dedup_append")
    app = raw.added()
    cols = ["partition", "offset", "pos", *RAW_HOURLY_COLUMNS]
    if app is None:
        return spark.createDataFrame(
            [],
            "partition int, offset long, pos int, time long, temperature_2m double, latitude double, "
            "longitude double, elevation double, timezone string, utc_offset_seconds long, imported_at long, "
            "location_id long",
        )
    return app.select(*cols)


def weather_consumer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mart over stored plus appended rows after consuming the forecast stream."""
    raw, wh, _ = _weather(spark, data_dir, "weather_consumer_stream")
    if wh.exists("fct_weather_hourly"):
        return wh.read("fct_weather_hourly")
    return dedup.fct_weather_hourly(staging.stg_weather_hourly(raw.rows()))


def financials_consumer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual fact mart over every decoded filing record after consuming the filings stream."""
    root, stream = _landed_topics(spark, data_dir, "financials_consumer_stream", [FILINGS_TOPIC])
    wh = Warehouse(spark, root=f"{root}/warehouse")
    consumers.financials_consumer(stream, wh, root, accepted=layers.accepted_tickers(spark, data_dir))
    if wh.exists("fct_company_financials"):
        return wh.read("fct_company_financials")
    return marts.fct_company_financials(spark, data_dir).limit(0)


def financials_consumer_replace_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer as first deployed: each admitted message replaces the raw table, one per processing day."""
    root, stream = _landed_topics(spark, data_dir, "financials_replace_mode", [FILINGS_TOPIC])
    wh = Warehouse(spark, root=f"{root}/warehouse")
    consumers.replace_mode_consumer(stream, wh, root)
    if wh.exists("fct_company_financials"):
        return wh.read("fct_company_financials")
    return marts.fct_company_financials(spark, data_dir).limit(0)


def task_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications after consuming the task status events as a stream."""
    root = new_run_dir(spark, "task_alerts_stream")
    events = read_table(spark, data_dir, "task_events")
    land(events, f"{root}/landing")
    wh = Warehouse(spark, root=f"{root}/warehouse")
    consumers.task_alerts_consumer(table_stream(spark, f"{root}/landing", events.schema), wh, root)
    if wh.exists("task_notifications"):
        return wh.read("task_notifications")
    return spark.createDataFrame([], "event_id long, dag_id string, task_id string, ts timestamp_ntz, status string, "
                                     "action string, message string")


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

INCREMENTAL_CONSUME_SQL = """
WITH t AS (SELECT topic, "partition", "offset", decode(key) AS run_id, value,
                  CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS txt
           FROM topic_messages),
k AS (SELECT *, json_type(txt) AS jt, CASE WHEN json_type(txt) = 'ARRAY' THEN json_array_length(txt) END AS n FROM t)
SELECT topic, "partition", "offset", run_id,
       CASE WHEN value IS NULL THEN 'empty'
            WHEN jt IS DISTINCT FROM 'ARRAY' THEN 'quarantined'
            WHEN n = 0 THEN 'empty'
            WHEN NOT list_bool_and(list_transform(CAST(json_extract(txt, '$[*]') AS JSON[]),
                                                  lambda x: json_type(x) = 'OBJECT')) THEN 'quarantined'
            ELSE 'ok' END AS status,
       CAST(CASE WHEN value IS NOT NULL AND jt = 'ARRAY' AND n > 0
                  AND list_bool_and(list_transform(CAST(json_extract(txt, '$[*]') AS JSON[]),
                                                   lambda x: json_type(x) = 'OBJECT'))
                 THEN n ELSE 0 END AS INTEGER) AS n_records
FROM k
"""

_APPENDED = f"""
WITH rec AS ({bus.FORECAST_RECORDS_SQL}),
enc AS (
  SELECT "timestamp", "partition", "offset", pos, CAST(epoch("time") AS BIGINT) AS "time",
         CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
         latitude, longitude, elevation, timezone, utc_offset_seconds,
         CAST(floor(epoch(imported_at)) AS BIGINT) AS imported_at, location_id
  FROM rec),
firsts AS (
  SELECT * FROM enc e
  WHERE e."time" IS NULL OR ("timestamp", "partition", "offset") = (
    SELECT min(("timestamp", "partition", "offset")) FROM enc x
    WHERE x.location_id = e.location_id AND x."time" = e."time")),
appended AS (
  SELECT * FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM weather_hourly w
                    WHERE w."time" IS NOT NULL AND w.location_id = f.location_id AND w."time" = f."time"))
"""

STREAM_DEDUP_APPEND_SQL = _APPENDED + """
SELECT "partition", "offset", pos, "time", temperature_2m, latitude, longitude, elevation, timezone,
       utc_offset_seconds, imported_at, location_id
FROM appended
"""

WEATHER_CONSUMER_STREAM_SQL = (
    "WITH weather_hourly AS ("
    "SELECT \"time\", temperature_2m, latitude, longitude, elevation, timezone, utc_offset_seconds, imported_at, "
    "location_id FROM weather_hourly UNION ALL "
    + "SELECT \"time\", temperature_2m, latitude, longitude, elevation, timezone, utc_offset_seconds, imported_at, "
    "location_id FROM ("
    + STREAM_DEDUP_APPEND_SQL
    + ")) "
    + marts.FCT_WEATHER_HOURLY_SQL
)

FINANCIALS_CONSUMER_STREAM_SQL = (
    "WITH reported_facts AS (SELECT "
    + ", ".join(FACT_COLUMNS)
    + " FROM ("
    + bus.CONSUME_BATCHES_SQL
    + ")) SELECT * FROM ("
    + marts.FCT_COMPANY_FINANCIALS_SQL
    + ")"
)
