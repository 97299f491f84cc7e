"""Alerting jobs: task-status alerts with cooldown and recovery, and staleness monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.catalog import ALERT_COOLDOWN_MINUTES, FINANCIALS_STALE_HOURS, WEATHER_STALE_HOURS
from quarry.functions.casts import date_to_ts, hours_between, micros_between
from quarry.operators import alerts, dedup, incidents
from quarry.plans import marts
from quarry.sources.sinks import Warehouse
from quarry.sources.tables import read_table

CHECKS_START = "2026-01-05 00:00:00"
CHECKS_END = "2026-03-30 00:00:00"


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    actions, _ = alerts.task_alerts(read_table(spark, data_dir, "task_events"), ALERT_COOLDOWN_MINUTES)
    return actions


def alert_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    _, recoveries = alerts.task_alerts(read_table(spark, data_dir, "task_events"), ALERT_COOLDOWN_MINUTES)
    return recoveries


def task_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.task_incidents(read_table(spark, data_dir, "task_events"), ALERT_COOLDOWN_MINUTES)


def check_schedule(spark: SparkSession, start: str, end: str, every_minutes: int) -> DataFrame:
    """check_id, check_time: every ``every_minutes`` from ``start`` to ``end`` inclusive."""
    first = dt.datetime.fromisoformat(start)
    n = int((dt.datetime.fromisoformat(end) - first) // dt.timedelta(minutes=every_minutes)) + 1
    return spark.range(n).select(
        F.col("id").alias("check_id"),
        (F.lit(start).cast("timestamp_ntz") + F.col("id") * F.expr(f"INTERVAL {int(every_minutes)} MINUTES")).alias(
            "check_time"
        ),
    )


def latest_at_checks(schedule: DataFrame, moments: DataFrame, start: str, every_minutes: int) -> DataFrame:
    """check_id, check_time, latest: the newest moment at or before each check.

    Each moment is assigned to the first check that can see it, maxima are
    taken per check slot, and a running maximum over the (parameter-sized)
    schedule fills the rest, so the data is aggregated, never windowed.
    """
    step_us = every_minutes * 60_000_000
    diff = micros_between(F.col("m"), F.lit(start).cast("timestamp_ntz"))
    slot = F.when(diff <= 0, F.lit(0)).otherwise(F.ceil(diff / F.lit(step_us))).cast("long")
    per_slot = moments.filter(F.col("m").isNotNull()).groupBy(slot.alias("check_id")).agg(F.max("m").alias("slot_max"))
    running = Window.orderBy("check_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        schedule.join(per_slot, "check_id", "left")
        .withColumn("latest", F.max("slot_max").over(running))
        .drop("slot_max")
    )


def staleness_checks(
    spark: SparkSession,
    fct: DataFrame,
    fct_weather: DataFrame,
    start: str = CHECKS_START,
    end: str = CHECKS_END,
    every_minutes: int = 30,
    financials_hours: float = FINANCIALS_STALE_HOURS,
    weather_hours: float = WEATHER_STALE_HOURS,
) -> DataFrame:
    """table_name, check_id, check_time, latest, age_hours, status of every scheduled check.

    Only ``fct.filed_date`` and ``fct_weather.imported_at`` are read, so the
    marts' per-key timestamps (``dedup.fct_filed_dates``, ``fct_import_times``)
    serve as well as the marts themselves.
    """
    sched = check_schedule(spark, start, end, every_minutes)
    parts = []
    for name, moments, hours in (
        ("company_financials", fct.select(date_to_ts("filed_date").alias("m")), financials_hours),
        ("weather_hourly", fct_weather.select(F.col("imported_at").alias("m")), weather_hours),
    ):
        latest = latest_at_checks(sched, moments, start, every_minutes)
        age = hours_between(F.col("check_time"), F.col("latest"))
        parts.append(
            latest.select(
                F.lit(name).alias("table_name"),
                "check_id",
                "check_time",
                "latest",
                age.alias("age_hours"),
                F.when(F.col("latest").isNull(), "no_data")
                .when(age > F.lit(float(hours)), "stale")
                .otherwise("fresh")
                .alias("status"),
            )
        )
    return parts[0].unionByName(parts[1])


def staleness_events(checks: DataFrame, cooldown_minutes: int = ALERT_COOLDOWN_MINUTES) -> DataFrame:
    """Stale and no-data alerts with cooldown, suppressions, and resolutions per table."""
    ev = checks.withColumn("_alert", F.col("status").isin("stale", "no_data")).withColumn(
        "_clear", F.col("status") == "fresh"
    )
    acted, rec = alerts.alert_actions(ev, ["table_name"], "check_time", "check_id", "_alert", "_clear", cooldown_minutes)
    sent = acted.select(
        "table_name", "check_time", "latest", "age_hours",
        F.when(F.col("action") == alerts.SEND, F.col("status")).otherwise(F.lit("suppressed")).alias("event"),
    )
    resolved = rec.select("table_name", "check_time", "latest", "age_hours", F.lit("resolved").alias("event"))
    return sent.unionByName(resolved)


def staleness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring run over both fact marts; events are written to an alert table."""
    checks = staleness_checks(
        spark,
        dedup.fct_filed_dates(marts.stg_company_financials(spark, data_dir)),
        dedup.fct_import_times(marts.stg_weather_hourly(spark, data_dir)),
    )
    wh = Warehouse(spark)
    wh.replace("staleness_events", staleness_events(checks))
    return wh.read("staleness_events")


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect); the cooldown chain is a recursive CTE.

_CHAIN = """
a AS (SELECT *, row_number() OVER (PARTITION BY {keys}, seg ORDER BY {ts}, {oid}) AS rn FROM s WHERE is_alert),
chain AS (
  SELECT {keys_a}, seg, rn, {oid}, {ts}, {ts} AS last_sent, 'send' AS action FROM a WHERE rn = 1
  UNION ALL
  SELECT {keys_n}, n.seg, n.rn, n.{oid}, n.{ts},
         CASE WHEN n.{ts} - c.last_sent >= INTERVAL {cool} MINUTE THEN n.{ts} ELSE c.last_sent END,
         CASE WHEN n.{ts} - c.last_sent >= INTERVAL {cool} MINUTE THEN 'send' ELSE 'suppress' END
  FROM chain c JOIN a n ON {join} AND n.seg = c.seg AND n.rn = c.rn + 1),
last_sent AS (SELECT {keys}, seg, max({ts}) AS alerted_at FROM chain WHERE action = 'send' GROUP BY ALL)
"""


def _chain_sql(keys: list[str], ts: str, oid: str, cool: int = ALERT_COOLDOWN_MINUTES) -> str:
    return _CHAIN.format(
        keys=", ".join(keys),
        keys_a=", ".join(keys),
        keys_n=", ".join(f"n.{k}" for k in keys),
        join=" AND ".join(f"n.{k} = c.{k}" for k in keys),
        ts=ts,
        oid=oid,
        cool=cool,
    )


_TASK_SEGMENTS = """
WITH RECURSIVE ev AS (SELECT DISTINCT * FROM task_events),
e AS (SELECT event_id, dag_id, task_id, ts, status, status IN ('failed', 'up_for_retry') AS is_alert,
             status = 'success' AS is_clear
      FROM ev WHERE status IN ('failed', 'up_for_retry', 'success')),
s AS (SELECT *, coalesce(sum(CASE WHEN is_clear THEN 1 ELSE 0 END) OVER (
        PARTITION BY dag_id, task_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
      FROM e),
"""

ALERT_COOLDOWN_SQL = (
    _TASK_SEGMENTS
    + _chain_sql(["dag_id", "task_id"], "ts", "event_id")
    + """
SELECT c.event_id, c.dag_id, c.task_id, c.ts, s.status, c.action
FROM chain c JOIN s USING (event_id)
"""
)

ALERT_RECOVERY_SQL = (
    _TASK_SEGMENTS
    + _chain_sql(["dag_id", "task_id"], "ts", "event_id")
    + """
SELECT s.event_id, s.dag_id, s.task_id, s.ts, l.alerted_at
FROM s JOIN last_sent l USING (dag_id, task_id, seg) WHERE s.is_clear
"""
)

TASK_INCIDENTS_SQL = f"""
WITH a AS MATERIALIZED ({ALERT_COOLDOWN_SQL}),
e AS (
  SELECT DISTINCT event_id, dag_id, task_id, ts, status FROM task_events WHERE status IN ('failed', 'up_for_retry', 'success')),
n AS (
  SELECT *, count(*) FILTER (status = 'success') OVER (
    PARTITION BY dag_id, task_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes
  FROM e),
i AS (
  SELECT dag_id, task_id, successes,
         arg_min(event_id, (ts, event_id)) FILTER (status <> 'success') AS first_event_id,
         min(ts) FILTER (status <> 'success') AS started_at, max(ts) FILTER (status = 'success') AS recovered_at,
         count(*) FILTER (status = 'failed') AS n_failed, count(*) FILTER (status = 'up_for_retry') AS n_retries,
         count(*) FILTER (event_id IN (SELECT event_id FROM a WHERE action = 'send')) AS n_alerts
  FROM n GROUP BY ALL)
SELECT first_event_id, dag_id, task_id, started_at, recovered_at,
       epoch_us(recovered_at - started_at) / 6e7 AS minutes_down, n_failed, n_retries, n_alerts
FROM i WHERE first_event_id IS NOT NULL
"""

STALENESS_ALERTS_SQL = (
    f"""
WITH RECURSIVE sched AS (
  SELECT row_number() OVER (ORDER BY t) - 1 AS check_id, t AS check_time
  FROM generate_series(TIMESTAMP '{CHECKS_START}', TIMESTAMP '{CHECKS_END}', INTERVAL 30 MINUTE) g(t)),
fct AS ({marts.FCT_COMPANY_FINANCIALS_SQL}),
fw AS ({marts.FCT_WEATHER_HOURLY_SQL}),
fm AS (SELECT DISTINCT CAST(filed_date AS TIMESTAMP) AS m FROM fct WHERE filed_date IS NOT NULL),
wm AS (SELECT DISTINCT imported_at AS m FROM fw WHERE imported_at IS NOT NULL),
chk AS (
  SELECT 'company_financials' AS table_name, check_id, check_time,
         (SELECT max(m) FROM fm WHERE m <= check_time) AS latest, {FINANCIALS_STALE_HOURS} AS th FROM sched
  UNION ALL
  SELECT 'weather_hourly', check_id, check_time, (SELECT max(m) FROM wm WHERE m <= check_time),
         {WEATHER_STALE_HOURS} FROM sched),
st AS (
  SELECT *, epoch_us(check_time - latest) / 3.6e9 AS age_hours,
         CASE WHEN latest IS NULL THEN 'no_data'
              WHEN epoch_us(check_time - latest) / 3.6e9 > th THEN 'stale' ELSE 'fresh' END AS status
  FROM chk),
s AS (
  SELECT *, status IN ('stale', 'no_data') AS is_alert, status = 'fresh' AS is_clear,
         coalesce(sum(CASE WHEN status = 'fresh' THEN 1 ELSE 0 END) OVER (
           PARTITION BY table_name ORDER BY check_time, check_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM st),
"""
    + _chain_sql(["table_name"], "check_time", "check_id")
    + """
SELECT s.table_name, s.check_time, s.latest, s.age_hours,
       CASE WHEN c.action = 'send' THEN s.status ELSE 'suppressed' END AS event
FROM chain c JOIN s USING (table_name, check_id)
UNION ALL
SELECT s.table_name, s.check_time, s.latest, s.age_hours, 'resolved'
FROM s JOIN last_sent l USING (table_name, seg) WHERE s.is_clear
"""
)
