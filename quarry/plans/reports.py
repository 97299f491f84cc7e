"""Report and monitoring queries over a data folder's raw tables and the marts built from them."""

from __future__ import annotations

from calendar import timegm
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.catalog import DEFAULT_AS_OF, REVENUE_CONCEPT
from quarry.operators import dedup, reports, reports_model, staging
from quarry.plans import marts
from quarry.schemas import EXPECTED_RAW_COLUMNS
from quarry.sources.sinks import Warehouse
from quarry.sources.tables import path_exists, read_table, table_path


def financial_series(
    spark: SparkSession, data_dir: str, ticker: str | None = None, revenue_concept: str = REVENUE_CONCEPT
) -> DataFrame:
    return reports.financial_series(marts.fct_company_financials(spark, data_dir), ticker, revenue_concept)


def latest_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_financials(marts.fct_company_financials(spark, data_dir))


def recent_weather(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recent hours of the mart, built from the raw rows of those hours alone: the time range reaches the scan."""
    since = timegm((datetime.fromisoformat(as_of) - timedelta(days=7)).timetuple())
    raw = marts.raw_weather(spark, data_dir).filter(F.col("time") >= since)
    return reports.recent_weather(dedup.fct_weather_hourly(staging.stg_weather_hourly(raw)), as_of)


def weather_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.weather_stats(recent_weather(spark, data_dir, as_of))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_rows(marts.fct_company_financials(spark, data_dir), marts.fct_weather_hourly(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_profile(
        {
            "raw_company_financials": (marts.raw_financials(spark, data_dir), F.col("filed_date")),
            "raw_weather_hourly": (marts.raw_weather(spark, data_dir), F.col("time")),
            # A mart has one row per key and its latest value is a key column,
            # so the per-key aggregates give both without sorting whole rows.
            "fct_company_financials": (
                dedup.fct_filed_dates(marts.stg_company_financials(spark, data_dir)),
                F.date_format("period_end", "yyyy-MM-dd"),
            ),
            "fct_weather_hourly": (
                dedup.fct_import_times(marts.stg_weather_hourly(spark, data_dir)),
                F.date_format("observation_time", "yyyy-MM-dd HH:mm:ss"),
            ),
        }
    )


def freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Freshness of both marts.

    Each mart row carries its key's largest filing date (or latest import), so
    a mart's maximum equals the maximum over the staged rows it is built from:
    one global aggregate, combined in every task, with no shuffle of rows.
    """
    annual = marts.stg_company_financials(spark, data_dir).filter(F.col("fiscal_period") == "FY")
    return reports.freshness(annual, marts.stg_weather_hourly(spark, data_dir), as_of)


RAW_TABLE_SOURCES = {"company_financials": "reported_facts", "weather_hourly": "weather_hourly"}


def validate_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {
        name: (read_table(spark, data_dir, src) if path_exists(spark, table_path(data_dir, src)) else None)
        for name, src in RAW_TABLE_SOURCES.items()
    }
    latest = {
        "company_financials": "filed_date",
        "weather_hourly": "time",
    }
    return reports.validate_schema(spark, tables, EXPECTED_RAW_COLUMNS, latest)


class SchemaMismatch(ValueError):
    """Raised when a raw table or one of its expected columns is missing."""


def validate_schema(spark: SparkSession, data_dir: str, strict: bool = True, wh: Warehouse | None = None) -> DataFrame:
    """The validation report of the raw tables of ``data_dir``, stored as ``schema_report``.

    A missing table or column fails the run once the report is written, unless ``strict`` is off.
    """
    wh = wh or Warehouse(spark)
    wh.replace("schema_report", validate_schema_report(spark, data_dir))
    report = wh.read("schema_report")
    failed = [r["table_name"] for r in report.filter("status = 'failed'").select("table_name").collect()]
    if strict and failed:
        raise SchemaMismatch(f"missing tables or columns: {', '.join(sorted(failed))}")
    return report


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_FCT = marts.FCT_COMPANY_FINANCIALS_SQL
_FCTW = marts.FCT_WEATHER_HOURLY_SQL

FINANCIAL_SERIES_SQL = f"""
WITH s AS (
  SELECT ticker, CASE WHEN metric = '{REVENUE_CONCEPT}' THEN 'revenue' ELSE 'net_income' END AS series,
         period_end, fiscal_year, value / 1e9 AS value_billions
  FROM ({_FCT}) WHERE fiscal_period = 'FY' AND metric IN ('{REVENUE_CONCEPT}', 'NetIncomeLoss'))
SELECT *, CAST(row_number() OVER (PARTITION BY ticker, series ORDER BY period_end ASC NULLS LAST) AS INTEGER) AS pos
FROM s
"""

LATEST_FINANCIALS_SQL = f"""
WITH f AS (SELECT * FROM ({_FCT}) WHERE fiscal_period = 'FY' AND period_end IS NOT NULL),
r AS (SELECT ticker, value, fiscal_year,
             row_number() OVER (PARTITION BY ticker ORDER BY period_end DESC) AS rn
      FROM f WHERE metric = '{REVENUE_CONCEPT}'),
n AS (SELECT ticker, value, row_number() OVER (PARTITION BY ticker ORDER BY period_end DESC) AS rn
      FROM f WHERE metric = 'NetIncomeLoss'),
t AS (SELECT ticker FROM r UNION SELECT ticker FROM n)
SELECT t.ticker, r.fiscal_year AS revenue_year, r.value AS revenue, n.value AS net_income
FROM t LEFT JOIN r ON r.ticker = t.ticker AND r.rn = 1 LEFT JOIN n ON n.ticker = t.ticker AND n.rn = 1
"""

RECENT_WEATHER_SQL = f"""
SELECT location_id, observation_time, temperature_f, latitude, longitude, elevation, timezone, imported_at,
       CAST(row_number() OVER (PARTITION BY location_id ORDER BY observation_time) AS INTEGER) AS pos
FROM ({_FCTW})
WHERE observation_time >= TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 7 DAY
"""

WEATHER_STATS_SQL = f"""
WITH r AS ({RECENT_WEATHER_SQL}),
l AS (SELECT location_id, max(observation_time) AS last_time FROM r GROUP BY location_id),
w AS (SELECT r.*, l.last_time FROM r JOIN l USING (location_id)
      WHERE r.observation_time >= l.last_time - INTERVAL 24 HOUR)
SELECT l.location_id, l.last_time, c.temperature_f AS current_temp_f,
       (SELECT min(temperature_f) FROM w WHERE w.location_id = l.location_id) AS min_temp_f,
       (SELECT max(temperature_f) FROM w WHERE w.location_id = l.location_id) AS max_temp_f,
       (SELECT count(*) FROM w WHERE w.location_id = l.location_id) AS n_points,
       c.latitude, c.longitude, c.elevation, c.timezone
FROM l JOIN r c ON c.location_id = l.location_id AND c.observation_time = l.last_time
"""

LATEST_ROWS_SQL = f"""
SELECT * FROM (
  SELECT 'fct_company_financials' AS mart,
         CAST(row_number() OVER (ORDER BY period_end DESC NULLS LAST, ticker, metric) AS INTEGER) AS pos,
         ticker AS entity, metric, CAST(period_end AS TIMESTAMP) AS at, value
  FROM ({_FCT})) WHERE pos <= 5
UNION ALL
SELECT * FROM (
  SELECT 'fct_weather_hourly' AS mart,
         CAST(row_number() OVER (ORDER BY observation_time DESC NULLS LAST, location_id) AS INTEGER) AS pos,
         CAST(location_id AS VARCHAR) AS entity, CAST(NULL AS VARCHAR) AS metric, observation_time AS at,
         temperature_f AS value
  FROM ({_FCTW})) WHERE pos <= 5
"""

TABLE_PROFILE_SQL = f"""
SELECT 'raw_company_financials' AS table_name, count(*) AS row_count, max(filed_date) AS latest FROM reported_facts
UNION ALL SELECT 'raw_weather_hourly', count(*), CAST(max("time") AS VARCHAR) FROM weather_hourly
UNION ALL SELECT 'fct_company_financials', count(*), strftime(max(period_end), '%Y-%m-%d') FROM ({_FCT})
UNION ALL SELECT 'fct_weather_hourly', count(*), strftime(max(observation_time), '%Y-%m-%d %H:%M:%S') FROM ({_FCTW})
"""

FRESHNESS_SQL = f"""
WITH t AS (
  SELECT 'company_financials' AS table_name, CAST(max(filed_date) AS TIMESTAMP) AS latest,
         CAST(168 AS DOUBLE) AS threshold_hours
  FROM ({_FCT})
  UNION ALL
  SELECT 'weather_hourly', max(imported_at), CAST(2 AS DOUBLE) FROM ({_FCTW}))
SELECT table_name, latest,
       epoch_us(TIMESTAMP '{DEFAULT_AS_OF}' - latest) / 3.6e9 AS age_hours,
       threshold_hours,
       CASE WHEN latest IS NULL THEN 'no_data'
            WHEN epoch_us(TIMESTAMP '{DEFAULT_AS_OF}' - latest) / 3.6e9 > threshold_hours THEN 'stale'
            ELSE 'fresh' END AS status
FROM t
"""

VALIDATE_SCHEMA_SQL = """
SELECT 'company_financials' AS table_name, true AS "exists", CAST([] AS VARCHAR[]) AS missing_columns,
       count(*) AS row_count, max(filed_date) AS latest, 'ok' AS status FROM reported_facts
UNION ALL
SELECT 'weather_hourly', true, CAST([] AS VARCHAR[]), count(*), CAST(max("time") AS VARCHAR), 'ok' FROM weather_hourly
"""


def format_company_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_model.format_company_stats(latest_financials(spark, data_dir))


def format_weather_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports_model.format_weather_stats(weather_stats(spark, data_dir, as_of))

FORMAT_COMPANY_STATS_SQL = f"""
SELECT ticker,
       coalesce(CAST(revenue_year AS VARCHAR), 'N/A') AS year_text,
       CASE WHEN revenue IS NULL THEN 'N/A' ELSE '$' || printf('%.2f', revenue / 1e9) || 'B' END AS revenue_text,
       CASE WHEN net_income IS NULL THEN 'N/A' ELSE '$' || printf('%.2f', net_income / 1e9) || 'B' END
         AS net_income_text
FROM ({LATEST_FINANCIALS_SQL})
"""

FORMAT_WEATHER_STATS_SQL = f"""
SELECT location_id,
       CASE WHEN current_temp_f IS NULL THEN 'N/A' ELSE printf('%.1f', current_temp_f) || '°F' END AS current_text,
       CASE WHEN min_temp_f IS NULL THEN 'N/A' ELSE printf('%.1f', min_temp_f) || '°F' END AS min_text,
       CASE WHEN max_temp_f IS NULL THEN 'N/A' ELSE printf('%.1f', max_temp_f) || '°F' END AS max_text,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'N/A'
            ELSE printf('%.1f', latitude) || '°N, ' || printf('%.1f', longitude) || '°E' END AS location_text,
       CASE WHEN elevation IS NULL THEN 'N/A' ELSE printf('%.0f', elevation) || ' m' END AS elevation_text,
       coalesce(timezone, 'None') AS timezone_text
FROM ({WEATHER_STATS_SQL})
"""
