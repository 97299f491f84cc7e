"""Staging views, fact marts and model features, read from a data folder.

Each function takes a session and the folder holding the Parquet tables and
returns the DataFrame of one published object. The ``*_SQL`` constants state
the same results in plain SQL over tables registered under their own names;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.catalog import REVENUE_CONCEPT
from quarry.operators import dedup, features, staging
from quarry.sources.tables import read_table


def raw_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reported_facts")


def raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_hourly")


def stg_company_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_company_financials(raw_financials(spark, data_dir))


def fct_company_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.fct_company_financials(stg_company_financials(spark, data_dir))


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.dim_company(fct_company_financials(spark, data_dir))


def select_model_metrics(spark: SparkSession, data_dir: str, revenue_concept: str = REVENUE_CONCEPT) -> DataFrame:
    return features.select_model_metrics(fct_company_financials(spark, data_dir), revenue_concept)


def pivot_metrics(spark: SparkSession, data_dir: str, revenue_concept: str = REVENUE_CONCEPT) -> DataFrame:
    return features.pivot_metrics(select_model_metrics(spark, data_dir, revenue_concept), revenue_concept)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.yoy_growth(pivot_metrics(spark, data_dir))


def growth_features_from_fct(fct: DataFrame, revenue_concept: str = REVENUE_CONCEPT) -> DataFrame:
    """Feature table of the anomaly model from an annual fact mart."""
    sel = features.select_model_metrics(fct, revenue_concept)
    return features.complete_features(features.yoy_growth(features.pivot_metrics(sel, revenue_concept)))


def growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_features_from_fct(fct_company_financials(spark, data_dir))


def stg_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_weather_hourly(raw_weather(spark, data_dir))


def fct_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.fct_weather_hourly(stg_weather_hourly(spark, data_dir))


_DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUM_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

STG_COMPANY_FINANCIALS_SQL = f"""
SELECT ticker, cik, entity_name, metric, label,
       CASE WHEN regexp_full_match(period_end, '{_DATE_RE}')
            THEN CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) END AS period_end,
       CASE WHEN regexp_full_match(CAST(value AS VARCHAR), '{_NUM_RE}')
            THEN TRY_CAST(value AS DOUBLE) END AS value,
       CASE WHEN regexp_full_match(filed_date, '{_DATE_RE}')
            THEN CAST(try_strptime(filed_date, '%Y-%m-%d') AS DATE) END AS filed_date,
       form_type, fiscal_year, fiscal_period, frame
FROM reported_facts
WHERE ticker IS NOT NULL AND metric IS NOT NULL
"""

FCT_COMPANY_FINANCIALS_SQL = f"""
WITH stg AS ({STG_COMPANY_FINANCIALS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, metric, period_end, fiscal_period
    ORDER BY filed_date DESC NULLS LAST, frame ASC NULLS LAST, value DESC NULLS LAST,
             fiscal_year DESC NULLS LAST, cik ASC NULLS LAST, entity_name ASC NULLS LAST,
             label ASC NULLS LAST, form_type ASC NULLS LAST) AS rn
  FROM stg WHERE fiscal_period = 'FY')
SELECT ticker, cik, entity_name, metric, label, period_end, value, filed_date,
       form_type, fiscal_year, fiscal_period, frame
FROM ranked WHERE rn = 1
"""

DIM_COMPANY_SQL = f"""
SELECT DISTINCT ticker, cik, entity_name FROM ({FCT_COMPANY_FINANCIALS_SQL})
"""

SELECT_MODEL_METRICS_SQL = f"""
SELECT ticker, fiscal_year, period_end, filed_date, lower(metric) AS metric, value
FROM ({FCT_COMPANY_FINANCIALS_SQL})
WHERE fiscal_period = 'FY'
  AND upper(metric) IN ('{REVENUE_CONCEPT.upper()}', 'NETINCOMELOSS')
"""

PIVOT_METRICS_SQL = f"""
WITH cands AS (
  SELECT * FROM ({SELECT_MODEL_METRICS_SQL})
  WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL AND value IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, fiscal_year, metric
    ORDER BY period_end DESC NULLS LAST, filed_date DESC NULLS LAST, value DESC) AS rn
  FROM cands)
SELECT ticker, fiscal_year,
       max(CASE WHEN metric = '{REVENUE_CONCEPT.lower()}' THEN value END) AS revenue,
       max(CASE WHEN metric = 'netincomeloss' THEN value END) AS net_income
FROM ranked WHERE rn = 1
GROUP BY ticker, fiscal_year
"""

YOY_GROWTH_SQL = f"""
WITH p AS ({PIVOT_METRICS_SQL}),
l AS (
  SELECT *, lag(revenue) OVER (PARTITION BY ticker ORDER BY fiscal_year) AS prev_rev,
            lag(net_income) OVER (PARTITION BY ticker ORDER BY fiscal_year) AS prev_ni
  FROM p)
SELECT ticker, fiscal_year, revenue, net_income,
       CASE WHEN prev_rev <> 0 THEN revenue / prev_rev - 1 END AS revenue_yoy_pct,
       CASE WHEN prev_ni <> 0 THEN net_income / prev_ni - 1 END AS net_income_yoy_pct
FROM l
"""

GROWTH_FEATURES_SQL = f"""
SELECT * FROM ({YOY_GROWTH_SQL})
WHERE revenue_yoy_pct IS NOT NULL AND net_income_yoy_pct IS NOT NULL
"""

STG_WEATHER_HOURLY_SQL = """
SELECT location_id,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds("time") AS observation_time,
       temperature_2m AS temperature_f, latitude, longitude, elevation, timezone,
       utc_offset_seconds,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(imported_at) AS imported_at
FROM weather_hourly
WHERE "time" IS NOT NULL
"""

FCT_WEATHER_HOURLY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY location_id, observation_time
    ORDER BY imported_at DESC NULLS LAST, temperature_f DESC NULLS LAST,
             latitude ASC NULLS LAST, longitude ASC NULLS LAST,
             elevation ASC NULLS LAST, timezone ASC NULLS LAST) AS rn
  FROM ({STG_WEATHER_HOURLY_SQL}))
WHERE rn = 1
"""
