"""Restated filings, gaps in the hourly series and the error of forecasts, read from a data folder.

The ``*_SQL`` constants state the same results by brute force (window
functions over whole groups) for comparison in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import accuracy, history
from quarry.plans import ingest
from quarry.plans.marts import STG_COMPANY_FINANCIALS_SQL, raw_weather, stg_company_financials


def filing_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.filing_restatements(stg_company_financials(spark, data_dir))


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.weather_gaps(raw_weather(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.forecast_accuracy(ingest.valid_forecast_docs(spark, data_dir))


FILING_RESTATEMENTS_SQL = f"""
WITH f AS (
  SELECT ticker, metric, period_end, fiscal_period,
         coalesce(regexp_matches(frame, '{history.QUARTER_FRAME}'), false) AS three_month,
         filed_date, value
  FROM ({STG_COMPANY_FINANCIALS_SQL})
  WHERE period_end IS NOT NULL AND filed_date IS NOT NULL AND value IS NOT NULL),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY ticker, metric, period_end, fiscal_period, three_month
                       ORDER BY filed_date ASC, value ASC) AS first_rn,
    row_number() OVER (PARTITION BY ticker, metric, period_end, fiscal_period, three_month
                       ORDER BY filed_date DESC, value DESC) AS latest_rn,
    count(*) OVER (PARTITION BY ticker, metric, period_end, fiscal_period, three_month) AS reported_rows
  FROM f),
a AS (SELECT * FROM r WHERE first_rn = 1),
b AS (SELECT * FROM r WHERE latest_rn = 1)
SELECT a.ticker, a.metric, a.period_end, a.fiscal_period, a.three_month,
       a.filed_date AS first_filed_date, a.value AS first_value,
       b.filed_date AS latest_filed_date, b.value AS latest_value,
       b.value - a.value AS change, a.reported_rows
FROM a JOIN b
  ON a.ticker = b.ticker AND a.metric = b.metric AND a.period_end = b.period_end
 AND a.fiscal_period IS NOT DISTINCT FROM b.fiscal_period AND a.three_month = b.three_month
WHERE a.filed_date < b.filed_date AND a.value <> b.value
"""

WEATHER_GAP_REPORT_SQL = """
WITH h AS (
  SELECT DISTINCT location_id, CAST(floor("time" / 3600) AS BIGINT) AS hour
  FROM weather_hourly WHERE "time" IS NOT NULL),
s AS (SELECT *, hour - lag(hour) OVER (PARTITION BY location_id ORDER BY hour) AS step FROM h)
SELECT location_id,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(min(hour) * 3600) AS first_hour,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(max(hour) * 3600) AS last_hour,
       max(hour) - min(hour) + 1 AS expected_hours,
       count(*) AS stored_hours,
       max(hour) - min(hour) + 1 - count(*) AS missing_hours,
       count(*) FILTER (WHERE step > 1) AS gap_count,
       coalesce(max(step - 1) FILTER (WHERE step > 1), 0) AS longest_gap_hours
FROM s GROUP BY location_id
"""

FORECAST_ACCURACY_SQL = f"""
WITH h AS (
  SELECT location_id, doc_id, imported_at, temperature_2m, try_strptime("time", '%Y-%m-%dT%H:%M') AS hour
  FROM ({ingest.FLATTEN_FORECAST_SQL})
  WHERE regexp_full_match("time", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')),
l AS (
  SELECT *, date_diff('day', CAST(min(hour) OVER (PARTITION BY doc_id) AS DATE), CAST(hour AS DATE)) AS lead_day
  FROM h WHERE hour IS NOT NULL),
s AS (
  SELECT location_id, hour, arg_max(temperature_2m, (imported_at, doc_id, temperature_2m)) AS actual
  FROM l WHERE lead_day = 0 AND temperature_2m IS NOT NULL GROUP BY ALL)
SELECT location_id, lead_day, count(*) AS n_forecasts, avg(temperature_2m) AS mean_forecast_f, avg(actual) AS mean_same_day_f,
       avg(abs(temperature_2m - actual)) AS mean_abs_error, sqrt(avg((temperature_2m - actual) ** 2)) AS rmse
FROM l JOIN s USING (location_id, hour)
WHERE lead_day >= 1 AND temperature_2m IS NOT NULL
GROUP BY ALL
"""
