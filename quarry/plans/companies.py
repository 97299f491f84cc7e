"""Quarterly results, company ratios and the company master, read from a data folder.

The ``*_SQL`` constants state the same results for comparison in DuckDB, with
joins and rankings in place of windows over ranges and gathered names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.catalog import REVENUE_CONCEPT
from quarry.operators import companies
from quarry.plans import ingest, marts


def company_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies.company_ratios(marts.fct_company_financials(spark, data_dir))


def quarterly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies.quarterly_results(marts.stg_company_financials(spark, data_dir))


def company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = marts.fct_company_financials(spark, data_dir)
    return companies.company_master(fct, ingest.read_ticker_directory(spark, data_dir))


_RATIO_COLUMNS = ", ".join(
    f"max(value) FILTER (metric = '{top.lower()}') / nullif(max(value) FILTER (metric = '{below.lower()}'), 0) AS {name}"
    for name, (top, below) in companies.RATIOS.items()
)

COMPANY_RATIOS_SQL = f"""
WITH f AS (
  SELECT ticker, fiscal_year, lower(metric) AS metric, value, row_number() OVER (
    PARTITION BY ticker, fiscal_year, lower(metric)
    ORDER BY period_end DESC NULLS LAST, filed_date DESC NULLS LAST, value DESC) AS rn
  FROM ({marts.FCT_COMPANY_FINANCIALS_SQL})
  WHERE fiscal_year IS NOT NULL AND value IS NOT NULL),
r AS (SELECT ticker, fiscal_year, {_RATIO_COLUMNS} FROM f WHERE rn = 1 GROUP BY ALL)
SELECT * FROM r WHERE coalesce({", ".join(companies.RATIOS)}) IS NOT NULL
"""

QUARTERLY_RESULTS_SQL = f"""
WITH f AS (
  SELECT ticker, lower(metric) AS metric, last_day(period_end) AS quarter_end, value, length(frame) = 8 AS is_quarter,
         row_number() OVER (PARTITION BY ticker, lower(metric), last_day(period_end), length(frame)
                            ORDER BY period_end DESC, filed_date DESC NULLS LAST, value DESC) AS rn
  FROM ({marts.STG_COMPANY_FINANCIALS_SQL})
  WHERE period_end IS NOT NULL AND value IS NOT NULL AND regexp_full_match(frame, 'CY[0-9]{{4}}(Q[1-4])?')
    AND lower(metric) IN ('{REVENUE_CONCEPT.lower()}', 'netincomeloss')),
q AS (SELECT * FROM f WHERE rn = 1 AND is_quarter),
d AS (
  SELECT y.ticker, y.metric, y.quarter_end, y.value - a.value - b.value - c.value AS value
  FROM f y
  JOIN q a ON (a.ticker, a.metric, a.quarter_end) = (y.ticker, y.metric, last_day(y.quarter_end - INTERVAL 3 MONTH))
  JOIN q b ON (b.ticker, b.metric, b.quarter_end) = (y.ticker, y.metric, last_day(y.quarter_end - INTERVAL 6 MONTH))
  JOIN q c ON (c.ticker, c.metric, c.quarter_end) = (y.ticker, y.metric, last_day(y.quarter_end - INTERVAL 9 MONTH))
  WHERE y.rn = 1 AND NOT y.is_quarter),
v AS (
  SELECT ticker, metric, quarter_end, value, false AS derived FROM q
  UNION ALL
  SELECT *, true FROM d ANTI JOIN q USING (ticker, metric, quarter_end))
SELECT v.*, v.value / nullif(p.value, 0) - 1 AS yoy_growth, v.value + a.value + b.value + c.value AS trailing_year
FROM v
LEFT JOIN v p ON (p.ticker, p.metric, p.quarter_end) = (v.ticker, v.metric, last_day(v.quarter_end - INTERVAL 12 MONTH))
LEFT JOIN v a ON (a.ticker, a.metric, a.quarter_end) = (v.ticker, v.metric, last_day(v.quarter_end - INTERVAL 3 MONTH))
LEFT JOIN v b ON (b.ticker, b.metric, b.quarter_end) = (v.ticker, v.metric, last_day(v.quarter_end - INTERVAL 6 MONTH))
LEFT JOIN v c ON (c.ticker, c.metric, c.quarter_end) = (v.ticker, v.metric, last_day(v.quarter_end - INTERVAL 9 MONTH))
"""

COMPANY_MASTER_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN length(cik) < 10 THEN lpad(cik, 10, '0') ELSE cik END AS id,
         CASE WHEN entity_name NOT IN ('', 'Unknown') THEN entity_name END AS name
  FROM ({marts.FCT_COMPANY_FINANCIALS_SQL})),
n AS (
  SELECT id, name, row_number() OVER (
    PARTITION BY id ORDER BY filed_date DESC NULLS LAST, fiscal_year DESC NULLS LAST, name) AS rn
  FROM f WHERE name IS NOT NULL),
t AS (
  SELECT id, upper(ticker) AS ticker FROM f
  UNION
  SELECT cik, upper(ticker) FROM ({ingest.READ_TICKER_DIRECTORY_SQL}))
SELECT id AS cik, coalesce((SELECT name FROM n WHERE n.id = f.id AND rn = 1), 'Unknown') AS entity_name,
       coalesce((SELECT list_sort(list(DISTINCT name)) FROM n
                 WHERE n.id = f.id AND name <> (SELECT name FROM n m WHERE m.id = n.id AND rn = 1)), []) AS former_names,
       (SELECT list_sort(list(DISTINCT ticker)) FROM t WHERE t.id = f.id) AS tickers,
       min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
FROM f GROUP BY id
"""
