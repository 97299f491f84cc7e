"""Ingest queries over landed documents and the ticker directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.catalog import CONCEPTS
from quarry.functions.evaluation import spread, with_columns_once
from quarry.operators import flatten, lookup, validate
from quarry.sources import documents
from quarry.sources.sinks import Warehouse
from quarry.sources.tables import read_table


def filing_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "filing_docs"))


def forecast_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "forecast_docs"))


def valid_filing_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    judged = with_columns_once(filing_docs(spark, data_dir), {"_reason": validate.facts_reject_reason()})
    return judged.filter(F.col("_reason").isNull()).drop("_reason")


def valid_forecast_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = documents.parse_forecasts(forecast_docs(spark, data_dir))
    judged = with_columns_once(parsed, {"_reason": validate.forecast_reject_reason()})
    return judged.filter(F.col("_reason").isNull()).drop("_reason")


def screened(judged: DataFrame, reason: Column, table: str, strict: bool, wh: Warehouse | None) -> DataFrame:
    """Store a screening as ``table`` and its rejects, with their reasons, as ``rejects``; returns the stored rows.

    ``reason`` is NULL for accepted documents. In strict mode any reject fails
    the run, after both tables have been written.
    """
    wh = wh or Warehouse(judged.sparkSession)
    wh.replace(table, judged)
    rows = wh.read(table)
    wh.replace("rejects", rows.select("doc_id", reason.alias("reject_reason")).filter("reject_reason IS NOT NULL"))
    if strict:
        validate.raise_if_rejected(wh.read("rejects"))
    return rows


def read_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.read_company_facts(filing_docs(spark, data_dir))


def read_ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.read_ticker_directory(read_table(spark, data_dir, "ticker_directory"))


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.read_forecasts(forecast_docs(spark, data_dir))


def validate_facts_payloads(
    spark: SparkSession, data_dir: str, strict: bool = False, wh: Warehouse | None = None
) -> DataFrame:
    judged = validate.validate_facts_payloads(filing_docs(spark, data_dir))
    return screened(judged, F.col("reject_reason"), "screened_filings", strict, wh)


def validate_forecast_payloads(
    spark: SparkSession, data_dir: str, strict: bool = False, wh: Warehouse | None = None
) -> DataFrame:
    judged = validate.validate_forecast_payloads(forecast_docs(spark, data_dir))
    return screened(judged, F.col("reject_reason"), "screened_forecasts", strict, wh)


def flatten_company_facts(spark: SparkSession, data_dir: str, annual_only: bool = True) -> DataFrame:
    return flatten.flatten_company_facts(valid_filing_docs(spark, data_dir), annual_only)


def annual_filings(spark: SparkSession, data_dir: str, annual_only: bool = True) -> DataFrame:
    return flatten.annual_filings(read_table(spark, data_dir, "reported_facts"), annual_only)


def flatten_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_forecast(valid_forecast_docs(spark, data_dir))


def resolve_cik(spark: SparkSession, data_dir: str, strict: bool = False, wh: Warehouse | None = None) -> DataFrame:
    # The payloads stay in the scan, so there is nothing to spread.
    docs = read_table(spark, data_dir, "filing_docs")
    resolved = lookup.resolve_cik(docs, read_ticker_directory(spark, data_dir))
    return screened(resolved, F.when(~F.col("matched"), F.lit("unknown_ticker")), "resolved_tickers", strict, wh)


def match_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.match_concepts(valid_filing_docs(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.ingest_counts(valid_filing_docs(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), over tables registered by name.

_CATALOG_VALUES = ", ".join(f"('{c}', '{label}', '{u}')" for c, label, u in CONCEPTS)

_FACTS_REASON_SQL = """
CASE WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'corrupt'
     WHEN json_array_length(json_keys(payload)) = 0 THEN 'empty'
     WHEN coalesce(json_type(payload, '$.facts'), '') <> 'OBJECT' THEN 'no_facts'
     WHEN coalesce(json_type(payload, '$.facts."us-gaap"'), '') <> 'OBJECT' THEN 'no_us_gaap'
END
"""

VALIDATE_FACTS_PAYLOADS_SQL = f"""
SELECT doc_id, ticker, ({_FACTS_REASON_SQL}) IS NULL AS valid, {_FACTS_REASON_SQL} AS reject_reason
FROM filing_docs
"""

READ_COMPANY_FACTS_SQL = """
WITH v AS (SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload END AS vp FROM filing_docs),
d AS (
  SELECT *, coalesce(json_type(vp) <> 'OBJECT', true) AS corrupt,
         CASE WHEN json_type(vp) = 'OBJECT' THEN vp END AS payload
  FROM v)
SELECT doc_id, ticker, fetched_at, corrupt,
       CASE WHEN NOT corrupt THEN CAST(json_extract(payload, '$.cik') AS BIGINT) END AS cik,
       CASE WHEN NOT corrupt THEN json_extract_string(payload, '$.entityName') END AS entity_name,
       CASE WHEN NOT corrupt AND json_type(payload, '$.facts."us-gaap"') = 'OBJECT'
            THEN CAST(json_array_length(json_keys(payload, '$.facts."us-gaap"')) AS INTEGER) END AS n_concepts
FROM d
"""

_VALID_DOCS_SQL = f"SELECT * FROM filing_docs WHERE ({_FACTS_REASON_SQL}) IS NULL"

_ENTRY_TYPE = (
    '\'[{"end": "VARCHAR", "val": "DOUBLE", "filed": "VARCHAR", "form": "VARCHAR", '
    '"fy": "INTEGER", "fp": "VARCHAR", "frame": "VARCHAR"}]\''
)

_CONCEPT_UNITS_SQL = f"""
WITH docs AS ({_VALID_DOCS_SQL}),
cat(concept, label, unit) AS (VALUES {_CATALOG_VALUES}),
cu AS (
  SELECT d.doc_id, d.ticker, d.payload, c.concept, c.label, c.unit,
         json_extract(d.payload, '$.facts."us-gaap"."' || c.concept || '".units."' || c.unit || '"') AS entries
  FROM docs d CROSS JOIN cat c)
"""

MATCH_CONCEPTS_SQL = f"""
{_CONCEPT_UNITS_SQL}
SELECT doc_id, concept, unit, label, CAST(json_array_length(entries) AS INTEGER) AS n_entries
FROM cu WHERE entries IS NOT NULL AND json_type(entries) = 'ARRAY'
"""

FLATTEN_COMPANY_FACTS_SQL = f"""
{_CONCEPT_UNITS_SQL},
e AS (
  SELECT doc_id, ticker, payload, concept, label, unnest(from_json(entries, {_ENTRY_TYPE})) AS x
  FROM cu WHERE entries IS NOT NULL)
SELECT doc_id, ticker,
       CAST(CAST(json_extract(payload, '$.cik') AS BIGINT) AS VARCHAR) AS cik,
       coalesce(json_extract_string(payload, '$.entityName'), 'Unknown') AS entity_name,
       concept AS metric, label,
       coalesce(x."end", '') AS period_end, x.val AS value, coalesce(x.filed, '') AS filed_date,
       coalesce(x.form, '') AS form_type, x.fy AS fiscal_year, coalesce(x.fp, '') AS fiscal_period,
       coalesce(x.frame, '') AS frame
FROM e WHERE x.form = '10-K'
"""

INGEST_COUNTS_SQL = f"""
WITH docs AS ({_VALID_DOCS_SQL}),
flat AS ({FLATTEN_COMPANY_FACTS_SQL}),
per_doc AS (
  SELECT d.doc_id, d.ticker,
         json_array_length(json_keys(d.payload, '$.facts."us-gaap"')) AS n_concepts,
         (SELECT count(*) FROM flat f WHERE f.doc_id = d.doc_id) AS n_rows
  FROM docs d)
SELECT ticker, count(*) AS n_docs, CAST(sum(n_concepts) AS BIGINT) AS concepts_received,
       CAST(sum(n_rows) AS BIGINT) AS rows_flattened
FROM per_doc GROUP BY ticker
"""

ANNUAL_FILINGS_SQL = "SELECT * FROM reported_facts WHERE form_type = '10-K'"

READ_TICKER_DIRECTORY_SQL = """
SELECT ticker,
       CASE WHEN length(CAST(cik_str AS VARCHAR)) >= 10 THEN CAST(cik_str AS VARCHAR)
            ELSE lpad(CAST(cik_str AS VARCHAR), 10, '0') END AS cik,
       title
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY entry_no DESC) AS rn FROM ticker_directory)
WHERE rn = 1
"""

RESOLVE_CIK_SQL = f"""
WITH dir AS ({READ_TICKER_DIRECTORY_SQL})
SELECT d.doc_id, d.ticker, dir.cik, dir.cik IS NOT NULL AS matched
FROM filing_docs d LEFT JOIN dir ON upper(d.ticker) = dir.ticker
"""

_FORECAST_REASON_SQL = """
CASE WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'corrupt'
     WHEN NOT json_exists(payload, '$.hourly') OR NOT json_exists(payload, '$.hourly_units') THEN 'missing_keys'
     WHEN NOT coalesce(json_exists(payload, '$.hourly.temperature_2m'), false) THEN 'no_temperature'
     WHEN json_type(payload, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
       OR json_type(payload, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY'
       OR json_array_length(payload, '$.hourly.time') <> json_array_length(payload, '$.hourly.temperature_2m')
       THEN 'length_mismatch'
END
"""

VALIDATE_FORECAST_PAYLOADS_SQL = f"""
SELECT doc_id, location_id, ({_FORECAST_REASON_SQL}) IS NULL AS valid, {_FORECAST_REASON_SQL} AS reject_reason
FROM forecast_docs
"""

READ_FORECASTS_SQL = """
WITH v AS (SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload END AS vp FROM forecast_docs),
d AS (
  SELECT *, coalesce(json_type(vp) <> 'OBJECT', true) AS corrupt,
         CASE WHEN json_type(vp) = 'OBJECT' THEN vp END AS payload
  FROM v)
SELECT doc_id, location_id, fetched_at, corrupt,
       CASE WHEN NOT corrupt THEN CAST(json_extract(payload, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN NOT corrupt THEN CAST(json_extract(payload, '$.longitude') AS DOUBLE) END AS longitude,
       CASE WHEN NOT corrupt THEN CAST(json_extract(payload, '$.elevation') AS DOUBLE) END AS elevation,
       CASE WHEN NOT corrupt THEN json_extract_string(payload, '$.timezone') END AS timezone,
       CASE WHEN NOT corrupt THEN CAST(json_extract(payload, '$.utc_offset_seconds') AS BIGINT) END
         AS utc_offset_seconds,
       CASE WHEN NOT corrupt AND json_type(payload, '$.hourly.time') = 'ARRAY'
            THEN CAST(json_array_length(payload, '$.hourly.time') AS INTEGER) END AS n_times,
       CASE WHEN NOT corrupt AND json_type(payload, '$.hourly.temperature_2m') = 'ARRAY'
            THEN CAST(json_array_length(payload, '$.hourly.temperature_2m') AS INTEGER) END AS n_temperatures
FROM d
"""

FLATTEN_FORECAST_SQL = f"""
WITH v AS (SELECT * FROM forecast_docs WHERE ({_FORECAST_REASON_SQL}) IS NULL),
z AS (
  SELECT doc_id, location_id, fetched_at, payload,
         unnest(range(CAST(json_array_length(payload, '$.hourly.time') AS BIGINT))) AS i
  FROM v)
SELECT doc_id, location_id,
       json_extract_string(payload, '$.hourly.time[' || i || ']') AS "time",
       CAST(json_extract(payload, '$.hourly.temperature_2m[' || i || ']') AS DOUBLE) AS temperature_2m,
       CAST(json_extract(payload, '$.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(payload, '$.longitude') AS DOUBLE) AS longitude,
       CAST(json_extract(payload, '$.elevation') AS DOUBLE) AS elevation,
       json_extract_string(payload, '$.timezone') AS timezone,
       CAST(json_extract(payload, '$.utc_offset_seconds') AS BIGINT) AS utc_offset_seconds,
       fetched_at AS imported_at
FROM z
"""
