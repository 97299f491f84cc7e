"""Publishing of staging views and mart tables, and the data checks run on them.

Stocks publish ``stg_company_financials`` (view), ``fct_company_financials``
and ``dim_company`` (tables); weather publishes ``stg_weather_hourly`` (view)
and ``fct_weather_hourly`` (table), always in that dependency order. A
publish fully rebuilds the marts from the raw table; streaming consumers use
the ``refresh_*`` variants, which merge only the newly loaded rows into the
existing marts with the same result. The fact marts are stored by year and the
hourly mart by week, so a refresh rewrites only what the new rows touch. The checks read the published objects,
so the expensive dedup runs once per build.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import dedup, quality, staging
from quarry.plans import marts
from quarry.sources.sinks import Warehouse
from quarry.sources.tables import read_table

DOMAINS = ("stocks", "weather")

PUBLISH_REPORT = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


@dataclass
class Published:
    domain: str
    position: int
    name: str
    kind: str
    row_count: int


def publish_stocks(wh: Warehouse, raw: DataFrame) -> list[Published]:
    stg = wh.view("stg_company_financials", staging.stg_company_financials(raw))
    n_stg = stg.count()
    n_fct = wh.replace("fct_company_financials", dedup.fct_company_financials(stg), dedup.fact_part())
    n_dim = wh.replace("dim_company", dedup.dim_company(wh.read("fct_company_financials")))
    return [
        Published("stocks", 1, "stg_company_financials", "view", n_stg),
        Published("stocks", 2, "fct_company_financials", "table", n_fct),
        Published("stocks", 3, "dim_company", "table", n_dim),
    ]


def publish_weather(wh: Warehouse, raw: DataFrame) -> list[Published]:
    stg = wh.view("stg_weather_hourly", staging.stg_weather_hourly(raw))
    n_stg = stg.count()
    n_fct = wh.replace("fct_weather_hourly", dedup.fct_weather_hourly(stg), dedup.hour_part())
    return [
        Published("weather", 1, "stg_weather_hourly", "view", n_stg),
        Published("weather", 2, "fct_weather_hourly", "table", n_fct),
    ]


def part_values(part: Column, df: DataFrame) -> list:
    """The parts that the rows of ``df`` belong to: a few years or weeks."""
    return [r[0] for r in df.select(part).distinct().collect()]


def refresh_stocks(wh: Warehouse, raw: DataFrame, new_raw: DataFrame) -> list:
    """Bring the stocks marts up to date after ``new_raw`` was appended to ``raw``; returns the parts that changed.

    Keeping the first row under a total order is associative, so the new
    mart is the winner of (old mart + the new rows' candidates): the same
    result as a rebuild from the whole raw history, without re-reading it.
    Only the years that the new facts belong to are read and written. The
    company dimension is made from each year's distinct companies.
    """
    wh.view("stg_company_financials", staging.stg_company_financials(raw))
    fresh = dedup.fct_company_financials(staging.stg_company_financials(new_raw))
    years = part_values(dedup.fact_part(), fresh)
    if wh.exists("fct_company_financials"):
        if not wh.exists("company_years"):
            wh.replace("company_years", dedup.company_years(wh.read("fct_company_financials")), F.col("year"))
        fresh = dedup.keep_first(
            wh.read("fct_company_financials", years).unionByName(fresh), dedup.FACT_KEYS, dedup.fact_order()
        )
    wh.replace_parts("fct_company_financials", fresh, dedup.fact_part())
    wh.replace_parts("company_years", dedup.company_years(wh.read("fct_company_financials", years)), F.col("year"))
    wh.replace("dim_company", dedup.dim_company(wh.read("company_years")))
    return years


def refresh_weather(wh: Warehouse, raw: DataFrame, new_raw: DataFrame) -> list:
    """As :func:`refresh_stocks` for the hourly mart, of which only the weeks with new hours are read and written.

    An hour gets new rows only if it had none, or if they come from an earlier
    message than its old ones; either way they take the place of its old row.
    """
    wh.view("stg_weather_hourly", staging.stg_weather_hourly(raw))
    if not wh.exists("fct_weather_hourly"):
        wh.replace("fct_weather_hourly", dedup.fct_weather_hourly(staging.stg_weather_hourly(raw)), dedup.hour_part())
        return part_values(dedup.hour_part(), wh.read("fct_weather_hourly"))
    fresh = staging.stg_weather_hourly(new_raw)
    weeks = part_values(dedup.hour_part(), fresh)
    held = wh.read("fct_weather_hourly", weeks)
    others = held.join(fresh.select(*dedup.WEATHER_KEYS), dedup.WEATHER_KEYS, "left_anti")
    merged = dedup.keep_first(others.unionByName(fresh), dedup.WEATHER_KEYS, dedup.weather_order())
    wh.replace_parts("fct_weather_hourly", merged, dedup.hour_part())
    return weeks


def models(wh: Warehouse, domains: Sequence[str] = DOMAINS) -> dict[str, DataFrame]:
    """The published objects by name."""
    spark = wh.spark
    out: dict[str, DataFrame] = {}
    if "stocks" in domains:
        out["stg_company_financials"] = spark.table("stg_company_financials")
        for t in ("fct_company_financials", "dim_company"):
            out[t] = wh.read(t) if wh.exists(t) else empty_model(spark, t)
    if "weather" in domains:
        out["stg_weather_hourly"] = spark.table("stg_weather_hourly")
        out["fct_weather_hourly"] = wh.read("fct_weather_hourly") if wh.exists("fct_weather_hourly") else empty_model(
            spark, "fct_weather_hourly"
        )
    return out


def empty_model(spark: SparkSession, table: str) -> DataFrame:
    """An empty frame with the columns of a mart that was never written (empty input)."""
    src = {
        "fct_company_financials": "stg_company_financials",
        "dim_company": "stg_company_financials",
        "fct_weather_hourly": "stg_weather_hourly",
    }[table]
    df = spark.table(src).limit(0)
    return df.select("ticker", "cik", "entity_name") if table == "dim_company" else df


def build(spark: SparkSession, data_dir: str, domains: Sequence[str] = DOMAINS) -> tuple[Warehouse, list[Published]]:
    """Publish the chosen domains from the raw tables of ``data_dir`` into a fresh warehouse."""
    wh = Warehouse(spark)
    report: list[Published] = []
    if "stocks" in domains:
        report += publish_stocks(wh, read_table(spark, data_dir, "reported_facts"))
    if "weather" in domains:
        report += publish_weather(wh, read_table(spark, data_dir, "weather_hourly"))
    return wh, report


def report_frame(spark: SparkSession, report: list[Published]) -> DataFrame:
    rows = [(p.domain, p.position, p.name, p.kind, p.row_count) for p in report]
    return spark.createDataFrame(rows, PUBLISH_REPORT)


def materialize_layers(spark: SparkSession, data_dir: str, domains: Sequence[str] = DOMAINS) -> DataFrame:
    """Publish both domains and report each object with its row count."""
    wh, report = build(spark, data_dir, domains)
    return report_frame(spark, report)


def accepted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticker_directory").select("ticker")


def run_checks(spark: SparkSession, data_dir: str, domains: Sequence[str] = DOMAINS) -> DataFrame:
    """Build the marts, run every check of the chosen domains and store the report."""
    wh, _ = build(spark, data_dir, domains)
    report = quality.check_report(models(wh, domains), accepted_tickers(spark, data_dir), domains)
    wh.replace("check_report", report)
    return wh.read("check_report")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = build(spark, data_dir)
    return quality.check_not_null(models(wh))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = build(spark, data_dir)
    m = models(wh)
    return quality.check_unique(m["dim_company"], m["fct_weather_hourly"])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = build(spark, data_dir, ("stocks",))
    m = models(wh, ("stocks",))
    picked = {k: m[k] for k in ("stg_company_financials", "fct_company_financials")}
    return quality.check_accepted_values(picked, accepted_tickers(spark, data_dir))


def check_no_duplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_no_duplicate_facts(marts.fct_company_financials(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_non_negative(marts.fct_company_financials(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_NN = [(m, c) for m, cols in quality.NOT_NULL_CHECKS for c in cols]

_MODELS_SQL = f"""
stg_company_financials AS ({marts.STG_COMPANY_FINANCIALS_SQL}),
fct_company_financials AS ({marts.FCT_COMPANY_FINANCIALS_SQL}),
dim_company AS (SELECT DISTINCT ticker, cik, entity_name FROM fct_company_financials),
stg_weather_hourly AS ({marts.STG_WEATHER_HOURLY_SQL}),
fct_weather_hourly AS ({marts.FCT_WEATHER_HOURLY_SQL})
"""

CHECK_NOT_NULL_SQL = (
    f"WITH {_MODELS_SQL}, nn AS ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT)"
        f" AS failing_rows FROM {m}"
        for m, c in _NN
    )
    + ") SELECT model, column_name, failing_rows, failing_rows = 0 AS passed FROM nn"
)

CHECK_UNIQUE_SQL = f"""
WITH {_MODELS_SQL}
SELECT 'dim_company' AS model, ticker AS value, count(*) AS n
FROM dim_company WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1
UNION ALL
SELECT 'fct_weather_hourly', CAST(location_id AS VARCHAR) || '|' || strftime(observation_time, '%Y-%m-%d %H:%M:%S'),
       count(*)
FROM fct_weather_hourly WHERE location_id IS NOT NULL AND observation_time IS NOT NULL
GROUP BY location_id, observation_time HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH {_MODELS_SQL}, acc AS (SELECT DISTINCT ticker FROM ticker_directory)
SELECT 'stg_company_financials' AS model, ticker, count(*) AS n FROM stg_company_financials
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM acc) GROUP BY ticker
UNION ALL
SELECT 'fct_company_financials', ticker, count(*) FROM fct_company_financials
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM acc) GROUP BY ticker
"""

CHECK_NO_DUPLICATE_FACTS_SQL = f"""
SELECT ticker, metric, period_end, count(*) AS cnt FROM ({marts.FCT_COMPANY_FINANCIALS_SQL})
GROUP BY ticker, metric, period_end HAVING count(*) > 1
"""

_EXEMPT = ", ".join(f"'{m}'" for m in quality.NEGATIVE_ALLOWED_METRICS)

CHECK_NON_NEGATIVE_SQL = f"""
SELECT ticker, metric, period_end, value FROM ({marts.FCT_COMPANY_FINANCIALS_SQL})
WHERE value < 0 AND metric NOT IN ({_EXEMPT})
"""


def _count_sql(name: str, domain: str, body: str) -> str:
    return f"SELECT '{name}' AS check_name, '{domain}' AS domain, CAST(count(*) AS BIGINT) AS failures FROM ({body})"


RUN_CHECKS_SQL = (
    f"WITH {_MODELS_SQL}, acc AS (SELECT DISTINCT ticker FROM ticker_directory), r AS ("
    + " UNION ALL ".join(
        [
            f"SELECT 'not_null_{m}_{c}' AS check_name, "
            f"'{'weather' if m in quality.WEATHER_MODELS else 'stocks'}' AS domain, "
            f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS failures FROM {m}"
            for m, c in _NN
        ]
        + [
            _count_sql(
                f"accepted_values_{m}_ticker",
                "stocks",
                f"SELECT ticker FROM {m} WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM acc) "
                "GROUP BY ticker",
            )
            for m in ("stg_company_financials", "fct_company_financials")
        ]
        + [
            _count_sql(
                "unique_dim_company_ticker",
                "stocks",
                "SELECT ticker FROM dim_company WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1",
            ),
            _count_sql(
                "assert_fct_financials_no_duplicate_rows",
                "stocks",
                "SELECT 1 FROM fct_company_financials GROUP BY ticker, metric, period_end HAVING count(*) > 1",
            ),
            _count_sql(
                "assert_financials_value_not_negative",
                "stocks",
                f"SELECT 1 FROM fct_company_financials WHERE value < 0 AND metric NOT IN ({_EXEMPT})",
            ),
            _count_sql(
                "unique_fct_weather_hourly_observation_time",
                "weather",
                "SELECT 1 FROM fct_weather_hourly WHERE location_id IS NOT NULL AND observation_time IS NOT NULL "
                "GROUP BY location_id, observation_time HAVING count(*) > 1",
            ),
        ]
    )
    + ") SELECT check_name, domain, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r"
)

MATERIALIZE_LAYERS_SQL = f"""
WITH {_MODELS_SQL}
SELECT 'stocks' AS domain, 1 AS position, 'stg_company_financials' AS name, 'view' AS kind,
       (SELECT count(*) FROM stg_company_financials) AS row_count
UNION ALL SELECT 'stocks', 2, 'fct_company_financials', 'table', (SELECT count(*) FROM fct_company_financials)
UNION ALL SELECT 'stocks', 3, 'dim_company', 'table', (SELECT count(*) FROM dim_company)
UNION ALL SELECT 'weather', 1, 'stg_weather_hourly', 'view', (SELECT count(*) FROM stg_weather_hourly)
UNION ALL SELECT 'weather', 2, 'fct_weather_hourly', 'table', (SELECT count(*) FROM fct_weather_hourly)
"""
