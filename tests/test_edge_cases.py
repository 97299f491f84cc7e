"""Edge cases of the operators on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import dedup, features, flatten, gate, lookup, quality, reports, staging, validate
from quarry.schemas import RAW_FINANCIALS, RAW_WEATHER
from quarry.sources import documents

RAW_COLS = "ticker string, cik string, entity_name string, metric string, label string, period_end string, " \
           "value string, filed_date string, form_type string, fiscal_year int, fiscal_period string, frame string"


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_COLS)


def _fact(ticker="ACME", metric="NetIncomeLoss", period_end="2023-12-31", value="1", filed="2024-02-01",
          form="10-K", fy=2023, fp="FY", frame=""):
    return (ticker, "1234", "Acme Corp", metric, "Net Income", period_end, value, filed, form, fy, fp, frame)


def test_staging_parses_strictly(spark):
    rows = [
        _fact(period_end="", value="abc"),
        _fact(period_end="2023-02-30", value="1,234"),
        _fact(period_end="2023-13-01", value="N/A"),
        _fact(value="3.943280E+11"),
        _fact(value="-12"),
        _fact(value="—"),
        _fact(ticker=None),
        _fact(metric=None),
    ]
    out = staging.stg_company_financials(_raw(spark, rows)).collect()
    assert len(out) == 6
    assert [r["period_end"] for r in out[:3]] == [None, None, None]
    assert [r["value"] for r in out] == [None, None, None, 394328000000.0, -12.0, None]


def test_latest_filing_wins_with_frame_tiebreak(spark):
    rows = [
        _fact(value="1", filed="2023-02-01"),
        _fact(value="2", filed="2024-02-01", frame="CY2024Q4"),
        _fact(value="3", filed="2024-02-01", frame="CY2024"),
        _fact(value="4", filed="2024-02-01", frame=""),
        _fact(value="9", filed=None),
        _fact(value="5", fp="Q1"),
    ]
    fct = dedup.fct_company_financials(staging.stg_company_financials(_raw(spark, rows))).collect()
    assert [(r["value"], r["frame"]) for r in fct] == [(4.0, "")]


def test_keep_first_is_independent_of_partitioning(spark):
    rows = [_fact(value=str(v), filed=f"2024-0{1 + v % 3}-01", frame=["", "CY2024"][v % 2]) for v in range(30)]
    stg = staging.stg_company_financials(_raw(spark, rows))
    a = dedup.fct_company_financials(stg.repartition(1)).collect()
    b = dedup.fct_company_financials(stg.repartition(7)).collect()
    assert a == b


def test_pivot_takes_latest_period_end_of_the_year(spark):
    rows = [
        _fact(metric="NetIncomeLoss", period_end="2022-12-31", value="10", fy=2023),
        _fact(metric="NetIncomeLoss", period_end="2023-12-31", value="20", fy=2023),
        _fact(metric="NETINCOMELOSS", period_end="2023-06-30", value="30", fy=2023),
        _fact(metric="RevenueFromContractWithCustomerExcludingAssessedTax", period_end="2023-12-31", value=None,
              fy=2023),
        _fact(metric="RevenueFromContractWithCustomerExcludingAssessedTax", period_end="2022-12-31", value="7",
              fy=2023),
    ]
    fct = dedup.fct_company_financials(staging.stg_company_financials(_raw(spark, rows)))
    out = features.pivot_metrics(features.select_model_metrics(fct)).collect()
    assert [(r["fiscal_year"], r["revenue"], r["net_income"]) for r in out] == [(2023, 7.0, 20.0)]


def test_growth_against_previous_row_with_null_and_zero_baselines(spark):
    ni = [0, 5, -10, 5, None, 0, 0]
    rows = [("ACME", 2010 + i, 100.0, None if v is None else float(v)) for i, v in enumerate(ni)]
    pivot = spark.createDataFrame(rows, "ticker string, fiscal_year int, revenue double, net_income double")
    got = [r["net_income_yoy_pct"] for r in features.yoy_growth(pivot).orderBy("fiscal_year").collect()]
    assert got == [None, None, -3.0, -1.5, None, None, None]
    gap = spark.createDataFrame([("X", 2019, 100.0, 1.0), ("X", 2022, 150.0, 1.0)],
                                "ticker string, fiscal_year int, revenue double, net_income double")
    assert features.yoy_growth(gap).orderBy("fiscal_year").collect()[1]["revenue_yoy_pct"] == 0.5


def test_mart_keeps_latest_import_of_an_hour(spark):
    rows = [(3600, 1.0, 0.0, 0.0, 0.0, "GMT", 0, 100, 7), (3600, 2.0, 0.0, 0.0, 0.0, "GMT", 0, 105, 7),
            (None, 3.0, 0.0, 0.0, 0.0, None, 0, 110, 7)]
    stg = staging.stg_weather_hourly(spark.createDataFrame(rows, RAW_WEATHER))
    out = dedup.fct_weather_hourly(stg).collect()
    assert [(r["temperature_f"], r["imported_at"]) for r in out] == [(2.0, dt.datetime(1970, 1, 1, 0, 1, 45))]


def test_checks_fail_on_planted_defects_and_pass_on_clean_rows(spark):
    rows = [
        _fact(ticker="ACME", metric="StockholdersEquity", value="-1"),
        _fact(ticker="ACME", metric="NetIncomeLoss", value="-1"),
        _fact(ticker="ACME", metric="NETINCOMELOSS", value="-1"),
        _fact(ticker="nope", metric="Assets", value="5"),
    ]
    fct = dedup.fct_company_financials(staging.stg_company_financials(_raw(spark, rows)))
    bad = sorted(r["metric"] for r in quality.check_non_negative(fct).collect())
    assert bad == ["NETINCOMELOSS", "StockholdersEquity"]
    accepted = spark.createDataFrame([("ACME",)], "ticker string")
    off = quality.check_accepted_values({"fct": fct}, accepted).collect()
    assert [(r["ticker"], r["n"]) for r in off] == [("nope", 1)]
    assert quality.check_no_duplicate_facts(fct).count() == 0
    renamed = fct.unionByName(fct.limit(1).withColumn("entity_name", F.lit("Acme Inc")))
    dim = dedup.dim_company(renamed)
    assert quality.repeated_values(dim, F.col("ticker")).collect()[0]["n"] == 2
    clean = accepted.select(F.lit("ACME").alias("ticker"), F.lit("1").alias("cik"), F.lit("A").alias("entity_name"))
    assert quality.check_not_null({"dim_company": clean}).collect()[0]["passed"]


def test_freshness_boundaries(spark):
    as_of = "2026-03-30 00:00:00"
    fct = staging.stg_company_financials(_raw(spark, [_fact(filed="2026-03-23")]))
    w = spark.createDataFrame([(dt.datetime(2026, 3, 29, 22, 0, 0),)], "imported_at timestamp_ntz")
    out = {r["table_name"]: r for r in reports.freshness(fct, w, as_of).collect()}
    assert out["company_financials"]["age_hours"] == 168.0 and out["company_financials"]["status"] == "fresh"
    assert out["weather_hourly"]["status"] == "fresh"
    w2 = spark.createDataFrame([(dt.datetime(2026, 3, 29, 21, 59, 59),)], "imported_at timestamp_ntz")
    assert {r["table_name"]: r["status"] for r in reports.freshness(fct, w2, as_of).collect()}["weather_hourly"] == "stale"
    empty = w.limit(0)
    assert {r["table_name"]: r["status"] for r in reports.freshness(fct, empty, as_of).collect()}["weather_hourly"] == \
        "no_data"


def _t(day, hour):
    return dt.datetime(2026, 1, day, hour)


def test_daily_gate_admits_first_non_empty_batch(spark):
    t = _t
    status = spark.createDataFrame(
        [
            ("filings-flat", 0, 0, t(5, 1), "run-e", "empty", 0),
            ("filings-flat", 0, 1, t(5, 2), "run-a", "ok", 3),
            ("filings-flat", 0, 2, t(5, 3), "run-b", "ok", 2),
            ("filings-flat", 0, 3, t(6, 1), "run-c", "ok", 1),
        ],
        "topic string, partition int, offset long, timestamp timestamp_ntz, run_id string, status string, n_records int",
    )
    got = sorted((r["day"].day, r["run_id"]) for r in gate.admitted(status).collect())
    assert got == [(5, "run-a"), (6, "run-c")]
    ledger = gate.ledger_rows(gate.admitted(status).filter(F.col("run_id") == "run-a"))
    assert [r["run_id"] for r in gate.admitted(status, ledger).collect()] == ["run-c"]


FACTS_DOC = (
    '{"cik": 1234, "entityName": "Acme Corp", "facts": {"us-gaap": {'
    '"NetIncomeLoss": {"units": {"USD": ['
    '{"end": "2022-12-31", "val": 100, "filed": "2023-02-01", "form": "10-K", "fy": 2022, "fp": "FY"},'
    '{"end": "2023-03-31", "val": 30, "filed": "2023-05-01", "form": "10-Q", "fy": 2023, "fp": "Q1"}],'
    '"EUR": [{"end": "2022-12-31", "val": 95, "form": "10-K"}]}},'
    '"Goodwill": {"units": {"USD": [{"end": "2022-12-31", "val": 7, "form": "10-K"}]}}}}}'
)


def test_flatten_one_catalogued_annual_entry(spark):
    # Made-up filing documents, including broken ones.
    docs = spark.createDataFrame(
        [(1, "acme", FACTS_DOC), (2, "x", "{}"), (3, "x", '{"facts": {"dei": {}}}'), (4, "x", '{"cik": 1'),
         (5, "x", '{"cik": 1}')],
        "doc_id long, ticker string, payload string",
    )
    reasons = {r["doc_id"]: r["reject_reason"] for r in validate.validate_facts_payloads(docs).collect()}
    assert reasons == {1: None, 2: "empty", 3: "no_us_gaap", 4: "corrupt", 5: "no_facts"}
    valid = docs.filter(F.col("doc_id") == 1)
    flat = flatten.flatten_company_facts(valid).collect()
    assert [(r["cik"], r["value"], r["frame"], r["ticker"]) for r in flat] == [("1234", 100.0, "", "acme")]
    assert len(flatten.flatten_company_facts(valid, annual_only=False).collect()) == 2
    counts = flatten.ingest_counts(valid).collect()[0]
    assert (counts["n_docs"], counts["concepts_received"], counts["rows_flattened"]) == (1, 2, 1)


def test_resolve_cik_upper_cases_without_trimming(spark):
    directory = spark.createDataFrame(
        [(1, 1234, "ACME", "Acme"), (2, 99, "ACME", "Acme New"), (3, 5, "ZED", "Zed")],
        "entry_no long, cik_str long, ticker string, title string",
    )
    docs = spark.createDataFrame([(1, "acme"), (2, " ZED "), (3, "nope")], "doc_id long, ticker string")
    out = {r["doc_id"]: (r["cik"], r["matched"]) for r in
           lookup.resolve_cik(docs, documents.read_ticker_directory(directory)).collect()}
    assert out == {1: ("0000000099", True), 2: (None, False), 3: (None, False)}


def test_weather_stats_window_includes_both_ends(spark):
    base = dt.datetime(2026, 3, 30)
    rows = [(7, base - dt.timedelta(hours=h), float(h), 1.0, 2.0, 3.0, "GMT", base) for h in range(0, 30)]
    recent = spark.createDataFrame(
        rows, "location_id long, observation_time timestamp_ntz, temperature_f double, latitude double, "
              "longitude double, elevation double, timezone string, imported_at timestamp_ntz")
    out = reports.weather_stats(recent).collect()[0]
    assert (out["n_points"], out["min_temp_f"], out["max_temp_f"], out["current_temp_f"]) == (25, 0.0, 24.0, 0.0)


def test_missing_table_is_empty_but_missing_column_fails(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from quarry.sources.tables import read_table_or_empty

    assert read_table_or_empty(spark, str(tmp_path / "absent"), RAW_FINANCIALS).count() == 0
    spark.createDataFrame([("A",)], "ticker string").write.parquet(str(tmp_path / "narrow"))
    with pytest.raises(AnalysisException):
        read_table_or_empty(spark, str(tmp_path / "narrow"), RAW_FINANCIALS).collect()


def test_text_after_a_number_or_date_is_refused(spark):
    from quarry.functions import casts

    row = spark.sql("SELECT '12\n' AS n, '2024-01-02\n' AS d, '12' AS m").select(
        casts.strict_double("n"), casts.strict_date("d"), casts.strict_double("m")).first()
    assert tuple(row) == (None, None, 12.0)


def test_an_empty_model_run_leaves_no_earlier_rows(spark, sf0001):
    from quarry.plans import anomaly, marts
    from quarry.sources.sinks import Warehouse

    features = marts.growth_features(spark, sf0001)
    wh = Warehouse(spark)
    assert anomaly.run_model(features, wh).n_total > 0
    empty = anomaly.run_model(features.limit(0), wh)
    assert (empty.n_total, empty.anomalies.count(), empty.scores.count(), empty.ledger.count()) == (0, 0, 0, 2)


def test_marts_of_filings_without_annual_rows_are_empty(spark, sf0001):
    from quarry.plans import layers
    from quarry.sources.sinks import Warehouse

    wh = Warehouse(spark)
    raw = spark.read.parquet(f"{sf0001}/reported_facts.parquet")
    assert [p.row_count > 0 for p in layers.publish_stocks(wh, raw)] == [True, True, True]
    assert [p.row_count for p in layers.publish_stocks(wh, raw.where("fiscal_period != 'FY'"))][1:] == [0, 0]


def test_ranks_of_many_rows_have_no_gaps(spark):
    from pyspark.sql import functions as F

    from quarry.operators.ranking import global_rank

    ranked = global_rank(spark.range(600_000).repartition(7).select(F.xxhash64("id").alias("h"), "id"), [F.col("h"), F.col("id")])
    counts = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(counts) == (600_000, 1, 600_000)
