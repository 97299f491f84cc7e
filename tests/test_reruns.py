"""Jobs that keep rejects, reports and closed days in a warehouse, run more than once on it."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.validate import RejectedDocuments
from quarry.plans import ingest, reports
from quarry.schemas import TOPIC_MESSAGE
from quarry.session import new_run_dir
from quarry.sources import topics
from quarry.sources.sinks import Warehouse
from quarry.streaming import consumers
from quarry.streaming.source import land, topic_stream


@pytest.mark.parametrize("job", [ingest.validate_facts_payloads, ingest.validate_forecast_payloads, ingest.resolve_cik])
def test_rejects_are_stored_and_fail_a_strict_run(spark, odd, job):
    wh = Warehouse(spark)
    rows = job(spark, odd, wh=wh)
    accepted = "matched" if "matched" in rows.columns else "valid"
    rejects = wh.read("rejects")
    assert rejects.count() == rows.filter(~F.col(accepted)).count() > 0
    assert rejects.filter("reject_reason IS NULL").isEmpty()
    with pytest.raises(RejectedDocuments):
        job(spark, odd, strict=True, wh=wh)
    assert wh.read("rejects").count() == rows.filter(~F.col(accepted)).count()


def test_a_missing_column_fails_the_run_after_its_report_is_stored(spark, sf0001):
    folder = new_run_dir(spark, "test_schema")
    spark.read.parquet(f"{sf0001}/reported_facts.parquet").drop("frame").write.parquet(f"{folder}/reported_facts.parquet")
    wh = Warehouse(spark)
    with pytest.raises(reports.SchemaMismatch, match="company_financials, weather_hourly"):
        reports.validate_schema(spark, folder, wh=wh)
    rows = {r["table_name"]: r for r in wh.read("schema_report").collect()}
    assert rows["company_financials"]["missing_columns"] == ["frame"] and rows["company_financials"]["latest"]
    assert not rows["weather_hourly"]["exists"]
    assert reports.validate_schema(spark, sf0001, wh=wh).filter("status = 'ok'").count() == 2


# Made-up messages: a corrupt value, an array without records, two good batches of one day.
MESSAGES = [b"{broken", b"[1, 2]", b'[{"ticker": "AAA", "value": 1.0}]', b'[{"ticker": "BBB", "value": 2.0}]', None, b"[]"]


def messages(spark):
    rows = spark.createDataFrame([(b"run", v, "filings-flat", 0, i) for i, v in enumerate(MESSAGES)],
                                 "key binary, value binary, topic string, partition int, offset long")
    stamped = rows.withColumn("timestamp", F.lit("2026-01-05 00:00:00").cast("timestamp_ntz"))
    return stamped.select(*[f.name for f in TOPIC_MESSAGE.fields])


def test_any_filled_array_counts_as_a_message(spark):
    status = topics.message_status(messages(spark)).orderBy("offset").collect()
    assert [(r["status"], r["n_records"]) for r in status] == [
        ("quarantined", 0), ("ok", 2), ("ok", 1), ("ok", 1), ("empty", 0), ("empty", 0)]


def test_a_gated_consumer_quarantines_what_it_cannot_read(spark):
    root = new_run_dir(spark, "test_gated")
    land(messages(spark), f"{root}/landing")
    wh = Warehouse(spark, root=f"{root}/wh")
    stream = topic_stream(spark, ["filings-flat"], folder=f"{root}/landing")
    consumers.financials_consumer(stream, wh, root, use_gate=True)
    assert sorted(r["offset"] for r in spark.read.parquet(f"{root}/quarantine").collect()) == [0, 1]
    assert [r["ticker"] for r in spark.read.parquet(f"{root}/raw_company_financials").collect()] == ["AAA"]
