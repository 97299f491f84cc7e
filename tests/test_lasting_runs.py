"""Jobs that run again on one warehouse, and producers whose messages the consumers read."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import dedup, staging
from quarry.operators.validate import validate_facts_payloads
from quarry.plans import anomaly, jobs
from quarry.schemas import FACT_COLUMNS, TOPIC_MESSAGE
from quarry.session import new_run_dir
from quarry.sources import documents, topics
from quarry.sources.sinks import Warehouse
from quarry.streaming import consumers
from quarry.streaming.source import topic_stream


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_second_weather_run_appends_nothing(spark, sf0001):
    wh = Warehouse(spark)
    first = rows(jobs.weather_end_to_end(spark, sf0001, wh=wh))
    appended = wh.read("raw_weather_appended").count()
    assert appended > 0
    assert rows(jobs.weather_end_to_end(spark, sf0001, wh=Warehouse(spark, root=wh.root))) == first
    assert wh.read("raw_weather_appended").count() == appended


def test_every_model_run_adds_one_record(spark, sf0001):
    wh = Warehouse(spark)
    runs = [anomaly.anomaly_job(spark, sf0001, wh=wh).run_id for _ in range(2)]
    assert sorted(r.run_id for r in wh.read("model_runs").collect()) == sorted(runs)


def test_published_messages_carry_coordinates_and_give_the_batch_rows(spark, sf0001):
    folder, root = new_run_dir(spark, "test_topics"), new_run_dir(spark, "test_published")
    sent = [jobs.financials_producer(spark, sf0001, chunk_size=50, topic_folder=folder) for _ in range(2)]
    hours = jobs.weather_producer(spark, sf0001, topic_folder=folder)
    held = spark.read.schema(TOPIC_MESSAGE).parquet(folder)
    places = held.groupBy("topic", "partition").agg(F.count("*").alias("n"), F.countDistinct("offset").alias("d"), F.max("offset").alias("m"))
    assert all(p.n == p.d == p.m + 1 for p in places.collect())
    assert held.filter("key IS NULL OR value IS NULL OR timestamp IS NULL").isEmpty()

    wh = Warehouse(spark, root=f"{root}/wh")
    consumers.financials_consumer(topic_stream(spark, ["filings-flat"], folder=folder), wh, f"{root}/filings")
    facts = sent[0].select(*FACT_COLUMNS)
    assert rows(spark.read.parquet(f"{root}/filings/raw_company_financials").select(*FACT_COLUMNS)) == rows(facts.unionByName(facts))
    assert rows(wh.read("fct_company_financials")) == rows(dedup.fct_company_financials(staging.stg_company_financials(facts)))

    raw = consumers.RawHourly(spark, None, f"{root}/hours")
    consumers.weather_consumer(topic_stream(spark, ["forecast-hourly"], folder=folder), raw, wh, f"{root}/hours")
    assert raw.added().select("location_id", "time").distinct().count() == hours.select("location_id", "time").distinct().count()
    assert raw.added().count() == hours.select("location_id", "time").distinct().count()


# Payloads made up for the test: text after the value, and text where an object should be.
PAYLOADS = {
    '{"cik": 1, "facts": {"us-gaap": {"A": {}}}}': None,
    ' {"cik": 1, "facts": {"us-gaap": {}}} ': None,
    '{"cik": 1, "facts": {"us-gaap": {}}}]junk': "corrupt",
    '{"cik": 1, "facts": {"us-gaap": {}}},0]junk': "corrupt",
    '{"cik": 1, "facts": {"us-gaap": {}}} {}': "corrupt",
    '{"facts": {"us-gaap": "{}"}}': "no_us_gaap",
    '{"facts": {"us-gaap": [{}]}}': "no_us_gaap",
    '{"facts": "{}"}': "no_facts",
    '{"facts": null}': "no_facts",
    "{}": "empty",
    "": "corrupt",
}


def test_only_whole_objects_are_valid_documents(spark):
    docs = spark.createDataFrame([(i, "T", p) for i, p in enumerate(PAYLOADS)], "doc_id long, ticker string, payload string")
    docs = docs.withColumn("fetched_at", F.lit("2026-01-05 00:00:00").cast("timestamp_ntz"))
    found = [r.reject_reason for r in validate_facts_payloads(docs).orderBy("doc_id").collect()]
    assert found == list(PAYLOADS.values())
    corrupt = [r.corrupt for r in documents.read_company_facts(docs).orderBy("doc_id").collect()]
    assert corrupt == [reason == "corrupt" for reason in PAYLOADS.values()]


def test_text_after_an_array_is_no_message(spark):
    values = ['[{"ticker": "A"}]', '[{"ticker": "A"}]]junk', '[{"ticker": "A"}],0]junk', '[{"ticker": "A"}] x']
    rows = [(b"run", v.encode(), "filings-flat", 0, i) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.lit("2026-01-05 00:00:00").cast("timestamp_ntz"))
    want = ["ok", "quarantined", "quarantined", "quarantined"]
    assert [r.status for r in topics.message_status(messages).orderBy("offset").collect()] == want
    assert [r.status for r in topics.decode_filings(messages).orderBy("offset").collect()] == want


def test_a_number_before_a_line_end_is_no_number(spark):
    record = '[{"time": "2026-01-05T00:00", "temperature_2m": 1, "location_id": "%s"}]'
    rows = [(b"run", (record % v).encode(), "forecast-hourly", 0, i) for i, v in enumerate(["12", "12\\n"])]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.lit("2026-01-05 00:00:00").cast("timestamp_ntz"))
    good, _ = topics.cast_forecast_messages(messages)
    assert [r.location_id for r in good.filter("location_id IS NOT NULL").collect()] == [12]
