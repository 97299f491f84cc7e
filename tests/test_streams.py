import pytest
from pyspark.sql import functions as F

from quarry.operators import alerts, quality
from quarry.plans import layers, streams
from quarry.schemas import TOPIC_MESSAGE
from quarry.session import new_run_dir
from quarry.sources.sinks import Warehouse
from quarry.streaming import consumers
from quarry.streaming.source import land, table_stream, topic_stream
from tests.oracle import assert_matches

CASES = [
    ("incremental_consume", streams.incremental_consume, streams.INCREMENTAL_CONSUME_SQL),
    ("stream_dedup_append", streams.stream_dedup_append, streams.STREAM_DEDUP_APPEND_SQL),
    ("weather_consumer_stream", streams.weather_consumer_stream, streams.WEATHER_CONSUMER_STREAM_SQL),
    ("financials_consumer_stream", streams.financials_consumer_stream, streams.FINANCIALS_CONSUMER_STREAM_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_matches_sql(spark, request, folder, name, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(fn(spark, data_dir), sql, data_dir) > 0


def _deliveries(msgs, n):
    """Split messages into n deliveries in timestamp order."""
    ordered = [r for r in msgs.orderBy("timestamp", "partition", "offset").collect()]
    size = -(-len(ordered) // n)
    return [ordered[i * size:(i + 1) * size] for i in range(n)]


def report_rows(report):
    return sorted((r["check_name"], r["domain"], r["failures"], r["status"]) for r in report.collect())


def last_report(spark, root):
    """The check report that the latest batch with new rows stored."""
    runs = consumers.read_batches(spark, f"{root}/check_runs")
    return report_rows(runs.filter(F.col("batch_id") == runs.agg(F.max("batch_id")).first()[0]))


def test_weather_stream_restarts_and_replays_add_nothing(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    root = new_run_dir(spark, "test_weather_restart")
    wh = Warehouse(spark, root=f"{root}/wh")
    raw = consumers.RawHourly(spark, f"{sf001}/weather_hourly.parquet", root)
    for part in _deliveries(msgs, 3):
        land(spark.createDataFrame(part, TOPIC_MESSAGE), f"{root}/landing")
        consumers.weather_consumer(topic_stream(spark, ["forecast-hourly"], folder=f"{root}/landing"), raw, wh, root)
    appended = raw.added()
    one_shot = streams.stream_dedup_append(spark, sf001)
    assert sorted(appended.select(*one_shot.columns).collect()) == sorted(one_shot.collect())
    from quarry.operators import dedup, staging

    rebuilt = dedup.fct_weather_hourly(staging.stg_weather_hourly(raw.rows()))
    assert sorted(wh.read("fct_weather_hourly").collect(), key=repr) == sorted(rebuilt.collect(), key=repr)
    assert last_report(spark, root) == report_rows(quality.check_report(layers.models(wh, ("weather",)), None, ("weather",)))
    # Re-sending every message appends nothing.
    land(msgs, f"{root}/landing")
    run = consumers.weather_consumer(topic_stream(spark, ["forecast-hourly"], folder=f"{root}/landing"), raw, wh, root)
    assert sum(run.rows.values()) == 0
    assert raw.added().count() == one_shot.count()


def test_weather_stream_ignores_the_order_and_split_of_deliveries(spark, sf0001):
    msgs = spark.read.parquet(f"{sf0001}/topic_messages.parquet").filter(F.col("topic") == "forecast-hourly")
    found = []
    for parts in (1, 2, 6):
        root = new_run_dir(spark, "test_weather_order")
        wh = Warehouse(spark, root=f"{root}/wh")
        raw = consumers.RawHourly(spark, None, root)
        for part in reversed(_deliveries(msgs, parts)):
            land(spark.createDataFrame(part, TOPIC_MESSAGE), f"{root}/landing")
            consumers.weather_consumer(topic_stream(spark, ["forecast-hourly"], folder=f"{root}/landing"), raw, wh, root)
        rows = raw.added().drop("batch_id")
        found.append((sorted(map(repr, rows.select(*sorted(rows.columns)).collect())),
                      sorted(map(repr, wh.read("fct_weather_hourly").collect()))))
    assert found[0][0] and found[0] == found[1] == found[2]


def test_incremental_consume_resumes_from_checkpoint(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    root = new_run_dir(spark, "test_incremental")
    first, second = _deliveries(msgs, 2)
    land(spark.createDataFrame(first, TOPIC_MESSAGE), f"{root}/landing")
    r1 = consumers.incremental_consume(topic_stream(spark, ["filings-flat", "forecast-hourly"], folder=f"{root}/landing"), root)
    r_idle = consumers.incremental_consume(topic_stream(spark, ["filings-flat", "forecast-hourly"], folder=f"{root}/landing"), root)
    assert r1.batches and not r_idle.batches
    land(spark.createDataFrame(second, TOPIC_MESSAGE), f"{root}/landing")
    consumers.incremental_consume(topic_stream(spark, ["filings-flat", "forecast-hourly"], folder=f"{root}/landing"), root)
    rows = consumers.read_batches(spark, f"{root}/messages")
    keys = [(r["topic"], r["partition"], r["offset"]) for r in rows.collect()]
    assert len(keys) == len(set(keys)) == msgs.count()


def test_financials_stream_in_parts_equals_full_rebuild(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    root = new_run_dir(spark, "test_fin_parts")
    wh = Warehouse(spark, root=f"{root}/wh")
    accepted = layers.accepted_tickers(spark, sf001).filter("ticker < 'M'")
    for part in _deliveries(msgs, 3):
        land(spark.createDataFrame(part, TOPIC_MESSAGE), f"{root}/landing")
        consumers.financials_consumer(topic_stream(spark, ["filings-flat"], folder=f"{root}/landing"), wh, root, accepted)
    report = last_report(spark, root)
    assert report == report_rows(quality.check_report(layers.models(wh, ("stocks",)), accepted, ("stocks",)))
    assert {status for _, _, _, status in report} == {"pass", "fail"}
    one_shot = streams.financials_consumer_stream(spark, sf001)
    assert sorted(wh.read("fct_company_financials").collect(), key=repr) == sorted(one_shot.collect(), key=repr)


@pytest.mark.parametrize("folder,parts", [("sf0001", 3), ("sf001", 5)])
def test_task_alert_stream_equals_batch_with_late_events(spark, request, folder, parts):
    events = spark.read.parquet(f"{request.getfixturevalue(folder)}/task_events.parquet")
    root = new_run_dir(spark, "test_task_stream")
    wh = Warehouse(spark, root=f"{root}/wh")
    # Deliver in three shuffled parts, so many events arrive after later ones.
    split = events.withColumn("_p", (F.rand(3) * parts).cast("int"))
    for p in range(parts):
        land(split.filter(F.col("_p") == p).drop("_p"), f"{root}/landing")
        consumers.task_alerts_consumer(table_stream(spark, f"{root}/landing", events.schema), wh, root)
    got = wh.read("task_notifications")
    acts, recs = alerts.task_alerts(events)
    expected = alerts.notifications(acts, recs)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_a_large_delivery_is_landed_by_many_tasks(spark, tmp_path):
    # Made-up rows of 64 random-looking characters.
    rows = spark.range(0, 400_000, 1, 4).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    land(rows, str(tmp_path / "landing"))
    landed = spark.read.parquet(str(tmp_path / "landing"))
    sizes = [r["n"] for r in landed.groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 400_000 and max(sizes) <= 200_000
    assert landed.distinct().count() == 400_000


@pytest.mark.parametrize("topic,decode", [("filings-flat", "decode_filings"), ("forecast-hourly", "check_forecast_messages")])
def test_no_task_decodes_a_large_share_of_a_batch(spark, monkeypatch, topic, decode):
    """Messages of 3 MB in one partition are dealt out before they are decoded."""
    # Made-up messages that hold one long text each.
    rows = spark.range(0, 300, 1, 1).select(
        F.lit(b"run").alias("key"), F.encode(F.repeat(F.lit("x"), 10_000), "UTF-8").alias("value"), F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.localtimestamp().alias("timestamp"))
    monkeypatch.setattr(consumers, "TASK_TEXT", 100_000)
    decoded = getattr(consumers.topics, decode)(consumers.messages_of(rows, topic))
    held = decoded.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 300 and max(r["count"] for r in held) <= 30
