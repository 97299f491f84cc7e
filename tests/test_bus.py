import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quarry.sources import topics


def test_only_a_raw_load_keeps_rows_on_an_empty_batch(spark, sf001):
    from quarry.sources.sinks import Warehouse

    wh = Warehouse(spark)
    src = spark.read.parquet(f"{sf001}/reported_facts.parquet")
    assert wh.load("raw", src.limit(10)) == 10 and wh.load("raw", src.limit(0)) == 0
    assert wh.read("raw").count() == 10
    assert wh.load("raw", src.limit(3)) == 3 and wh.read("raw").count() == 3
    assert wh.load("never", src.limit(0)) == 0 and wh.read("never").columns == src.columns
    assert wh.replace("mart", src.limit(10)) == 10 and wh.replace("mart", src.limit(0)) == 0
    assert wh.read("mart").count() == 0
    assert wh.append("a", src.limit(4)) == 4 and wh.append("a", src.limit(0)) == 0
    assert wh.read("a").count() == 4


def test_a_later_warehouse_finds_the_stored_tables(spark, sf001):
    from quarry.sources.sinks import Warehouse

    src = spark.read.parquet(f"{sf001}/reported_facts.parquet")
    first = Warehouse(spark)
    first.replace("mart", src.limit(9))
    first.replace("mart", src.limit(5))
    first.append("log", src.limit(2))
    later = Warehouse(spark, root=first.root)
    assert later.exists("mart") and later.read("mart").count() == 5 and not later.exists("other")
    assert later.append("log", src.limit(3)) == 3 and later.read("log").count() == 5


def test_only_complete_json_arrays_are_decoded(spark):
    # Made-up messages: text after the array, invalid UTF-8, and white space before the array.
    values = [b'[{"ticker": "A"}] junk', b'[{"ticker": "\xff"}]', b'\n\t[{"ticker": "B"}] ', b'[{"ticker": "C"}],[]']
    rows = [(b"run", v, "filings-flat", 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    status = topics.message_status(df.withColumn("timestamp", F.lit("2026-01-05").cast("timestamp_ntz")))
    assert {r["offset"]: r["status"] for r in status.collect()} == {
        0: "quarantined", 1: "quarantined", 2: "ok", 3: "quarantined"}


def test_quarantine_keeps_neighbours(spark):
    # Made-up messages: a corrupt value between two good batches.
    rows = [
        (b"run-1", b'[{"ticker": "AAA", "value": 1.0}]', "filings-flat", 0, 0),
        (b"run-2", b"\x00\x01not-json", "filings-flat", 0, 1),
        (b"run-3", b'[{"ticker": "BBB", "value": null}]', "filings-flat", 0, 2),
        (None, None, "filings-flat", 0, 3),
        (b"run-5", b"[]", "filings-flat", 0, 4),
        (b"run-6", b"[1, 2]", "filings-flat", 0, 5),
    ]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint") \
        .withColumn("timestamp", F.lit("2026-01-05 00:00:00").cast("timestamp_ntz"))
    from quarry.sources import topics

    records, bad = topics.consume_filings(msgs)
    assert sorted((r["offset"], r["ticker"]) for r in records.collect()) == [(0, "AAA"), (2, "BBB")]
    assert sorted(r["offset"] for r in bad.collect()) == [1, 5]


def row_groups(folder):
    """Rows and uncompressed bytes of every row group of the Parquet files in ``folder``."""
    metas = [pq.ParquetFile(f).metadata for f in Path(folder.removeprefix("file:")).rglob("*.parquet")]
    groups = [m.row_group(i) for m in metas for i in range(m.num_row_groups)]
    return [(g.num_rows, g.total_byte_size) for g in groups]


def test_long_messages_lie_in_small_row_groups(spark, tmp_path):
    # Made-up message texts of 96,000 random-looking characters.
    text = F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(1500)), lambda j: F.sha2(F.concat_ws("-", "id", j), 256)))
    packed = spark.range(0, 400, 1, 1).select(F.lit("run").alias("key"), text.alias("value"))
    topics.send(packed, "filings-flat", folder=str(tmp_path / "topic"))
    groups = row_groups(str(tmp_path / "topic"))
    assert sum(n for n, _ in groups) == 400 and max(size for _, size in groups) < 20e6


def test_messages_are_numbered_without_gaps_over_uneven_partitions(spark):
    ids = spark.range(0, 1000, 1, 10).filter("id >= 100 and id < 117 or id >= 350 and id < 801")
    rows = ids.select(F.col("id").cast("string").alias("ticker"), F.lit(None).cast("double").alias("value"))
    packed = topics.pack_records(rows, ["ticker", "value"], "run", chunk_size=7).collect()
    assert sorted(r["chunk"] for r in packed) == list(range(len(packed)))
    assert all(1 <= r["n_records"] == len(json.loads(r["value"])) <= 7 for r in packed)
    sent = [x for r in packed for x in json.loads(r["value"])]
    assert sorted(int(x["ticker"]) for x in sent) == [*range(100, 117), *range(350, 801)]
    assert all(x["value"] is None for x in sent)
    assert topics.pack_records(rows.limit(0), ["ticker", "value"], "run").count() == 0
