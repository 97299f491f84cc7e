"""Filters of documents keep extra columns, also those named like the columns they add on the way."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import decontaminate, line_dedup, simhash, toxicity

NAMES = ["_id", "_hash", "_LOST", "_id_", "at", "line", "line_hash", "site", "places", "first", "text_hash", "fingerprint",
         "word", "words", "gram", "item_ids", "_row", "score", "count", "n"]


def filters(spark):
    items = spark.createDataFrame([(1, made(5)[:200])], "item_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 7 == 0)) for i in range(40)], "doc_id long, quality int, toxic int")
    return {
        "lines": line_dedup.without_spread_lines,
        "near duplicates": simhash.keep_first_of_class,
        "passages": lambda docs: decontaminate.without_passages(docs, items),
        "toxicity": lambda docs: toxicity.without_toxic(docs, labels),
    }


def made(seed):
    """Prose made up of numbered words."""
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(900)}" for _ in range(80))


@pytest.mark.parametrize("name", ["lines", "near duplicates", "passages", "toxicity"])
def test_columns_of_any_name_stay(spark, name):
    texts = [f"Read more about us\n{made(i % 30)}" for i in range(40)] + [None, ""]
    rows = [(i, t, "en", f"site{i % 15}", 0 if t is None else len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    extended = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in NAMES})
    run = filters(spark)[name]
    plain, found = run(docs), run(extended)
    assert found.columns == extended.columns
    assert sorted(map(repr, found.select(*docs.columns).collect())) == sorted(map(repr, plain.collect()))
    assert all(r[n] == f"{n}{r.doc_id}" for r in found.collect() for n in NAMES)
