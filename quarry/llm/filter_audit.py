"""How document filters overlap: what each removes, alone and after the others, in every order.

A byte transducer measures the texts. Its tables give, for the state before a
byte (between words or in one) and the byte, the next state and what the byte
adds: a word's start, a capital, a code point, a symbol. The next state depends
on the byte alone, so array operations look up all steps of a text in one pass.
The spans of its words go into a hash table that compares the bytes of words
with equal hashes.

The audit itself only needs the number of documents for each combination of
failed filters, which Spark counts before anything is laid out by order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, copy

GAP, WORD = 0, 1
START, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8
MEASURES = "n_words long, n_distinct long, n_capitals long, n_code_points long, n_symbols long"


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Next state by byte, and what a step adds by state and byte."""
    follow = np.full(256, WORD, np.uint8)
    follow[list(SPACES)] = GAP
    adds = np.zeros((2, 256), np.uint8)
    adds[GAP, follow == WORD] |= START
    adds[:, ord("A") : ord("Z") + 1] |= CAPITAL
    adds[:, :0x80] |= CODE_POINT
    adds[:, 0xC0:] |= CODE_POINT
    adds[:, list(SYMBOLS)] |= SYMBOL
    return follow, adds.reshape(-1)


NEXT_STATE, ADDS = _tables()


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of one UTF-8 text; all 0 for none."""
    if not text:
        return 0, 0, 0, 0, 0
    data = np.frombuffer(text, np.uint8)
    states = np.zeros(len(data) + 2, np.uint8)  # a gap on either side
    states[1:-1] = NEXT_STATE[data]
    steps = np.bincount(ADDS[states[:-2] * np.uint16(256) + data], minlength=16)
    edges = np.flatnonzero(states[1:] != states[:-1]).tolist()
    words = {text[i:j] for i, j in zip(edges[::2], edges[1::2])}
    kinds = np.arange(len(steps))
    starts, capitals, points, symbols = (int(steps[kinds & k > 0].sum()) for k in (START, CAPITAL, CODE_POINT, SYMBOL))
    return starts, len(words), capitals, points, symbols


def measures(text: Column) -> Column:
    """The counts of :func:`measure` as a struct."""

    @F.pandas_udf(MEASURES)
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")])

    return run(text.cast("binary"))


def _bit(condition: Column | str, place: int) -> Column:
    return F.when(F.expr(condition) if isinstance(condition, str) else condition, 1 << place).otherwise(0)


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents per part, failed filters and labels.

    Returns ``part`` (``lang``, null as the empty string), ``failed`` (bit i
    for the i-th of ``FILTERS``), ``good``, ``toxic`` and ``n``. A null text
    counts as empty. A document is a copy if a smaller ``doc_id`` has an equal
    text; a document without id neither is one nor makes one. A document with
    several labels has all of them; one without any is neither good nor toxic.

    Equal texts are first reduced to one row per part and label, so a text with
    very many copies never gathers in one task.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), measures(text).alias("m"))
    failed = (
        _bit(f"m.n_words < {MIN_WORDS}", 0)
        + _bit(f"100 * m.n_distinct < {MIN_DISTINCT_PERCENT} * m.n_words", 1)
        + _bit(f"100 * m.n_capitals > {MAX_CAPITAL_PERCENT} * m.n_code_points", 2)
        + _bit("m.n_symbols > 0", 3)
    )
    rows = rows.select("doc_id", "part", "digest", failed.alias("failed"))
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    rows = rows.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    kind = ["part", "failed", "good", "toxic"]
    by_id = rows.groupBy("digest", *kind, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("doc_id").isNotNull()
    by_text = by_id.groupBy("digest", *kind).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("with_id"),
        F.min(F.when(known, F.struct("doc_id", "n"))).alias("first"),
    )
    is_first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("digest"))
    by_text = by_text.withColumn("copies", F.col("with_id") - F.when(is_first, F.col("first.n")).otherwise(0))
    split = F.inline(F.array(
        F.struct(F.col("failed").alias("all_failed"), (F.col("n") - F.col("copies")).alias("part_n")),
        F.struct((F.col("failed") + (1 << 4)).alias("all_failed"), F.col("copies").alias("part_n")),
    ))
    counts = by_text.select("part", "good", "toxic", split)
    return counts.groupBy("part", F.col("all_failed").alias("failed"), "good", "toxic").agg(F.sum("part_n").alias("n"))


def filter_interactions(counts: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order.

    ``counts`` is as :func:`failed_filters` returns it, for up to seven
    ``filters`` of one letter each. Returns one row per part, order and step
    with the documents kept after the step, removed in it, failing its filter
    but removed before, failing its filter only, good and toxic ones removed
    in it, and ``shapley``: its filter's removals summed over all orders.

    What a step does depends only on its filter and the set of filters before
    it, so documents are counted once for each such pair and then laid out.
    """
    orders, pairs = [], set()
    for order in permutations(range(len(filters))):
        before = 0
        for step, f in enumerate(order):
            orders.append(("".join(filters[i] for i in order), step + 1, f, before))
            pairs.add((f, before))
            before |= 1 << f
    spark = counts.sparkSession
    steps = spark.createDataFrame(orders, "filter_order string, step int, filter int, before int")
    cases = F.inline(F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(b).alias("before")) for f, b in sorted(pairs)]))
    own, earlier = F.expr("shiftleft(1, filter)"), F.expr("failed & before") != 0
    fails = F.col("failed").bitwiseAND(own) != 0
    removed = fails & ~earlier

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    done = counts.select("*", cases).groupBy("part", "filter", "before").agg(
        total(~fails & ~earlier, "kept"), total(removed, "removed"), total(fails & earlier, "redundant"),
        total(F.col("failed") == own, "unique_fails"),
        total(removed & F.col("good"), "good_lost"), total(removed & F.col("toxic"), "toxic_lost"),
    )
    laid = done.join(F.broadcast(steps), ["filter", "before"])
    return laid.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of the five filters over all documents, per language."""
    return filter_interactions(failed_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
