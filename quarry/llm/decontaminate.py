"""Benchmark passages inside documents, found by a prefix-filtered set join.

Every item is cut into windows of ten consecutive words. A document can only
hold a window if it holds the window's rarest word, so that one word, by its
count over the whole corpus, is the prefix that is joined. A match fixes where
the window would have to start; windows that would reach over either end of
the document are dropped by that bound, and the rest are compared word by word.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.evaluation import with_columns_once
from quarry.llm.storage import free_names, stored
from quarry.sources.tables import read_table

WINDOW_WORDS = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Windows are broadcast in blocks of about this many bytes, so a larger benchmark takes more passes, not more memory.
BLOCK_BYTES = 8 << 20


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of ASCII letters, digits and non-ASCII characters."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``(gram, item_ids)``; an item with fewer words is one window."""
    split = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = split.select("*", F.explode(F.expr(f"sequence(1, greatest(size(words) - {window_words - 1}, 1))")).alias("at"))
    grams = starts.select("item_id", F.slice("words", F.col("at"), F.lit(window_words)).alias("gram"))
    return grams.groupBy("gram").agg(F.collect_set("item_id").alias("item_ids"))


def _blocks(table: DataFrame, text: Column) -> list[DataFrame]:
    """``table`` in parts that are small enough to broadcast, whatever its size."""
    size = table.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    n = math.ceil(size / BLOCK_BYTES)
    return [table.where(F.pmod(F.xxhash64(text), F.lit(n)) == i) for i in range(n)]


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    for part in parts:
        empty = empty.union(part)
    return empty


def _rarest_words(grams: DataFrame, docs: DataFrame) -> DataFrame:
    """``grams`` with the rarest word of each and its offset; windows with a word that no document has are dropped."""
    places = grams.select("gram", F.posexplode("gram").alias("offset", "word"))
    vocabulary = stored(places.select("word").distinct(), "vocabulary")
    spoken = docs.select(F.explode(words_of(F.col("text"))).alias("word"))
    counts = [spoken.join(F.broadcast(b), "word").groupBy("word").count() for b in _blocks(vocabulary, F.col("word"))]
    counted = stored(_union(counts, vocabulary.select("word", F.lit(0).cast("long").alias("count"))), "word_counts")
    counted = counted.groupBy("word").agg(F.sum("count").alias("n"))
    rarest = F.min(F.struct("n", "word", "offset")).alias("rarest")
    chosen = places.join(counted, "word").groupBy("gram").agg(rarest).where("rarest.n > 0")
    return grams.join(chosen, "gram").select("gram", "item_ids", "rarest.word", "rarest.offset")


def passages(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold item windows.

    Returns one row per distinct ``(doc_id, text_hash)`` with a match:
    ``spans``, the places ``(start, size)`` in words in order, and
    ``item_ids`` without repeats. Texts that are null, empty or without words
    match nothing, on either side; an item without an id gives spans only.
    """
    grams = stored(item_windows(items, window_words), "windows")
    located = stored(_rarest_words(grams, docs), "prefixes")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    split = with_columns_once(keyed, {"words": words_of(F.col("text"))}).select("doc_id", "text_hash", "words")
    spoken = split.select("*", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    found = [
        spoken.join(F.broadcast(block), "word")
        .where((start >= 0) & (start + F.size("gram") <= F.size("words")))
        .where(F.slice("words", start + 1, F.size("gram")) == F.col("gram"))
        .select("doc_id", "text_hash", start.alias("start"), F.size("gram").alias("size"), "item_ids")
        for block in _blocks(located, F.array_join("gram", " "))
    ]
    nothing = split.where("false").select("doc_id", "text_hash", F.lit(0).alias("start"), F.lit(0).alias("size"),
                                          F.array().cast(grams.schema["item_ids"].dataType).alias("item_ids"))
    return (
        _union(found, nothing)
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set(F.struct("start", "size"))).alias("spans"),
             F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
    )


# Words inside at least one span: each span adds what reaches beyond the spans before it.
COVERED = """
aggregate(spans, struct(0 AS reached, 0L AS hit), (a, s) -> struct(
    greatest(a.reached, s.start + s.size) AS reached,
    a.hit + greatest(s.start + s.size - greatest(a.reached, s.start), 0) AS hit)).hit
"""


def overlaps(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every row of ``docs`` with its word count, the words inside item windows and the items' ids."""
    found = stored(passages(docs, items, window_words), "passages").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.expr(COVERED).alias("n_hit"), "item_ids"
    )
    counted = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.size(words_of(F.col("text"))).alias("n_words"))
    joined = counted.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")), "left")
    ids = F.coalesce("item_ids", F.array().cast("array<bigint>"))
    return joined.select("doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                         ids.alias("item_ids"))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items, the items as a digest of their ids."""
    found = overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_passages(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a window of any item. Columns are unchanged and may have any names."""
    id_, hash_ = free_names(docs, "_id", "_hash")
    found = stored(passages(docs, items, window_words).select(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_)),
                   "contaminated")
    same = docs["doc_id"].eqNullSafe(F.col(id_)) & (F.xxhash64(docs["text"]) == F.col(hash_))
    return docs.join(found, same, "left_anti")
