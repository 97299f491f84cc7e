"""SimHash near-duplicate classes found by covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles. Seven structured bit masks split the fingerprints into tables:
each bit position gets a nonzero vector of three bits, and the mask of vector
``v`` keeps the positions whose vector has an odd overlap with ``v``. Two
differing positions always leave some ``v`` orthogonal to both, so every pair
within two bits collides in at least one table, whatever its bits are.

Inside a bucket no pairs are formed. Two fingerprints differ in at most two
bits exactly when the sets made of each and its one-bit changes share a value,
so members meet at those values, of which there are at most 64 + 1 each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.storage import free_names, stored
from quarry.session import ship_package
from quarry.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# One 64-bit word per byte value whose eight lanes hold the byte's bits, first bit first.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).reshape(256, 8).copy().view(np.uint64)[:, 0]


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) < shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        digest = xxhash.xxh64_intdigest
        spans = zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist())
        hashes = [digest(joined[i:j], HASH_SEED) for i, j in spans]
    rows = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    # Lanes are one byte wide, so at most 255 rows are added before they are widened.
    sums = np.add.reduceat(_LANES[rows], np.arange(0, len(rows), 255), axis=0)
    counts = sums.view(np.uint8).reshape(len(sums), 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(rows)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed 64-bit integers with the same bits."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return compute(text.cast("binary"))


def covering_masks() -> list[int]:
    """The seven masks, as signed 64-bit integers, that cover every pair within two bits."""
    masks = []
    for v in range(1, 8):
        kept = sum(1 << i for i in range(64) if ((i % 7 + 1) & v).bit_count() % 2)
        masks.append(kept - (1 << 64) if kept >> 63 else kept)
    return masks


def near_links(prints: DataFrame) -> DataFrame:
    """Links that connect all distinct fingerprints within two bits of one another.

    ``prints`` has a long column ``fingerprint`` without repeats. Returns
    ``(a, b)``; fingerprints within two bits are linked directly or through a
    third one that is within two bits of both.
    """
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                       for t, m in enumerate(covering_masks())])
    cells = prints.select("fingerprint", F.inline(tables))
    crowded = (
        cells.groupBy("t", "key")
        .agg(F.count(F.lit(1)).alias("n"), F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"))
        .where(f"n > 2 OR (n = 2 AND bit_count(varying) <= {MAX_BITS})")
    )
    changes = F.expr(
        "concat(array(fingerprint), transform(filter(sequence(0, 63), b -> shiftright(varying, b) & 1 = 1),"
        " b -> fingerprint ^ shiftleft(1L, b)))"
    )
    meeting = cells.join(crowded, ["t", "key"]).select("fingerprint", F.explode(changes).alias("value"))
    groups = meeting.groupBy("value").agg(F.collect_set("fingerprint").alias("members")).where("size(members) > 1")
    return groups.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a != b").distinct()


def _classes(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every row's id, text hash and fingerprint with ``first``, the row that stands for its class."""
    ship_package(docs.sparkSession)
    prints = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                    fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")).alias("first")
    distinct = prints.groupBy("fingerprint").agg(first)
    roots = components(near_links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left")
    rooted = stored(rooted.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "roots")
    classes = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("class_first")), "root")
    return prints.join(classes.select("fingerprint", F.col("class_first").alias("first")), "fingerprint")


def near_duplicate_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Class of near-duplicate documents, by chains of fingerprints within two bits.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit integer) and
    ``component_id``, the smallest ``doc_id`` of the class, one row per row of
    ``docs``. Null and empty texts have the fingerprint zero and link like any
    other. A null ``doc_id`` keeps its row and names a class only if no row of
    the class has an id.
    """
    return _classes(docs, shingle_words).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, with its fingerprint in hexadecimal."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_class(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of every near-duplicate class, the one with the smallest ``doc_id``.

    Rows that repeat both id and text of that document are reduced to one.
    Columns are unchanged and may have any names.
    """
    classes = stored(_classes(docs, shingle_words), "classes")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    id_, hash_ = free_names(docs, "_id", "_hash")
    others = classes.where(~is_first).select(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_)).distinct()
    same = docs["doc_id"].eqNullSafe(F.col(id_)) & (F.xxhash64(docs["text"]) == F.col(hash_))
    kept = docs.join(others, same, "left_anti")
    firsts = classes.where(is_first)
    repeated = firsts.groupBy("doc_id", "text_hash").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
