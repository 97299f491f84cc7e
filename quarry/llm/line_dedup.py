"""Removal of lines that spread over many sites.

A line's spread is the number of distinct sites that carry it. One aggregation
merges a HyperLogLog sketch of the sites per line hash; lines whose estimate is
near the threshold get an exact distinct count, so the sketch's error decides
nothing. A line that is spread widely enough is boilerplate: its first document
keeps it and all others lose it, so no text vanishes from the corpus.

Short lines recur by chance, long ones don't: a line of over 50 words is a
repeated passage as soon as different texts on two sites carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import free_names, stored
from quarry.sources.tables import read_table

MIN_SITES = 10
LONG_WORDS = 50
SKETCH_BITS = 12

# Estimates within this share of the threshold are counted exactly; a sketch of 2^12 cells errs by 1.6 % on average.
NEAR = 0.1


def _lines(docs: DataFrame) -> DataFrame:
    """Nonblank lines, one row each: the document's key, the line's place, its hash without outer spaces, its site, and if it is long."""
    # More than n words take more than 2n characters, which is quicker to see.
    is_long = F.when(F.length("line") > 2 * LONG_WORDS, F.size(F.split(F.trim("line"), r"\s+")) > LONG_WORDS).otherwise(False)
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return split.where(F.trim("line") != "").select(
        "doc_id", "text_hash", "at", F.xxhash64(F.trim("line")).alias("line_hash"),
        F.coalesce("source", F.lit("")).alias("site"), is_long.alias("long"),
    )


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines to remove, with their ``first`` document and place.

    ``wide`` lines are on at least ``min_sites`` distinct sites. The others are
    long lines that different texts on two sites or more carry.
    """
    differ = lambda c: F.min(c) < F.max(c)
    low, high = min_sites * (1 - NEAR) - 1, min_sites * (1 + NEAR) + 1
    sketched = stored(
        lines.groupBy("line_hash").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
            F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "at")).alias("first"),
            (F.bool_or("long") & differ("site") & differ("text_hash")).alias("repeated"),
        ).where((F.col("sites") >= low) | F.col("repeated")),
        "line_sketches",
    )
    near = sketched.where(F.col("sites").between(low, high))
    exact = lines.join(near.select("line_hash"), "line_hash", "left_semi").select("line_hash", "site").distinct()
    exact = exact.groupBy("line_hash").count().where(F.col("count") >= min_sites)
    wide = (F.col("sites") > high) | F.col("count").isNotNull()
    return sketched.join(exact, "line_hash", "left").withColumn("wide", wide).where("wide OR repeated").select("line_hash", "first", "wide")


def without_spread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with every widespread line and every repeated passage left only where it occurs first.

    Sites are the values of ``source``; a null source is a site of its own. The
    first occurrence is the one with the smallest ``doc_id``, then place. A
    passage on fewer than ``min_sites`` sites also stays in exact copies of its
    first document, so that they remain recognisable as copies.
    Documents that lose all their lines stay with an empty text; texts that
    lose none, also null and blank ones, are unchanged. ``n_chars`` follows the
    text. All columns, whatever their names, and rows stay.
    """
    lines = stored(_lines(docs), "lines")
    spread = stored(spread_lines(lines, min_sites), "spread_lines")
    is_first = (~F.col("wide") | F.col("doc_id").eqNullSafe(F.col("first.doc_id"))) & (
        F.col("text_hash") == F.col("first.text_hash")) & (F.col("at") == F.col("first.at"))
    lost = lines.join(spread, "line_hash").where(~is_first).groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("places"))
    id_, hash_, lost_ = free_names(docs, "_id", "_hash", "_lost")
    lost = stored(lost.withColumnsRenamed({"doc_id": id_, "text_hash": hash_, "places": lost_}), "lost_lines")
    joined = docs.join(lost, docs["doc_id"].eqNullSafe(F.col(id_)) & (F.xxhash64(docs["text"]) == F.col(hash_)), "left")
    left = F.expr(f"transform(array(split(text, '\n')), l -> array_join(transform("
                  f"array_except(sequence(0, size(l) - 1), {lost_}), i -> l[i]), '\n'))[0]")
    cleaned = joined.withColumn("text", F.when(F.col(lost_).isNull(), F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(lost_).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return cleaned.select(*[cleaned[c] for c in docs.columns])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without widespread lines and repeated passages."""
    return without_spread_lines(read_table(spark, data_dir, "documents"))
