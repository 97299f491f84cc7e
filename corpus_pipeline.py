"""Corpus preparation: five filters and steps from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its result
is stored and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import byte_bpe, decontaminate, line_dedup, simhash, toxicity
from quarry.llm.storage import stored
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the clause grammar doesn't find toxic."""
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_spread_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each widespread line and repeated passage left only where it occurs first."""
    return line_dedup.without_spread_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate class."""
    return simhash.keep_first_of_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_passages(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = byte_bpe.read_ranks(spark)
    return byte_bpe.encode(docs, ranks).selectExpr("doc_id", "lang", "source", "tokens", "size(tokens) AS n_tokens",
                                                   "decoded = CAST(coalesce(text, '') AS BINARY) AS exact")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_spread_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
