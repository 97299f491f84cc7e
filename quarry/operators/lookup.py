"""Ticker to registrant-number resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_cik(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """The documents with ``cik``, found by their upper-cased ticker; NULL for unknown tickers.

    ``lookup`` is the one-row-per-ticker directory. The join is a plain left
    equi-join; Spark broadcasts the directory when its measured size is under
    the broadcast threshold and falls back to a shuffle join otherwise.
    """
    right = lookup.select(F.col("ticker").alias("_probe"), F.col("cik"))
    return docs.withColumn("_probe", F.upper("ticker")).join(right, "_probe", "left").drop("_probe")


def resolve_cik(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """doc_id, ticker, cik, matched: each document's ticker looked up as in :func:`with_cik`."""
    joined = with_cik(docs.select("doc_id", "ticker"), lookup)
    return joined.select("doc_id", "ticker", "cik", F.col("cik").isNotNull().alias("matched"))
