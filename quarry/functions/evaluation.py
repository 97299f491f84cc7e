"""Helpers that control where expensive expressions are evaluated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input that has fewer partitions than the cluster has cores.

    Documents and message values are large JSON texts whose parsing is
    CPU-bound; a table read from a few large files would otherwise be parsed
    by a few tasks. Inputs that are already split are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spread_by_size(df: DataFrame, value: str, keys: Sequence[str], most: int) -> DataFrame:
    """Deal rows out by ``keys`` so that a partition has about ``most`` bytes of column ``value``, or fewer.

    Files are read in shares of their compressed size, which says little of the
    texts in them. Rows that are spread enough are left as they are.
    """
    size = df.agg(F.sum(F.octet_length(value))).first()[0] or 0
    parts = -(-size // most)
    return df.repartition(parts, *keys) if parts > df.rdd.getNumPartitions() else df


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each evaluated exactly once per row.

    The columns are produced by a one-row generator. Later filters on them
    cannot be pushed below it, so an expensive expression (a JSON parse, a
    validation over the parse) is not copied into the filter and evaluated
    again, possibly before the input has been spread.
    """
    gen = F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    return df.select("*", gen)
