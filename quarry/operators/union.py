"""Concatenation of batches, keeping repeated rows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_batches(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of ``frames``, matched by column name; repeats are kept (a multiset union)."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))
