"""Identifier normalization: case folding and registrant-number padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_cik(c) -> Column:
    """Registrant number as decimal text left-padded with zeros to 10 characters.

    ``lpad`` truncates longer input, so text already 10 or more characters long
    is kept as it is.
    """
    s = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(F.length(s) >= 10, s).otherwise(F.lpad(s, 10, "0"))
