"""Display texts for report tables.

Fixed-decimal text must round half to even on the binary value of the double
(so 2.675 shows as 2.67 and 0.125 as 0.12). The JVM's ``format_string`` rounds
the shortest decimal text instead (2.675 -> 2.68), so the digits come from a
small vectorized pandas UDF; it runs only over report rows (one per company,
site or company-year), after all aggregation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package


def _fixed_udf(decimals: int):
    @F.pandas_udf("string")
    def fixed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if pd.isna(v) else f"{v:.{decimals}f}").astype(object)

    return fixed


_UDFS: dict[int, object] = {}


def fixed(c, decimals: int) -> Column:
    """``c`` as text with exactly ``decimals`` decimals; NULL stays NULL."""
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    if decimals not in _UDFS:
        _UDFS[decimals] = _fixed_udf(decimals)
    col = F.col(c) if isinstance(c, str) else c
    return _UDFS[decimals](col.cast("double"))


def or_na(text: Column, value: Column, na: str = "N/A") -> Column:
    return F.when(value.isNull(), F.lit(na)).otherwise(text)


def billions(c) -> Column:
    """'$394.33B' for 394.33e9; 'N/A' when NULL; a minus sign stays after the '$'."""
    col = F.col(c) if isinstance(c, str) else c
    return or_na(F.concat(F.lit("$"), fixed(col / F.lit(1e9), 2), F.lit("B")), col)


def fahrenheit(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return or_na(F.concat(fixed(col, 1), F.lit("°F")), col)


def percent(c) -> Column:
    """A growth fraction as a percentage with one decimal: 0.5 -> '50.0%'."""
    col = F.col(c) if isinstance(c, str) else c
    return or_na(F.concat(fixed(col * F.lit(100.0), 1), F.lit("%")), col)
