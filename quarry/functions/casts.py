"""Strict and safe casts, and conversions between wall clocks and epoch seconds.

All conversions are JVM-side column expressions so they stay inside
whole-stage code generation. Timestamps are TIMESTAMP_NTZ wall clocks; epoch
seconds count from 1970-01-01 00:00:00 of the same wall clock, with no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_MINUTE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
_SECOND_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """DATE for text that is exactly YYYY-MM-DD and a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def strict_double(c) -> Column:
    """DOUBLE for a plain decimal number (sign, fraction, exponent allowed), else NULL."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER_TEXT), c.try_cast("double"))


def epoch_to_ts(c) -> Column:
    """Epoch seconds to the TIMESTAMP_NTZ with that wall clock (interval arithmetic, no zone)."""
    return F.expr(EPOCH) + _col(c) * F.expr("INTERVAL 1 SECOND")


def epoch_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ wall clock.

    Built from the date and time fields, so no session time zone (and no
    daylight-saving gap) can shift the result.
    """
    ts = _col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + seconds.cast("long")
    )


def ts_to_epoch(c) -> Column:
    """TIMESTAMP_NTZ to whole epoch seconds, any fraction dropped toward the past."""
    return F.floor(epoch_micros(c) / F.lit(1_000_000)).cast("bigint")


def iso_to_ts(c) -> Column:
    """'YYYY-MM-DDTHH:MM' or 'YYYY-MM-DDTHH:MM:SS' (optionally with a fraction) text to TIMESTAMP_NTZ.

    NULL for anything else. Built from the text's fields, so no session time
    zone is involved.
    """
    c = _col(c)
    sec = F.when(c.rlike(_SECOND_TEXT), F.substring(c, 18, 9).cast("decimal(8,6)")).otherwise(
        F.lit(0).cast("decimal(8,6)")
    )
    return F.when(
        c.rlike(_MINUTE_TEXT) | c.rlike(_SECOND_TEXT),
        F.try_make_timestamp_ntz(
            F.substring(c, 1, 4).cast("int"),
            F.substring(c, 6, 2).cast("int"),
            F.substring(c, 9, 2).cast("int"),
            F.substring(c, 12, 2).cast("int"),
            F.substring(c, 15, 2).cast("int"),
            sec,
        ),
    )


def is_iso_time_text(c) -> Column:
    c = _col(c)
    return c.rlike(_MINUTE_TEXT) | c.rlike(_SECOND_TEXT)


def date_to_ts(c) -> Column:
    """A DATE as midnight of that day, TIMESTAMP_NTZ."""
    return _col(c).cast("timestamp_ntz")


def micros_between(later, earlier) -> Column:
    """Microseconds from ``earlier`` to ``later`` (both TIMESTAMP_NTZ wall clocks)."""
    return epoch_micros(later) - epoch_micros(earlier)


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (both TIMESTAMP_NTZ)."""
    return micros_between(later, earlier) / F.lit(3.6e9)


def minute_to_ts(c) -> Column:
    """'YYYY-MM-DDTHH:MM' text to TIMESTAMP_NTZ; NULL for anything else, seconds included."""
    c = _col(c)
    return F.when(c.rlike(_MINUTE_TEXT), iso_to_ts(c))
