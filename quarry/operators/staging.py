"""Typed staging views over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.casts import epoch_to_ts, strict_date, strict_double
from quarry.schemas import FACT_COLUMNS


def stg_company_financials(raw: DataFrame) -> DataFrame:
    """Parse dates and numbers safely; drop rows without ticker or metric.

    ``value`` may arrive as text (raw table) or as a number (decoded messages);
    both are parsed by the same strict rule.
    """
    parsed = {
        "period_end": strict_date("period_end"),
        "filed_date": strict_date("filed_date"),
        "value": strict_double(F.col("value").cast("string")),
    }
    return raw.filter(F.col("ticker").isNotNull() & F.col("metric").isNotNull()).select(
        [parsed[c].alias(c) if c in parsed else F.col(c) for c in FACT_COLUMNS]
    )


def stg_weather_hourly(raw: DataFrame) -> DataFrame:
    """Epoch seconds to wall-clock timestamps; Fahrenheit naming; rows without time dropped."""
    return raw.filter(F.col("time").isNotNull()).select(
        F.col("location_id"),
        epoch_to_ts("time").alias("observation_time"),
        F.col("temperature_2m").alias("temperature_f"),
        "latitude",
        "longitude",
        "elevation",
        "timezone",
        "utc_offset_seconds",
        epoch_to_ts("imported_at").alias("imported_at"),
    )
