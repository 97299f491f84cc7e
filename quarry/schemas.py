"""Declared schemas of payloads, messages and tables.

Nothing is inferred: every document is parsed with one of these schemas so a
type drift in the feed shows up as NULLs or rejects, never as a silently
changed column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

FACT_COLUMNS = [
    "ticker", "cik", "entity_name", "metric", "label", "period_end", "value",
    "filed_date", "form_type", "fiscal_year", "fiscal_period", "frame",
]

# Raw company-financials table as stored: every field is text except the year.
RAW_FINANCIALS = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "fiscal_year" else T.StringType()) for c in FACT_COLUMNS]
)

# A flattened fact record as produced by the flattener and carried in messages.
FLAT_FACT = T.StructType(
    [
        T.StructField(
            c,
            T.IntegerType() if c == "fiscal_year" else T.DoubleType() if c == "value" else T.StringType(),
        )
        for c in FACT_COLUMNS
    ]
)

FACT_ENTRY = T.StructType(
    [
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("val", T.DoubleType()),
        T.StructField("accn", T.StringType()),
        T.StructField("fy", T.IntegerType()),
        T.StructField("fp", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("filed", T.StringType()),
        T.StructField("frame", T.StringType()),
    ]
)

CONCEPT_BODY = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("units", T.MapType(T.StringType(), T.ArrayType(FACT_ENTRY))),
    ]
)

# Company-facts document; only the us-gaap taxonomy is typed.
COMPANY_FACTS = T.StructType(
    [
        T.StructField("cik", T.LongType()),
        T.StructField("entityName", T.StringType()),
        T.StructField(
            "facts",
            T.StructType([T.StructField("us-gaap", T.MapType(T.StringType(), CONCEPT_BODY))]),
        ),
    ]
)

# Hourly forecast document: location scalars and two parallel arrays.
FORECAST = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("utc_offset_seconds", T.LongType()),
        T.StructField("hourly_units", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
    ]
)

# Forecast record as carried in messages, before strict casting: all text so
# that a bad value can be detected rather than silently nulled.
FORECAST_RECORD_TEXT = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in [
            "time", "temperature_2m", "latitude", "longitude", "elevation",
            "timezone", "utc_offset_seconds", "imported_at", "location_id",
        ]
    ]
)

# Raw hourly table as stored: epoch seconds for both times.
RAW_WEATHER = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("utc_offset_seconds", T.LongType()),
        T.StructField("imported_at", T.LongType()),
        T.StructField("location_id", T.LongType()),
    ]
)

# A message as read from the bus (Kafka source columns).
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("contamination", T.DoubleType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("n_anomalies", T.LongType()),
        T.StructField("n_total", T.LongType()),
        T.StructField("contamination_rate", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("input_example", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

# Expected columns of the raw tables, checked by schema validation.
EXPECTED_RAW_COLUMNS = {
    "company_financials": FACT_COLUMNS,
    "weather_hourly": [
        "time", "temperature_2m", "latitude", "longitude", "elevation",
        "timezone", "utc_offset_seconds", "imported_at",
    ],
}
