"""Topic messages: decoding with quarantine, and publishing run-keyed JSON-array batches.

A message is (key, value, topic, partition, offset, timestamp), as the Kafka
source delivers it; the key is the producing run id and the value a UTF-8
JSON array of records. Decoding never fails a batch: a NULL value or ``[]``
is an empty message, anything else that is not an array of objects is
quarantined with a reason, and the messages around it are still read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.casts import is_iso_time_text, iso_to_ts, strict_double
from quarry.functions.evaluation import spread, with_columns_once
from quarry.schemas import FACT_COLUMNS, FLAT_FACT, FORECAST_RECORD_TEXT, TOPIC_MESSAGE
from quarry.session import new_run_dir
from quarry.sources.documents import one_json_value
from quarry.sources.tables import path_exists

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_QUARANTINED = "quarantined"

# Readers decode up to 4,096 rows of a row group at once, which for long messages takes gigabytes
# unless the row groups are small.
MESSAGE_FILES = {"parquet.block.size": str(8 << 20)}


def _is_json_array(text: Column) -> Column:
    """Whether a message's text is valid UTF-8 and exactly one JSON array."""
    return F.is_valid_utf8(text) & text.rlike(r"^[ \t\r\n]*\[") & one_json_value(text)


def decode_messages(messages: DataFrame, record_schema: T.StructType) -> DataFrame:
    """Per message: coordinates, run_id, status, reason, n_records and the parsed ``records``.

    The value is parsed once, inside a one-row generator: status and reason
    refer to the parsed column, and later filters on them cannot be pushed
    below the generator, where each would parse the JSON text again (and in
    the scan's tasks rather than after the input has been spread).
    """
    text = F.col("value").cast("string")
    parsed = with_columns_once(
        messages.select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            "value",
            F.col("key").cast("string").alias("run_id"),
            F.col("value").isNull().alias("_null"),
            _is_json_array(text).alias("_is_array"),
        ),
        {"_parsed": F.from_json(text, T.ArrayType(record_schema))},
    ).drop("value")
    p = F.col("_parsed")
    n = F.size(p)
    valid = F.col("_is_array") & p.isNotNull()
    all_objects = F.forall(p, lambda e: e.isNotNull())
    status = (
        F.when(F.col("_null"), F.lit(STATUS_EMPTY))
        .when(~F.coalesce(valid, F.lit(False)), F.lit(STATUS_QUARANTINED))
        .when(n == 0, F.lit(STATUS_EMPTY))
        .when(~all_objects, F.lit(STATUS_QUARANTINED))
        .otherwise(F.lit(STATUS_OK))
    )
    reason = (
        F.when(F.col("_null"), F.lit(None).cast("string"))
        .when(~F.coalesce(valid, F.lit(False)), F.lit("not_a_json_array"))
        .when(n == 0, F.lit(None).cast("string"))
        .when(~all_objects, F.lit("not_an_array_of_objects"))
    )
    with_status = parsed.select("*", status.alias("status"), reason.alias("reason"))
    ok = F.col("status") == STATUS_OK
    return with_status.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "run_id",
        "status",
        "reason",
        F.when(ok, F.size("_parsed")).otherwise(F.lit(0)).cast("int").alias("n_records"),
        F.when(ok, F.col("_parsed")).alias("records"),
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """topic, partition, offset, reason of every quarantined message."""
    return decoded.filter(F.col("status") == STATUS_QUARANTINED).select("topic", "partition", "offset", "reason")


def explode_records(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """One row per record of every good message: coordinates, pos, run_id and ``fields``.

    ``records`` is NULL unless the message is good, and exploding NULL gives
    no rows, so no filter is needed.
    """
    rows = decoded.select(
        "topic", "partition", "offset", "timestamp", "run_id", F.posexplode("records").alias("pos", "r")
    )
    return rows.select(
        "topic", "partition", "offset", "timestamp", F.col("pos").cast("int"), "run_id",
        *[F.col("r")[f].alias(f) for f in fields],
    )


def decode_filings(messages: DataFrame) -> DataFrame:
    """Per message of the filings topic: coordinates, run_id, status, reason, n_records, ``records``."""
    return decode_messages(spread(messages), FLAT_FACT)


def consume_filings(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact records, quarantined messages) of the filings topic's messages."""
    decoded = decode_filings(messages)
    return explode_records(decoded, FACT_COLUMNS), quarantine(decoded)


_INT_TEXT = r"^[+-]?[0-9]+\z"


def _strict_long(c: Column) -> Column:
    return F.when(c.rlike(_INT_TEXT), c.try_cast("bigint"))


def _cast_record(r: Column) -> Column:
    return F.struct(
        iso_to_ts(r["time"]).alias("time"),
        strict_double(r["temperature_2m"]).alias("temperature_2m"),
        strict_double(r["latitude"]).alias("latitude"),
        strict_double(r["longitude"]).alias("longitude"),
        strict_double(r["elevation"]).alias("elevation"),
        r["timezone"].alias("timezone"),
        _strict_long(r["utc_offset_seconds"]).alias("utc_offset_seconds"),
        iso_to_ts(r["imported_at"]).alias("imported_at"),
        _strict_long(r["location_id"]).alias("location_id"),
    )


def _record_fails(r: Column) -> Column:
    """A field that is present but does not cast."""
    checks = [
        r["time"].isNotNull() & (~is_iso_time_text(r["time"]) | iso_to_ts(r["time"]).isNull()),
        r["imported_at"].isNotNull() & (~is_iso_time_text(r["imported_at"]) | iso_to_ts(r["imported_at"]).isNull()),
    ]
    for f in ("temperature_2m", "latitude", "longitude", "elevation"):
        checks.append(r[f].isNotNull() & strict_double(r[f]).isNull())
    for f in ("utc_offset_seconds", "location_id"):
        checks.append(r[f].isNotNull() & _strict_long(r[f]).isNull())
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


FORECAST_FIELDS = [
    "location_id", "time", "temperature_2m", "latitude", "longitude", "elevation", "timezone",
    "utc_offset_seconds", "imported_at",
]


def check_forecast_messages(messages: DataFrame) -> DataFrame:
    """Per message: coordinates, run_id, status, reason, n_records and the cast ``records``.

    Records are decoded as text, so a value that does not cast is seen rather
    than silently nulled; one such record quarantines its whole message, and
    ``records`` is NULL unless the message is good.
    """
    decoded = decode_messages(spread(messages), FORECAST_RECORD_TEXT)
    cast = decoded.select(
        "*",
        F.transform("records", lambda r: F.struct(_cast_record(r).alias("v"), _record_fails(r).alias("bad")))
        .alias("_cast"),
    )
    bad_cast = F.exists("_cast", lambda x: x["bad"])
    flagged = cast.select(
        "topic", "partition", "offset", "timestamp", "run_id", "n_records", "_cast",
        F.when((F.col("status") == STATUS_OK) & bad_cast, F.lit(STATUS_QUARANTINED))
        .otherwise(F.col("status")).alias("status"),
        F.when((F.col("status") == STATUS_OK) & bad_cast, F.lit("cast_failed"))
        .otherwise(F.col("reason")).alias("reason"),
    )
    checked = flagged.select(
        "topic", "partition", "offset", "timestamp", "run_id", "status", "reason", "n_records",
        F.when(F.col("status") == STATUS_OK, F.transform("_cast", lambda x: x["v"])).alias("records"),
    )
    return checked


def cast_forecast_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(strictly cast forecast records, quarantined messages), as ``check_forecast_messages`` decides."""
    checked = check_forecast_messages(messages)
    return explode_records(checked, FORECAST_FIELDS), quarantine(checked)


def message_status(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, timestamp, run_id, status and n_records of every message.

    A message is good when its value is a JSON array with at least one element
    of any kind; whether the elements are records is for the decoders to judge.
    """
    text = F.col("value").cast("string")
    sized = with_columns_once(
        spread(messages).select(
            "topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("run_id"), "value"
        ),
        {"_n": F.when(F.col("value").isNull(), F.lit(0)).when(_is_json_array(text), F.json_array_length(text))},
    )
    status = (
        F.when(F.col("_n").isNull(), F.lit(STATUS_QUARANTINED))
        .when(F.col("_n") == 0, F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_OK))
    )
    return sized.select(
        "topic", "partition", "offset", "timestamp", "run_id", status.alias("status"),
        F.coalesce("_n", F.lit(0)).cast("int").alias("n_records"),
    )


def pack_records(records: DataFrame, fields: list[str], run_id: str, chunk_size: int = 1000) -> DataFrame:
    """key, chunk, n_records, value: the records as JSON-array messages of at most ``chunk_size``.

    Rows are grouped by input partition and position within it, so each group
    holds at most ``chunk_size`` records, however they are spread. The records are
    stored with these places, from which the groups are numbered 0..k-1 before
    their texts are made: a message, many times the size of its records, is
    never stored or sorted to find its number.
    """
    spark = records.sparkSession
    placed = records.select(*fields, F.monotonically_increasing_id().alias("_id")).select(
        *fields, F.shiftright("_id", 33).alias("_part"),
        F.floor(F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) / F.lit(chunk_size)).alias("_slot"),
    )
    path = new_run_dir(spark, "placed_records")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg((F.max("_slot") + 1).alias("_chunks"))
    firsts = sizes.select("_part", F.coalesce(F.sum("_chunks").over(before), F.lit(0)).alias("_first"))
    numbered = placed.join(F.broadcast(firsts), "_part").withColumn("chunk", (F.col("_first") + F.col("_slot")).cast("int"))
    packed = numbered.groupBy("chunk").agg(
        F.count(F.lit(1)).cast("int").alias("n_records"),
        F.to_json(F.collect_list(F.struct(*fields)), {"ignoreNullFields": "false"}).alias("value"),
    )
    return packed.select(F.lit(run_id).alias("key"), "chunk", "n_records", "value")


def as_topic_rows(packed: DataFrame, topic: str) -> DataFrame:
    """Packed messages in the columns a Kafka sink takes: key and value as bytes, topic."""
    return packed.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def with_coordinates(rows: DataFrame, folder: str) -> DataFrame:
    """Messages with the coordinates they get in a topic folder.

    Each writing task is a partition, whose offsets go on after those that the
    folder holds for the topic; the timestamp is the time of sending.
    """
    spark = rows.sparkSession
    place = F.col("_id")
    placed = rows.withColumn("_id", F.monotonically_increasing_id()).select(
        "key", "value", "topic", F.shiftright(place, 33).cast("int").alias("partition"),
        place.bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"), F.localtimestamp().alias("timestamp"),
    )
    if not path_exists(spark, folder):
        return placed
    held = spark.read.schema(TOPIC_MESSAGE).parquet(folder).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_next"))
    return placed.join(held, ["topic", "partition"], "left").select(
        "key", "value", "topic", "partition", (F.col("offset") + F.coalesce("_next", F.lit(0))).alias("offset"), "timestamp")


def send(packed: DataFrame, topic: str, folder: str | None = None, kafka_options: dict | None = None) -> None:
    """Send messages to a Kafka topic, or append them to a folder that ``topic_stream`` reads as one."""
    rows = as_topic_rows(packed, topic)
    if kafka_options:
        rows.write.format("kafka").options(**kafka_options).option("topic", topic).save()
    elif folder:
        with_coordinates(rows, folder).write.options(**MESSAGE_FILES).mode("append").parquet(folder)
    else:
        raise ValueError("give a topic folder or Kafka options")
