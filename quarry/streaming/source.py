"""Streaming sources: a Kafka topic, or a landing folder of messages with the same columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.schemas import TOPIC_MESSAGE
from quarry.sources.topics import MESSAGE_FILES


def topic_stream(
    spark: SparkSession,
    topics: Sequence[str],
    folder: str | None = None,
    kafka_options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages of ``topics`` from the earliest offset, as (key, value, topic, partition, offset, timestamp)."""
    if kafka_options:
        raw = (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .load()
        )
        return raw.select(
            "key", "value", "topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp")
        )
    if folder is None:
        raise ValueError("give a landing folder or Kafka options")
    reader = spark.readStream.schema(TOPIC_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder).filter(F.col("topic").isin(list(topics)))


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended as Parquet files to ``folder``, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def land(df: DataFrame, folder: str, files: int | None = None) -> None:
    """Append ``df`` to a landing folder (a producer's delivery), as ``files`` Parquet files or as many as its size asks for.

    Large deliveries are written by many tasks, and in small row groups, so that consumers can share out each file.
    """
    dealt = df.hint("rebalance") if files is None else df.repartition(files)
    dealt.write.options(**MESSAGE_FILES).mode("append").parquet(folder)
