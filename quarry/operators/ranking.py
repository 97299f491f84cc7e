"""Dense 1-based positions under a total order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order instead; each range is
numbered locally, and a range's offset is the number of rows in the ranges
before it (one small row per range). The ranges are stored before they are counted:
planning the exchange twice could sample different range bounds each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1-based position under ``order`` (which must be total)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "ranges")
    laid = df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id())
    laid.write.parquet(path)
    ranged = spark.read.schema(laid.schema).parquet(path)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("int")).drop("_part", "_local", "_off")
