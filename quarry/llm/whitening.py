"""Whitening of embeddings: leading principal components of unit variance.

Vectors are rounded down to steps of 1/256, so that their sums are exact whole
numbers. The covariance is taken over the distinct vectors, so copies don't
count, and all rows are projected. Rows are centred, numbered without gaps and
laid out as an MLlib ``BlockMatrix``: its transpose times itself is the scatter
matrix, whose eigenvectors are found on the driver, since its size depends on
the vectors' length only. Multiplying by the whitening matrix projects the rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.sources.tables import read_table

STEPS = 256
COMPONENTS = 4
BLOCK_ROWS = 1024


class Moments(NamedTuple):
    """Number of distinct vectors and the exact sum of each of their entries."""

    n: int
    sums: list[int]


def whole_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole steps, numbered by ``row`` from 0 without gaps.

    Vectors that are null or hold null or non-finite entries are left out, and
    so are those of another length than most, which no covariance can take in.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    found = stored(embeddings.where(F.col(vector).isNotNull() & finite).select("vec_id", steps.alias("x")), "vectors")
    usual = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is not None:
        found = found.where(F.size("x") == usual.length)
    # The number Spark gives a row holds the task in its upper bits and the place within the task below.
    found = stored(found.withColumn("place", F.monotonically_increasing_id()), "numbered_vectors")
    task = F.shiftright("place", 33)
    # One row per task, so a single task adds them up and all tasks can hold the result.
    counts = found.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("task", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return found.withColumn("task", task).join(F.broadcast(offsets), "task").select(
        "vec_id", "x", (F.col("offset") + within).alias("row"))


def moments(distinct: DataFrame) -> Moments:
    """Count and sums of the vectors ``x`` of ``distinct``."""
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect()
    return Moments(sums[0].n if sums else 0, [r.total for r in sums])


def centred_blocks(rows: DataFrame, fit: Moments, height: int) -> BlockMatrix:
    """The vectors ``x`` less their mean as distributed blocks, each in the matrix row named by ``row``.

    ``height`` is the number of matrix rows; giving it saves MLlib a pass over the vectors.
    """
    sums = F.lit(fit.sums).cast("array<double>")
    centred = F.zip_with("x", sums, lambda x, s: (x * float(fit.n) - s) / float(fit.n))
    vectors = rows.select("row", array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), height, len(fit.sums))
    return matrix.toBlockMatrix(BLOCK_ROWS, len(fit.sums))


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The blocks' transpose times the blocks, added up over several tasks."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    splits = max(1, min(blocks.numRowBlocks, blocks.blocks.getNumPartitions()))
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def principal_axes(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``components`` leading eigenvalues and their unit eigenvectors as columns, without those of no variance."""
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    values, axes = values[::-1], axes[:, ::-1]
    least = max(values[0], 0.0) * len(values) * np.finfo(float).eps
    keep = min(components, int((values > least).sum()))
    return values[:keep], axes[:, :keep]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector of ``embeddings`` on the leading components.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored
    and ids may repeat. Returns one row per vector and component: ``vec_id``,
    ``component`` from 1, ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean in steps, times n squared, exact), ``whitened``,
    ``explained`` (the component's part of all variance) and
    ``identity_error``, the largest departure of the whitened covariance from
    the identity. Components without variance are left out, so a table of
    equal vectors, like an empty one, gives no rows.
    """
    spark = embeddings.sparkSession
    rows = stored(whole_vectors(embeddings), "whole_vectors")
    distinct = stored(rows.groupBy("x").agg(F.min("row").alias("row")), "distinct_vectors")
    fit = moments(distinct)
    empty = spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if fit.n < 2:
        return empty
    height = rows.count()
    covariance = scatter(centred_blocks(distinct, fit, height)) / fit.n
    values, axes = principal_axes(covariance, components)
    if not len(values):
        return empty
    matrix = axes / np.sqrt(values)
    block = Matrices.dense(*matrix.shape, matrix.reshape(-1, order="F").tolist())
    whitener = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), *matrix.shape)
    projected = centred_blocks(rows, fit, height).multiply(whitener).toIndexedRowMatrix().rows
    scores = stored(projected.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("row long, scores array<double>"), "scores")

    k = len(values)
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    spread = scores.join(distinct.select("row"), "row").agg(
        *[F.covar_pop(F.col("scores")[i], F.col("scores")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(spread, pairs))

    explained = F.lit((values / np.trace(covariance)).tolist())
    off = F.zip_with("x", F.lit(fit.sums).cast("array<long>"), lambda x, s: (x * fit.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    return rows.select("vec_id", "row", deviation.alias("deviation")).join(scores, "row").select(
        "vec_id", "deviation", F.posexplode("scores").alias("place", "whitened")
    ).select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
             explained[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of all embeddings; a deviation beyond 64 bits is null."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
