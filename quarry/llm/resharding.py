"""Resharding by minimum-cost flow: the fewest bytes move from old to new shards.

Old shard sizes and new capacities form a flow network in which bytes that
stay in their shard cost nothing and bytes that change shard cost one each.
The flow, a table of at most (old + new) transfers, is solved on the driver;
everything per row runs on Spark. Each old shard's rows are laid out in order
of falling size, so its transfers, which are consecutive stretches of that
order, are cut where rows are small and shard sizes come out nearly equal.

The whole rows then move once: a stretch is known by its first and last row, so
each document finds its new shard by itself, without a join by identifier.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.session import new_run_dir
from quarry.sources.tables import read_table

OLD_SHARDS = 32
NEW_SHARDS = 40
ROW_OVERHEAD = 16


def transfers(sizes: Sequence[int], capacities: Sequence[int]) -> list[tuple[int, int, int]]:
    """Minimum-cost flow ``(old, new, bytes)`` from old shard sizes into new capacities.

    Old shard ``i`` and new shard ``i`` are the same place. Solved by
    successive cheapest augmenting paths over reduced costs. The capacities
    must hold all bytes.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards cannot hold all bytes")
    n, m = len(sizes), len(capacities)
    flow = [[0] * m for _ in range(n)]
    supply, room = list(sizes), list(capacities)
    potential = [0] * (n + m)
    while any(supply):
        distance, parent, done = [float("inf")] * (n + m), [-1] * (n + m), [False] * (n + m)
        heap = []
        for i in range(n):
            if supply[i]:
                distance[i] = 0
                heap.append((0, i))
        end = -1
        while heap:
            d, u = heapq.heappop(heap)
            if done[u]:
                continue
            done[u] = True
            if u >= n and room[u - n]:
                end = u
                break
            ways = range(n, n + m) if u < n else (i for i in range(n) if flow[i][u - n])
            for v in ways:
                cost = int(u != v - n) if u < n else -int(v != u - n)
                there = d + cost + potential[u] - potential[v]
                if there < distance[v]:
                    distance[v], parent[v] = there, u
                    heapq.heappush(heap, (there, v))
        for v in range(n + m):
            potential[v] += min(distance[v], distance[end])
        path = [end]
        while parent[path[-1]] >= 0:
            path.append(parent[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min([supply[path[0]], room[end - n], *[flow[v][u - n] for u, v in steps if u >= n]])
        for u, v in steps:
            if u < n:
                flow[u][v - n] += amount
            else:
                flow[v][u - n] -= amount
        supply[path[0]] -= amount
        room[end - n] -= amount
    return [(i, j, f) for i, row in enumerate(flow) for j, f in enumerate(row) if f]


def even_capacities(total: int, shards: int) -> list[int]:
    """Capacities that differ by at most one byte and add up to ``total``."""
    return [total // shards + (i < total % shards) for i in range(shards)]


def _before(counts: DataFrame, group: Sequence[str], order: str, value: str, name: str) -> DataFrame:
    """``counts`` with the sum of ``value`` over earlier rows of the group."""
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0)))


def plan_moves(rows: DataFrame, old_shards: int, new_shards: int) -> DataFrame:
    """New place of every row of ``rows``, moving the fewest bytes.

    ``rows`` has an int ``old_shard`` from 0, a long ``size`` in bytes and a
    column ``kin`` that keeps like rows together; other columns are carried
    along. A unique column ``row``, if there is one, orders rows that are alike
    in all of these. Adds ``shard`` and ``slot``, gapless from 0 in each shard. Rows may
    repeat; no rows give no rows.

    Rows are range-partitioned by shard and size and stored once. Positions are
    then counts within a part plus the sums of the parts before it, so no task
    holds a whole shard.
    """
    spark = rows.sparkSession
    if "row" not in rows.columns:
        return plan_moves(rows.withColumn("row", F.monotonically_increasing_id()), old_shards, new_shards).drop("row")
    order = [F.col("old_shard"), F.col("size").desc(), F.col("kin"), F.col("row")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *order)
    laid = stored(ranged.withColumn("_part", F.spark_partition_id()), "shard_rows")

    sums = laid.groupBy("old_shard", "_part").agg(F.sum("size").alias("bytes"))
    sums = stored(_before(sums, ["old_shard"], "_part", "bytes", "bytes_before"), "shard_parts")
    sizes = dict(sums.groupBy("old_shard").agg(F.sum("bytes")).collect())
    old = [int(sizes.get(i, 0)) for i in range(old_shards)]
    stretches, reached = [], [0] * old_shards
    for i, j, amount in sorted(transfers(old, even_capacities(sum(old), new_shards)), key=lambda t: (t[0], t[0] != t[1], t[1])):
        stretches.append((i, j, reached[i], reached[i] + amount))
        reached[i] += amount
    plan = spark.createDataFrame(stretches, "old_shard int, shard int, start long, stop long")

    within = Window.partitionBy("_part").orderBy(*order)
    same_shard = Window.partitionBy("_part", "old_shard").orderBy(*order)
    middle = F.col("bytes_before") + F.sum("size").over(same_shard.rowsBetween(Window.unboundedPreceding, 0)) - F.expr("size div 2 + size % 2")
    placed = (
        laid.join(F.broadcast(sums.select("old_shard", "_part", "bytes_before")), ["old_shard", "_part"])
        .withColumn("_middle", middle)
        .join(F.broadcast(plan), ["old_shard"])
        .where("_middle >= start AND _middle < stop")
        .withColumn("_local", F.row_number().over(within.partitionBy("_part", "shard")) - 1)
        .drop("start", "stop", "bytes_before", "_middle")
    )
    placed = stored(placed, "placed_rows")
    counts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("n"))
    offsets = _before(counts, ["shard"], "_part", "n", "_offset").drop("n")
    return placed.join(F.broadcast(offsets), ["shard", "_part"]).withColumn(
        "slot", F.col("_offset") + F.col("_local")).drop("_part", "_offset", "_local")


def old_shard_of(text: Column, shards: int = OLD_SHARDS) -> Column:
    """Shard of a text in the earlier layout, which hashes texts and so keeps copies together."""
    return F.pmod(F.xxhash64(text), F.lit(shards)).cast("int")


def stored_size(text: Column) -> Column:
    """Bytes a document takes in a shard: its UTF-8 text and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def _checksum(text: str) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32")


def laid_out(docs: DataFrame, row: Column, old_shards: int) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with the columns that :func:`plan_moves` reads.

    ``row`` is unique and has the same value whenever ``docs`` is read.
    """
    text = F.col("text")
    return docs.select(
        F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), stored_size(text).alias("size"),
        old_shard_of(text, old_shards).alias("old_shard"), F.xxhash64(text).alias("kin"), row.alias("row"),
    )


def rewrite_shards(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Write the shards whose rows change and return the documents in the new files, with ``shard`` and ``slot``.

    ``rows`` comes from :func:`laid_out` and ``places`` from :func:`plan_moves`
    of the same rows. Every row is written once, whatever its identifier. A
    shard that neither gives nor takes rows keeps its files and is not written.
    The new folder has one sub-folder ``shard=N`` for each written shard;
    ``slot`` is a document's position in its shard's files.
    """
    spark = rows.sparkSession
    key = F.struct((-F.col("size")).alias("size"), "kin", "row")
    stretches = stored(places.groupBy("old_shard", "shard").agg(F.min(key).alias("first"), F.max(key).alias("last")), "shard_stretches")
    moved = stretches.where("old_shard != shard")
    changed = moved.select(F.col("old_shard").alias("shard")).union(moved.select("shard")).distinct()
    taken = stretches.join(F.broadcast(changed), "shard", "left_semi")
    order = [F.col("shard"), F.col("old_shard"), F.col("size").desc(), F.col("kin"), F.col("row")]
    dealt = (
        rows.join(F.broadcast(taken), "old_shard").where(key.between(F.col("first"), F.col("last"))).drop("first", "last")
        .repartitionByRange(*order).sortWithinPartitions(*order).select("doc.*", "shard")
    )
    path = new_run_dir(spark, "llm/shards")
    dealt.write.partitionBy("shard").parquet(path)

    files = spark.read.schema(dealt.schema).parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    counts = files.groupBy("shard", "_file").agg(F.count(F.lit(1)).alias("n"))
    offsets = _before(counts, ["shard"], "_file", "n", "_offset").drop("n")
    return files.join(F.broadcast(offsets), ["shard", "_file"]).withColumn("slot", F.col("_offset") + F.col("_at")).drop(
        "_file", "_at", "_offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the documents from 32 hashed shards to 40 of equal bytes; every document as its shard now holds it."""
    docs = read_table(spark, data_dir, "documents")
    rows = laid_out(docs, F.struct("_metadata.file_path", "_metadata.row_index"), OLD_SHARDS)
    places = plan_moves(rows.select("doc.doc_id", _checksum("doc.text"), "size", "old_shard", "kin", "row"), OLD_SHARDS, NEW_SHARDS)
    written = rewrite_shards(rows, places)
    untouched = places.join(F.broadcast(written.select("shard").distinct()), "shard", "left_anti")
    columns = ["doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
               F.lit(None).cast("int").alias("grown_shard"), "old_shard"]
    text = F.col("text")
    found = written.select("doc_id", stored_size(text).alias("size"), _checksum("text"), "shard", "slot", old_shard_of(text).alias("old_shard"))
    return found.select(*columns).union(untouched.select(*columns))
