"""Distributed, seeded isolation forest (Liu, Ting and Zhou, ICDM 2008).

Fitting cost does not grow with the input: every random choice comes from a
seeded hash or a seeded generator, never from partition layout.

* Sampling. Each row gets ``xxhash64(seed, key)``; the ``psi * n_trees`` rows
  with the smallest hash form a pool (a distributed top-k). Each tree then
  keeps the ``psi`` pool rows with the smallest ``xxhash64(seed, tree, key)``,
  so every tree's sample is a uniform ``psi``-subset of all rows.
* Growing. ``groupBy(tree_id).applyInPandas`` grows each tree from its
  ``psi <= 256`` rows with a generator seeded by ``(seed, tree_id)``; rows are
  sorted by their hash first, so the tree does not depend on arrival order.
* Scoring. The forest (at most ``n_trees * (2 psi - 1)`` nodes) is broadcast
  as arrays and rows are scored in Arrow batches by a vectorized traversal.
* Flagging. The contamination quantile of all scores is computed exactly with
  a bracketing selection (:func:`exact_quantile`), not by collecting scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_package

EULER_GAMMA = 0.5772156649
MAX_SAMPLES = 256

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("parent_id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("is_leaf", T.BooleanType()),
    ]
)


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): expected path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def _row_hash(seed: int, keys: Sequence[str], *extra: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), *extra, *[F.col(k) for k in keys])


def sample_trees(features: DataFrame, keys: Sequence[str], cols: Sequence[str], n_trees: int, seed: int,
                 psi: int) -> DataFrame:
    """tree_id, the sample rows of each tree (psi per tree), and their per-tree hash."""
    pool_size = psi * n_trees
    pool = (
        features.select(*keys, *cols)
        .withColumn("_h", _row_hash(seed, keys))
        .orderBy("_h", *keys)
        .limit(pool_size)
    )
    per_tree = pool.select(
        *keys, *cols, F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree_id")
    ).withColumn("_th", _row_hash(seed, keys, F.col("tree_id")))
    w = Window.partitionBy("tree_id").orderBy("_th", *keys)
    return per_tree.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi).drop("_r")


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int, names: Sequence[str]) -> list[tuple]:
    """Nodes (node_id, parent_id, depth, feature, threshold, size, is_leaf) of one tree.

    Preorder numbering, left child first, so the left child of a node always
    has the smaller id of its two children.
    """
    nodes: list[list] = []
    stack = [(np.arange(len(x)), -1, 0)]
    while stack:
        idx, parent, depth = stack.pop()
        node_id = len(nodes)
        sub = x[idx]
        m = len(idx)
        if m > 0:
            lo = sub.min(axis=0)
            hi = sub.max(axis=0)
            varying = np.flatnonzero(hi > lo)
        else:
            varying = np.array([], dtype=int)
        if depth >= max_depth or m <= 1 or len(varying) == 0:
            nodes.append([node_id, parent, depth, None, None, m, True])
            continue
        f = int(varying[rng.integers(len(varying))])
        thr = float(rng.uniform(lo[f], hi[f]))
        while thr <= lo[f]:
            thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        nodes.append([node_id, parent, depth, names[f], thr, m, False])
        # Right is pushed first so the left subtree is numbered first.
        stack.append((idx[~go_left], node_id, depth + 1))
        stack.append((idx[go_left], node_id, depth + 1))
    return [tuple(n) for n in nodes]


def fit(features: DataFrame, keys: Sequence[str], cols: Sequence[str], n_trees: int = 100, seed: int = 42,
        max_samples: int = MAX_SAMPLES) -> tuple[DataFrame, int]:
    """The forest's node table and psi. One row per node, as in :data:`NODE_SCHEMA`."""
    ship_package(features.sparkSession)
    n = features.count()
    psi = int(min(max_samples, n))
    if psi == 0:
        return features.sparkSession.createDataFrame([], NODE_SCHEMA), 0
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    names = list(cols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_th", *keys], kind="mergesort")
        tree_id = int(pdf["tree_id"].iloc[0])
        rng = np.random.default_rng([int(seed), tree_id])
        x = pdf[names].to_numpy(dtype=float)
        rows = _grow(x, rng, max_depth, names)
        out = pd.DataFrame(rows, columns=["node_id", "parent_id", "depth", "feature", "threshold", "size", "is_leaf"])
        out.insert(0, "tree_id", tree_id)
        out["parent_id"] = out["parent_id"].astype("int32")
        return out

    samples = sample_trees(features, keys, cols, n_trees, seed, psi)
    forest = samples.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)
    parent = F.when(F.col("parent_id") < 0, F.lit(None)).otherwise(F.col("parent_id")).cast("int")
    return forest.withColumn("parent_id", parent), psi


class ForestArrays:
    """A node table as dense arrays for vectorized traversal."""

    def __init__(self, nodes: pd.DataFrame, cols: Sequence[str], psi: int):
        self.cols = list(cols)
        self.psi = int(psi)
        nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        self.tree_ids = np.sort(nodes["tree_id"].unique())
        width = int(nodes["node_id"].max()) + 1 if len(nodes) else 1
        t = len(self.tree_ids)
        tpos = {tid: i for i, tid in enumerate(self.tree_ids)}
        self.feature = np.full((t, width), -1, dtype=np.int64)
        self.threshold = np.zeros((t, width))
        self.left = np.zeros((t, width), dtype=np.int64)
        self.right = np.zeros((t, width), dtype=np.int64)
        self.leaf_value = np.zeros((t, width))
        fidx = {c: i for i, c in enumerate(self.cols)}
        ti = nodes["tree_id"].map(tpos).to_numpy()
        ni = nodes["node_id"].to_numpy()
        leaf = nodes["is_leaf"].to_numpy(dtype=bool)
        self.feature[ti[~leaf], ni[~leaf]] = [fidx[f] for f in nodes.loc[~leaf, "feature"]]
        self.threshold[ti[~leaf], ni[~leaf]] = nodes.loc[~leaf, "threshold"].to_numpy(dtype=float)
        self.leaf_value[ti[leaf], ni[leaf]] = nodes.loc[leaf, "depth"].to_numpy(dtype=float) + average_path_length(
            nodes.loc[leaf, "size"].to_numpy(dtype=float)
        )
        kids = nodes[nodes["parent_id"].notna()].sort_values(["tree_id", "parent_id", "node_id"])
        for (tid, pid), grp in kids.groupby(["tree_id", "parent_id"], sort=False):
            ids = grp["node_id"].to_numpy()
            self.left[tpos[tid], int(pid)] = ids[0]
            self.right[tpos[tid], int(pid)] = ids[-1]
        self.max_depth = int(nodes["depth"].max()) if len(nodes) else 0

    def score(self, x: np.ndarray) -> np.ndarray:
        """anomaly_score = -2^(-mean path length / c(psi)); lower is more anomalous."""
        n = len(x)
        total = np.zeros(n)
        rows = np.arange(n)
        for t in range(len(self.tree_ids)):
            node = np.zeros(n, dtype=np.int64)
            for _ in range(self.max_depth):
                f = self.feature[t, node]
                internal = f >= 0
                if not internal.any():
                    break
                val = x[rows, np.where(internal, f, 0)]
                go_left = val < self.threshold[t, node]
                nxt = np.where(go_left, self.left[t, node], self.right[t, node])
                node = np.where(internal, nxt, node)
            total += self.leaf_value[t, node]
        mean = total / max(len(self.tree_ids), 1)
        c_psi = float(average_path_length(np.array([self.psi]))[0])
        if c_psi == 0.0:
            return np.full(n, -1.0)
        return -np.power(2.0, -mean / c_psi)


def load_forest(nodes: DataFrame, cols: Sequence[str], psi: int) -> ForestArrays:
    """Bring a node table to the driver as arrays (bounded by n_trees * (2 psi - 1) rows)."""
    return ForestArrays(nodes.toPandas(), cols, psi)


def score(features: DataFrame, forest: ForestArrays, out_col: str = "anomaly_score") -> DataFrame:
    """Append ``out_col`` to every feature row, scored in Arrow batches on the executors."""
    spark = features.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(forest)
    cols = forest.cols
    schema = T.StructType(features.schema.fields + [T.StructField(out_col, T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f = bc.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            pdf[out_col] = f.score(x) if len(pdf) else np.zeros(0)
            yield pdf

    return features.mapInPandas(run, schema)


MAX_BRACKET = 4000


def exact_quantile(df: DataFrame, col: str, q: float, accuracy: int | None = None) -> float | None:
    """The q-quantile of ``col``, linearly interpolated between order statistics at q * (n - 1).

    Exact without gathering the column: approximate quantiles bracket the two
    order statistics, the rows below the bracket are counted, and only the
    distinct values inside the bracket (about 4 n / accuracy of them) are
    brought back, with their counts. The default accuracy grows with n so
    that the bracket stays near :data:`MAX_BRACKET` values.
    """
    vals = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return None
    if accuracy is None:
        accuracy = max(10_000, (4 * n) // MAX_BRACKET)
    pos = q * (n - 1)
    k = int(math.floor(pos))
    frac = pos - k
    need = k + 1 if frac > 0 and k + 1 < n else k
    width = 2.0 / accuracy
    while True:
        p_lo = max(0.0, k / max(n - 1, 1) - width)
        p_hi = min(1.0, need / max(n - 1, 1) + width)
        lo, hi = vals.agg(
            F.percentile_approx("v", [p_lo, p_hi], accuracy).alias("b")
        ).first()["b"]
        if p_lo == 0.0:
            lo = vals.agg(F.min("v")).first()[0]
        if p_hi == 1.0:
            hi = vals.agg(F.max("v")).first()[0]
        below = vals.filter(F.col("v") < lo).count()
        inside = (
            vals.filter((F.col("v") >= lo) & (F.col("v") <= hi)).groupBy("v").count().orderBy("v").collect()
        )
        total_inside = sum(r["count"] for r in inside)
        if below <= k and below + total_inside > need:
            break
        width *= 4
    ranks = []
    seen = below
    for r in inside:
        ranks.append((seen, seen + r["count"] - 1, r["v"]))
        seen += r["count"]

    def at(rank: int) -> float:
        for first, last, v in ranks:
            if first <= rank <= last:
                return float(v)
        raise ValueError("rank outside the bracket")

    v_k = at(k)
    if need == k:
        return v_k
    return v_k + frac * (at(need) - v_k)


def flag(scored: DataFrame, contamination: float, score_col: str = "anomaly_score") -> tuple[DataFrame, float | None]:
    """(rows with threshold and is_anomaly = score < threshold, threshold)."""
    thr = exact_quantile(scored, score_col, contamination)
    lit_thr = F.lit(thr).cast("double")
    return scored.withColumn("threshold", lit_thr).withColumn("is_anomaly", F.col(score_col) < lit_thr), thr
