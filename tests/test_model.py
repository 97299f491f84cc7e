"""Isolation forest, exact quantile, distributed rank and display formatting."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.formatting import billions, fixed
from quarry.operators import iforest
from quarry.operators.ranking import global_rank

KEYS = ["ticker", "fiscal_year"]
COLS = ["revenue_yoy_pct", "net_income_yoy_pct"]


def _frame(spark, points):
    rows = [(f"T{i:03d}", 2000 + i, float(x), float(y)) for i, (x, y) in enumerate(points)]
    return spark.createDataFrame(rows, "ticker string, fiscal_year int, revenue_yoy_pct double, net_income_yoy_pct double")


def _fit_score(df, n_trees=100, seed=42):
    nodes, psi = iforest.fit(df, KEYS, COLS, n_trees, seed)
    forest = iforest.load_forest(nodes, COLS, psi)
    return nodes, psi, iforest.score(df, forest)


def test_far_point_is_the_only_flag(spark):
    rng = np.random.default_rng(7)
    cluster = rng.normal(0.05, 0.01, size=(15, 2))
    df = _frame(spark, list(cluster) + [(5.0, -8.0)])
    _, psi, scored = _fit_score(df)
    flagged, thr = iforest.flag(scored, 0.05)
    rows = {r["ticker"]: r for r in flagged.collect()}
    far = rows["T015"]
    assert psi == 16
    assert all(far["anomaly_score"] < r["anomaly_score"] for t, r in rows.items() if t != "T015")
    assert [t for t, r in rows.items() if r["is_anomaly"]] == ["T015"]
    assert all(-1.0 <= r["anomaly_score"] < 0 for r in rows.values())


def test_identical_points_score_alike_and_none_flagged(spark):
    df = _frame(spark, [(0.1, 0.2)] * 12)
    _, _, scored = _fit_score(df, n_trees=10)
    flagged, _ = iforest.flag(scored, 0.05)
    rows = flagged.collect()
    assert len({r["anomaly_score"] for r in rows}) == 1
    assert not any(r["is_anomaly"] for r in rows)


def test_forest_laws_and_partition_independence(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(400, 2))
    df = _frame(spark, pts)
    nodes_a, psi, _ = _fit_score(df.repartition(1), n_trees=20)
    nodes_b, _, _ = _fit_score(df.repartition(7), n_trees=20)
    a = nodes_a.orderBy("tree_id", "node_id").collect()
    b = nodes_b.orderBy("tree_id", "node_id").collect()
    assert a == b
    assert psi == 256
    pdf = nodes_a.toPandas()
    max_depth = math.ceil(math.log2(psi))
    for _, tree in pdf.groupby("tree_id"):
        root = tree[tree.node_id == 0].iloc[0]
        assert root["size"] == psi and math.isnan(root["parent_id"])
        assert tree[tree.is_leaf]["size"].sum() == psi
        assert tree["depth"].max() <= max_depth
        for _, node in tree[~tree.is_leaf].iterrows():
            kids = tree[tree.parent_id == node.node_id]
            assert len(kids) == 2 and kids["size"].sum() == node["size"]


def test_scores_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(11)
    df = _frame(spark, rng.normal(size=(300, 2)))
    nodes, psi = iforest.fit(df, KEYS, COLS, 30, 42)
    forest = iforest.load_forest(nodes, COLS, psi)
    s1 = {r["ticker"]: r["anomaly_score"] for r in iforest.score(df.repartition(1), forest).collect()}
    s2 = {r["ticker"]: r["anomaly_score"] for r in iforest.score(df.repartition(5), forest).collect()}
    assert s1 == s2


@pytest.mark.parametrize("n,q", [(1, 0.05), (16, 0.05), (67, 0.05), (1000, 0.05), (999, 0.5), (50, 0.0), (50, 1.0)])
def test_exact_quantile_matches_linear_interpolation(spark, n, q):
    rng = np.random.default_rng(n)
    vals = np.round(rng.normal(size=n), 2)  # rounding creates ties
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = iforest.exact_quantile(df, "v", q, accuracy=50)
    assert got == pytest.approx(float(np.quantile(vals, q, method="linear")), abs=1e-12)


def test_global_rank_equals_sorted_position(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), float(rng.integers(0, 20)), bool(rng.integers(0, 2))) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, s double, f boolean")
    order = [F.col("f").desc(), F.col("s").asc(), F.col("id").asc()]
    ranked = {r["id"]: r["rank"] for r in global_rank(df, order, "rank", partitions=6).collect()}
    expected = sorted(rows, key=lambda r: (not r[2], r[1], r[0]))
    assert [ranked[r[0]] for r in expected] == list(range(1, 501))


def test_fixed_rounds_half_even_on_the_binary_value(spark):
    vals = [2.675, 1.005, 0.125, 0.375, -0.125, 2.5, 394.325, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(fixed("v", 2)).collect()]
    assert got == [None if v is None else f"{v:.2f}" for v in vals]
    money = [r[0] for r in spark.createDataFrame([(-1.2e9,), (394.33e9,), (None,)], "v double")
             .select(billions("v")).collect()]
    assert money == ["$-1.20B", "$394.33B", "N/A"]
