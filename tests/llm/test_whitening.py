"""Whitened embeddings against a direct computation."""

from __future__ import annotations

import numpy as np

from quarry.llm.whitening import whiten


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0.0) for i, v in rows],
                                 "vec_id long, embedding array<float>, row int, scores double")


def direct(vectors, components=4):
    """Expected ``(n, deviation, whitened, explained)`` of usable vectors."""
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ axes / np.sqrt(values), values / np.trace(covariance)


def test_components_match_a_direct_computation(spark):
    made = np.random.default_rng(11)
    vectors = (made.normal(size=(3_000, 6)) * [9, 5, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    vectors += vectors[:1] * 1_000
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [0.0] * 5]
    found = whiten(frame(spark, [*enumerate(vectors), *((9_000 + i, v) for i, v in enumerate(odd))])).toPandas()
    n, deviation, whitened, explained = direct(vectors)
    assert len(found) == 4 * len(vectors) and set(found.vec_id) == set(range(len(vectors)))
    assert (found.n == n).all() and found.identity_error.max() < 1e-9
    at, component = found.vec_id.to_numpy(), found.component.to_numpy() - 1
    assert [int(d) for d in found.deviation] == deviation[at].tolist()
    assert np.allclose(found.explained, explained[component], rtol=1e-9)
    for k in range(4):
        ours, theirs = found.whitened[component == k].to_numpy(), whitened[at[component == k], k]
        assert np.allclose(ours * np.sign(ours @ theirs), theirs, atol=1e-9)


def test_directions_without_variance_are_left_out(spark):
    rows = [(1, [0.0, 1.0, 5.0]), (2, [1.0, 1.0, 5.0]), (3, [4.0, 1.0, 5.0]), (3, [4.0, 1.0, 5.0]), (None, [4.0, 1.0, 5.0])]
    found = whiten(frame(spark, rows)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in found) == [(0, 1, 3), (1, 1, 3), (2, 1, 3), (3, 1, 3), (3, 1, 3)]


def test_equal_or_no_vectors_give_no_rows(spark):
    assert whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert whiten(frame(spark, [])).collect() == []
    assert whiten(frame(spark, [(1, None)])).collect() == []
