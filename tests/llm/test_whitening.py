"""Whitening against a plain eigenvalue decomposition, on small made-up tables with odd rows."""

import numpy as np
import pytest

from habitlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, tag string"


def table(spark, vectors, parts=3):
    return spark.createDataFrame([(i, v, "own", f"t{i}") for i, v in enumerate(vectors)], SCHEMA).repartition(parts)


def some_vectors(n, dims, seed=4):
    rng = np.random.default_rng(seed)
    spread = rng.normal(size=(dims, dims)) * np.geomspace(1, 0.05, dims)
    return (rng.normal(size=(n, dims)) @ spread.T + 3).astype(np.float32).tolist()


def plain(vectors, most):
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)) + 100_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    return np.abs(centred @ axes / np.sqrt(values)), values / np.trace(centred.T @ centred / len(x)), x.astype(int)


def test_components_match_a_plain_decomposition(spark):
    good = some_vectors(300, 9)
    odd = [None, [], [1.0] * 4, [None] + [1.0] * 8, [float("nan")] + [1.0] * 8, [1.0] * 8 + [float("-inf")]]
    rows = whitening.whiten(table(spark, good + odd), most=4).collect()
    want, share, x = plain(good, 4)
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == len(got) == 300 * 4
    for (i, c), r in got.items():
        assert abs(r.whitened) == pytest.approx(want[i, c - 1], abs=1e-8) and r.explained == pytest.approx(share[c - 1], rel=1e-9)
        assert r.n == 300 and r.tag == f"t{i}" and r.identity_error < 1e-9
        assert r.deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0)))


def test_many_small_tasks_add_up_to_the_same(spark):
    good = some_vectors(200, 5)
    few, many = (whitening.whiten(table(spark, good, parts)).where("component = 1").collect() for parts in (1, 90))
    strength = lambda rows: [abs(v) for _, v in sorted((r.vec_id, r.whitened) for r in rows)]
    assert strength(few) == pytest.approx(strength(many), abs=1e-9)


def test_directions_without_variance_are_left_out(spark):
    flat = [[float(i), 2.0 * i, 5.0] for i in range(20)]
    assert {r.component for r in whitening.whiten(table(spark, flat + flat)).collect()} == {1}
    for empty in ([], [None], [[1.0, 2.0]] * 7):
        assert whitening.whiten(table(spark, empty)).collect() == []


def test_a_deviation_too_large_for_a_long_is_null(spark):
    rows = whitening.whiten(table(spark, [[-2e6, 1.0], [2e6, 0.0], [1e30, 5.0]] * 3)).collect()
    assert {r.deviation for r in rows} == {None} and all(np.isfinite(r.whitened) for r in rows)


def test_factor_and_rotation():
    rng = np.random.default_rng(2)
    half = rng.normal(size=(7, 4))
    factor, order = whitening.pivoted_cholesky(half @ half.T)
    assert factor.shape == (7, 4) and np.allclose(np.triu(factor, 1), 0)
    assert np.allclose(factor @ factor.T, (half @ half.T)[np.ix_(order, order)])
    turned = whitening.orthogonal_columns(factor)
    inner = turned.T @ turned
    assert np.allclose(inner, np.diag(inner.diagonal()), atol=1e-12) and np.allclose(turned @ turned.T, factor @ factor.T)
