"""Whitening against a full decomposition, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from tallyrank.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def _whitened(spark, rows, **options):
    table = spark.createDataFrame([(i, r, "x") for i, r in rows], SCHEMA).repartition(3)
    return whitening.whiten(table, **options).collect()


def test_components_match_a_full_decomposition(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 40)) * np.exp(-np.arange(40) / 9) + 5
    odd = [None, [], [None] + [1.0] * 39, [float("nan")] * 40, [float("inf")] * 40, [1e30] * 40, [1.0, 2.0]]
    rows = [*enumerate(vectors.tolist()), *[(1000 + i, v) for i, v in enumerate(odd)]]
    got = _whitened(spark, rows)
    x = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    n = len(x)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    found = np.zeros((n, 32))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - x.sum(axis=0)) ** 2).sum())
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(centred.T @ centred / n), rel=1e-10)
        assert r.identity_error < 1e-10
    assert len(got) == n * 32
    want = centred @ axes / np.sqrt(values)
    np.testing.assert_allclose(found, want * np.sign((found * want).sum(axis=0)), atol=1e-8)


def test_odd_tables(spark):
    assert _whitened(spark, []) == []
    assert _whitened(spark, [(1, None), (2, [])]) == []
    assert _whitened(spark, [(1, [3.0, 4.0])] * 5) == []  # equal vectors vary in no direction
    line = _whitened(spark, [(i, [float(i % 2), 2.0 * (i % 2), 7.0]) for i in range(6)])
    assert {r.component for r in line} == {1} and {round(abs(r.whitened), 9) for r in line} == {1.0}


@pytest.mark.parametrize("kind", ["flat", "falling", "equal", "few"])
def test_leading_pairs_reach_double_precision(kind):
    rng = np.random.default_rng(2)
    size = 240
    weights = {"flat": np.linspace(1, 2, size), "falling": np.exp(-np.arange(size) / 20), "equal": np.r_[np.full(40, 5.0), np.ones(size - 40)], "few": np.r_[np.arange(1.0, 8), np.zeros(size - 7)]}[kind]
    basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
    matrix = (basis * weights) @ basis.T
    values, vectors = whitening.leading_pairs(lambda block: matrix @ block, size, 32)
    np.testing.assert_allclose(values, np.sort(weights)[::-1][:32], atol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(32)).max() < 1e-12
