"""Whitening against numpy's own eigenvectors, and eigenvalues in an interval."""

from __future__ import annotations

import numpy as np
import pytest

from tidymart.llm.eigen import count_above, eigenpairs, leading_eigenpairs
from tidymart.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, component int"


def matrix_of(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 40), [5, 5, 5, 5, 5, 1, 1], [1e8, 1, 1e-3, 1e-5], [3, 2, 0, 0, 0], [7], np.r_[np.ones(30), 1.001]])
def test_leading_eigenpairs(values):
    matrix = matrix_of(values)
    found, vectors = leading_eigenpairs(matrix, 4)
    expected = sorted((v for v in values if v > 0), reverse=True)[:4]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-7 * max(values) * 1e-3)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_inner_interval_and_inertia():
    matrix = matrix_of([-3, -1, 0.5, 2, 2, 9], seed=4)
    assert [count_above(matrix, s) for s in (-4, -2, 0, 1, 3, 10)] == [6, 5, 4, 3, 1, 0]
    values, vectors = eigenpairs(matrix, 0, 3)
    assert np.allclose(values, [2, 2, 0.5]) and np.allclose(matrix @ vectors, vectors * values)
    assert eigenpairs(matrix, 3, 8)[0].size == 0
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_matches_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 8)) * [9, 5, 3, 2, 1, 1, 1, 1] + 40).astype(np.float32)
    rows = [(i, v.tolist(), 0, 7) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), 0, 7) for i in range(200)]  # one vector holds many rows
    odd = [(2000, None, 0, 7), (2001, [1.0] * 7 + [None], 0, 7), (2002, [float("nan")] * 8, 0, 7),
           (2003, [float("inf")] * 8, 0, 7), (2004, [], 0, 7), (2005, [1.0, 2.0], 0, 7), (2006, [3e38] * 8, 0, 7)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    grid = np.floor(vectors.astype(float) * 256)
    n = len(np.unique(grid, axis=0))
    values, axes = np.linalg.eigh(np.cov(np.unique(grid, axis=0).T, bias=True))
    order = np.argsort(-values)[:4]
    expected = (grid - np.unique(grid, axis=0).mean(0)) @ axes[:, order] / np.sqrt(values[order])
    table = {(r["vec_id"], r["component"]): r for r in found}
    assert len(table) == len(found) == 500 * 4
    for k in range(4):
        own = np.array([table[i, k + 1]["whitened"] for i in range(300)])
        assert np.allclose(own * np.sign(own @ expected[:, k]), expected[:, k], atol=1e-9)
        assert np.isclose(table[0, k + 1]["explained"], values[order[k]] / values.sum(), rtol=1e-9)
    sums = [int(s) for s in np.unique(grid, axis=0).sum(0)]
    for i in range(300):
        assert table[i, 1]["deviation"] == sum((n * int(x) - s) ** 2 for x, s in zip(grid[i], sums))
    assert {r["n"] for r in found} == {n} and max(r["identity_error"] for r in found) < 1e-10
    assert table[1150, 2]["whitened"] == table[0, 2]["whitened"]


def test_few_and_very_large_vectors(spark):
    make = lambda rows: spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(rows)], SCHEMA)
    assert whiten(make([])).count() == 0
    assert whiten(make([[1.0, 2.0]] * 3)).count() == 0
    two = whiten(make([[0.0, 0.0], [2.0, 0.0]]).selectExpr("IF(vec_id = 0, NULL, vec_id) AS vec_id", "embedding")).collect()
    assert sorted((r["vec_id"] or 0, r["component"], abs(r["whitened"]), r["deviation"]) for r in two) == \
        [(0, 1, 1.0, 512 ** 2), (1, 1, 1.0, 512 ** 2)]
    large = whiten(make([[1e15, 0.0], [-1e15, 1.0], [0.0, 3.0]])).collect()
    assert len(large) >= 3 and all(r["deviation"] is None for r in large if r["vec_id"] < 2)
    assert max(r["identity_error"] for r in large) < 1e-4
