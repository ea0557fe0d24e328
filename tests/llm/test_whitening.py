"""Whitening against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import whitening

VECTORS = "vec_id long, embedding array<float>, found string"


@pytest.mark.parametrize("rows", [
    np.arange(1, 400).reshape(57, 7) ** 2 % 101,  # no structure
    np.repeat(np.arange(60).reshape(10, 6) ** 3 % 37, 3, 0),  # repeated rows
    np.arange(48).reshape(4, 12) ** 2 % 23,  # fewer rows than dimensions
    np.outer(np.arange(9), [1, 2, 0, -3]),  # one direction only
    np.full((5, 3), 7),  # no variance
])
def test_updates_and_merges_give_the_scatter_matrix(rows):
    rows = rows.astype(float)
    whole, left, right = (whitening.Spectrum.empty(rows.shape[1]) for _ in range(3))
    for k, row in enumerate(rows):
        whole.add(row)
        (left if k % 3 else right).add(row)
    left.merge(right)
    centred = rows - rows.mean(0)
    for found in (whole, left):
        assert found.n == len(rows)
        assert np.allclose(found.mean, rows.mean(0))
        assert np.allclose(found.vectors @ np.diag(found.values) @ found.vectors.T, centred.T @ centred, atol=1e-8)
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(rows.shape[1]), atol=1e-12)


def _table(spark, vectors, partitions=20):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "mine") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS).repartition(partitions)


def test_whitened_components_equal_a_direct_solution(spark):
    vectors = (np.random.default_rng(5).normal(size=(300, 5)) * [4, 3, 2, 1, 0.5]).astype(np.float32)
    odd = [None, [], [1.0] * 4, [1.0, None, 1, 1, 1], [float("nan")] * 5, [float("inf")] * 5, vectors[0], vectors[0]]
    table = _table(spark, [*vectors, *odd])
    learned = whitening.learn(table)
    got = {r.row.vec_id: r for r in whitening.whiten(table, learned, 3).collect()}

    units = np.floor(vectors.astype(float) * 256)
    n, sums = len(np.unique(units, axis=0)), np.unique(units, axis=0).sum(0)
    values, components = np.linalg.eigh(np.cov(np.unique(units, axis=0).T, bias=True))
    want = (units - sums / n) @ components[:, :1:-1] / np.sqrt(values[:1:-1])
    signs = np.sign([a * b for a, b in zip(got[0].found.whitened, want[0], strict=True)])
    assert learned.n == n and learned.identity_error < 1e-9
    assert learned.explained == pytest.approx(values[::-1] / values.sum())
    for k in range(len(vectors)):
        assert np.allclose(np.array(got[k].found.whitened) * signs, want[k], atol=1e-9)
        assert got[k].found.deviation == ((n * units[k] - sums) ** 2).sum()
    # Unusable vectors go, those of another length stay without a result, and copies are like their original.
    assert set(got) == {*range(300), 301, 302, 306, 307}
    assert got[301].found.whitened is None and got[302].found.deviation is None
    assert got[306].found == got[307].found == got[0].found
    assert got[0].row.found == "mine"


def test_components_without_variance_are_null(spark):
    table = _table(spark, np.outer([1, 2, 4, 4], [1, 0, 1]), 2)
    learned = whitening.learn(table)
    for r in whitening.whiten(table, learned).collect():
        assert r.found.whitened[0] is not None and r.found.whitened[1:] == [None, None]
    assert whitening.learn(table.filter(F.lit(False))) is None
