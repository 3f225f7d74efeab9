"""Embedding whitening against a plain eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from seriesmill.llm import queries, whitening


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64])
def test_components_are_eigenvectors(n):
    mixed = np.random.RandomState(n).standard_normal((n, 2 * n))
    covariance = mixed @ mixed.T * 1e4
    values, vectors = whitening.eigen(covariance)
    expected, basis = np.linalg.eigh(covariance)
    assert values == pytest.approx(expected[::-1], rel=1e-9)
    assert np.abs(np.abs((vectors * basis[:, ::-1]).sum(axis=0)) - 1).max() < 1e-12


def test_repeated_and_zero_eigenvalues():
    turned = np.linalg.qr(np.random.RandomState(1).standard_normal((12, 12)))[0]
    for values in (np.zeros(12), np.full(12, 3.0), np.repeat([5.0, 5.0, 1.0, 0.0], 3)):
        matrix = turned @ np.diag(values) @ turned.T
        found, vectors = whitening.eigen(matrix)
        assert found == pytest.approx(np.sort(values)[::-1], abs=1e-12)
        assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-12


def _whitened(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string").write.parquet(f"{folder}/embeddings.parquet")
    return queries.whitened_embeddings(spark, folder).collect()


def test_rows_match_a_plain_version(spark, scratch):
    rng = np.random.RandomState(6)
    vectors = (rng.standard_normal((300, 10)) @ rng.standard_normal((10, 10))).astype(np.float32).tolist()
    odd = [None, [None] + [0.0] * 9, [math.nan] * 10, [math.inf] + [0.0] * 9, [], [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)] + [(0, vectors[0], "clash"), (None, vectors[1], "clash")]
    found = _whitened(spark, scratch, rows)
    kept = [r[:2] for r in rows if r[1] in vectors]
    x = np.floor(np.array([v for _, v in kept]) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    expected = (x - sums / n) @ basis[:, ::-1] / np.sqrt(values[::-1])
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert len(found) == 8 * n and {r.n for r in found} == {n}
    by = {(r.vec_id, r.component): r for r in found}
    for component in range(1, 9):
        got = np.array([by[i, component].whitened for i, _ in kept])
        sign = np.sign(got @ expected[:, component - 1])
        assert got == pytest.approx(sign * expected[:, component - 1], abs=1e-9)
        assert by[3, component].explained == pytest.approx(values[-component] / values.sum())
    assert [by[i, 1].deviation for i, _ in kept] == deviation.tolist()
    assert found[0].identity_error < 1e-9


def test_tables_without_variance(spark, scratch):
    assert _whitened(spark, f"{scratch}/none", []) == []
    same = _whitened(spark, f"{scratch}/same", [(i, [1.0, 2.0], None) for i in range(3)])
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in same)
    far = _whitened(spark, f"{scratch}/far", [(1, [3e38, 0.0], None), (2, [0.0, 0.0], None)])
    assert len(far) == 4 and {r.n for r in far} == {2}
