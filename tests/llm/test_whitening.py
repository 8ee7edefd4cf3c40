"""Whitened vectors against NumPy's eigenvalues, on vectors made up for the
test."""

import numpy as np
import pytest

from bibliospark.llm import whitening

SCHEMA = "vec_id bigint, vector array<double>, n string, whitened string"


@pytest.mark.parametrize("values", [
    [3, 2, 1], [1] * 20, [5] * 15 + [5 + 1e-9] * 15 + [1] * 20, list(np.logspace(0, -8, 40)), [4, 0, 0], [7]])
def test_components_equal_dense_eigenvalues(values):
    """Also where eigenvalues repeat, lie close together or far apart."""
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 25)
    wanted = [v for v in sorted(values, reverse=True)[:25] if v]
    assert np.allclose(found, wanted, rtol=1e-6, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(values))


def test_counts_above_equal_dense_eigenvalues():
    rng = np.random.default_rng(4)
    for _ in range(50):
        a = rng.integers(-2, 3, (8, 8)).astype(float)
        a, shifts = a + a.T, rng.normal(size=5) * 3
        assert (whitening.counts_above(*whitening.tridiagonal(a), shifts)
                == (np.linalg.eigvalsh(a)[:, None] > shifts).sum(0)).all()


def whitened(rows):
    return {r["vec_id"]: r for r in rows.collect()}


def test_whitened_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0] + 10).tolist()
    odd = [None, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, "own", "own") for i, v in enumerate([*vectors, vectors[0], *odd])]
    found = whitened(whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), 4))
    assert sorted(found) == list(range(301))
    x = np.floor(64 * np.array([*vectors, vectors[0]])).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    assert [found[i]["deviation"] for i in range(n)] == ((n * x - total) ** 2).sum(1).tolist()
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = (x - total / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i]["whitened"] for i in range(n)])
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-8)
    assert np.allclose(found[0]["explained"], values[::-1][:4] / values.sum())
    assert {r["n"] for r in found.values()} == {n}
    assert max(r["identity_error"] for r in found.values()) < 1e-9


def test_large_components_stay_exact(spark):
    """Sums that need more than 64 bits."""
    rows = [(0, [1e15, 0.0], "", ""), (1, [-1e15, 1.0], "", ""), (2, [1e300, 0.5], "", ""), (3, [0.25], "", "")]
    few = whitened(whitening.whiten(spark.createDataFrame(rows[:2], SCHEMA)))
    assert few[0]["deviation"] is None and len(few[0]["whitened"]) == 1
    assert len(whitened(whitening.whiten(spark.createDataFrame(rows, SCHEMA)))) == 4


def test_vectors_that_do_not_vary(spark):
    rows = [(i, [1.0, 2.0], "", "") for i in range(3)]
    found = whitened(whitening.whiten(spark.createDataFrame(rows, SCHEMA)))
    assert [(r["deviation"], r["whitened"]) for r in found.values()] == [(0, [])] * 3
    assert whitened(whitening.whiten(spark.createDataFrame([], SCHEMA))) == {}
