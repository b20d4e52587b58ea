"""Whitening against numpy's eigenvectors, and its exact parts against plain arithmetic."""

from decimal import Decimal

import numpy as np
import pytest

from parlor.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(4)
    half = rng.integers(-50, 50, (9, 6)).astype(object)
    matrix = half @ half.T  # 9 x 9 of rank 6
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    expected = np.poly(matrix.astype(float))[::-1]
    assert polynomial[9] == 1 and polynomial[:3] == [0, 0, 0] and polynomial[3] != 0
    assert np.allclose([float(c) for c in polynomial[3:]], expected[3:], rtol=1e-8)
    roots = whitening.largest_roots(polynomial, int(np.trace(matrix)), 9)
    assert [r for r, _ in roots] == [int(np.ceil(v)) for v in np.linalg.eigvalsh(matrix.astype(float))[:2:-1]]


def test_equal_roots_give_perpendicular_components(spark):
    matrix = np.diag(np.array([7, 7, 7, 3, 0], object))
    values, vectors = whitening.components(spark, matrix, 4)
    assert values.tolist() == [7, 7, 7, 3]
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-15)
    assert np.allclose(vectors[3:, :3], 0, atol=1e-15)


@pytest.mark.parametrize("largest", [1, 1e7])
def test_whitened_vectors(spark, largest):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * largest).astype(np.float32)
    rows = [(i, v.tolist(), "c", "n") for i, v in enumerate(vectors)] + [(None, vectors[0].tolist(), None, None)]
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12), (1004, [1.0]), (1005, [])]
    found = whitening.whiten(spark.createDataFrame(rows + [(*r, None, None) for r in odd], SCHEMA), 5).collect()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(int)
    n, sums = len(x), x.sum(0)
    deviation = [sum((n * int(c) - int(s))**2 for c, s in zip(v, sums)) for v in x]
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    places = {None if r[0] is None else r[0]: k for k, r in enumerate(rows)}
    assert len(found) == 5 * n
    whitened = np.zeros((n, 5))
    for r in found:
        k = places[r.vec_id]
        whitened[k, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, Decimal(deviation[k]))
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
        assert r.identity_error < 1e-12
    assert np.allclose(whitened * np.sign((whitened * expected).sum(0)), expected, atol=1e-9)


def test_nothing_to_fit(spark):
    equal = [(i, [1.0, 2.0], None, None) for i in range(3)]
    for rows in ([], equal[:1], equal, [(1, [], None, None), (2, None, None, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
