"""Whitening: exact numbers against plain integer arithmetic, components against numpy's eigenvectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from mendspark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def determinant(matrix) -> int:
    rows, result = [[Fraction(int(v)) for v in row] for row in matrix], Fraction(1)
    for k in range(len(rows)):
        pivot = next((i for i in range(k, len(rows)) if rows[i][k]), None)
        if pivot is None:
            return 0
        if pivot != k:
            rows[k], rows[pivot], result = rows[pivot], rows[k], -result
        result *= rows[k][k]
        for i in range(k + 1, len(rows)):
            share = rows[i][k] / rows[k][k]
            rows[i] = [a - share * b for a, b in zip(rows[i], rows[k])]
    return int(result)


@pytest.mark.parametrize("rank", [1, 3, 7])
def test_polynomial_is_exact(spark, rank):
    half = np.random.default_rng(rank).integers(-10 ** 6, 10 ** 6, (7, rank)).astype(object)
    half[3] = 0  # a dimension that does not vary needs another pivot
    matrix = half @ half.T
    coefficients = whitening.characteristic_polynomial(spark, matrix)
    for t in range(8):
        assert sum(c * t ** k for k, c in enumerate(coefficients)) == determinant(t * np.eye(7, dtype=int).astype(object) - matrix)


def test_roots_come_as_often_as_they_occur():
    polynomial = [0, 0, -12 * 5 * 5, 2 * 12 * 5 + 25, -22, 1]  # t^2 (t - 12) (t - 5)^2
    assert [round(float(root), 12) for root in whitening.largest_roots(polynomial, 4)] == [12, 5, 5]


def test_scatter_of_large_numbers_is_exact():
    x = np.array([[2 ** 40 + 1, -3], [5, 2 ** 41]])
    assert whitening.exact_scatter(x).tolist() == [[(2 ** 40 + 1) ** 2 + 25, -3 * (2 ** 40 + 1) + 5 * 2 ** 41],
                                                   [-3 * (2 ** 40 + 1) + 5 * 2 ** 41, 9 + 2 ** 82]]


def test_components_match_numpy(spark):
    random = np.random.default_rng(0)
    vectors = (random.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    rows = [(k, v.tolist(), "own") for k, v in enumerate(vectors)]
    odd = [(900, None, None), (901, [1.0, None] + [0.0] * 4, None), (902, [float("nan")] * 6, None), (903, [float("-inf")] * 6, None),
           (904, [], None), (905, [1.0, 2.0], None), (None, rows[0][1], None), rows[1], rows[1]]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    assert len(found) == 4 * 403 and found["identity_error"].max() < 1e-9 and (found["n"] == 400).all()
    x = np.floor(256 * vectors.astype(float))
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = found[found["vec_id"].notna()].drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(found["explained"][:4], values[:-5:-1] / values.sum())
    apart = 400 * x - x.sum(axis=0)
    first = found[found["component"] == 1].drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    assert [first[k] for k in range(400)] == [int(v) for v in (apart ** 2).sum(axis=1)]


def test_equal_spread_in_two_directions(spark):
    corners = [(k, [float(a), float(b)], "") for k, (a, b) in enumerate([(1, 1), (1, -1), (-1, 1), (-1, -1)])]
    found = whitening.whiten(spark.createDataFrame(corners, SCHEMA)).toPandas()
    assert len(found) == 8 and found["identity_error"].max() < 1e-9 and np.allclose(found["explained"], 0.5)


def test_nothing_varies(spark):
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None, "")], SCHEMA)).count() == 0
