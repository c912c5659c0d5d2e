"""Whitening against numpy's eigenvectors, and exact polynomials against fractions."""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from salesflow.llm.exact_roots import characteristic_residues, joined_residues, largest_roots, primes_below
from salesflow.llm.whitening import null_space, whitened_components


def determinant(matrix: np.ndarray, x: int) -> int:
    """det(x - matrix) by its definition."""
    d, total = len(matrix), 0
    for order in permutations(range(d)):
        sign = (-1) ** sum(order[i] > order[j] for i in range(d) for j in range(i + 1, d))
        product = sign
        for i, j in enumerate(order):
            product *= x * (i == j) - int(matrix[i, j])
        total += product
    return total


def polynomial_of(matrix: np.ndarray) -> list[int]:
    primes = primes_below(1 << 31, 12)
    return joined_residues(characteristic_residues([[int(v) for v in row] for row in matrix], primes), primes)


@pytest.mark.parametrize("d", [1, 2, 3, 5])
def test_polynomial_is_exact(d):
    rng = np.random.default_rng(d)
    for _ in range(5):
        matrix = rng.integers(-10**6, 10**6, (d, d)) * rng.integers(0, 2, (d, d))  # zeros, so that pivots move
        found = polynomial_of(matrix)
        assert [sum(c * x**k for k, c in enumerate(found)) for x in range(d + 1)] == [determinant(matrix, x) for x in range(d + 1)]


def test_repeated_close_and_zero_roots():
    def times(a, b):
        return [sum(a[i] * b[k - i] for i in range(len(a)) if 0 <= k - i < len(b)) for k in range(len(a) + len(b) - 1)]

    polynomial = [1]
    for root in (0, 0, 5, 10**12, 10**12 + 1, 7, 7, 7):
        polynomial = times(polynomial, [-root, 1])
    found = largest_roots(polynomial, 10)
    assert [n for _, _, n in found] == [1, 1, 3, 1]
    for (a, s, _), root in zip(found, (10**12 + 1, 10**12, 7, 5)):
        unit = Fraction(2) ** -s
        assert a * unit <= root < (a + 1) * unit
    assert [n for _, _, n in largest_roots(polynomial, 3)] == [1, 1, 3]
    assert largest_roots([0, 0, 1], 3) == []


def test_components_of_one_root_are_orthonormal():
    matrix = np.diag([3, 9, 9, 1]).astype(object)
    basis = null_space(matrix, *largest_roots(polynomial_of(matrix), 1))
    assert basis.shape == (4, 2) and np.allclose(basis.T @ basis, np.identity(2), atol=1e-15)
    assert np.abs(basis[[0, 3]]).max() < 1e-15


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")


def test_whitened_values(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((400, 6)) * [5, 3, 3, 1, 0.5, 0.1]).astype(np.float32)
    odd = [(1000, None, 1), (1001, [1.0, None] * 3, 1), (1002, [float("nan")] * 6, 1), (1003, [1.0], 1), (1004, [], 1), (1005, [3e38] * 6, 1)]
    got = whitened_components(vectors_of(spark, [(i, v.tolist(), 1) for i, v in enumerate(x)] + odd), components=4).toPandas()
    assert len(got) == 400 * 4 and set(got.n) == {400} and got.identity_error.max() < 1e-12
    whole = np.floor(64 * x.astype(float))
    centred = whole - whole.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 400)
    z = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :4]
    assert np.allclose(np.abs(z), np.abs(expected), atol=1e-9)
    first = got[got.vec_id == 0]
    assert np.allclose(first.explained, variances[::-1][:4] / variances.sum())
    assert int(first.deviation.iloc[0]) == sum(int(v) ** 2 for v in 400 * whole[0] - whole.sum(axis=0))


def test_large_entries_stay_exact(spark):
    rows = [(i, [float(v), float(v % 7)], 1) for i, v in enumerate([2**33 + 1, 2**33 + 5, 12, 9])]
    got = {row.vec_id: row for row in whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")).collect()}
    whole = [[64 * int(v) for v in vector] for _, vector, _ in rows]
    sums = [sum(column) for column in zip(*whole)]
    for i, vector in enumerate(whole):
        assert int(got[i].deviation) == sum((4 * v - s) ** 2 for v, s in zip(vector, sums))


def test_tables_without_variance(spark):
    same = (1, [1.0, 2.0], 1)
    for rows in ([], [same], [same, same, (None, [1.0, 2.0], 1)], [(1, None, 1)]):
        assert whitened_components(vectors_of(spark, rows)).count() == 0
    line = whitened_components(vectors_of(spark, [same, same, (None, [1.0, 4.0], 1)])).collect()  # one direction only
    assert sorted(round(row.whitened**2, 9) for row in line) == [0.5, 0.5, 2.0]
