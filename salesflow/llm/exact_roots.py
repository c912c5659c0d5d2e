"""Characteristic polynomials of whole-number matrices and their real roots, exactly.

The polynomial is worked out modulo many primes: a matrix of residues is reduced to
Hessenberg form, whose polynomial follows from a short recurrence, and the Chinese
remainder theorem joins the residues of each coefficient.

The roots of a symmetric matrix are all real. For such polynomials Descartes' rule gives
the exact number of roots above a point: as many as signs change in the coefficients
after the point is moved to zero. Halving intervals by these counts separates the roots.
"""

from __future__ import annotations

import numpy as np


def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``top``."""
    sieve = np.ones(int(top**0.5) + 2, bool)
    sieve[:2] = False
    for i in range(2, int(len(sieve) ** 0.5) + 1):
        sieve[i * i :: i] = False
    small, found, candidate = np.flatnonzero(sieve), [], top
    while len(found) < count:
        candidate -= 1
        if (candidate % small[small * small <= candidate]).all():
            found.append(candidate)
    return found


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo the primes, by Fermat's little theorem; 0 for 0."""
    result, power, exponent = np.ones_like(values), values.copy(), primes - 2
    while exponent.any():
        result = np.where(exponent & 1, result * power % primes, result)
        power, exponent = power * power % primes, exponent >> 1
    return result * (values != 0)


def characteristic_residues(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime (below 2**31), lowest power first."""
    p, d = np.array(primes, np.int64), len(matrix)
    p1, p2, every = p[:, None], p[:, None, None], np.arange(len(primes))
    a = np.array([[[value % prime for value in row] for row in matrix] for prime in primes], np.int64).reshape(len(p), d, d)
    for m in range(1, d - 1):
        pivot = m + (a[:, m:, m - 1] != 0).argmax(axis=1)
        a[every, m], a[every, pivot] = a[every, pivot], a[every, m]
        a[every, :, m], a[every, :, pivot] = a[every, :, pivot], a[every, :, m]
        factors = a[:, m + 1 :, m - 1] * _inverse(a[:, m, m - 1], p)[:, None] % p1
        a[:, m + 1 :] = (a[:, m + 1 :] - factors[:, :, None] * a[:, m, None] % p2) % p2
        a[:, :, m] = (a[:, :, m] + (a[:, :, m + 1 :] * factors[:, None] % p2).sum(axis=2)) % p1
    leading = np.zeros((d + 1, len(p), d + 1), np.int64)  # polynomials of the leading blocks
    leading[0, :, 0] = 1
    for k in range(1, d + 1):
        total = np.roll(leading[k - 1], 1, axis=1) - a[:, k - 1, k - 1, None] * leading[k - 1] % p1
        below = np.ones_like(p)
        for i in range(k - 1, 0, -1):
            below = below * a[:, i, i - 1] % p
            total -= (a[:, i - 1, k - 1] * below % p)[:, None] * leading[i - 1] % p1
        leading[k] = total % p1
    return leading[d]


def joined_residues(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The number of least size behind each column of residues."""
    product = 1
    for prime in primes:
        product *= prime
    parts = [product // prime * pow(product // prime, -1, prime) for prime in primes]
    sums = [sum(int(r) * part for r, part in zip(column, parts)) % product for column in residues.T]
    return [value - product if 2 * value > product else value for value in sums]


def _value(polynomial: list[int], a: int, s: int) -> int:
    """The polynomial at ``a / 2**s`` times a positive number."""
    total = 0
    for up, coefficient in enumerate(reversed(polynomial)):
        total = total * a + (coefficient << s * up)
    return total


def _roots_from(polynomial: list[int], a: int, s: int) -> int:
    """How many roots are at least ``a / 2**s``, if all are real."""
    degree = len(polynomial) - 1
    moved = [coefficient << s * (degree - k) for k, coefficient in enumerate(polynomial)]
    for first in range(degree):
        for k in range(degree - 1, first - 1, -1):
            moved[k] += a * moved[k + 1]
    zeros = next(k for k, coefficient in enumerate(moved) if coefficient)
    signs = [coefficient > 0 for coefficient in moved if coefficient]
    return zeros + sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int, bits: int = 80) -> list[tuple[int, int, int]]:
    """The largest positive roots of a polynomial whose roots are all real and none negative, from the largest on.

    Each is ``(a, s, times)``: ``times`` roots lie from ``a / 2**s`` up to ``(a + 1) / 2**s``, and
    ``a`` has at least ``bits`` bits. ``wanted`` roots are given, all if there are fewer, and
    more where the last one is repeated.
    """
    zeros = next(k for k, coefficient in enumerate(polynomial) if coefficient)
    polynomial = polynomial[zeros:]
    if len(polynomial) == 1:
        return []
    size = (-polynomial[-2]).bit_length()  # the roots are below 2**size, as is their sum
    total = _roots_from(polynomial, 0, 0)
    found, open_intervals, given = [], [(0, -size, total, 0)], 0
    while open_intervals and given < wanted:
        a, s, inside, above = open_intervals.pop()
        if a.bit_length() >= bits:
            found.append((a, s, inside))
            given += inside
            continue
        a, s = 2 * a, s + 1
        middle = ((a + 1) << -s, 0) if s < 0 else (a + 1, s)
        if inside == 1:  # the sign tells on which side the root is
            value = _value(polynomial, *middle)
            upper = int(value == 0 or (value > 0) == bool((above + 1) % 2 == 0))
        else:
            upper = _roots_from(polynomial, *middle) - above
        if upper < inside:
            open_intervals.append((a, s, inside - upper, above + upper))
        if upper:
            open_intervals.append((a + 1, s, upper, above))
    return found
