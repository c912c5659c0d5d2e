"""Whitening of embeddings: directions without correlation and with variance one.

Entries become whole numbers, so the scatter matrix is summed exactly, in any order and on
any number of machines. Its eigenvalues are the roots of its characteristic polynomial,
which ``exact_roots`` finds to any precision; Spark spreads the primes it takes over the
tasks. The component of a root spans the null space of the scatter minus the root. Inverse
iteration finds it in long fixed-point numbers, so components of close roots do not mix.

Only the scatter matrix, whose size is that of a vector squared, reaches the driver. Work
on it grows with the fourth power of the vectors' length: seconds for 64 dimensions, hours of
processor time for 1,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.exact_roots import characteristic_residues, joined_residues, largest_roots, primes_below

#: Entries times the scale have to stay below this, so that products of halves add up exactly.
LARGEST = 1 << 40
HALF = 1 << 20
#: Vectors whose products are added as floating-point numbers, without rounding.
EXACT_ROWS = 4096
#: Fractional bits of the fixed-point numbers.
FIXED_BITS = 200
#: Primes handled in one go.
PRIMES = 8


def _gram(x: np.ndarray) -> np.ndarray:
    """The exact products of all pairs of columns, as Python integers."""
    total = np.zeros((x.shape[1], x.shape[1]), object)
    small = np.abs(x).max(initial=0) < HALF
    for start in range(0, len(x), EXACT_ROWS):
        part = x[start : start + EXACT_ROWS]
        halves = [(part, 0)] if small else [(part % HALF, 0), (part // HALF, 20)]
        for a, up in halves:
            for b, more in halves:
                total += (a.T.astype(float) @ b.astype(float)).astype(np.int64).astype(object) << up + more
    return total


def _whole_vectors(batch: pa.RecordBatch, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and scaled whole vectors, for each length of vector in the batch."""
    lists = batch.column(1)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    sizes = np.diff(lists.offsets.to_numpy())
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, np.floor(scale * flat[starts[rows, None] + np.arange(size)]).astype(np.int64)


def _scatter(vectors: DataFrame, scale: int) -> tuple[int, list[int], np.ndarray] | None:
    """Number of vectors of the most common length, their sums, and n**2 times their covariance."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _whole_vectors(batch, scale):
                with_ones = np.column_stack([x, np.ones(len(x), np.int64)])
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + _gram(with_ones)
        for size, gram in totals.items():
            i, j = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), size, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
                 pa.array([Decimal(value) for value in gram[i, j]], pa.decimal128(38, 0))], ["size", "i", "j", "value"])

    added = vectors.mapInArrow(sums, "size int, i int, j int, value decimal(38, 0)").groupBy("size", "i", "j").agg(F.sum("value").alias("value"))
    rows: dict[int, list] = {}
    for row in added.collect():  # one row for each pair of dimensions
        rows.setdefault(row["size"], []).append(row)
    if not rows:
        return None
    counts = {size: next(int(row["value"]) for row in found if row["i"] == row["j"] == size) for size, found in rows.items()}
    d = max(counts, key=lambda size: (counts[size], size))
    gram = np.zeros((d + 1, d + 1), object)
    for row in rows[d]:
        gram[row["i"], row["j"]] = gram[row["j"], row["i"]] = int(row["value"])
    return counts[d], list(gram[d, :d]), counts[d] * gram[:d, :d] - np.outer(gram[d, :d], gram[d, :d])


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), lowest power first, for a scatter matrix of whole numbers."""
    d, rows = len(matrix), [[int(value) for value in row] for row in matrix]
    # no coefficient exceeds that of (x + mean root) ** d at x = 1
    bits = d * (sum(rows[i][i] for i in range(d)) // d + 2).bit_length() + 2
    primes = primes_below(1 << 31, bits // 30 + 1)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.column(0).to_pylist()
            for start in range(0, len(some), PRIMES):
                group = some[start : start + PRIMES]
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(characteristic_residues(rows, group).tolist())], ["prime", "residues"])

    tasks = min(len(primes) // PRIMES + 1, spark.sparkContext.defaultParallelism)
    spread = spark.createDataFrame([(prime,) for prime in primes], "prime long").repartition(tasks)
    found = {row["prime"]: row["residues"] for row in spread.mapInArrow(residues, "prime long, residues array<long>").collect()}
    return joined_residues(np.array([found[prime] for prime in primes]), primes)


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The solution of a linear system in fixed-point numbers, as such numbers."""
    a, d = np.concatenate([matrix, right], axis=1), len(matrix)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1  # the root itself is met: the smallest step beside it serves
        factors = (a[k + 1 :, k] << FIXED_BITS) // a[k, k]
        a[k + 1 :, k:] -= factors[:, None] * a[k, k:] >> FIXED_BITS
    x = a[:, d:]
    for k in range(d - 1, -1, -1):
        x[k] = ((x[k] - ((a[k, k + 1 : d, None] * x[k + 1 :]).sum(axis=0) >> FIXED_BITS)) << FIXED_BITS) // a[k, k]
    return x


def null_space(matrix: np.ndarray, root: tuple[int, int, int], seed: int = 0) -> np.ndarray:
    """Orthonormal columns that span the components of one root of a symmetric whole matrix."""
    a, s, times = root
    value = (2 * a + 1) << FIXED_BITS >> s + 1 if s >= -1 else (2 * a + 1) << FIXED_BITS - s - 1
    shifted = np.array([[int(v) << FIXED_BITS for v in row] for row in matrix], object) - value * np.identity(len(matrix), int).astype(object)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(matrix), times)))[0]
    for _ in range(3):
        found = _solve(shifted, np.array([[int(v * 2**60) << FIXED_BITS - 60 for v in row] for row in basis], object))
        largest = max(abs(v) for v in found.flat)
        basis = np.linalg.qr(np.array([[v / largest for v in row] for row in found]))[0]
    return basis


def whitened_components(
    vectors: DataFrame, components: int = 32, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row per vector and component.

    Entries times ``scale`` are rounded down to whole numbers. ``component`` counts from 1, by falling
    variance; ``whitened`` is the vector's centred value along it in standard deviations and
    ``explained`` the component's share of all variance. ``n`` is the number of vectors,
    ``deviation`` the squared length of n times the vector minus the sum of all, exactly (null
    beyond 38 digits), and ``identity_error`` the largest difference between the covariance of
    the whitened values and the identity.

    Null vectors, vectors with null or non-finite entries or with entries of ``2**40 / scale`` and
    more, and those of another length than most take no part. Repeated rows all count, null ids
    are kept, other columns are ignored. There are no more components than directions with any
    variance: none for an empty table, a single vector or equal ones.
    """
    entry = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("vec_id"), entry.alias("v"))
    rows = rows.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST)))
    kind = rows.schema["vec_id"].dataType.simpleString()
    form = f"vec_id {kind}, component int, n long, deviation decimal(38, 0), whitened double, explained double, identity_error double"
    spark = vectors.sparkSession
    fit = _scatter(rows, scale)
    trace = int(np.trace(fit[2])) if fit else 0
    if not trace:
        return spark.createDataFrame([], form)
    n, sums, scatter = fit
    d = len(sums)
    found = largest_roots(characteristic_polynomial(spark, scatter), components)
    columns, roots = [], []
    for a, s, times in found:
        columns.append(null_space(scatter, (a, s, times)))
        roots += [a / (1 << s) if s >= 0 else float(a << -s)] * times
    roots = np.array(roots[:components])
    axes = np.concatenate(columns, axis=1)[:, : len(roots)] / np.sqrt(roots)
    k = len(roots)

    def centred(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the fitted length and n times each vector minus the sums, exactly."""
        for at, x in _whole_vectors(batch, scale):
            if x.shape[1] == d:
                fits = d * (n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))) ** 2 < 1 << 63
                exact = np.int64 if fits else object
                return at, n * x.astype(exact) - np.array(sums, exact)
        return np.empty(0, np.int64), np.empty((0, d), np.int64)

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            z = centred(batch)[1].astype(float) @ axes
            total += z.T @ z
        i, j = np.triu_indices(k)
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "value"])

    entries = rows.mapInArrow(covariance, "i int, j int, value double").groupBy("i", "j").agg((F.sum("value") / n).alias("value"))
    error = entries.agg(F.max(F.abs(F.col("value") - (F.col("i") == F.col("j")).cast("double")))).first()[0]
    explained = np.array([root / trace for root in roots])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = centred(batch)
            squared = [Decimal(int(v)) if v < 10**38 else None for v in (x * x).sum(axis=1)]
            each = pa.array(np.repeat(np.arange(len(at)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                 pa.array(np.full(len(each), n)), pa.array(squared, pa.decimal128(38, 0)).take(each),
                 pa.array((x.astype(float) @ axes).ravel()), pa.array(np.tile(explained, len(at))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(whiten, form)
