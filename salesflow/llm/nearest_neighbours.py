"""Approximate nearest neighbours by cross-polytope hashing.

Random sign flips and fast Hadamard transforms, three rounds of them, act like a
random rotation. A rotated vector belongs to the signed axis it is closest to, one of
two per dimension; each table has a rotation and so a partition of its own. A query
looks into the axes it is closest to in every table (multiprobe), and every vector
found there is compared with it exactly.

Spark joins queries to vectors by (table, axis). Both sides of an axis are cut into
blocks by their counted sizes, so an axis that holds a third of all vectors is many
groups of ordinary size. Equal vectors tie for every query and ties go to the smaller
id, so of each distinct vector only the smallest k + 1 ids can be in a result (one of
them may be the query); the others are left out beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.ordering import top_k_per_group
from salesflow.session import written

#: Vectors, and queries, of an axis that meet in one group.
BLOCK = 8192
#: Queries compared with a block at a time.
ROWS = 512
WHERE = ["size", "axis_table", "axis"]
PACKED = "vec_id long, size int, data binary"
HASHED = PACKED + ", axis_table int, axis int"


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def nearest_axes(vectors: np.ndarray, table: int, count: int, seed: int = 0) -> np.ndarray:
    """For each row, the ``count`` signed axes it is closest to in this table, closest first."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    signs = np.random.default_rng([seed, table, size]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        x = _hadamard(x * flips)
    both = np.concatenate([x, -x], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def _axes(tables: int, count: int, seed: int):
    """Rows of (vector) to rows of (vector, table, axis)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column(2).to_pylist()
            sizes = np.array([len(x) for x in data])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = np.frombuffer(b"".join(data[i] for i in rows)).reshape(len(rows), -1)
                for table in range(tables):
                    axes = nearest_axes(vectors, table, count, seed)
                    picked = batch.take(pa.array(np.repeat(rows, axes.shape[1])))
                    n = len(picked)
                    yield pa.RecordBatch.from_arrays(
                        [*picked.columns, pa.array(np.full(n, table, np.int32)), pa.array(axes.ravel().astype(np.int32))],
                        ["vec_id", "size", "data", "axis_table", "axis"],
                    )

    return run


def _nearest_in_block(k: int):
    def run(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(points):
            points = points.sort_values("vec_id")
            ids = points["vec_id"].to_numpy()
            p = np.frombuffer(b"".join(points["data"])).reshape(len(points), -1)
            for start in range(0, len(queries), ROWS):
                some = queries.iloc[start : start + ROWS]
                own = some["vec_id"].to_numpy()
                q = np.frombuffer(b"".join(some["data"])).reshape(len(some), -1)
                rough = q @ p.T
                rough[own[:, None] == ids] = -np.inf
                worst = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.finfo(float).max)
                # a matrix product may round equal vectors apart: take all within rounding, then compare exactly
                slack = 1e-9 * (1 + np.abs(worst))
                row, col = np.nonzero((rough >= (worst - slack)[:, None]) & (rough > -np.inf))
                score = np.einsum("ij,ij->i", q[row], p[col])
                order = np.lexsort((ids[col], -score, row))
                row, col, score = row[order], col[order], score[order]
                first = np.searchsorted(row, row)
                keep = np.arange(len(row)) - first < k
                row, col, score = row[keep], col[keep], score[keep]
                ends = np.searchsorted(row, np.arange(len(own) + 1))
                out += [(own[i], -score[a:b], ids[col[a:b]]) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
        return pd.DataFrame(out, columns=["query_id", "against", "vec_ids"])

    return run


def _compare(held: DataFrame, sought: DataFrame, k: int, tables: int) -> DataFrame:
    """``query_id, best``: the nearest vectors that share an axis with each query."""
    # how many blocks each axis needs: one row per axis
    blocks = lambda df, name: df.groupBy(WHERE).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    cut = blocks(held, "n_held").join(blocks(sought, "n_sought"), WHERE)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = sought.join(cut, WHERE).withColumn("a", own("n_sought")).select(*WHERE, "a", all_of("n_held").alias("b"), "vec_id", "data")
    right = held.join(cut, WHERE).withColumn("b", own("n_held")).select(*WHERE, all_of("n_sought").alias("a"), "b", "vec_id", "data")
    key = [*WHERE, "a", "b"]
    found = left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(
        _nearest_in_block(k), "query_id long, against array<double>, vec_ids array<long>"
    )
    # at most k rows of each block reach this; a vector found in several tables counts once, and its
    # entries are next to each other once sorted, so the first k * tables hold the k nearest
    hits = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("against", "vec_ids"))))
    return found.groupBy("query_id").agg(F.slice(F.array_distinct(F.slice(hits, 1, k * tables)), 1, k).alias("best"))


def _search(held: DataFrame, asked: DataFrame, k: int, tables: int, probes: int, seed: int) -> DataFrame:
    """Looks for each query in the ``probes`` axes of every table that it is closest to."""
    sought = asked.select("vec_id", "size", "data").mapInArrow(_axes(tables, probes, seed), HASHED)
    return _compare(held, written(sought, "query-axes"), k, tables)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 8, probes: int = 16, seed: int = 0,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found with the largest inner products.

    Scores are exact inner products in double precision; equal ones are ordered by
    the smaller id. A query never finds its own id, and finds all vectors of its
    length if they are no more than ``k``. Null, empty and zero vectors, and those
    with null or non-finite components, take no part on either side; vectors are
    compared with those of the same length only. Repeated rows count once. Vectors
    should have about the same norm, as embeddings do: axes tell directions apart.
    More ``tables`` and ``probes`` find more of the true neighbours and cost more. A query
    that finds fewer than ``k`` vectors looks into further axes until it has ``k``.
    """

    def usable(df: DataFrame) -> DataFrame:
        value = F.col(vector_col).cast("array<double>")
        row = df.select(F.col(id_col).cast("long").alias("vec_id"), value.alias("v")).where(F.col("vec_id").isNotNull())
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return row.where(fine & F.exists("v", lambda x: x != 0))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            flat, ends = lists.values.to_numpy(zero_copy_only=False).astype("<f8") + 0.0, lists.offsets.to_pylist()
            data = [flat[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            sizes = pa.array([b - a for a, b in zip(ends[:-1], ends[1:])], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(data, pa.binary())], ["vec_id", "size", "data"])

    points = usable(vectors).mapInArrow(packed, PACKED).distinct()
    points = written(top_k_per_group(points, ["data"], [F.col("vec_id")], k + 1, split_col="vec_id").select("vec_id", "size", "data"), "vectors")
    asked = written(usable(queries).mapInArrow(packed, PACKED).distinct(), "vector-queries")
    few = points.groupBy("size").count().where(F.col("count") <= k + 1).select("size")  # no probing where all are due

    held = written(points.join(few, "size", "left_anti").select("vec_id", "size", "data").mapInArrow(_axes(tables, 1, seed), HASHED), "vector-axes")
    whole = [F.lit(0).alias("axis_table"), F.lit(0).alias("axis")]
    best = _search(held, asked.join(few, "size", "left_anti"), k, tables, probes, seed)
    together = lambda df: df.join(few, "size", "left_semi").select("vec_id", "size", "data", *whole)
    best = written(best.union(_compare(together(points), together(asked), k, tables)), "neighbours")
    most = 2 << max(0, (points.agg(F.max("size")).first()[0] or 1) - 1).bit_length()
    while probes < most:
        full = best.where(F.size("best") == k).select(F.col("query_id").alias("vec_id"))
        short = asked.join(few, "size", "left_anti").join(full, "vec_id", "left_anti").select("vec_id", "size", "data")
        if short.isEmpty():
            break
        probes *= 4
        again = _search(held, short, k, tables, probes, seed)
        best = written(best.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(again), "neighbours")
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_ids").alias("vec_id"), (-F.col("hit.against")).alias("score")
    )
