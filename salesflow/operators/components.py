"""Connected components of an edge list, by alternating star steps.

Each round links every node's larger neighbours to its smallest neighbour, then
every node's smaller neighbours to the smallest of them. Components shrink to
stars in a number of rounds that grows with the logarithm of their size, the
edge list never grows, and the loop runs until a round changes nothing. Edges
are kept as small written tables, so plans stay short and a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.iterate import StateStore


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).union(edges.select("v", "u"))
    centre = both.groupBy("x").agg(F.min("y").alias("m"))
    return both.where("y > x").join(centre, "x").select(F.col("y").alias("u"), F.least("x", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(centre, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(centre.select("u", "m")).distinct()


def linked_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges``; component is its smallest reachable node.

    ``edges`` has two columns of one orderable type, in either direction and with
    repeats allowed. Edges with a null end and loops name no link and give no row.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    store = StateStore(edges.sparkSession, "components")
    state = store.put(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())

    def digest(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()

    before = digest(state)
    while before[0]:
        state = store.put(_small_star(_large_star(state)))
        after = digest(state)
        if after == before:
            break
        before = after
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
