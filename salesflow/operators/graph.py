"""Co-star graph algorithms computed on the actor-film membership graph.

Two actors co-star when they are listed for the same film. Instead of
materialising actor pairs (quadratic in a film's cast), every algorithm here
passes messages actor -> film -> actor over the membership rows, so one
iteration costs two joins and two aggregations over ``film_actor``:

* connected components by alternating star steps,
* weighted PageRank, where an edge's weight is the number of shared films,
* breadth-first hop counts from one actor.

Each iteration's state (one row per actor) is written to the shared
checkpoint folder and read back (``StateStore``), which keeps every
iteration's plan small and cuts the lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.components import linked_components
from salesflow.operators.iterate import StateStore


def membership(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) rows whose actor is a vertex (in ``actor``)."""
    vertices = actor.select("actor_id").dropDuplicates()
    return film_actor.select("actor_id", "film_id").dropDuplicates().join(vertices, "actor_id", "left_semi")


def connected_components(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """``actor_id, component, size``: component is the smallest actor_id reachable."""
    m = StateStore(actor.sparkSession, "components-graph").put(membership(actor, film_actor))
    # one link from each actor of a film to its first actor connects the whole cast
    first = m.groupBy("film_id").agg(F.min("actor_id").alias("first"))
    linked = linked_components(m.join(first, "film_id").select("actor_id", "first")).withColumnRenamed("node", "actor_id")
    vertices = actor.select("actor_id").dropDuplicates()
    labels = vertices.join(linked, "actor_id", "left").select("actor_id", F.coalesce("component", "actor_id").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("actor_id", "component", F.col("size").cast("long"))


def pagerank(actor: DataFrame, film_actor: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """``actor_id, pagerank`` on the co-star graph weighted by shared films.

    An actor's rank flows to each co-star in proportion to the films they
    share; an actor without co-stars spreads its rank evenly over all actors.
    Scores sum to 1. Iterates until the L1 change falls below ``tol``.
    """
    spark = actor.sparkSession
    static = StateStore(spark, "pagerank-graph", keep=10)
    store = StateStore(spark, "pagerank")
    m = membership(actor, film_actor)
    cast = m.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    # out-weight of an actor: sum over its films of (cast size - 1)
    mw = static.put(m.join(cast, "film_id").where(F.col("n") > 1).select("actor_id", "film_id", "n"))
    weight = mw.groupBy("actor_id").agg(F.sum(F.col("n") - 1).alias("w"), F.count(F.lit(1)).alias("deg"))
    vertices = actor.select("actor_id").dropDuplicates()
    n_total = vertices.count()
    if n_total == 0:
        return vertices.select("actor_id", F.lit(0.0).alias("pagerank"))
    w_total = weight.agg(F.sum("w")).first()[0] or 0
    # start near the answer: a random walk on an undirected weighted graph
    # visits each vertex in proportion to its weighted degree
    start = F.lit((1 - damping) / n_total)
    if w_total > 0:
        start = start + F.lit(damping) * F.coalesce(F.col("w"), F.lit(0)) / F.lit(float(w_total))
    else:
        start = F.lit(1.0 / n_total)
    state = store.put(
        vertices.join(weight, "actor_id", "left").select(
            "actor_id",
            F.coalesce("w", F.lit(0)).cast("double").alias("w"),
            F.coalesce("deg", F.lit(0)).cast("double").alias("deg"),
            start.cast("double").alias("r"),
        )
    )
    for step in count():
        q = state.select("actor_id", F.when(F.col("w") > 0, F.col("r") / F.col("w")).otherwise(0.0).alias("q"))
        film_sum = mw.join(q, "actor_id").groupBy("film_id").agg(F.sum("q").alias("s"))
        inflow = mw.join(film_sum, "film_id").groupBy("actor_id").agg(F.sum("s").alias("s_sum"))
        dangling = state.where(F.col("w") == 0).agg(F.coalesce(F.sum("r"), F.lit(0.0)).alias("dm")).withColumn("_j", F.lit(1))
        nxt = (
            state.join(inflow, "actor_id", "left")
            .withColumn("_j", F.lit(1))
            .join(F.broadcast(dangling), "_j")
            .select(
                "actor_id", "w", "deg",
                (
                    F.lit((1 - damping) / n_total)
                    + F.lit(damping) * (
                        F.coalesce("s_sum", F.lit(0.0))
                        - F.col("deg") * F.when(F.col("w") > 0, F.col("r") / F.col("w")).otherwise(0.0)
                        + F.col("dm") / F.lit(float(n_total))
                    )
                ).alias("r_new"),
                F.col("r").alias("r_old"),
            )
        )
        nxt = store.put(nxt)
        state = nxt.select("actor_id", "w", "deg", F.col("r_new").alias("r"))
        if step % 5 == 4:
            delta = nxt.agg(F.sum(F.abs(F.col("r_new") - F.col("r_old")))).first()[0]
            if delta is None or delta < tol:
                break
    return state.select("actor_id", F.col("r").alias("pagerank"))


def hops_from(actor: DataFrame, film_actor: DataFrame, source: int) -> DataFrame:
    """``actor_id, hops``: shortest co-star distance from ``source`` to each reachable actor."""
    spark = actor.sparkSession
    graph = StateStore(spark, "hops-graph", keep=10)
    m = graph.put(membership(actor, film_actor))
    visited_store, films_store, frontier_store = (StateStore(spark, f"hops-{x}") for x in ("visited", "films", "frontier"))
    visited = visited_store.put(
        actor.select("actor_id").where(F.col("actor_id") == F.lit(source)).dropDuplicates().withColumn("hops", F.lit(0))
    )
    frontier = visited
    seen_films = frontier.sparkSession.createDataFrame([], "film_id long")
    for depth in count(1):
        films = m.join(frontier.select("actor_id"), "actor_id").select("film_id").dropDuplicates()
        films = frontier_store.put(films.join(seen_films, "film_id", "left_anti"))
        if films.limit(1).count() == 0:
            break
        seen_films = films_store.put(seen_films.unionByName(films))
        nxt = (
            m.join(films, "film_id")
            .select("actor_id")
            .dropDuplicates()
            .join(visited.select("actor_id"), "actor_id", "left_anti")
            .withColumn("hops", F.lit(depth))
        )
        frontier = frontier_store.put(nxt)
        if frontier.limit(1).count() == 0:
            break
        visited = visited_store.put(visited.unionByName(frontier))
    return visited.select("actor_id", F.col("hops").cast("int"))
