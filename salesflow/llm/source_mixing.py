"""Mixing sources to target weights by capped water-filling.

Every source asks for its share of the budget by weight. A source that would have to
be repeated more often than allowed is clamped at that limit and its excess goes to
the others by weight, until none is above its limit. With sources in the order in
which they reach their limits, that end state is one running sum.

A source that is to give 2.3 times its words gives every document twice and a seeded
sample of documents, with 0.3 of its words, once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import written

#: Slices of the sampling order; only the slice where a source's sample ends is sorted.
SLICES = 4096
#: Sources whose table is sent to all executors; with more, Spark joins by source.
SENT_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    trimmed = F.regexp_replace(text, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z", "")
    words = F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) > 0, words).otherwise(0).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, …, ``cycle`` dealt in turn to the sources by code point, null last."""
    order = Window.orderBy(F.asc_nulls_last("source"))  # one row per source
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to rows of ``source, source_size, weight``.

    The targets share the sum of all sizes by weight, none above ``max_epochs`` times
    its source's size. A weight that is null or not positive gives target 0. If all
    sources reach their limits, the rest of the budget stays unspent.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    fills = sources.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)).withColumn(
        "full_at", F.when(F.col("weight") > 0, limit / F.col("weight"))
    )
    order = Window.orderBy(F.asc_nulls_last("full_at"), F.asc_nulls_last("source"))  # one row per source
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.nullif(
        F.sum("weight").over(later), F.lit(0.0)
    )
    # the level at the first source that stays below its limit holds for all
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return (
        fills.withColumn("level", level)
        .withColumn("level", common)
        .withColumn("target", F.when(F.col("weight") > 0, F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit))).otherwise(0.0))
        .select(*sources.columns, "target")
    )


def _small(df: DataFrame) -> DataFrame:
    """Marks a written table for broadcast if it has few rows."""
    return F.broadcast(df) if df.count() <= SENT_SOURCES else df


def _turns(df: DataFrame, seed: int) -> DataFrame:
    """Each document's place in the sampling order: its slice, then its turn."""
    turn = F.xxhash64(F.lit(seed), "doc_id")
    return df.withColumn("turn", F.struct(turn.alias("hash"), "doc_id")).withColumn("slice", F.pmod(turn, F.lit(SLICES)).cast("int"))


def mixing_plan(sized: DataFrame, weights=cyclic_weights, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """For rows of ``doc_id, source, size``: what each source gives, one row per source.

    ``whole`` is how often all of its documents are taken; those up to ``last_turn``
    in ``last_slice``, in the sampling order, are taken once more.
    """
    rows = _turns(sized, seed)
    slices = written(rows.groupBy("source", "slice").agg(F.sum("size").alias("words")), "mixing-slices")
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = fill_targets(weights(sources), max_epochs).withColumn("whole", whole)
    plan = written(plan.withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")).drop("weight"), "mixing-targets")

    earlier = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda size, *order: F.coalesce(F.sum(size).over(earlier.orderBy(*order)), F.lit(0))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    # the slice in which a source's sample ends, and the words still to take there
    ends = slices.withColumn("before", before("words", "slice")).join(plan.select("source", "extra").alias("p"), same(slices, plan))
    ends = ends.where((F.col("before") < F.col("extra")) & (F.col("before") + F.col("words") >= F.col("extra")))
    ends = written(ends.select(slices["source"], F.col("slice").alias("last_slice"), (F.col("extra") - F.col("before")).alias("rest")), "mixing-ends")
    last = rows.join(_small(ends), same(rows, ends) & (rows["slice"] == ends["last_slice"]))
    last = last.groupBy(rows["source"], "turn", "rest").agg(F.sum("size").alias("size"))
    last = last.withColumn("before", before("size", "turn")).where(F.col("before") + F.col("size") / 2 <= F.col("rest"))
    last = last.groupBy("source").agg(F.max("turn").alias("last_turn"))
    found = plan.join(ends, same(plan, ends), "left").join(last, same(plan, last), "left")
    return written(found.select(plan["source"], "source_size", "target", "whole", "last_slice", "last_turn"), "mixing-plan")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Rows of ``docs`` (``doc_id, source, …``) with ``source_size, target, copies`` from the plan."""
    rows = _turns(docs, seed)
    both = rows.join(_small(plan), rows["source"].eqNullSafe(plan["source"]), "left")
    more = (F.col("slice") < F.col("last_slice")) | ((F.col("slice") == F.col("last_slice")) & (F.col("turn") <= F.col("last_turn")))
    copies = (F.coalesce("whole", F.lit(0)) + F.coalesce(more, F.lit(False)).cast("int")).cast("int")
    return both.select(*(docs[c] for c in docs.columns), "source_size", "target", copies.alias("copies"))


def mix_sources(
    docs: DataFrame, weights=cyclic_weights, max_epochs: float = 3.0, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``size`` is the document's number of words, ``copies`` how often the mix takes it
    and ``taken`` the words that makes. ``weights`` adds a column ``weight`` to the
    table of sources. Each source's taken words differ from its target by half a
    document at most. The sample depends on ``seed`` and the ids alone, so reruns
    agree, and rows that share an id are taken alike. Null sources are one source;
    null and empty texts have size 0.
    """
    sized = written(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "mixing-sizes",
    )
    mixed = with_copies(sized, mixing_plan(sized, weights, max_epochs, seed), seed)
    return mixed.withColumn("taken", (F.col("size") * F.col("copies")).cast("long"))


def mixed_documents(docs: DataFrame, weights=cyclic_weights, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` (with ``doc_id, text, source``), each as often as the mix takes it.

    Null sources are one source. Null and empty texts have no words and are taken with the
    rest of their source; repeated rows and rows that share an id are taken alike. Further columns, whatever
    their names, are kept.
    """
    rows = docs.select("doc_id", "source", F.struct("*").alias("document"))
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    copied = with_copies(rows, mixing_plan(sized, weights, max_epochs, seed), seed)
    return copied.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")
