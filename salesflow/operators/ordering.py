"""Skew-safe ordering operators: per-group top-k, global positions, consecutive gaps.

Spark's window functions put a whole partition-by group in one task. When one
key may hold a large share of the rows (a shared counter account, a hit film),
that task becomes the bottleneck. These operators split hot groups first and
combine small per-split results afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import ensure_checkpoint_dir


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    split_col: str | None = None,
    splits: int = 16,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total ``order``, numbered 1..k.

    Two passes: the top ``k`` of each (group, split) slice, then the top ``k`` of
    the at most ``k * splits`` survivors per group. A hot group is spread over
    ``splits`` tasks in the first pass. ``order`` must be a total order (end it
    with a unique key) so results are deterministic.
    """
    group_cols = list(group_cols)
    split_key = F.col(split_col) if split_col else F.monotonically_increasing_id()
    salted = df.withColumn("_split", F.pmod(F.xxhash64(split_key), F.lit(splits)))
    w1 = Window.partitionBy(*group_cols, "_split").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_split")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return first.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def global_positions(
    df: DataFrame, order: Sequence[Column], pos_col: str = "pos", total_col: str | None = None
) -> DataFrame:
    """Number every row 1..n in a total ``order`` without a single-partition window.

    The rows are range-partitioned and sorted, checkpointed so that the layout
    is fixed, and each row's position is its partition's offset (a running sum
    of per-partition counts, one small row per partition) plus its index inside
    the partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    sorted_df = sorted_df.withColumn(
        "_idx", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    ).checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    # one row per partition of the sorted data: bounded by the partition count
    out = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(pos_col, (F.col("_off") + F.col("_idx")).cast("long"))
    if total_col:
        out = out.withColumn(total_col, F.col("_total").cast("long"))
    return out.drop("_pid", "_idx", "_off", "_total")


def consecutive_gaps(
    df: DataFrame,
    key_col: str,
    time_col: str,
    id_col: str,
    bucket: Column,
) -> DataFrame:
    """For each row, its predecessor within ``key_col`` ordered by (time, id).

    Returns the input columns plus ``prev_id``, ``prev_time`` and ``seq`` (the
    1-based position within the key). Rows are first ordered inside
    (key, bucket) slices, where ``bucket`` is a coarse, order-preserving value
    of the time (a day, a month), so a hot key is spread over many tasks.
    The first row of each slice is then linked to the last row of the previous
    non-empty slice through a small table with one row per slice.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key_col, "_bucket").orderBy(time_col, id_col)
    inner = (
        b.withColumn("_i", F.row_number().over(w))
        .withColumn("prev_id", F.lag(id_col).over(w))
        .withColumn("prev_time", F.lag(time_col).over(w))
    )
    slices = b.groupBy(key_col, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col(id_col), F.struct(time_col, id_col)).alias("_last_id"),
        F.max(F.struct(time_col, id_col))[time_col].alias("_last_time"),
    )
    ws = Window.partitionBy(key_col).orderBy("_bucket")
    slices = slices.select(
        key_col,
        "_bucket",
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.lag("_last_id").over(ws).alias("_carry_id"),
        F.lag("_last_time").over(ws).alias("_carry_time"),
    )
    out = inner.join(slices, [key_col, "_bucket"])
    return out.select(
        *[c for c in df.columns],
        F.when(F.col("_i") == 1, F.col("_carry_id")).otherwise(F.col("prev_id")).alias("prev_id"),
        F.when(F.col("_i") == 1, F.col("_carry_time")).otherwise(F.col("prev_time")).alias("prev_time"),
        (F.col("_off") + F.col("_i")).cast("long").alias("seq"),
    )
