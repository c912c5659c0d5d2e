"""Frequent items in one pass with bounded memory, by Spark's own sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(
    df: DataFrame, item_col: str, support: float, error: float | None = None, est_col: str = "est_count",
) -> DataFrame:
    """Items holding at least ``support`` of all rows, each with an estimated count.

    The sketch tracks enough items for estimates within ``error`` (default
    ``support / 4``) of the number of rows. Items are reported when the estimate
    reaches ``support - error``: every item at ``support`` or above is reported and
    none below ``support - 2 * error``. Null items are not reported.
    """
    error = error if error is not None else support / 4.0
    tracked = math.ceil(3.5 / error)
    most = math.ceil(1 / (support - 2 * error))
    found = df.agg(F.expr(f"approx_top_k(`{item_col}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    items = found.select("n", F.explode("top").alias("t")).where(F.col("t.item").isNotNull())
    return items.where(F.col("t.count") >= (support - error) * F.col("n")).select(
        F.col("t.item").alias(item_col), F.col("t.count").cast("long").alias(est_col)
    )
