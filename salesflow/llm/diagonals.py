"""Matches between two word sequences, grouped by the offset they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def word_places(words: str, run: int) -> Column:
    """A row for each place of the array column ``words`` where a run of ``run`` words begins; one row, 0, if it is shorter."""
    return F.explode(F.sequence(F.lit(0), F.greatest(F.size(words) - run, F.lit(0))))


def merge_near_diagonals(diagonals: DataFrame, by: list[str], drift: int) -> DataFrame:
    """Numbers runs of diagonals that lie within ``drift`` words of the next one, as ``passage``.

    Words put into or left out of a copied passage move its later matches to a
    neighbouring diagonal; they still belong to the passage.
    """
    along = Window.partitionBy(*by).orderBy("diagonal")
    new = (F.col("diagonal") - F.lag("diagonal").over(along) > drift).cast("int")
    return diagonals.withColumn("new", F.coalesce(new, F.lit(0))).withColumn("passage", F.sum("new").over(along)).drop("new")
