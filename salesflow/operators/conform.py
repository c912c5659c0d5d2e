"""Turn landed pages into sales records, or into a report of what is wrong with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.record_rules import array_problems, as_array, parse_json, typed_record

STAGED_COLUMNS = ("shop_id", "ds", "page", "position", "client", "purchase_date", "product", "price")


def explode_records(pages: DataFrame, keep: tuple[str, ...] = ("shop_id", "ds", "page")) -> DataFrame:
    """One row per array element of each page: ``*keep, position`` and the typed fields.

    Pages must already be known to conform; equal records are all kept.
    """
    arr = as_array(parse_json(F.col("body")))
    exploded = pages.select(*keep, F.posexplode(arr).alias("position", "_e"))
    return exploded.select(*keep, F.col("position").cast("int").alias("position"), *typed_record(F.col("_e")))


def page_problems(pages: DataFrame, keep: tuple[str, ...] = ("shop_id", "ds", "page")) -> DataFrame:
    """Every failing page or element: ``*keep, position, reason, field``.

    A body that is not an array gives one row (position NULL, reason
    ``not_array``); otherwise each failing element gives one row with its
    0-based position and first problem.
    """
    parsed = pages.select(*keep, as_array(parse_json(F.col("body"))).alias("_arr"))
    nothing = F.lit(None)
    not_array = F.struct(nothing.cast("int").alias("position"), F.lit("not_array").alias("reason"), nothing.cast("string").alias("field"))
    # no filter on the array: Spark would parse each body again for it
    return parsed.select(*keep, F.inline(F.when(F.col("_arr").isNull(), F.array(not_array)).otherwise(array_problems(F.col("_arr")))))
