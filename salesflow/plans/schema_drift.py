"""Which fields the sales feed sends, with which JSON types, and when."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.extract import ResponseLog
from salesflow.sources.tables import read_table

#: Different paths and days whose counts a task holds before it passes them on.
HELD_COUNTS = 100_000


class _Members(list):
    """The members of an object in order, repeated names included."""


class _Integer(str):
    """A number written without fraction or exponent."""


class _Decimal(str):
    """Any other number."""


_TYPES = {_Members: "object", list: "array", str: "string", bool: "boolean", type(None): "null", _Integer: "integer", _Decimal: "decimal"}


def value_types(text: str) -> Iterator[tuple[str, str]]:
    """Path and type of every value in a JSON text.

    ``$`` is the whole text; elements of an array add ``[]``, members of an object a dot and their name.
    """
    whole = json.loads(text, object_pairs_hook=_Members, parse_int=_Integer, parse_float=_Decimal, parse_constant=_Decimal, strict=False)
    waiting = [("$", whole)]
    while waiting:
        path, value = waiting.pop()
        yield path, _TYPES[type(value)]
        if isinstance(value, _Members):
            waiting += ((f"{path}.{name}", member) for name, member in value)
        elif isinstance(value, list):
            waiting += ((f"{path}[]", element) for element in value)


def schema_drift(pages: DataFrame) -> DataFrame:
    """Every path and JSON type in the bodies of ``pages`` (``shop_id, ds, body``): how often, from how many shops, first and last day."""
    form = "shop_id long, ds date, path string, json_type string, times long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            rows = [(*key, times) for key, times in counts.items()]
            kinds = [pa.int64(), pa.date32(), pa.string(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], [c.split()[0] for c in form.split(", ")])

        for batch in batches:
            for shop, day, body in zip(*(column.to_pylist() for column in batch.columns)):
                counts.update((shop, day, path, kind) for path, kind in value_types(body))
                if len(counts) > HELD_COUNTS:
                    yield passed_on()
                    counts.clear()
        if counts:
            yield passed_on()

    found = pages.where(F.col("body").isNotNull()).select("shop_id", "ds", "body").mapInArrow(count, form)
    per_shop = found.groupBy("path", "json_type", "shop_id").agg(F.sum("times").alias("times"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
    return per_shop.groupBy("path", "json_type").agg(
        F.sum("times").alias("times"), F.count("shop_id").alias("shops"), F.min("first_ds").alias("first_ds"), F.max("last_ds").alias("last_ds"))


def sales_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and types of all pages that the latest successful runs landed."""
    return schema_drift(ResponseLog(read_table(spark, folder, "sales_pages")).landed())
