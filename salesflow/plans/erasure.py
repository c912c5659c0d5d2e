"""Erase a client's sales from the raw zone and the staged table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.json_text import without_objects
from salesflow.functions.text import fold_name, normal_name
from salesflow.operators.sinks import read_raw_pages, read_staged, store_report, write_raw_pages, write_staged
from salesflow.plans.loads import LoadResult


def erase_from_body(body: str, client: str) -> tuple[str, int]:
    """A page's text without the objects whose ``client`` has the normal form ``client``, and their number."""
    if body.isascii() and "\\" not in body:  # such a text shows every name as it is, but for case and blanks
        lowered = body.lower()
        if any(word not in lowered for word in client.split()):
            return body, 0
    return without_objects(body, lambda members: any(
        name == "client" and type(value) is str and normal_name(value) == client for name, value in members))


def _erased_pages(pages: DataFrame, client: str) -> DataFrame:
    """The pages without the client's objects, and how many each lost."""

    def erase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [(None, 0) if body is None else erase_from_body(body, client) for body in batch.column(3).to_pylist()]
            bodies, erased = zip(*results) if results else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(bodies, pa.string()), pa.array(erased, pa.int64())], ["shop_id", "ds", "page", "body", "erased"])

    return pages.select("shop_id", "ds", "page", "body").mapInArrow(erase, "shop_id long, ds date, page int, body string, erased long")


def erase_client(spark: SparkSession, raw_dir: str, stg_dir: str, client: str) -> LoadResult:
    """Remove a client's sales from both zones, in every spelling that differs in letter case or blanks only.

    From raw pages every JSON object with such a ``client`` goes, at any depth and whether or not the
    page conforms; from the staged table the client's records. What remains keeps its values and
    positions. Only days that held the client are written again. ``rejected`` has the number of
    records erased for each zone and day, kept in ``<stg_dir>.erased``; erasing again finds none.

    Tables that full refreshes set aside (``<stg_dir>.previous-…``) are not touched; they have to be
    removed as a whole.
    """
    normal = normal_name(client)
    if not normal:
        raise ValueError("a client's name is required")

    pages = read_raw_pages(spark, raw_dir)
    in_raw = _erased_pages(pages, normal).groupBy("ds").agg(F.sum("erased").alias("records")).where("records > 0").collect()
    if in_raw:
        days = [row["ds"] for row in in_raw]
        write_raw_pages(_erased_pages(pages.where(F.col("ds").isin(days)), normal), raw_dir, replace="days", days=days)

    staged = read_staged(spark, stg_dir)
    spellings = staged.select("client").distinct().where(fold_name(F.col("client")) == normal)
    in_staged = staged.join(spellings, "client", "left_semi").groupBy("ds").agg(F.count(F.lit(1)).alias("records")).collect()
    if in_staged:
        days = [row["ds"] for row in in_staged]
        write_staged(staged.where(F.col("ds").isin(days)).join(spellings, "client", "left_anti"), stg_dir, replace="days", days=days)

    counts = [(zone, row["ds"], row["records"]) for zone, rows in (("raw", in_raw), ("staged", in_staged)) for row in rows]
    report = spark.createDataFrame(counts, "zone string, ds date, records long")
    return LoadResult(rows=read_staged(spark, stg_dir), rejected=store_report(report, stg_dir, "erased"))
