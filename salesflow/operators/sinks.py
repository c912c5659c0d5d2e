"""Writers and readers of the raw JSON zone and the staged Avro zone.

* Raw zone: JSON Lines, one landed page per line (``shop_id, page, body``),
  partitioned by the requested day ``ds``. Bodies are stored as JSON strings,
  so they read back byte for byte.
* Staged zone: Avro container files under ``SALES_RECORD_AVSC`` (non-null
  fields), partitioned by ``ds``.

Writes use the ``rebalance`` hint on ``ds``: AQE groups rows of a day into
few files and splits a day that holds a large share of the rows over several
tasks.

Replacing days uses dynamic partition overwrite: Spark writes the new files aside
and swaps only the partitions it produced when the job commits, so a failed write
leaves the old days in place. A replaced day that now has no rows is emptied
afterwards. Replacing everything builds the new table beside the target and swaps
the finished folders by rename; the table it replaces stays beside the target as
``<target>.previous-<id>`` until its owner removes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from salesflow.schema import RAW_PAGE_SCHEMA, SALES_RECORD_AVSC, STAGED_COLUMNS, STAGED_FIELDS, STAGED_SCHEMA

# Spark's Avro file format, addressed by class name so no extra package is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _write(df: DataFrame, target: str, replace: str, days: Iterable, fmt: str, options: dict[str, str]) -> None:
    """Write ``df`` partitioned by ds. ``days`` are those replaced even if ``df`` has no rows for them."""
    if replace not in ("all", "days", "none"):
        raise ValueError(f"replace must be 'all', 'days' or 'none', not {replace!r}")
    spark, target = df.sparkSession, target.rstrip("/")
    writer = df.write.partitionBy("ds").format(fmt).options(**options)
    if replace == "none":
        writer.mode("append").save(target)
    elif replace == "all":
        replace_table(writer, spark, target)
    else:
        folders = {day: f"{target}/ds={day}" for day in days}
        before = {day: data_files(spark, folder) for day, folder in folders.items()}
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(target)
        for day, folder in folders.items():
            if before[day] and data_files(spark, folder) == before[day]:  # nothing was written for this day
                nothing = spark.createDataFrame([], "part int, value int")
                nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(folder)


def replace_table(writer: DataFrameWriter, spark: SparkSession, target: str) -> None:
    """Write a whole table beside ``target`` and put it in its place once it is complete."""
    target = target.rstrip("/")
    if not path_exists(spark, target):
        writer.save(target)
        return
    fresh = f"{target}.new-{uuid.uuid4().hex[:12]}"
    writer.save(fresh)
    swap_in(spark, fresh, target)


def write_days(df: DataFrame, target: str, days: Iterable) -> None:
    """Write a Parquet table partitioned by ds, replacing the rows of ``days`` and of those that ``df`` holds."""
    _write(df, target, "days", days, "parquet", {})


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def data_files(spark: SparkSession, folder: str) -> frozenset[str]:
    """Names of the data files directly in ``folder``; none if it does not exist."""
    fs, path = _file_system(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return frozenset(n for n in names if n[0] not in "_.")


def swap_in(spark: SparkSession, fresh: str, target: str) -> str:
    """Put the finished folder ``fresh`` in the place of ``target``; returns where the old one is kept."""
    previous = f"{target}.previous-{uuid.uuid4().hex[:12]}"
    fs, old = _file_system(spark, target)
    new, kept = (_file_system(spark, p)[1] for p in (fresh, previous))
    if not fs.rename(old, kept):
        raise OSError(f"{target} could not be set aside; the new table is at {fresh}")
    if not fs.rename(new, old):
        fs.rename(kept, old)
        raise OSError(f"{target} could not be replaced and is as it was; the new table is at {fresh}")
    return previous


def store_report(refused: DataFrame, target: str, kind: str = "refused") -> DataFrame:
    """Append what a load refused to ``<target>.refused`` and return this load's rows from there.

    Reports of another ``kind`` are kept under that name.
    """
    load, path = uuid.uuid4().hex, f"{target.rstrip('/')}.{kind}"
    rows = refused.select(F.lit(load).alias("load_id"), F.current_timestamp().alias("loaded_at"), *refused.columns)
    rows.write.mode("append").parquet(path)
    return refused.sparkSession.read.schema(rows.schema).parquet(path).where(F.col("load_id") == load).select(*refused.columns)


def write_raw_pages(pages: DataFrame, raw_dir: str, replace: str = "days", days: Iterable = ()) -> None:
    """Land pages ``shop_id, ds, page, body`` as JSON Lines partitioned by ds; ``days`` without pages are emptied."""
    out = pages.select("shop_id", "page", "body", "ds").hint("rebalance", "ds")
    _write(out, raw_dir, replace, days, "json", {"compression": "none"})


def read_raw_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the raw zone with its declared schema (no inference)."""
    return spark.read.schema(RAW_PAGE_SCHEMA).json(raw_dir).select("shop_id", "ds", "page", "body")


def write_staged(records: DataFrame, stg_dir: str, replace: str = "days", days: Iterable = ()) -> None:
    """Write staged records as Avro under the non-null record schema, partitioned by ds; ``days`` without records are emptied."""
    out = records.select(*STAGED_FIELDS, "ds").hint("rebalance", "ds").sortWithinPartitions("ds", "shop_id", "page", "position")
    _write(out, stg_dir, replace, days, AVRO_FORMAT, {"avroSchema": SALES_RECORD_AVSC})


def read_staged(spark: SparkSession, stg_dir: str) -> DataFrame:
    """Read the staged zone as ``shop_id, ds, page, position, client, purchase_date, product, price``."""
    return spark.read.format(AVRO_FORMAT).schema(STAGED_SCHEMA).load(stg_dir).select(*STAGED_COLUMNS)


def staged_days(spark: SparkSession, stg_dir: str) -> DataFrame:
    """Days present in the staged zone: ``ds=`` folders holding at least one data file.

    Answered from the folder listing alone (one listing per day folder), so no
    staged file is opened.
    """
    import datetime as dt

    days = []
    if path_exists(spark, stg_dir):
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(stg_dir)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith("ds=")):
                continue
            files = [f.getPath().getName() for f in fs.listStatus(status.getPath())]
            if any(not (f.startswith("_") or f.startswith(".")) for f in files):
                try:
                    days.append((dt.date.fromisoformat(name[3:]),))
                except ValueError:
                    continue
    return spark.createDataFrame(days, "ds date")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
