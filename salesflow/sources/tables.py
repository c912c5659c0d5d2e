"""Warehouse tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RENTAL_TABLES = (
    "category", "actor", "film", "film_category", "film_actor",
    "inventory", "rental", "payment",
)
SALES_TABLES = ("sales_pages", "landed_files")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).rental`` reads ``rental.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def stream_source(folder: str, name: str) -> str:
    """A file-stream path for one table file: a glob matching exactly that file
    (the file stream source lists folders, so a bare file path is refused)."""
    path = table_path(folder, name)
    return path[:-1] + "[" + path[-1] + "]"
