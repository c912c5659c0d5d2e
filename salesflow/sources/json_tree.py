"""Scan a landed tree of JSON page files, one row per file.

Spark's own listing leaves out names that begin with ``_`` or ``.`` and empty files. Here the
executors list the folders, level by level, so that every file is seen and a large
tree is listed by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.session import written

LISTED = "path string, folder boolean, size_bytes long, modified_at timestamp"
READ = "path string, size_bytes long, modified_at timestamp, content string"


def _list_folders(root: str):
    """Rows of folders, relative to ``root``, to rows of what is directly in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_fs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = files.get_file_info(arrow_fs.FileSelector(f"{base}/{folder}" if folder else base))
                is_folder = [entry.type == arrow_fs.FileType.Directory for entry in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([entry.path[len(base) + 1 :] for entry in found], pa.string()), pa.array(is_folder, pa.bool_()),
                     pa.array([entry.size or 0 for entry in found], pa.int64()), pa.array([entry.mtime for entry in found], pa.timestamp("us", "UTC"))],
                    ["path", "folder", "size_bytes", "modified_at"])

    return run


def list_json_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` at any depth: ``path`` (relative, ``/``-separated), ``size_bytes`` and ``modified_at``."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    level, found = spark.createDataFrame([("",)], "path string"), spark.createDataFrame([], LISTED)
    while not level.isEmpty():
        entries = written(level.repartition(tasks, "path").mapInArrow(_list_folders(root), LISTED), "tree-level")
        found, level = found.union(entries), entries.where("folder").select("path")
    return found.where("NOT folder").drop("folder")


def read_json_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` at any depth as ``list_json_tree`` gives it, with its ``content`` as UTF-8 text.

    Bytes that are not UTF-8 are replaced, so such a file is seen and refused.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_fs.FileSystem.from_uri(root)
        for batch in batches:
            for i, path in enumerate(batch.column(0).to_pylist()):  # one file at a time
                with files.open_input_file(f"{base.rstrip('/')}/{path}") as file:
                    content = file.read().decode("utf-8", "replace")
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([content])], ["path", "size_bytes", "modified_at", "content"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return list_json_tree(spark, root).repartition(tasks, F.col("path")).mapInArrow(read, READ)
