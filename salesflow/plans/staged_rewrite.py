"""Rewrite a staging tree that several writers left as one clean table.

Avro files carry their own schema. Whole files are copied to the shared folder, grouped by
the fields their headers name, and Spark's Avro reader reads each group with its schema.
Records that hold the current sales record are staged; the others are set aside with the
reason, as JSON.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.sinks import AVRO_FORMAT, read_staged, replace_table, store_report, write_staged
from salesflow.plans.loads import LoadResult
from salesflow.plans.staged_files import counted_files, read_container
from salesflow.schema import INT_FIELDS, STAGED_FIELDS
from salesflow.session import new_work_dir, written
from salesflow.sources.tables import read_table

QUARANTINE_COLUMNS = ("ds", "path", "reason", "field", "record")
#: Columns added to the records of a copied file; no field of a writer is likely to have these names.
DAY, COPY = "_staged_day", "_staged_copy"


def _copy_by_schema(folder: str):
    """Copies whole files to ``<folder>/<id of their fields>/_staged_day=<ds>/<id of their path>.avro``."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = arrow_fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                content, name = row["content"] or b"", hashlib.sha256(row["path"].encode()).hexdigest()
                try:
                    schema, records = read_container(content)
                    fields = json.dumps([(field["name"], field["type"]) for field in schema["fields"]], sort_keys=True)
                except (EOFError, IndexError, KeyError, TypeError, ValueError):
                    fields = records = None
                group = fields and hashlib.sha256(fields.encode()).hexdigest()
                if records:
                    where = f"{root}/{group}/{DAY}={row['ds']}"
                    files.create_dir(where, recursive=True)
                    with files.open_output_stream(f"{where}/{name}.avro") as out:
                        out.write(content)
                rows.append({"path": row["path"], "ds": row["ds"], "copy": f"{name}.avro", "readable": records is not None, "schema": group if records else None})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("path", pa.string()), ("ds", pa.date32()), ("copy", pa.string()), ("readable", pa.bool_()), ("schema", pa.string())]))

    return copy


def _problem(schema: T.StructType) -> Column:
    """NULL for a record that holds the sales record, else ``struct(reason, field)`` of its first problem."""

    def problem(reason: str, name: str) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(name).alias("field"))

    types, checks = {field.name: field.dataType for field in schema}, []
    for name in STAGED_FIELDS:
        whole = isinstance(types.get(name), (T.IntegerType, T.LongType))
        if name not in types:
            checks.append(problem("missing_field", name))
        elif not (whole if name in INT_FIELDS or name == "shop_id" else isinstance(types[name], T.StringType)):
            checks.append(F.when(F.col(f"`{name}`").isNull(), problem("null_field", name)).otherwise(problem("wrong_type", name)))
        else:
            value = F.col(f"`{name}`")
            beyond = ~value.cast("long").between(-(2**31), 2**31 - 1) if name in INT_FIELDS else F.lit(False)
            checks.append(F.when(value.isNull(), problem("null_field", name)).when(beyond, problem("out_of_range", name)))
    return F.coalesce(*checks)


def _judged_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of one group of files: the staged columns, or the problem and the record as JSON."""
    # the folder holds the day; other columns are as the writer named them
    found = spark.read.format(AVRO_FORMAT).load(folder)
    fields = T.StructType([field for field in found.schema if field.name != DAY])
    problem = _problem(fields)
    there = {field.name for field in fields}
    value = lambda name, kind: (F.when(problem.isNull(), F.col(f"`{name}`").try_cast(kind)) if name in there else F.lit(None).cast(kind)).alias(name)
    kinds = {name: "int" if name in INT_FIELDS else "long" if name == "shop_id" else "string" for name in STAGED_FIELDS}
    record = F.to_json(F.struct(*[F.col(f"`{name}`") for name in fields.names]), {"ignoreNullFields": "false"})
    return found.select(
        F.col(DAY).cast("date").alias("ds"), F.col("_metadata.file_name").alias(COPY), *[value(name, kind) for name, kind in kinds.items()],
        problem.alias("problem"), F.when(problem.isNotNull(), record).alias("record"))


def rewrite_staged_files(files: DataFrame, target: str) -> LoadResult:
    """Write the sales of all staged Avro files (``path, content``) to ``target`` as one clean table.

    Fields are matched by name, whatever the record is called and in whatever order they come;
    further fields are left out. Text is never read as a number. Records that lack a field, or
    hold null, another type or a number beyond 32 bits in one, go to ``<target>.quarantine`` and
    hold back no other. Files that are empty or broken give no records; they are returned in
    ``rejected`` and kept in ``<target>.refused``. A table already at ``target`` stays readable
    until the new one is complete.
    """
    spark = files.sparkSession
    copies = new_work_dir(spark, "staged-copies")
    form = "path string, ds date, copy string, readable boolean, schema string"
    facts = written(counted_files(files).select("path", "ds", "content").mapInArrow(_copy_by_schema(copies), form), "staged-copies-index")
    # one row for each set of fields that a writer used
    groups = [row["schema"] for row in facts.where("schema IS NOT NULL").select("schema").distinct().collect()]
    nothing = spark.createDataFrame([], T.StructType.fromDDL(
        f"ds date, {COPY} string, client string, purchase_date string, product string, price int, shop_id long, page int, position int, "
        "problem struct<reason: string, field: string>, record string"))
    records = nothing
    for group in sorted(groups):
        records = records.unionByName(_judged_records(spark, f"{copies}/{group}").select(*nothing.columns))
    refused = records.where(F.col("problem").isNotNull()).join(facts.select("path", F.col("copy").alias(COPY)), COPY)
    quarantine = refused.select("ds", "path", "problem.reason", "problem.field", "record")
    replace_table(quarantine.write.partitionBy("ds").format("parquet"), spark, f"{target.rstrip('/')}.quarantine")
    write_staged(records.where(F.col("problem").isNull()), target, replace="all")
    unreadable = facts.where(~F.col("readable")).select("ds", "path", F.lit("unreadable").alias("reason"))
    return LoadResult(rows=read_staged(spark, target), rejected=store_report(unreadable, target))


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Records that ``rewrite_staged_files`` set aside: ``ds, path, reason, field, record``."""
    schema = "path string, reason string, field string, record string, ds date"
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}.quarantine").select(*QUARANTINE_COLUMNS)


def staged_avro_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the staging tree that ``staged_files`` in ``folder`` catalogues to a fresh table."""
    return rewrite_staged_files(read_table(spark, folder, "staged_files"), f"{new_work_dir(spark, 'rewrite')}/stg").rows
