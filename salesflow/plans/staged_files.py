"""Checks of a staging tree of Avro files that several writers left."""

from __future__ import annotations

import io
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.schema import SALES_RECORD_AVSC
from salesflow.sources.tables import read_table


def _long(data: io.BytesIO) -> int:
    """The next variable-length zigzag integer."""
    value = shift = 0
    while True:
        byte = data.read(1)[0]  # an IndexError at the end of the data
        value |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            return (value >> 1) ^ -(value & 1)


def _bytes(data: io.BytesIO, size: int) -> bytes:
    found = data.read(size) if size >= 0 else b""
    if len(found) != size:
        raise EOFError("the file ends early")
    return found


def _shape(schema) -> tuple:
    """Name and fields of a record schema, without attributes that change no value."""
    plain = lambda kind: plain(kind["type"]) if isinstance(kind, dict) and isinstance(kind.get("type"), str) else json.dumps(kind)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        return ()
    return schema["name"].rpartition(".")[2], [(field["name"], plain(field["type"])) for field in schema["fields"]]


def read_container(content: bytes) -> tuple[dict, int]:
    """Schema and number of records of an Avro container; raises an error unless it is whole.

    Blocks are stepped over, not unpacked.
    """
    data, header, records = io.BytesIO(content), {}, 0
    if _bytes(data, 4) != b"Obj\x01":
        raise ValueError("not an Avro container")
    while entries := _long(data):
        if entries < 0:  # then the size of these entries follows
            _long(data)
        for _ in range(abs(entries)):
            key = _bytes(data, _long(data))
            header[key] = _bytes(data, _long(data))
    marker = _bytes(data, 16)
    while data.tell() < len(content):
        count = _long(data)
        _bytes(data, _long(data))
        if count < 0 or _bytes(data, 16) != marker:
            raise ValueError("a block is damaged")
        records += count
    return json.loads(header[b"avro.schema"]), records


FILE_FACTS = T.StructType().add("readable", T.BooleanType()).add("current", T.BooleanType()).add("records", T.LongType())


@F.pandas_udf(FILE_FACTS)
def _container_facts(contents: pd.Series) -> pd.DataFrame:
    wanted, rows = _shape(json.loads(SALES_RECORD_AVSC)), []
    for content in contents:
        try:
            schema, records = read_container(content or b"")
            rows.append((True, _shape(schema) == wanted, records))
        except (EOFError, IndexError, KeyError, TypeError, ValueError):
            rows.append((False, False, 0))
    return pd.DataFrame(rows, columns=FILE_FACTS.names)


def counted_files(files: DataFrame) -> DataFrame:
    """The Avro files of day folders with their day ``ds``, without hidden and temporary ones."""
    staged = files.where(F.col("path").endswith(".avro") & ~F.col("path").rlike("(^|/)[_.]"))
    day = F.try_to_date(F.regexp_extract("path", r"(?:^|/)ds=(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")
    return staged.withColumn("ds", day).where(F.col("ds").isNotNull())


def staged_schema_check(files: DataFrame) -> DataFrame:
    """Per staged day, whether all its Avro files are whole and carry the current sales record.

    ``files`` has ``path`` and ``content``. Hidden and temporary files do not count.
    """
    facts = counted_files(files).select("ds", _container_facts("content").alias("file"))
    return facts.groupBy("ds").agg(
        F.bool_and(F.col("file.current")).alias("schema_ok"),
        F.sum("file.records").alias("records"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("file.readable") & ~F.col("file.current")).alias("drifted"),
        F.count_if(~F.col("file.readable")).alias("unreadable"),
    )


def staged_avro_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the staging tree that ``staged_files`` in ``folder`` catalogues."""
    return staged_schema_check(read_table(spark, folder, "staged_files"))
