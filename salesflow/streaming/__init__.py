"""Structured Streaming jobs over the sales response log and the rental tables.

Every job reads files as a stream with a declared schema, keeps its progress
in a checkpoint folder and can be stopped and restarted at any point; a
restart resumes from the checkpoint without duplicating output. Jobs run as
``availableNow`` triggers here; under a scheduler the same code runs with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; raise if the query failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def stream_table(spark, source: str, schema) -> DataFrame:
    """A file stream over Parquet files at ``source`` (a folder or a glob)."""
    return spark.readStream.schema(schema).parquet(source)
