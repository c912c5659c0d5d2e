"""Streaming jobs over the API response log.

* ``dedup_log_stream`` writes a clean log: each (run_id, page, attempt) once.
* ``incremental_stage`` keeps the staged Avro table current: each micro-batch
  appends its responses to a day-partitioned log store and restages only the
  days it touched, from everything stored for those days. A newer run that
  arrives late therefore replaces its shop-day's rows.
* ``day_totals_stream`` keeps per-day record counts and price totals current
  the same way, correcting a day when a later run changes it; the small
  totals table is rewritten as a new version on each batch.

The restaging batches are idempotent: repeated log rows collapse when pages
are evaluated, so a batch replayed after a failure writes the same rows again.
No watermark is used, so no late response is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.iterate import StateStore
from salesflow.operators.sinks import path_exists, read_staged, write_staged
from salesflow.plans.sales_reports import staged_records
from salesflow.schema import RESPONSE_LOG_SCHEMA
from salesflow.streaming import run_available_now, stream_table

DEDUP_KEYS = ["run_id", "page", "attempt"]


def dedup_log_stream(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Stream the log at ``source`` into Parquet at ``target`` with each response once.

    Streaming deduplication keeps the keys seen so far in the checkpointed
    state store, so the output does not depend on batch split, arrival order
    or restarts.
    """
    stream = stream_table(spark, source, RESPONSE_LOG_SCHEMA).dropDuplicates(DEDUP_KEYS)
    writer = stream.writeStream.format("parquet").option("path", target).outputMode("append")
    run_available_now(writer, checkpoint)
    return spark.read.schema(RESPONSE_LOG_SCHEMA).parquet(target).select(*RESPONSE_LOG_SCHEMA.fieldNames())


def _batch_days(batch: DataFrame) -> list:
    """The distinct days of a micro-batch (a short list of dates)."""
    return [r.ds for r in batch.select("ds").distinct().collect()]


def _store_batch(batch: DataFrame, log_store: str) -> list:
    batch.write.mode("append").partitionBy("ds").parquet(log_store)
    return _batch_days(batch)


def _stored_log(spark: SparkSession, log_store: str, days: list) -> DataFrame:
    return spark.read.schema(RESPONSE_LOG_SCHEMA).parquet(log_store).where(F.col("ds").isin(days))


def incremental_stage(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Keep ``<work>/stg`` equal to staging every day present in the log at ``source``."""
    log_store, stg_dir = f"{work}/log", f"{work}/stg"

    def process(batch: DataFrame, batch_id: int) -> None:
        days = _store_batch(batch, log_store)
        if days:
            write_staged(staged_records(_stored_log(spark, log_store, days)), stg_dir, replace="days", days=days)

    writer = stream_table(spark, source, RESPONSE_LOG_SCHEMA).writeStream.foreachBatch(process)
    run_available_now(writer, f"{work}/checkpoint")
    if not path_exists(spark, stg_dir):
        return spark.createDataFrame([], read_staged_schema())
    return read_staged(spark, stg_dir)


def read_staged_schema() -> str:
    return ("shop_id bigint, ds date, page int, position int, client string, purchase_date string, "
            "product string, price int")


def day_totals(staged: DataFrame) -> DataFrame:
    return staged.groupBy("ds").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("price").cast("long")).alias("price_total")
    )


def day_totals_stream(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Keep ``<work>/totals`` (ds, records, price_total) current from the log stream."""
    log_store = f"{work}/log"
    versions = StateStore(spark, "day-totals", keep=2, root=f"{work}/totals")

    def process(batch: DataFrame, batch_id: int) -> None:
        days = _store_batch(batch, log_store)
        if not days:
            return
        fresh = day_totals(staged_records(_stored_log(spark, log_store, days)))
        current = versions.latest()
        if current is not None:
            # one row per day: the whole table is rewritten, so a day whose
            # records all disappear loses its row instead of keeping a stale one
            fresh = current.where(~F.col("ds").isin(days)).unionByName(fresh)
        versions.put(fresh.select("ds", "records", "price_total"))

    writer = stream_table(spark, source, RESPONSE_LOG_SCHEMA).writeStream.foreachBatch(process)
    run_available_now(writer, f"{work}/checkpoint")
    current = versions.latest()
    if current is None:
        return spark.createDataFrame([], "ds date, records bigint, price_total bigint")
    return current.select("ds", "records", "price_total")
