"""Alerts for rentals that were not paid in time, from the streams of rentals and payments.

Both streams feed one aggregate per rental, so either side may come first and no row is too
late to count. Every batch appends what it changed to a log of verdicts; the newest verdict
of a rental holds. An alert whose payment arrives later is thereby withdrawn or corrected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.time import MICROS_PER_DAY
from salesflow.operators.sinks import path_exists
from salesflow.session import new_work_dir
from salesflow.sources.tables import stream_source
from salesflow.streaming import run_available_now, stream_table
from salesflow.streaming.rental_stream import PAYMENT_SCHEMA, RENTAL_SCHEMA

VERDICTS_SCHEMA = "rental_id long, customer_id long, due_at timestamp, paid_at timestamp, batch long"


def payment_verdicts(rentals: DataFrame, payments: DataFrame, days: int = 10) -> DataFrame:
    """Per rental_id its customer, ``due_at`` (``days`` times 24 hours after renting) and first payment.

    Of several versions of a rental the one with the greatest last_update counts. ``due_at`` is null
    while only payments have arrived.
    """
    version = F.struct("last_update", "rental_date", "customer_id")
    events = rentals.select("rental_id", version.alias("rental"), F.lit(None).cast("timestamp").alias("payment_date")).unionByName(
        payments.select("rental_id", "payment_date"), allowMissingColumns=True)
    summed = events.where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.max("rental").alias("rental"), F.min("payment_date").alias("paid_at"))
    due_at = F.timestamp_micros(F.unix_micros("rental.rental_date") + F.lit(days * MICROS_PER_DAY))
    return summed.select("rental_id", "rental.customer_id", due_at.alias("due_at"), "paid_at")


def follow_payments(rentals: DataFrame, payments: DataFrame, target: str, checkpoint: str, days: int = 10) -> None:
    """Bring the verdict log at ``target`` up to date with everything that both streams hold."""

    def process(batch: DataFrame, batch_id: int) -> None:
        # a batch that is repeated after a failure replaces its own folder
        batch.where(F.col("due_at").isNotNull()).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    run_available_now(payment_verdicts(rentals, payments, days).writeStream.outputMode("update").foreachBatch(process), checkpoint)


def late_payments(spark: SparkSession, target: str, as_of: dt.datetime | None = None) -> DataFrame:
    """``rental_id, customer_id, due_at, paid_at`` of rentals not paid when due; ``paid_at`` is null if still unpaid.

    With ``as_of``, only rentals that were due by then.
    """
    if not path_exists(spark, target):  # nothing has arrived yet
        return spark.createDataFrame([], VERDICTS_SCHEMA).drop("batch")
    log = spark.read.schema(VERDICTS_SCHEMA).parquet(target)
    newest = log.groupBy("rental_id").agg(F.max_by(F.struct("customer_id", "due_at", "paid_at"), "batch").alias("v")).select("rental_id", "v.*")
    late = newest.where(F.col("paid_at").isNull() | (F.col("paid_at") > F.col("due_at")))
    return late if as_of is None else late.where(F.col("due_at") <= F.lit(as_of))


def late_payment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``rental`` and ``payment`` of ``folder`` and return the alerts once every rental is due."""
    work = new_work_dir(spark, "late-payments")
    rentals = stream_table(spark, stream_source(folder, "rental"), RENTAL_SCHEMA)
    payments = stream_table(spark, stream_source(folder, "payment"), PAYMENT_SCHEMA)
    follow_payments(rentals, payments, f"{work}/verdicts", f"{work}/checkpoint")
    return late_payments(spark, f"{work}/verdicts")


LATE_PAYMENT_ALERTS_SQL = """
SELECT r.rental_id, r.customer_id, r.rental_date + INTERVAL 240 HOUR AS due_at, p.paid_at
FROM rental r
LEFT JOIN (SELECT rental_id, MIN(payment_date) AS paid_at FROM payment GROUP BY 1) p ON p.rental_id = r.rental_id
WHERE p.paid_at IS NULL OR p.paid_at > r.rental_date + INTERVAL 240 HOUR
"""
