"""Streaming jobs over the rental and payment tables read as change streams.

* ``merge_rental_changes`` upserts change rows into a current-state table
  keyed by rental_id, keeping the row with the greatest last_update.
* ``hourly_revenue_stream`` sums payments per one-hour event-time window.
* ``rental_sessions_stream`` groups each customer's rentals into visits split
  by gaps of more than 30 minutes (session windows).

None uses a watermark: late rows must count, never be dropped. The windowed
aggregations keep one state row per window or session (bounded by the
result's size) and rewrite their small result tables on each trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.sinks import path_exists
from salesflow.session import ensure_checkpoint_dir
from salesflow.streaming import run_available_now, stream_table

RENTAL_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("rental_date", T.TimestampType()),
    T.StructField("inventory_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("return_date", T.TimestampType()),
    T.StructField("staff_id", T.IntegerType()),
    T.StructField("last_update", T.TimestampType()),
])

PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("staff_id", T.IntegerType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("amount", T.DecimalType(5, 2)),
    T.StructField("payment_date", T.TimestampType()),
])

RENTAL_COLUMNS = RENTAL_SCHEMA.fieldNames()


def _newest_per_rental(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("rental_id").orderBy(F.desc("last_update"))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_rental_changes(
    spark: SparkSession, source: str, target: str, checkpoint: str, id_range: int = 1_000_000
) -> DataFrame:
    """Upsert the rental change stream into ``target``, one row per rental_id.

    The target is partitioned into rental_id ranges of width ``id_range``.
    Each micro-batch rewrites only the ranges it touches (copy-on-write): the
    stored rows of those ranges and the batch's rows are merged, the newest
    last_update wins, and a change older than the stored row is ignored. The
    merged rows are checkpointed before the overwrite so the write does not
    read the files it replaces; replaying a batch gives the same rows.
    """
    ensure_checkpoint_dir(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("_range", F.floor(F.col("rental_id") / F.lit(id_range)).cast("long"))
        ranges = [r._range for r in changes.select("_range").distinct().collect()]
        if not ranges:
            return
        merged = changes
        if path_exists(spark, target):
            stored = spark.read.parquet(target).where(F.col("_range").isin(ranges))
            merged = stored.select(*RENTAL_COLUMNS, "_range").unionByName(changes.select(*RENTAL_COLUMNS, "_range"))
        merged = _newest_per_rental(merged).checkpoint(eager=True)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_range")
            .parquet(target)
        )

    writer = stream_table(spark, source, RENTAL_SCHEMA).writeStream.foreachBatch(process)
    run_available_now(writer, checkpoint)
    if not path_exists(spark, target):  # no change has arrived yet
        return spark.createDataFrame([], RENTAL_SCHEMA)
    return spark.read.parquet(target).select(*RENTAL_COLUMNS)


def _overwrite_each_trigger(target: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return process


def hourly_revenue_stream(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Revenue and payment count per UTC hour of payment_date, from the payment stream."""
    payments = stream_table(spark, source, PAYMENT_SCHEMA)
    hourly = payments.groupBy(F.window("payment_date", "1 hour")).agg(
        F.sum("amount").cast("decimal(15,2)").alias("revenue"), F.count(F.lit(1)).alias("payments")
    ).select(F.col("window.start").alias("window_start"), "revenue", "payments")
    writer = hourly.writeStream.outputMode("complete").foreachBatch(_overwrite_each_trigger(target))
    run_available_now(writer, checkpoint)
    return spark.read.parquet(target)


# A session continues while the next rental is at most 30 minutes after the
# previous one; Spark joins session windows that touch.
SESSION_GAP = "30 minutes"


def rental_sessions_stream(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Per-customer visits (session windows) with first and last rental time and count."""
    rentals = stream_table(spark, source, RENTAL_SCHEMA)
    sessions = rentals.groupBy("customer_id", F.session_window("rental_date", SESSION_GAP).alias("s")).agg(
        F.min("rental_date").alias("session_start"),
        F.max("rental_date").alias("session_end"),
        F.count(F.lit(1)).alias("rentals"),
    ).select("customer_id", "session_start", "session_end", "rentals")
    writer = sessions.writeStream.outputMode("complete").foreachBatch(_overwrite_each_trigger(target))
    run_available_now(writer, checkpoint)
    return spark.read.parquet(target)


# DuckDB statements of the final results over the whole tables
RENTAL_STREAM_MERGE_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS k FROM rental)
WHERE k = 1
"""

PAYMENT_STREAM_HOURLY_REVENUE_SQL = """
SELECT to_timestamp(FLOOR(epoch(payment_date) / 3600) * 3600) AS window_start,
       SUM(amount)::DECIMAL(15,2) AS revenue, COUNT(*)::BIGINT AS payments
FROM payment GROUP BY 1
"""

RENTAL_STREAM_SESSIONS_SQL = """
WITH o AS (SELECT customer_id, rental_date,
                  LAG(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date) AS prev FROM rental),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(rental_date) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY rental_date ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT customer_id, MIN(rental_date) AS session_start, MAX(rental_date) AS session_end, COUNT(*)::BIGINT AS rentals
FROM s GROUP BY customer_id, sid
"""
