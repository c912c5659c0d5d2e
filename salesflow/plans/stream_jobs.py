"""Streaming jobs run over a folder of tables: each table file is read as a
stream, and targets and checkpoints go under the session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.session import new_work_dir
from salesflow.sources.replayed_api import replay_sales_api
from salesflow.sources.tables import read_table, stream_source
from salesflow.streaming import api_follow, rental_stream, sales_stream


def sales_log_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "dedup-stream")
    return sales_stream.dedup_log_stream(spark, stream_source(folder, "sales_pages"), f"{work}/log", f"{work}/checkpoint")


def incremental_sales_stage(spark: SparkSession, folder: str) -> DataFrame:
    return sales_stream.incremental_stage(spark, stream_source(folder, "sales_pages"), new_work_dir(spark, "stage-stream"))


def sales_stream_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sales_stream.day_totals_stream(spark, stream_source(folder, "sales_pages"), new_work_dir(spark, "totals-stream"))


def rental_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "rental-merge")
    return rental_stream.merge_rental_changes(spark, stream_source(folder, "rental"), f"{work}/current", f"{work}/checkpoint")


def payment_stream_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "hourly-revenue")
    return rental_stream.hourly_revenue_stream(spark, stream_source(folder, "payment"), f"{work}/hourly", f"{work}/checkpoint")


def rental_stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "sessions")
    return rental_stream.rental_sessions_stream(spark, stream_source(folder, "rental"), f"{work}/sessions", f"{work}/checkpoint")


def sales_api_follow(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the API for every shop-day of the log; the n-th visit is answered by its n-th run."""
    log = read_table(spark, folder, "sales_pages")
    runs = log.select("shop_id", "ds", "run_id").distinct()
    runs = runs.withColumn("visit", F.row_number().over(Window.partitionBy("shop_id", "ds").orderBy("run_id")))

    def ask(requests: DataFrame) -> DataFrame:
        answering = requests.join(runs, ["shop_id", "ds", "visit"]).select("run_id")
        return replay_sales_api(log.join(answering, "run_id", "left_semi"), token="replay", retry_wait=0, new_runs=False)

    return api_follow.follow_sales_api(spark, runs, ask, new_work_dir(spark, "api-follow"))
