"""Follow the paged sales API: ask for each shop-day until it succeeds, and never again after that.

What is still to be asked for is itself a stream: a folder of requests, one row per visit to a
shop-day. A batch asks the API, lands the pages of the visits that succeeded and puts a new
request into the folder for each that failed. The checkpoint remembers which requests were
served. A batch that is run again after a stop finds the responses it had already fetched and
makes no request twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.extract import ResponseLog
from salesflow.operators.sinks import path_exists
from salesflow.schema import RESPONSE_LOG_SCHEMA
from salesflow.streaming import run_available_now, stream_table

REQUESTS = "shop_id long, ds date, visit int"
PAGES = "shop_id long, page int, run_id long, body string, ds date, batch string"
VISITS = "shop_id long, ds date, visit int, status string"


def _once(df: Callable[[], DataFrame], path: str, *by: str) -> None:
    """Write a batch's table unless an earlier run of the batch completed it."""
    spark = SparkSession.getActiveSession()
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df().write.mode("overwrite").partitionBy(*by).parquet(path)


def follow_sales_api(spark: SparkSession, shop_days: DataFrame, ask: Callable[[DataFrame], DataFrame], work: str) -> DataFrame:
    """Visit the API for all ``shop_days`` (``shop_id, ds``) that are not finished; returns the pages landed so far.

    ``ask`` takes requests (``shop_id, ds, visit``; visits count from 1) and gives the response log
    of their visits. A visit succeeds as an extraction run does: page 1 is there, a later page ends the day and all bodies
    are JSON. A failed one is repeated in the next round; a shop-day for which ``ask`` gives no
    response at all is left open and not asked for again. Everything is kept under ``work``;
    calling again goes on from there and asks for shop-days that are new.
    """
    requests, visits = f"{work}/requests", f"{work}/visits"
    offered = shop_days.select("shop_id", "ds").distinct()
    rounds = 0
    if path_exists(spark, requests):
        known = spark.read.schema(REQUESTS).option("recursiveFileLookup", "true").parquet(requests)
        offered = offered.join(known, ["shop_id", "ds"], "left_anti")
    if not offered.isEmpty():
        offered.withColumn("visit", F.lit(1)).write.mode("append").parquet(f"{requests}/first")

    def serve(batch: DataFrame, batch_id: int) -> None:
        nonlocal rounds
        rounds += 1
        _once(lambda: ask(batch), f"{work}/responses/{batch_id}")
        responses = ResponseLog(spark.read.schema(RESPONSE_LOG_SCHEMA).parquet(f"{work}/responses/{batch_id}"))
        _once(lambda: responses.landed().select("shop_id", "ds", "page", "run_id", "body"), f"{work}/pages/batch={batch_id}", "ds")
        status = responses.latest().select("shop_id", "ds", "status")
        _once(lambda: batch.join(status, ["shop_id", "ds"]).select("shop_id", "ds", "visit", "status"), f"{visits}/{batch_id}")
        failed = spark.read.schema(VISITS).parquet(f"{visits}/{batch_id}").where("status <> 'ok'")
        if not failed.isEmpty():
            _once(lambda: failed.select("shop_id", "ds", (F.col("visit") + 1).alias("visit")), f"{requests}/after-{batch_id}")

    served = -1
    while served != rounds and path_exists(spark, requests):  # until a round had nothing to serve
        served = rounds
        stream = stream_table(spark, f"{requests}/*", REQUESTS)
        run_available_now(stream.writeStream.foreachBatch(serve), f"{work}/checkpoint")
    if not path_exists(spark, f"{work}/pages"):
        return spark.createDataFrame([], PAGES).select("shop_id", "ds", "page", "run_id", "body")
    return spark.read.schema(PAGES).parquet(f"{work}/pages").select("shop_id", "ds", "page", "run_id", "body")


def open_shop_days(spark: SparkSession, work: str) -> DataFrame:
    """Shop-days that no visit finished yet: ``shop_id, ds, visits, status`` of the last visit."""
    visits = spark.read.schema(VISITS).option("recursiveFileLookup", "true").parquet(f"{work}/visits")
    last = visits.groupBy("shop_id", "ds").agg(F.max("visit").alias("visits"), F.max_by("status", "visit").alias("status"))
    return last.where("status <> 'ok'")
