"""Sales reports as jobs over a folder holding the ``sales_pages`` response log.

Record reports derive the staged table from the log in the same plan, with
the rules of the full-refresh staging job; over a written staged table, call
the functions in ``sales_reports`` on ``read_staged(...)`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.plans import sales_reports as sr
from salesflow.sources.tables import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_pages")


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return sr.staged_records(_log(spark, folder))


def extract_day_status(spark: SparkSession, folder: str) -> DataFrame:
    return sr.extract_day_status(_log(spark, folder))


def sales_page_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return sr.sales_page_quarantine(_log(spark, folder))


def api_retry_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sr.api_retry_summary(_log(spark, folder))


def late_landing_days(spark: SparkSession, folder: str) -> DataFrame:
    return sr.late_landing_days(_log(spark, folder))


def refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    return sr.refetch_changes(_log(spark, folder))


def daily_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sr.daily_sales_totals(_staged(spark, folder))


def sales_by_product_day(spark: SparkSession, folder: str) -> DataFrame:
    return sr.sales_by_product_day(_staged(spark, folder))


def duplicate_sales_records(spark: SparkSession, folder: str) -> DataFrame:
    return sr.duplicate_sales_records(_staged(spark, folder))


def purchase_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return sr.purchase_date_mismatch(_staged(spark, folder))


def client_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return sr.client_name_variants(_staged(spark, folder))


def top_clients_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return sr.top_clients_by_spend(_staged(spark, folder))


def client_first_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return sr.client_first_last_purchase(_staged(spark, folder))


def approx_distinct_clients_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return sr.approx_distinct_clients_per_day(_staged(spark, folder))


def price_quantiles_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return sr.price_quantiles_by_product(_staged(spark, folder))


def sales_running_total_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    return sr.sales_running_total_by_shop(_staged(spark, folder))


def shop_day_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sr.shop_day_sales_rollup(_staged(spark, folder))


def product_week_cube(spark: SparkSession, folder: str) -> DataFrame:
    return sr.product_week_cube(_staged(spark, folder))


def product_pairs_same_basket(spark: SparkSession, folder: str) -> DataFrame:
    return sr.product_pairs_same_basket(_staged(spark, folder))


def heavy_hitter_clients(spark: SparkSession, folder: str) -> DataFrame:
    return sr.heavy_hitter_clients(_staged(spark, folder))


def sales_restatement_history(spark: SparkSession, folder: str) -> DataFrame:
    return sr.sales_restatement_history(_log(spark, folder))
