"""Load jobs run end to end over a folder of tables, writing under the session's
checkpoint root (``spark.checkpoint.dir``) and returning what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.plans import loads
from salesflow.plans.erasure import erase_client
from salesflow.session import new_work_dir
from salesflow.sources.replayed_api import latest_runs_of, replay_sales_api
from salesflow.sources.tables import read_table

DAILY_LOAD_DAY = "2024-03-15"
BACKFILL_START = "2024-03-01"
BACKFILL_END = "2024-04-30"
ERASED_CLIENT = "Counter Walk-In"


def _log(spark, folder):
    return read_table(spark, folder, "sales_pages")


def sales_api_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Land every successful shop-day of the log in a fresh raw zone and read it back."""
    raw = new_work_dir(spark, "raw")
    return loads.extract_to_raw(_log(spark, folder), raw).rows


def daily_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load 2024-03-15 into a fresh raw and staged zone and read that day back."""
    work = new_work_dir(spark, "daily")
    res = loads.daily_sales_load(_log(spark, folder), DAILY_LOAD_DAY, f"{work}/raw", f"{work}/stg")
    return res.rows


def sales_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill 2024-03-01..2024-04-30 into a fresh staged zone and read it back."""
    work = new_work_dir(spark, "backfill")
    res = loads.sales_backfill(_log(spark, folder), BACKFILL_START, BACKFILL_END, f"{work}/raw", f"{work}/stg")
    return res.rows


def sales_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a fresh staged zone from the whole log and read it back."""
    work = new_work_dir(spark, "refresh")
    return loads.sales_full_refresh(_log(spark, folder), f"{work}/stg").rows


def sales_page_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table of the whole log to a fresh folder and read it back."""
    return loads.write_quarantine(_log(spark, folder), f"{new_work_dir(spark, 'quarantine')}/quarantine")


def raw_zone_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Land the log's successful days in a fresh raw zone, then rebuild the staged table
    from the raw zone alone, as a replay after a rule change would."""
    work = new_work_dir(spark, "replay")
    loads.extract_to_raw(_log(spark, folder), f"{work}/raw")
    return loads.stage_raw(spark, f"{work}/raw", f"{work}/stg", replace="all").rows


def sales_api_live_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Ask the API for 2024-03-01..2024-04-30 again, answered from the log, and write a fresh response log.

    The replayed API takes any token and needs no waiting time before a retry.
    """
    log_dir = f"{new_work_dir(spark, 'api-log')}/log"
    asked = _log(spark, folder).where(F.col("ds").between(BACKFILL_START, BACKFILL_END))
    loads.log_api_responses(replay_sales_api(latest_runs_of(asked), token="replay", retry_wait=0), log_dir)
    return loads.read_response_log(spark, log_dir)


def sales_load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the whole log into a fresh zone and return the ledger kept beside it."""
    return loads.load_with_ledger(_log(spark, folder), f"{new_work_dir(spark, 'ledger')}/stg")


def client_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a fresh raw and staged zone, erase ``Counter Walk-In`` from both and read the staged one back."""
    work = new_work_dir(spark, "erasure")
    loads.extract_to_raw(_log(spark, folder), f"{work}/raw")
    loads.sales_full_refresh(_log(spark, folder), f"{work}/stg")
    return erase_client(spark, f"{work}/raw", f"{work}/stg", ERASED_CLIENT).rows


def sales_day_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every run of the log into a fresh table and read it back."""
    return loads.merge_runs(_log(spark, folder), f"{new_work_dir(spark, 'merge')}/sales")
