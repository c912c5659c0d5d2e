"""Load jobs of the sales feed: extract to the raw zone, stage to Avro, backfill, refresh.

All jobs read the response log (or a raw zone) and write with Spark; the only
values brought to the driver are dates and counts for argument checks.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.record_rules import accept_repeated_keys
from salesflow.operators.conform import explode_records, page_problems
from salesflow.operators.extract import ResponseLog
from salesflow.operators.sinks import (
    path_exists,
    read_raw_pages,
    read_staged,
    staged_days,
    store_report,
    write_days,
    write_raw_pages,
    write_staged,
)
from salesflow.schema import RESPONSE_LOG_SCHEMA
from salesflow.session import written


@dataclass
class LoadResult:
    """What a load job wrote and what it refused."""

    rows: DataFrame  # the target's rows for the days the job covered
    rejected: DataFrame  # shop-days (or days) not loaded, with a reason; kept in ``<target>.refused``
    runs: DataFrame | None = None  # after an extraction: the verdict on each shop-day's latest run


def _check_paths(*paths: str) -> None:
    for p in paths:
        if not p:
            raise ValueError("source and target paths are required")
    norm = [p.rstrip("/") + "/" for p in paths]
    for i, a in enumerate(norm):
        for b in norm[i + 1:]:
            if a.startswith(b) or b.startswith(a):
                raise ValueError(f"paths overlap: {a} and {b}")


def _check_token(token_env: str | None) -> None:
    if token_env is not None and not os.environ.get(token_env):
        raise PermissionError(f"API token variable {token_env} is unset or empty")


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def extract_to_raw(
    log: DataFrame,
    raw_dir: str,
    days: list | None = None,
    token_env: str | None = None,
) -> LoadResult:
    """Land every successful shop-day's pages, unchanged, in the raw zone.

    Each shop-day is evaluated on its latest run. Failed shop-days land nothing and
    are returned in ``rejected`` with their status; other days still land. With
    ``days``, only those days are extracted and only their partitions replaced.
    """
    _check_token(token_env)
    rl = ResponseLog(_only_days(log, days))
    covered = [_as_date(d) for d in days] if days is not None else [r.ds for r in log.select("ds").distinct().collect()]
    latest = written(rl.latest(), "latest-runs")
    write_raw_pages(rl.landed(latest).select("shop_id", "ds", "page", "body"), raw_dir, replace="days", days=covered)
    rejected = latest.where(F.col("status") != "ok").select("shop_id", "ds", "run_id", "status")
    landed = read_raw_pages(log.sparkSession, raw_dir)
    return LoadResult(rows=_only_days(landed, days), rejected=store_report(rejected, raw_dir), runs=latest)


def _only_days(df: DataFrame, days: list | None) -> DataFrame:
    if days is None:
        return df
    wanted = [_as_date(d) for d in days]
    return df.where(F.col("ds").isin(wanted))


def stage_raw(spark: SparkSession, raw_dir: str, stg_dir: str, days: list | None = None, replace: str = "days") -> LoadResult:
    """Stage landed pages to Avro: a shop-day is staged only when all its pages conform.

    ``rejected`` lists every failing page or element of the non-conforming
    shop-days with page, position, reason and field.
    """
    accept_repeated_keys(spark)
    covered = [_as_date(d) for d in days] if days is not None else [r.ds for r in staged_days(spark, raw_dir).collect()]
    pages = _only_days(read_raw_pages(spark, raw_dir), days)
    problems = written(page_problems(pages), "page-problems")
    bad_days = problems.select("shop_id", "ds").dropDuplicates()
    good_pages = pages.join(bad_days, ["shop_id", "ds"], "left_anti")
    write_staged(explode_records(good_pages), stg_dir, replace=replace, days=covered)
    return LoadResult(rows=_only_days(read_staged(spark, stg_dir), days), rejected=store_report(problems, stg_dir))


def daily_sales_load(
    log: DataFrame, ds, raw_dir: str, stg_dir: str, token_env: str | None = None
) -> LoadResult:
    """Extract one day for all shops, then stage it, replacing only partition ``ds``."""
    _check_paths(raw_dir, stg_dir)
    day = _as_date(ds)
    extract_to_raw(log, raw_dir, days=[day], token_env=token_env)
    return stage_raw(log.sparkSession, raw_dir, stg_dir, days=[day])


def sales_backfill(
    log: DataFrame, start, end, raw_dir: str, stg_dir: str, token_env: str | None = None
) -> LoadResult:
    """Load every day of ``[start, end]`` that the staged zone does not hold yet.

    Days already staged are left exactly as they are. ``rejected`` lists the
    range's days that are still not staged after the run, with what became of each shop's
    latest run; it is kept in ``<stg_dir>.not_loaded``.
    """
    _check_paths(raw_dir, stg_dir)
    lo, hi = _as_date(start), _as_date(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    spark = log.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("ds"))
    present = staged_days(spark, stg_dir)
    missing = [r.ds for r in calendar.join(present, "ds", "left_anti").collect()]
    if missing:
        latest = extract_to_raw(log, raw_dir, days=missing, token_env=token_env).runs
        stage_raw(spark, raw_dir, stg_dir, days=missing)
    else:
        latest = ResponseLog(_only_days(log, missing)).latest()
    staged = read_staged(spark, stg_dir)
    in_range = staged.where(F.col("ds").between(F.lit(lo), F.lit(hi)))
    still_missing = calendar.join(staged_days(spark, stg_dir), "ds", "left_anti")
    # the failed runs of a day, or one row that says that nothing came for it
    reason = F.when(F.col("run_id").isNull(), "no_responses").when(F.col("status") == "ok", "not_conforming").otherwise(F.col("status"))
    not_loaded = still_missing.join(latest, "ds", "left").select("ds", "shop_id", "run_id", reason.alias("status"))
    return LoadResult(rows=in_range, rejected=store_report(not_loaded, stg_dir, "not_loaded"))


def write_quarantine(log: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write every failing landed page or element, partitioned by ds, replacing all days of ``log``.

    A day that has been corrected leaves the quarantine.
    """
    problems = page_problems(ResponseLog(log).landed())
    days = [r.ds for r in log.select("ds").distinct().collect()]
    write_days(problems.hint("rebalance", "ds"), quarantine_dir, days)
    return log.sparkSession.read.schema(problems.schema).parquet(quarantine_dir).select(*problems.columns)


def sales_full_refresh(log: DataFrame, stg_dir: str) -> LoadResult:
    """Rebuild the whole staged zone from the log, replacing everything under ``stg_dir``.

    Only shop-days whose latest run succeeded and whose pages all conform are
    written; the others are reported in ``rejected``. The new table is built
    completely beside the target and put in its place by rename, so a failure at
    any point leaves the previous table whole.
    """
    rl = ResponseLog(log)
    write_staged(explode_records(rl.staged_pages()), stg_dir, replace="all")
    refused = rl.latest().where(~F.col("conforming")).select("shop_id", "ds", "run_id", "status")
    return LoadResult(rows=read_staged(log.sparkSession, stg_dir), rejected=store_report(refused, stg_dir))


MERGED_COLUMNS = ["shop_id", "ds", "page", "position", "run_id", "client", "purchase_date", "product", "price"]


def merge_runs(log: DataFrame, target: str) -> DataFrame:
    """Merge the extraction runs of ``log`` into the table at ``target``, keyed by shop_id and ds.

    A run that succeeded and conforms replaces its shop-day's rows, with none if it sent none; a failing
    run leaves them. ``<target>.runs`` keeps which run each shop-day stands for, so a run that is logged
    late doesn't replace a newer one, and merging a log again changes nothing. ``log`` holds all
    responses of its runs. Only the days that gain a run are rewritten. Returns the whole table.
    """
    spark, target = log.sparkSession, target.rstrip("/")
    runs_dir, shop_day = f"{target}.runs", ["shop_id", "ds"]
    pages = written(ResponseLog(log).newest_conforming_pages().select("shop_id", "ds", "page", "run_id", "body"), "runs-to-merge")
    standing = "shop_id long, run_id long, ds date"
    known = spark.read.schema(standing).parquet(runs_dir) if path_exists(spark, runs_dir) else spark.createDataFrame([], standing)
    held = known.withColumnRenamed("run_id", "held_run")
    new = pages.select(*shop_day, "run_id").dropDuplicates().join(held, shop_day, "left")
    new = written(new.where(F.col("held_run").isNull() | (F.col("run_id") > F.col("held_run"))).drop("held_run"), "new-runs")
    days = [r.ds for r in new.select("ds").distinct().collect()]
    rows = explode_records(pages.join(new, [*shop_day, "run_id"], "left_semi"), keep=("shop_id", "ds", "page", "run_id")).select(*MERGED_COLUMNS)
    if path_exists(spark, target):
        stored = _only_days(spark.read.schema(rows.schema).parquet(target), days).select(*MERGED_COLUMNS)
        rows = rows.unionByName(stored.join(new, shop_day, "left_anti"))
    kept = _only_days(known, days).join(new, shop_day, "left_anti").unionByName(new)
    # what is kept of a day is written aside before the day's files are replaced; the runs follow
    # their rows, so a merge that stopped half way is simply done again
    rows, kept = written(rows, "merged-rows"), written(kept, "merged-runs")
    write_days(rows.hint("rebalance", "ds"), target, days)
    write_days(kept.hint("rebalance", "ds"), runs_dir, days)
    return spark.read.schema(rows.schema).parquet(target).select(*MERGED_COLUMNS)


def log_api_responses(responses: DataFrame, log_dir: str) -> LoadResult:
    """Append the responses of an API extraction to the response log, partitioned by ds.

    ``responses`` comes from ``read_sales_api`` or ``replay_sales_api``. Its requests are made once and
    kept before anything is appended, so a failed append costs no further requests. ``rejected``
    lists the shop-days that failed, with the last status they got (null: no response).
    """
    fetched = written(responses.select(*RESPONSE_LOG_SCHEMA.fieldNames()), "api-responses")
    fetched.hint("rebalance", "ds").write.mode("append").partitionBy("ds").parquet(log_dir)
    last = F.max_by(F.struct("page", "attempt", "http_status"), F.struct("page", "attempt"))
    ended = fetched.groupBy("shop_id", "ds", "run_id").agg(last.alias("last"))
    succeeded = F.col("last.http_status").eqNullSafe(404) & (F.col("last.page") > 1)
    failed = ended.where(~succeeded).select("shop_id", "ds", "run_id", "last.page", "last.http_status")
    return LoadResult(rows=fetched, rejected=store_report(failed, log_dir))


def read_response_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.schema(RESPONSE_LOG_SCHEMA).parquet(log_dir).select(*RESPONSE_LOG_SCHEMA.fieldNames())


def run_ledger(log: DataFrame) -> DataFrame:
    """What each extraction run did to the staged table, if runs are applied in the order of their ids.

    ``shop_id, ds, run_id, outcome, page, position, rows_removed, rows_added``. ``outcome`` is the first that holds: the
    run asked no further page (``incomplete``), found ``no_data``, ended in an ``http_error``, sent ``bad_json`` or a
    ``bad_record``, or was ``staged``. ``page`` and ``position`` say where. A run replaces its shop-day's rows, with
    none if it was refused.
    """
    facts = ResponseLog(log).facts.where(F.col("page") >= 1).drop("body")
    run = Window.partitionBy("shop_id", "ds", "run_id")
    # pages are distinct and start at 1: the first that is out of line follows a page that was not logged
    placed = facts.withColumn("place", F.row_number().over(run.orderBy("page")))
    stop = F.least(F.min(F.when(F.col("page") != F.col("place"), F.col("place"))), F.min(F.when(~F.col("is_200"), F.col("page"))), F.max("page") + 1)
    ends = placed.groupBy("shop_id", "ds", "run_id").agg(stop.alias("stop"))
    before = F.col("page") < F.col("stop")
    sent_badly = before & ~F.col("conforms")
    judged = facts.join(ends, ["shop_id", "ds", "run_id"]).groupBy("shop_id", "ds", "run_id", "stop").agg(
        F.bool_or(F.col("page") == F.col("stop")).alias("logged"),
        F.max(F.when(F.col("page") == F.col("stop"), F.col("http_status"))).alias("status"),
        F.min(F.when(before & ~F.col("parses"), F.col("page"))).alias("unparsed"),
        F.min(F.when(sent_badly, F.struct("page", "first_problem"))).alias("problem"),
        F.coalesce(F.sum(F.when(before, F.col("n_records"))), F.lit(0)).alias("records"),
    )
    outcome = (
        F.when(~F.col("logged"), "incomplete")
        .when(F.col("status").eqNullSafe(404) & (F.col("stop") == 1), "no_data")
        .when(~F.col("status").eqNullSafe(404), "http_error")
        .when(F.col("unparsed").isNotNull(), "bad_json")
        .when(F.col("problem").isNotNull(), "bad_record")
        .otherwise("staged")
    )
    named = judged.withColumn("outcome", outcome)
    is_a = lambda name: F.col("outcome") == name
    page = F.when(is_a("bad_json"), F.col("unparsed")).when(is_a("bad_record"), F.col("problem.page")).when(~is_a("staged"), F.col("stop"))
    added = F.when(is_a("staged"), F.col("records")).otherwise(0).cast("long")
    history = Window.partitionBy("shop_id", "ds").orderBy("run_id")
    return named.withColumn("rows_added", added).select(
        "shop_id", "ds", "run_id", "outcome", page.cast("int").alias("page"), F.when(is_a("bad_record"), F.col("problem.first_problem")).alias("position"),
        F.lag("rows_added", 1, 0).over(history).alias("rows_removed"), "rows_added",
    )


def load_with_ledger(log: DataFrame, stg_dir: str) -> DataFrame:
    """Stage every day of ``log`` and keep the account of its runs in ``<stg_dir>.ledger``.

    ``log`` holds all responses for its days. Their staged rows and ledger rows are replaced, those of
    other days stay. Returns the ledger of these days.
    """
    spark, ledger_dir = log.sparkSession, f"{stg_dir.rstrip('/')}.ledger"
    days = [r.ds for r in log.select("ds").distinct().collect()]
    write_staged(explode_records(ResponseLog(log).staged_pages()), stg_dir, replace="days", days=days)
    ledger = run_ledger(log)
    write_days(ledger.hint("rebalance", "ds"), ledger_dir, days)
    kept = spark.read.schema(ledger.schema).parquet(ledger_dir).select(*ledger.columns)
    return _only_days(kept, days)
