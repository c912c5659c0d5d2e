"""Extraction from the replayed API, and the account of what each run did to the staged table."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pytest

from oracle import assert_same
from salesflow.plans import load_jobs, loads
from salesflow.plans.sales_sql import SALES_LOAD_LEDGER_SQL
from salesflow.schema import RESPONSE_LOG_SCHEMA
from salesflow.sources.replayed_api import latest_runs_of, replay_sales_api
from table_folders import data_dir

PAGE = '[{"client": "Ann", "purchase_date": "2024-03-15", "product": "Lamp", "price": 7}]'
DAY = dt.date(2024, 3, 15)


def logged(spark, *responses):
    """Made-up responses ``(run_id, page, attempt, status)`` of one shop-day; successful pages hold one sale."""
    at = dt.datetime(2024, 3, 20)
    rows = [(1, DAY, page, attempt, status, at, PAGE if status == 200 else None, run) for run, page, attempt, status in responses]
    return spark.createDataFrame(rows, RESPONSE_LOG_SCHEMA)


def requests(log):
    return sorted((r.page, r.attempt, r.http_status) for r in log.collect())


@pytest.mark.parametrize("responses, expected", [
    # the latest run answers; a copy of a response is one response
    ([(1, 1, 1, 500), (2, 1, 1, 200), (2, 1, 1, 200), (2, 2, 1, 404)], [(1, 1, 200), (2, 1, 404)]),
    ([(1, 1, 1, 503), (1, 1, 2, 200), (1, 2, 1, 404)], [(1, 1, 503), (1, 2, 200), (2, 1, 404)]),
    # a second failure ends the shop-day, further pages are not asked for
    ([(1, 1, 1, 429), (1, 1, 2, 500), (1, 1, 3, 200), (1, 2, 1, 404)], [(1, 1, 429), (1, 2, 500)]),
    ([(1, 1, 1, 403), (1, 1, 2, 200)], [(1, 1, 403)]),
    # no response left is a network error, asked once more
    ([(1, 1, 1, 200)], [(1, 1, 200), (2, 1, None), (2, 2, None)]),
    ([(1, 1, 2, 500)], [(1, 1, 500), (1, 2, None)]),
])
def test_requests_and_retries(spark, responses, expected):
    asked = replay_sales_api(latest_runs_of(logged(spark, *responses)), token="made-up", retry_wait=0)
    key = lambda r: (r[0], r[1])
    assert sorted(((r.page, r.attempt, r.http_status) for r in asked.collect()), key=key) == expected


def test_log_and_report(spark, scratch):
    log_dir = f"{scratch}/log"
    with pytest.raises(PermissionError):
        replay_sales_api(logged(spark, (1, 1, 1, 200)), token="")
    good = loads.log_api_responses(replay_sales_api(logged(spark, (1, 1, 1, 200), (1, 2, 1, 404)), token="made-up"), log_dir)
    assert good.rejected.count() == 0
    failed = loads.log_api_responses(replay_sales_api(logged(spark, (1, 1, 1, 500)), token="made-up", retry_wait=0), log_dir)
    assert [(r.page, r.http_status) for r in failed.rejected.collect()] == [(1, None)]
    assert loads.read_response_log(spark, log_dir).count() == 4 and os.path.isdir(f"{log_dir}/ds=2024-03-15")


def test_whole_log_is_asked_for_again(spark):
    folder = data_dir("sf0.01")
    got = load_jobs.sales_api_live_extract(spark, folder).toPandas()
    log = pd.read_parquet(f"{folder}/sales_pages.parquet")
    answers = defaultdict(list)
    latest = log.groupby(["shop_id", "ds"]).run_id.transform("max")
    once = log[log.run_id == latest].drop_duplicates(["run_id", "page", "attempt"])
    for r in once.sort_values("attempt").itertuples():
        answers[r.shop_id, r.ds, r.page].append((r.http_status, r.body))
    expected = []
    for shop, ds in set(zip(log.shop_id, log.ds)):
        page, status = 1, 200
        while status == 200:
            for attempt in (1, 2):
                left = answers[shop, ds, page]
                status, body = left.pop(0) if left else (None, None)
                expected.append((shop, ds, page, attempt, status, body))
                if status is not None and status != 429 and status < 500:
                    break
            page += 1
    plain = lambda v: None if pd.isna(v) else v
    rows = [(r.shop_id, r.ds, r.page, r.attempt, plain(r.http_status), plain(r.body)) for r in got.itertuples()]
    order = lambda row: row[:4]
    assert sorted(rows, key=order) == sorted(expected, key=order)
    per_day = got.groupby(["shop_id", "ds"]).run_id
    assert (per_day.nunique() == 1).all() and got.run_id.nunique() == per_day.ngroups and not set(got.run_id) & set(log.run_id)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_matches_sql(spark, scale):
    folder = data_dir(scale)
    ledger = load_jobs.sales_load_ledger(spark, folder)
    assert assert_same(ledger, folder, SALES_LOAD_LEDGER_SQL) > 0
    kept = ledger.selectExpr("sum(rows_added - rows_removed)").first()[0]
    assert kept == load_jobs.sales_full_refresh(spark, folder).count()


def test_refused_run_clears_its_day(spark, scratch):
    stg = f"{scratch}/stg"
    good = [(1, 1, 1, 200), (1, 2, 1, 200), (1, 3, 1, 404)]
    assert loads.load_with_ledger(logged(spark, *good), stg).first().rows_added == 2
    assert loads.read_staged(spark, stg).count() == 2
    ledger = loads.load_with_ledger(logged(spark, *good, (2, 1, 1, 200), (2, 3, 1, 404), (3, 1, 1, None)), stg).orderBy("run_id")
    assert [tuple(r)[3:] for r in ledger.collect()] == [
        ("staged", None, None, 0, 2), ("incomplete", 2, None, 2, 0), ("http_error", 1, None, 0, 0)]
    assert loads.read_staged(spark, stg).count() == 0


def test_corrected_day_leaves_the_quarantine(spark, scratch):
    broken = logged(spark, (1, 1, 1, 200), (1, 2, 1, 404)).replace(PAGE, "[7]", "body")
    assert loads.write_quarantine(broken, f"{scratch}/q").count() == 1
    assert loads.write_quarantine(broken.union(logged(spark, (2, 1, 1, 200), (2, 2, 1, 404))), f"{scratch}/q").count() == 0


def test_backfill_keeps_its_report(spark, scratch):
    log = logged(spark, (1, 1, 1, 500))
    loads.sales_backfill(log, "2024-03-15", "2024-03-16", f"{scratch}/raw", f"{scratch}/stg")
    kept = spark.read.parquet(f"{scratch}/stg.not_loaded").orderBy("ds").collect()
    assert [(r.ds.day, r.run_id, r.status) for r in kept] == [(15, 1, "failed_500"), (16, None, "no_responses")]
