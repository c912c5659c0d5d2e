"""Load jobs write and read back: raw zone, Avro staging, daily replace, backfill, refresh."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import sales_oracle as O
from table_folders import data_dir
from salesflow.operators.conform import page_problems
from salesflow.operators.sinks import AVRO_FORMAT, read_raw_pages
from salesflow.operators import sinks
from salesflow.plans import loads


@pytest.fixture(scope="module")
def log(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/sales_pages.parquet")


@pytest.fixture(scope="module")
def expected():
    return sorted(O.staged(pd.read_parquet(f"{data_dir('sf0.01')}/sales_pages.parquet")))


def test_extract_lands_pages_unchanged(spark, log, scratch):
    res = loads.extract_to_raw(log, f"{scratch}/raw")
    pdf = pd.read_parquet(f"{data_dir('sf0.01')}/sales_pages.parquet")
    runs = O.final_pages(pdf)
    want = set()
    meta = pdf.groupby("run_id").agg(shop_id=("shop_id", "first"), ds=("ds", "first"))
    for (shop, ds), run_id in meta.reset_index().groupby(["shop_id", "ds"]).run_id.max().items():
        status, m = O.run_verdict(runs[run_id])
        if status == "ok":
            want |= {(shop, ds, p, runs[run_id][p].body) for p in range(1, m + 1)}
    got = {tuple(r) for r in read_raw_pages(spark, f"{scratch}/raw").collect()}
    assert got == want
    assert os.path.isdir(f"{scratch}/raw/ds=2024-03-15")


def test_missing_token_is_rejected_before_any_write(log, scratch, monkeypatch):
    monkeypatch.delenv("SALES_API_TOKEN_FOR_TEST", raising=False)
    with pytest.raises(PermissionError):
        loads.extract_to_raw(log, f"{scratch}/raw", token_env="SALES_API_TOKEN_FOR_TEST")
    assert not os.path.exists(f"{scratch}/raw")


def test_daily_load_replaces_only_its_day(spark, log, expected, scratch):
    day = dt.date(2024, 3, 15)
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    other = loads.daily_sales_load(log, "2024-03-16", raw, stg).rows.collect()
    first = loads.daily_sales_load(log, day, raw, stg)
    rows = sorted(tuple(r) for r in first.rows.collect())
    assert rows == [r for r in expected if r[1] == day]
    again = sorted(tuple(r) for r in loads.daily_sales_load(log, day, raw, stg).rows.collect())
    assert again == rows
    kept = loads.read_staged(spark, stg).where("ds = date'2024-03-16'").collect()
    assert sorted(map(tuple, kept)) == sorted(map(tuple, other))


def test_avro_header_has_non_null_record(spark, log, scratch):
    loads.daily_sales_load(log, "2024-03-15", f"{scratch}/raw", f"{scratch}/stg")
    files = glob.glob(f"{scratch}/stg/ds=2024-03-15/*.avro")
    assert files
    with open(files[0], "rb") as fh:
        head = fh.read(4096)
    start = head.index(b'{"type":"record"')
    depth, end = 0, start
    for i in range(start, len(head)):
        depth += {ord("{"): 1, ord("}"): -1}.get(head[i], 0)
        if depth == 0:
            end = i + 1
            break
    schema = json.loads(head[start:end])
    assert schema["name"] == "SalesRecord"
    assert all(not isinstance(f["type"], list) for f in schema["fields"])
    assert [f["name"] for f in schema["fields"]][:4] == ["client", "purchase_date", "product", "price"]


def test_backfill_loads_missing_days_and_keeps_present_ones(spark, log, expected, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    loads.daily_sales_load(log, "2024-03-15", raw, stg)
    marker = loads.read_staged(spark, stg).where("ds = date'2024-03-15'").limit(1).collect()
    res = loads.sales_backfill(log, "2024-03-01", "2024-04-30", raw, stg)
    assert sorted(tuple(r) for r in res.rows.collect()) == expected
    assert loads.read_staged(spark, stg).where("ds = date'2024-03-15'").limit(1).collect() == marker
    again = loads.sales_backfill(log, "2024-03-01", "2024-04-30", raw, stg)
    assert sorted(tuple(r) for r in again.rows.collect()) == expected
    with pytest.raises(ValueError):
        loads.sales_backfill(log, "2024-04-30", "2024-03-01", raw, stg)


def test_backfill_reads_each_body_once_to_check_and_once_to_land(spark, scratch):
    rows = run_rows(1, 200, 200, 404) + run_rows(2, 200, 500, day=16) + run_rows(3, 200, 404, day=17, body='[{"client": 1}]')
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        read.add(1)
        return body

    log = spark.createDataFrame(rows, LOG_SCHEMA).withColumn("body", counted("body"))
    res = loads.sales_backfill(log, "2024-03-15", "2024-03-18", f"{scratch}/raw", f"{scratch}/stg")
    assert read.value == 2 * len(rows)
    assert [(r.ds.day, r.page, r.client) for r in res.rows.orderBy("page").collect()] == [(15, 1, "Ann"), (15, 2, "Ann")]
    assert sorted((r.ds.day, r.shop_id, r.run_id, r.status) for r in res.rejected.collect()) == [
        (16, 1, 2, "failed_500"), (17, 1, 3, "not_conforming"), (18, None, None, "no_responses")]
    assert loads.sales_backfill(log, "2024-03-15", "2024-03-15", f"{scratch}/raw", f"{scratch}/stg").rejected.count() == 0


def test_page_problems_take_one_pass(spark):
    bodies = [PAGE, "[]", None, "", '{"client": "Ann"}', PAGE + "]", PAGE[:-1] + ', null, {"client": null}]']
    pages = spark.createDataFrame([(1, dt.date(2024, 3, 15), page, body) for page, body in enumerate(bodies)] * 2, "shop_id long, ds date, page int, body string")
    problems = page_problems(pages)
    wanted = [(page, None, "not_array", None) for page in (2, 3, 4, 5)] + [(6, 1, "not_object", None), (6, 2, "null_field", "client")]
    assert sorted(map(str, (tuple(r)[2:] for r in problems.collect()))) == sorted(map(str, wanted * 2))  # repeated pages count again
    assert problems._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_full_refresh_replaces_everything(spark, log, expected, scratch):
    stg = f"{scratch}/stg"
    stale = spark.createDataFrame(
        [("x", "x", "x", 1, 1, 1, 0, dt.date(2020, 1, 1))],
        "client string, purchase_date string, product string, price int, shop_id long, page int, position int, ds date",
    )
    stale.write.format(AVRO_FORMAT).partitionBy("ds").save(stg)
    res = loads.sales_full_refresh(log, stg)
    assert sorted(tuple(r) for r in res.rows.collect()) == expected
    res2 = loads.sales_full_refresh(log, stg)
    assert sorted(tuple(r) for r in res2.rows.collect()) == expected


def test_paths_are_checked(log, scratch):
    with pytest.raises(ValueError):
        loads.daily_sales_load(log, "2024-03-15", f"{scratch}/a", f"{scratch}/a/stg")
    with pytest.raises(ValueError):
        loads.daily_sales_load(log, "2024-03-15", "", f"{scratch}/b")


def test_failed_full_refresh_keeps_previous_table(spark, log, expected, scratch):
    stg = f"{scratch}/stg"
    loads.sales_full_refresh(log, stg)
    failure = F.raise_error(F.lit("failure injected by the test")).cast("string")
    broken = log.withColumn("body", F.when(F.col("page") > 0, failure).otherwise(F.col("body")))
    with pytest.raises(Exception):
        loads.sales_full_refresh(broken, stg)
    assert sorted(tuple(r) for r in loads.read_staged(spark, stg).collect()) == expected


PAGE = '[{"client": "Ann", "purchase_date": "2024-03-15", "product": "Lamp", "price": 7}]'
LOG_SCHEMA = "shop_id long, ds date, page int, attempt int, http_status int, fetched_at timestamp, body string, run_id long"


def run_rows(run_id: int, *statuses: int, body: str = PAGE, day: int = 15) -> list[tuple]:
    """Responses of one made-up run."""
    return [(1, dt.date(2024, 3, day), page, 1, status, dt.datetime(2024, 3, 20), body, run_id) for page, status in enumerate(statuses, 1)]


def test_a_day_that_fails_later_is_emptied(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    good = run_rows(1, 200, 404) + run_rows(2, 200, 404, day=16)
    loads.extract_to_raw(spark.createDataFrame(good, LOG_SCHEMA), raw)
    assert loads.stage_raw(spark, raw, stg).rows.count() == 2
    failing = spark.createDataFrame(good + run_rows(3, 200, 500), LOG_SCHEMA)
    assert loads.daily_sales_load(failing, "2024-03-15", raw, stg).rows.count() == 0
    assert [r.ds.day for r in loads.read_staged(spark, stg).collect()] == [16]
    reported = spark.read.parquet(f"{raw}.refused").collect()
    assert [(r.ds.day, r.run_id, r.status) for r in reported] == [(15, 3, "failed_500")]


def test_failed_swap_keeps_the_table(spark, scratch, monkeypatch):
    stg = f"{scratch}/stg"
    log = spark.createDataFrame(run_rows(1, 200, 404), LOG_SCHEMA)
    loads.sales_full_refresh(log, stg)
    real = sinks._file_system

    class Stubborn:
        """A file system on which the new table cannot be moved."""

        def __init__(self, fs):
            self.fs = fs

        def rename(self, a, b):
            return False if ".new-" in a.toString() else self.fs.rename(a, b)

        def __getattr__(self, name):
            return getattr(self.fs, name)

    monkeypatch.setattr(sinks, "_file_system", lambda spark, path: (Stubborn(real(spark, path)[0]), real(spark, path)[1]))
    with pytest.raises(OSError):
        loads.sales_full_refresh(spark.createDataFrame(run_rows(2, 200, 200, 404), LOG_SCHEMA), stg)
    assert loads.read_staged(spark, stg).count() == 1


def test_quarantine_of_a_clean_feed(spark, scratch):
    log = spark.createDataFrame(run_rows(1, 200, 404), LOG_SCHEMA)
    assert loads.write_quarantine(log, f"{scratch}/quarantine").count() == 0


@pytest.mark.parametrize("body, status", [(PAGE + "[2]", "bad_json"), (PAGE[:-2] + ', "price": 8}]', "ok"), ("", "bad_json"), ("[]]", "bad_json")])
def test_whole_bodies_are_checked(spark, body, status):
    log = spark.createDataFrame(run_rows(1, 200, 404, body=body), LOG_SCHEMA)
    assert loads.ResponseLog(log).latest().first().status == status


def test_stream_result_does_not_depend_on_the_split(spark, scratch):
    from salesflow.streaming.sales_stream import incremental_stage

    good, failing = run_rows(1, 200, 404), run_rows(2, 200, 500)
    source = f"{scratch}/log"
    for part in (good, failing):
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        rows = incremental_stage(spark, source, f"{scratch}/stream").count()
    assert rows == incremental_stage(spark, source, f"{scratch}/at-once").count() == 0
