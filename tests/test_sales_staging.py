"""Response-log judging and record conformance against a brute-force statement."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

import sales_oracle as O
from table_folders import data_dir
from salesflow.operators.extract import ResponseLog
from salesflow.plans import sales_reports as sr
from salesflow.plans.loads import merge_runs

LOG_DDL = ("shop_id long, ds date, page int, attempt int, http_status int, "
           "fetched_at timestamp, body string, run_id long")
T0 = dt.datetime(2024, 3, 2, 1, 0, 0)


def log_df(spark, rows):
    full = [(r[0], r[1], r[2], r[3], r[4], T0, r[5], r[6]) for r in rows]
    return spark.createDataFrame(full, LOG_DDL)


def rec(client="Ann", date="2024-03-01", product="Pen", price=5, **extra):
    d = {"client": client, "purchase_date": date, "product": product, "price": price}
    d.update(extra)
    return d


D1 = dt.date(2024, 3, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_staged_records_match_brute_force(spark, scale):
    folder = data_dir(scale)
    pdf = pd.read_parquet(f"{folder}/sales_pages.parquet")
    log = spark.read.parquet(f"{folder}/sales_pages.parquet")
    assert sorted(tuple(r) for r in sr.staged_records(log).collect()) == sorted(O.staged(pdf))
    runs = O.final_pages(pdf)
    expected = {rid: O.run_verdict(p)[0] for rid, p in runs.items()}
    assert {r.run_id: r.status for r in ResponseLog(log).verdicts.collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_keeps_newest_good_run(spark, scale, scratch):
    folder = data_dir(scale)
    pdf = pd.read_parquet(f"{folder}/sales_pages.parquet")
    log = spark.read.parquet(f"{folder}/sales_pages.parquet")
    values = lambda merged: sorted(tuple(r[:4]) + tuple(r[5:]) for r in merged.collect())
    # every other run, then the rest, then everything again
    for part in (F.col("run_id") % 2 == 1, F.col("run_id") % 2 == 0, F.lit(True)):
        got = values(merge_runs(log.where(part), f"{scratch}/merged"))
    assert got == sorted(O.staged(pdf, newest_good=True))


def test_merge_applies_runs_by_their_number(spark, scratch):
    # made-up responses: run 10 sends two records, 11 fails, 12 sends none, 9 is logged last
    log = lambda *rows: merge_runs(log_df(spark, rows), f"{scratch}/merged").count()
    page, end = (1, D1, 1, 1, 200), (1, D1, 2, 1, 404, None)
    assert log((*page, json.dumps([rec(), rec()]), 10), (*end, 10)) == 2
    assert log((1, D1, 1, 1, 500, None, 11)) == 2
    assert log((*page, "[]", 12), (*end, 12)) == 0
    assert log((*page, json.dumps([rec()]), 9), (*end, 9)) == 0


def test_page_rules(spark):
    # made-up API responses exercising each rule
    good = json.dumps([rec(), rec(), rec(product="Ink", note="x")])
    reordered = json.dumps([{"price": 7, "product": "Cup", "purchase_date": "not a date", "client": " Bo "}])
    rows = [
        (1, D1, 1, 1, 200, good, 10), (1, D1, 2, 1, 200, "[]", 10), (1, D1, 3, 1, 200, reordered, 10),
        (1, D1, 4, 1, 404, '{"message": "Not Found"}', 10),
        (1, D1, 4, 1, 404, '{"message": "Not Found"}', 10),  # the log row written twice
        (2, D1, 1, 1, 500, None, 20), (2, D1, 1, 2, 200, json.dumps([rec(price=-2147483648), rec(price=2147483647)]), 20),
        (2, D1, 2, 1, 404, None, 20),
        (3, D1, 1, 1, 404, None, 30),
        (4, D1, 1, 1, 200, "[1, 2", 40), (4, D1, 2, 1, 404, None, 40),
        (5, D1, 1, 1, 200, "[]", 50), (5, D1, 2, 1, 429, None, 50),
    ]
    log = log_df(spark, rows)
    status = {r.shop_id: (r.status, r.pages, r.records) for r in sr.extract_day_status(log).collect()}
    assert status == {
        1: ("ok", 3, 4), 2: ("ok", 1, 2), 3: ("no_data", 0, None), 4: ("bad_json", 0, None), 5: ("failed_429", 0, None),
    }
    staged = sorted(tuple(r) for r in sr.staged_records(log).collect())
    assert staged == [
        (1, D1, 1, 0, "Ann", "2024-03-01", "Pen", 5),
        (1, D1, 1, 1, "Ann", "2024-03-01", "Pen", 5),
        (1, D1, 1, 2, "Ann", "2024-03-01", "Ink", 5),
        (1, D1, 3, 0, " Bo ", "not a date", "Cup", 7),
        (2, D1, 1, 0, "Ann", "2024-03-01", "Pen", -2147483648),
        (2, D1, 1, 1, "Ann", "2024-03-01", "Pen", 2147483647),
    ]


BAD_ELEMENTS = [
    ({"purchase_date": "d", "product": "p", "price": 1}, "missing_field", "client"),
    (rec(client=None), "null_field", "client"),
    (rec(client=12), "wrong_type", "client"),
    (rec(price="1"), "wrong_type", "price"),
    (rec(price=1.5), "wrong_type", "price"),
    (rec(price=True), "wrong_type", "price"),
    (rec(price=2147483648), "out_of_range", "price"),
    (None, "not_object", None),
    ("text", "not_object", None),
]


def test_bad_records_block_the_shop_day_and_are_reported(spark):
    rows = []
    for shop, (bad, _, _) in enumerate(BAD_ELEMENTS, start=1):
        body = json.dumps([rec(), bad])
        rows += [(shop, D1, 1, 1, 200, body, shop), (shop, D1, 2, 1, 404, None, shop)]
    rows += [(99, D1, 1, 1, 200, '{"data": "x"}', 99), (99, D1, 2, 1, 404, None, 99)]
    log = log_df(spark, rows)
    assert sr.staged_records(log).count() == 0
    problems = {(r.shop_id, r.position): (r.reason, r.field) for r in sr.sales_page_quarantine(log).collect()}
    expected = {(shop, 1): (reason, field) for shop, (_, reason, field) in enumerate(BAD_ELEMENTS, start=1)}
    expected[(99, None)] = ("not_array", None)
    assert problems == expected


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_quarantine_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    pdf = pd.read_parquet(f"{folder}/sales_pages.parquet")
    runs = O.final_pages(pdf)
    meta = pdf.groupby("run_id").agg(shop_id=("shop_id", "first"), ds=("ds", "first"))
    latest = meta.reset_index().groupby(["shop_id", "ds"]).run_id.max()
    expected = set()
    for (shop, ds), run_id in latest.items():
        status, m = O.run_verdict(runs[run_id])
        if status != "ok":
            continue
        for p in range(1, m + 1):
            ok, value = O._parse(runs[run_id][p].body)
            if not isinstance(value, list):
                expected.add((shop, ds, p, None))
                continue
            for i, e in enumerate(value):
                if O.element_problem(e) is not None:
                    expected.add((shop, ds, p, i))
    log = spark.read.parquet(f"{folder}/sales_pages.parquet")
    got = [(r.shop_id, r.ds, r.page, r.position) for r in sr.sales_page_quarantine(log).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
