"""Streaming jobs: split arrivals, restarts from the checkpoint, and batch equivalents."""

from __future__ import annotations

import os

import pandas as pd

import sales_oracle as O
from table_folders import data_dir
from oracle import assert_same
from salesflow.streaming import rental_stream, sales_stream


def split_into_arrivals(pdf: pd.DataFrame, folder: str, parts: int, order_col: str) -> list[str]:
    """Write a table as ``parts`` Parquet files in a shuffled order, one per arrival."""
    os.makedirs(folder, exist_ok=True)
    shuffled = pdf.sample(frac=1.0, random_state=3).reset_index(drop=True)
    paths = []
    for i in range(parts):
        chunk = shuffled.iloc[i::parts]
        path = f"{folder}/part-{i:03d}.parquet"
        chunk.to_parquet(path + ".tmp", index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        paths.append(path)
    return paths


def arrive(path: str) -> None:
    os.rename(path + ".tmp", path)


def test_incremental_stage_over_split_arrivals_and_restarts(spark, scratch):
    folder = data_dir("sf0.01")
    pdf = pd.read_parquet(f"{folder}/sales_pages.parquet")
    pdf = pd.concat([pdf, pdf.iloc[:10]])  # some log rows written twice
    paths = split_into_arrivals(pdf, f"{scratch}/in", 4, "fetched_at")
    work = f"{scratch}/work"
    for p in paths[:2]:
        arrive(p)
    sales_stream.incremental_stage(spark, f"{scratch}/in", work)
    for p in paths[2:]:
        arrive(p)
    out = sales_stream.incremental_stage(spark, f"{scratch}/in", work)  # restart on the same checkpoint
    again = sales_stream.incremental_stage(spark, f"{scratch}/in", work)
    expected = sorted(O.staged(pdf))
    assert sorted(tuple(r) for r in out.collect()) == expected
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_dedup_log_stream(spark, scratch):
    folder = data_dir("sf0.01")
    pdf = pd.read_parquet(f"{folder}/sales_pages.parquet")
    doubled = pd.concat([pdf, pdf.iloc[::3]])
    paths = split_into_arrivals(doubled, f"{scratch}/in", 3, "fetched_at")
    arrive(paths[0])
    sales_stream.dedup_log_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    for p in paths[1:]:
        arrive(p)
    out = sales_stream.dedup_log_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    keys = [(r.run_id, r.page, r.attempt) for r in out.collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == set(zip(pdf.run_id, pdf.page, pdf.attempt))


def test_day_totals_stream(spark, scratch):
    folder = data_dir("sf0.01")
    pdf = pd.read_parquet(f"{folder}/sales_pages.parquet")
    paths = split_into_arrivals(pdf, f"{scratch}/in", 3, "fetched_at")
    arrive(paths[0])
    sales_stream.day_totals_stream(spark, f"{scratch}/in", f"{scratch}/work")
    for p in paths[1:]:
        arrive(p)
    out = sales_stream.day_totals_stream(spark, f"{scratch}/in", f"{scratch}/work")
    expected = {}
    for r in O.staged(pdf):
        n, s = expected.get(r[1], (0, 0))
        expected[r[1]] = (n + 1, s + r[7])
    assert {r.ds: (r.records, r.price_total) for r in out.collect()} == expected


def test_rental_merge_keeps_newest_change(spark, scratch):
    folder = data_dir("sf0.01")
    pdf = pd.read_parquet(f"{folder}/rental.parquet")
    older = pdf.copy()
    older["last_update"] = older["last_update"] - pd.Timedelta(days=3)
    older["staff_id"] = older["staff_id"].mul(0).sub(1).astype("int32")
    changes = pd.concat([pdf, older.iloc[::4]])  # older versions of some rows
    paths = split_into_arrivals(changes, f"{scratch}/in", 3, "last_update")
    arrive(paths[0])
    rental_stream.merge_rental_changes(spark, f"{scratch}/in", f"{scratch}/current", f"{scratch}/ck", id_range=1000)
    for p in paths[1:]:
        arrive(p)
    out = rental_stream.merge_rental_changes(spark, f"{scratch}/in", f"{scratch}/current", f"{scratch}/ck", id_range=1000)
    assert out.count() == len(pdf)
    assert out.where("staff_id = -1").count() == 0


def test_hourly_revenue_and_sessions_match_sql(spark, scratch):
    folder = data_dir("sf0.01")
    pay = pd.read_parquet(f"{folder}/payment.parquet")
    for p in split_into_arrivals(pay, f"{scratch}/pay", 2, "payment_date"):
        arrive(p)
    hourly = rental_stream.hourly_revenue_stream(spark, f"{scratch}/pay", f"{scratch}/hourly", f"{scratch}/ck1")
    assert_same(hourly, folder, rental_stream.PAYMENT_STREAM_HOURLY_REVENUE_SQL)
    rent = pd.read_parquet(f"{folder}/rental.parquet")
    for p in split_into_arrivals(rent, f"{scratch}/rent", 2, "rental_date"):
        arrive(p)
    sessions = rental_stream.rental_sessions_stream(spark, f"{scratch}/rent", f"{scratch}/sess", f"{scratch}/ck2")
    assert_same(sessions, folder, rental_stream.RENTAL_STREAM_SESSIONS_SQL)


def test_day_totals_drop_a_day_whose_newer_run_fails(spark, scratch):
    import datetime as dt
    import json

    # made-up log: day D has one shop; its first run succeeds, a later run fails
    good = json.dumps([{"client": "Ann", "purchase_date": "2024-03-01", "product": "Pen", "price": 4}])
    t = pd.Timestamp("2024-03-02 01:00:00", tz="UTC")
    d = dt.date(2024, 3, 1)
    first = pd.DataFrame({
        "shop_id": [1, 1], "ds": [d, d], "page": [1, 2], "attempt": [1, 1], "http_status": [200, 404],
        "fetched_at": [t, t], "body": [good, None], "run_id": [10, 10],
    })
    later = pd.DataFrame({
        "shop_id": [1], "ds": [d], "page": [1], "attempt": [1], "http_status": [500],
        "fetched_at": [t], "body": pd.Series([None], dtype="string"), "run_id": [11],
    })
    for frame in (first, later):
        for col, kind in (("page", "int32"), ("attempt", "int32"), ("http_status", "int32")):
            frame[col] = frame[col].astype(kind)
    os.makedirs(f"{scratch}/in", exist_ok=True)
    first.to_parquet(f"{scratch}/in/a.parquet", index=False, coerce_timestamps="us")
    out = sales_stream.day_totals_stream(spark, f"{scratch}/in", f"{scratch}/work")
    assert [(r.records, r.price_total) for r in out.collect()] == [(1, 4)]
    later.to_parquet(f"{scratch}/in/b.parquet", index=False, coerce_timestamps="us")
    out = sales_stream.day_totals_stream(spark, f"{scratch}/in", f"{scratch}/work")
    assert out.count() == 0
