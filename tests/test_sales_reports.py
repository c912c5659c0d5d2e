"""Reports over staged records against DuckDB queries on the same staged rows."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import duckdb
import pytest

from table_folders import data_dir
from oracle import _close, _key, rows_of
from salesflow.plans import sales_jobs, sales_reports as sr

WITH_SQL = [
    "daily_sales_totals", "sales_by_product_day", "duplicate_sales_records", "purchase_date_mismatch",
    "top_clients_by_spend", "client_first_last_purchase", "sales_running_total_by_shop",
    "shop_day_sales_rollup", "product_week_cube", "product_pairs_same_basket",
]


@pytest.fixture(scope="module")
def staged_sets(spark):
    out = {}
    for scale in ("sf0.1", "odd"):
        log = spark.read.parquet(f"{data_dir(scale)}/sales_pages.parquet")
        staged = sr.staged_records(log).cache()
        out[scale] = (staged, staged.toPandas())
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql_over_staged(staged_sets, name, scale):
    staged, pdf = staged_sets[scale]
    con = duckdb.connect()
    con.register("staged", pdf)
    ref = con.execute(getattr(sr, name.upper() + "_SQL"))
    ref_rows = sorted(rows_of(ref.fetchall()), key=_key)
    df = getattr(sr, name)(staged)
    assert df.columns == [d[0] for d in ref.description]
    got = sorted(rows_of([tuple(r) for r in df.collect()]), key=_key)
    assert len(got) == len(ref_rows)
    for g, r in zip(got, ref_rows):
        assert _close(g, r), (g, r)


def test_api_retry_summary_sql(spark):
    from oracle import assert_same

    folder = data_dir("sf0.1")
    assert_same(sales_jobs.api_retry_summary(spark, folder), folder, sr.API_RETRY_SUMMARY_SQL)


def _norm(s):
    return " ".join(unicodedata.normalize("NFC", s).split()).casefold()


def test_client_name_variants_brute_force(staged_sets):
    staged, pdf = staged_sets["sf0.1"]
    groups: dict = {}
    counts = Counter(pdf.client)
    for c, n in counts.items():
        g = groups.setdefault(_norm(c), [set(), 0])
        g[0].add(c)
        g[1] += n
    expected = {k: (len(v[0]), v[1], sorted(v[0])) for k, v in groups.items() if len(v[0]) >= 2}
    got = {r.normal_client: (r.variants, r.records, list(r.spellings)) for r in sr.client_name_variants(staged).collect()}
    assert {k: (a, b) for k, (a, b, _) in got.items()} == {k: (a, b) for k, (a, b, _) in expected.items()}
    for k, (_, _, sp) in got.items():
        assert sorted(sp) == sorted(expected[k][2])


def test_sketch_reports_within_bounds(staged_sets):
    staged, pdf = staged_sets["sf0.1"]
    exact = pdf.groupby("ds").client.nunique().to_dict()
    for r in sr.approx_distinct_clients_per_day(staged).collect():
        true = exact[r.ds]
        assert abs(r.est_clients - true) <= 0.08 * true
        if true < 100:
            assert r.est_clients == true
    n = len(pdf)
    counts = pdf.client.value_counts()
    got = {r.client: r.est_records for r in sr.heavy_hitter_clients(staged).collect()}
    for c, true in counts.items():
        if true >= 0.01 * n:
            assert c in got
        if true < 0.005 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.005 * n
    for r in sr.price_quantiles_by_product(staged).collect():
        prices = sorted(pdf[pdf["product"] == r["product"]].price)
        assert r.records == len(prices)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(prices))
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks, (r["product"], v)
            assert min(abs(k - target) for k in ranks) <= max(0.01 * len(prices), 1)


def test_late_landing_and_refetch_changes(spark):
    import datetime as dt

    folder = data_dir("sf0.1")
    late = sales_jobs.late_landing_days(spark, folder).collect()
    assert all(r.lag_days >= 2 for r in late)
    for r in late:
        midnight = dt.datetime.combine(r.ds, dt.time())
        assert r.lag_days == (r.first_ok_at.replace(tzinfo=None) - midnight).days
    ch = sales_jobs.refetch_changes(spark, folder).collect()
    assert all(r.prev_run_id < r.run_id for r in ch)


def test_product_pairs_gather_baskets_without_a_join(spark):
    # made-up sales: two baskets with both products, one of them bought twice there
    rows = [(1, 1, "x", "b"), (1, 1, "x", "a"), (1, 1, "x", "a"), (1, 1, "y", "a"), (1, 2, "x", "a"), (1, 2, "x", "b"), (1, 2, "x", "C"), (2, 2, "x", "b")]
    pairs = sr.product_pairs_same_basket(spark.createDataFrame(rows, "shop_id int, ds int, client string, product string"))
    assert {tuple(row) for row in pairs.collect()} == {("a", "b", 2), ("C", "a", 1), ("C", "b", 1)}
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
