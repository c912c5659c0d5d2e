"""Revenue estimated from a sample, and the fields that the feed sends."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from salesflow.plans import rental_approx, rental_reports
from salesflow.plans.schema_drift import sales_schema_drift, schema_drift, value_types
from salesflow.plans.sales_sql import SALES_API_EXTRACT_SQL
from salesflow.sources.tables import Tables
from oracle import duck
from table_folders import data_dir


def test_true_revenue_lies_within_the_bounds(spark):
    t = Tables(spark, data_dir("sf0.01"))
    tables = [table.cache() for table in (t.category, t.film_category, t.inventory, t.rental, t.payment)]
    exact = {r.category_id: float(r.revenue) for r in rental_reports.category_revenue_ranking(*tables).collect()}
    within, judged, totals = 0, 0, Counter()
    for seed in range(12):
        rows = rental_approx.category_revenue_estimate(*tables, share=0.3, seed=seed).collect()
        assert {r.category_id for r in rows} == set(exact)
        for r in rows:
            totals[r.category_id] += r.revenue_est / 12
            if r.sampled >= 100:
                judged += 1
                within += r.low <= exact[r.category_id] <= r.high
    assert judged > 100 and within >= 0.9 * judged
    for category, revenue in exact.items():
        assert totals[category] == pytest.approx(revenue, rel=0.1, abs=1)
    everything = rental_approx.category_revenue_estimate(*tables, share=1.0).collect()
    assert all(r.revenue_est == pytest.approx(exact[r.category_id]) == r.low for r in everything)
    for table in tables:
        table.unpersist()


def test_types_at_any_depth(spark):
    # made-up bodies
    body = '[{"a": 1, "b": [1.0, -2, 1e3, null]}, {"a": 123456789012345678901234567890, "A b": {"c.d": true}}, "x"]'
    assert Counter(value_types(body)) == {
        ("$", "array"): 1, ("$[]", "object"): 2, ("$[]", "string"): 1, ("$[].a", "integer"): 2, ("$[].b", "array"): 1, ("$[].b[]", "decimal"): 2,
        ("$[].b[]", "integer"): 1, ("$[].b[]", "null"): 1, ("$[].A b", "object"): 1, ("$[].A b.c.d", "boolean"): 1}
    pages = spark.createDataFrame([(1, "2024-03-02", body), (2, "2024-03-01", "[]"), (2, "2024-03-03", "7"), (2, "2024-03-03", None)], "shop_id long, ds string, body string")
    got = {tuple(r)[:2]: (r.times, r.shops, r.first_ds.day, r.last_ds.day) for r in schema_drift(pages.withColumn("ds", pages.ds.cast("date"))).collect()}
    assert got["$", "array"] == (2, 2, 1, 2) and got["$", "integer"] == (1, 1, 3, 3) and got["$[].a", "integer"] == (2, 1, 2, 2)


def test_fields_of_the_feed(spark):
    folder = data_dir("sf0.01")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in sales_schema_drift(spark, folder).collect()}
    expected: dict = {}
    for shop, ds, _, body in duck(folder).execute(SALES_API_EXTRACT_SQL).fetchall():
        records = json.loads(body)
        for record in records if isinstance(records, list) else []:
            if isinstance(record, dict) and isinstance(record.get("client"), str):
                times, shops, days = expected.get("client", (0, set(), set()))
                expected["client"] = times + 1, shops | {shop}, days | {ds}
    times, shops, days = expected["client"]
    assert got["$[].client", "string"] == (times, len(shops), min(days), max(days))
