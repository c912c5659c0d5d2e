"""Erasing a client from both zones."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from oracle import assert_same
from salesflow.functions.text import normal_name
from salesflow.operators.sinks import read_raw_pages, read_staged
from salesflow.plans import loads
from salesflow.plans.erasure import erase_client, erase_from_body
from salesflow.plans.load_jobs import client_erasure
from salesflow.plans.sales_sql import CLIENT_ERASURE_SQL
from table_folders import data_dir

CLIENT = "Counter Walk-In"


@pytest.mark.parametrize("body, rest, gone", [  # made-up pages
    ('[{"client": "Ann", "price": 1.0}]', '[{"client": "Ann", "price": 1.0}]', 0),
    ('[{"client": " COUNTER  walk-in\\t"}, {"client": "Ann", "price": 1.0e2}, 12345678901234567890, "é"]', '[{"client":"Ann","price":1.0e2},12345678901234567890,"\\u00e9"]', 1),
    ('[{"client": "Counter Walk-In 2"}, {"name": "Counter Walk-In"}]', '[{"client": "Counter Walk-In 2"}, {"name": "Counter Walk-In"}]', 0),
    ('{"client": "counter\\u0020walk-in", "price": null}', "null", 1),
    ('{"a": {"client": "Counter WalK-In"}, "b": [[{"client": "Counter Walk-In", "x": {"client": "Counter Walk-In"}}]], "a": 1}', '{"b":[[]],"a":1}', 2),
])
def test_objects_go_at_any_depth(body, rest, gone):
    assert erase_from_body(body, normal_name(CLIENT)) == (rest, gone)


def test_both_zones(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    log = spark.read.parquet(f"{data_dir('sf0.01')}/sales_pages.parquet")
    loads.extract_to_raw(log, raw)
    loads.sales_full_refresh(log, stg)
    before = {tuple(r)[:3]: r.body for r in read_raw_pages(spark, raw).collect()}
    staged = sorted(map(tuple, read_staged(spark, stg).collect()))
    files = {path: path.stat().st_mtime_ns for path in Path(scratch).rglob("ds=*/*") if path.name[0] not in "._"}
    result = erase_client(spark, raw, stg, "  counter WALK-in")
    erased = {(r.zone, r.ds): r.records for r in result.rejected.collect()}
    assert sorted(map(tuple, result.rows.collect())) == [r for r in staged if normal_name(r[4]) != normal_name(CLIENT)]
    assert sum(n for (zone, _), n in erased.items() if zone == "staged") == len(staged) - result.rows.count() > 0

    after = {tuple(r)[:3]: r.body for r in read_raw_pages(spark, raw).collect()}
    assert after.keys() == before.keys()
    unwanted = lambda e: isinstance(e, dict) and isinstance(e.get("client"), str) and normal_name(e["client"]) == normal_name(CLIENT)
    for key, body in before.items():
        value = json.loads(body)
        rest = [e for e in value if not unwanted(e)] if isinstance(value, list) else None if unwanted(value) else value
        assert json.loads(after[key]) == rest
    for path, changed in files.items():
        day = path.parent.name[3:]
        held = any(str(ds) == day and zone == ("raw" if "/raw/" in str(path) else "staged") for zone, ds in erased)
        assert path.exists() != held and (held or path.stat().st_mtime_ns == changed)
    again = erase_client(spark, raw, stg, CLIENT)
    assert again.rejected.count() == 0 and again.rows.count() == result.rows.count()
    with pytest.raises(ValueError):
        erase_client(spark, raw, stg, " ")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_remaining_rows_match_sql(spark, scale):
    assert assert_same(client_erasure(spark, data_dir(scale)), data_dir(scale), CLIENT_ERASURE_SQL) > 0
