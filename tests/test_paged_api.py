"""The paged API data source, driven by a made-up in-process transport (no network)."""

from __future__ import annotations

import json
from itertools import islice

import pytest

from table_folders import TEST_TOKEN_ENV
from salesflow.operators.extract import ResponseLog
from salesflow.sources.paged_api import parse_dates, read_sales_api, run_ids

PAGE = json.dumps([{"client": "Ann", "purchase_date": "2024-08-09", "product": "Pen", "price": 3}])


def make_transport(script):
    """Responses per (date, page): a list consumed one call at a time (last one repeats)."""
    calls = {}

    def transport(url, params, headers, timeout):
        assert headers["Authorization"] == "secret-for-test"
        key = (params["date"], params["page"])
        answers = script.get(key, [(404, '{"message": "Not Found"}')])
        n = calls.get(key, 0)
        calls[key] = n + 1
        return answers[min(n, len(answers) - 1)]

    return transport


def read(spark, script, dates, token_env=TEST_TOKEN_ENV, **options):
    return read_sales_api(
        spark, "http://api.invalid/sales", dates, token_env=token_env, transport=make_transport(script), **options
    )


def statuses(log):
    return {r.ds.isoformat(): r.status for r in ResponseLog(log).latest().collect()}


def test_pages_until_404_with_empty_middle_page(spark):
    script = {("2024-08-09", 1): [(200, PAGE)], ("2024-08-09", 2): [(200, "[]")], ("2024-08-09", 3): [(200, PAGE)]}
    log = read(spark, script, "2024-08-09,2024-08-09")  # the same date twice is read once
    rows = sorted((r.page, r.http_status) for r in log.collect())
    assert rows == [(1, 200), (2, 200), (3, 200), (4, 404)]
    assert statuses(log) == {"2024-08-09": "ok"}


def test_retry_once_then_success_or_failure(spark):
    script = {("2024-08-09", 1): [(500, "{}"), (200, PAGE)]}
    ok = read(spark, script, "2024-08-09", retries=1, retry_wait=0)
    assert sorted((r.page, r.attempt, r.http_status) for r in ok.collect()) == [(1, 1, 500), (1, 2, 200), (2, 1, 404)]
    assert statuses(ok) == {"2024-08-09": "ok"}
    failed = read(spark, {("2024-08-09", 1): [(500, "{}"), (200, PAGE)]}, "2024-08-09", retries=0)
    assert statuses(failed) == {"2024-08-09": "failed_500"}


def test_failures(spark):
    script = {
        ("2024-08-10", 1): [(204, "")],
        ("2024-08-11", 1): [(200, "not json")],
    }
    log = read(spark, script, "2024-08-09,2024-08-10,2024-08-11")
    assert statuses(log) == {"2024-08-09": "no_data", "2024-08-10": "failed_204", "2024-08-11": "bad_json"}


def test_network_errors_and_any_server_error_are_retried(spark):
    calls = {}

    def transport(url, params, headers, timeout):
        calls[params["page"]] = n = calls.get(params["page"], 0) + 1
        if params["page"] == 1 and n == 1:
            raise ConnectionResetError("made up for the test")
        return {1: (200, PAGE), 2: (200, PAGE) if n > 1 else (520, "")}.get(params["page"], (404, ""))

    log = read_sales_api(spark, "http://api.invalid/sales", "2024-08-09", token_env=TEST_TOKEN_ENV, transport=transport, retry_wait=0).collect()
    assert [(r.page, r.http_status) for r in log] == [(1, None), (1, 200), (2, 520), (2, 200), (3, 404)]
    assert log[0].body is None


def test_long_days_and_missing_token(spark):
    long = {("2024-08-09", p): [(200, "[]")] for p in range(1, 12_001)}
    assert read(spark, long, "2024-08-09").count() == 12_001
    with pytest.raises(PermissionError):
        read(spark, {}, "2024-08-09", token_env="SALESFLOW_TOKEN_NOT_SET")


def test_dates_are_validated():
    assert [d.isoformat() for d in parse_dates("2024-08-10, 2024-08-09,2024-08-10")] == ["2024-08-09", "2024-08-10"]
    with pytest.raises(ValueError):
        parse_dates("2024-8")


def test_run_ids_differ_and_grow():
    early, late = 1_700_000_000, 1_700_000_001
    ids = [next(run_ids(started, part)) for started in (early, late) for part in (0, 1, 2)]
    assert sorted(set(ids)) == ids and ids[0] > 0
    assert len(set(islice(run_ids(early, 0), 1000)) | set(islice(run_ids(early, 1), 1000))) == 2000


def test_lasting_network_error_ends_the_day(spark):
    def transport(url, params, headers, timeout):
        raise TimeoutError("made up for the test")

    log = read_sales_api(spark, "http://api.invalid/sales", "2024-08-09", token_env=TEST_TOKEN_ENV, transport=transport, retry_wait=0)
    assert [(r.page, r.attempt, r.http_status, r.body) for r in log.collect()] == [(1, 1, None, None), (1, 2, None, None)]
    assert statuses(log) == {"2024-08-09": "failed_network"}
