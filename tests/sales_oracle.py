"""Brute-force, single-process statement of the sales staging rules, for tests.

It reads the response log with pandas and applies the rules row by row with
Python's ``json`` module: an independent check of the Spark operators.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd

FIELDS = ("client", "purchase_date", "product", "price")


def _parse(text):
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False, None


def element_problem(e):
    if not isinstance(e, dict):
        return ("not_object", None)
    for f in FIELDS:
        if f not in e:
            return ("missing_field", f)
        v = e[f]
        if v is None:
            return ("null_field", f)
        if f == "price":
            if isinstance(v, bool) or not isinstance(v, int):
                return ("wrong_type", f)
            if not (-2**31 <= v < 2**31):
                return ("out_of_range", f)
        elif not isinstance(v, str):
            return ("wrong_type", f)
    return None


def final_pages(log: pd.DataFrame) -> dict:
    """run_id -> {page: row} keeping the greatest attempt."""
    runs: dict = defaultdict(dict)
    for r in log.sort_values(["run_id", "page", "attempt"]).itertuples(index=False):
        runs[r.run_id][r.page] = r
    return runs


def run_verdict(pages: dict):
    """(status, m) for one run's final pages."""
    order = sorted(pages)
    p1 = pages.get(1)
    fail = next((p for p in order if pages[p].http_status != 200), None)
    ok200 = [p for p in order if pages[p].http_status == 200]
    unparsed = [p for p in ok200 if not _parse(pages[p].body)[0]]
    if fail is not None and pages[fail].http_status == 404 and fail >= 2:
        m = fail - 1
        if ok200 == list(range(1, m + 1)) and not unparsed:
            return "ok", m
    if p1 is not None and p1.http_status == 404:
        return "no_data", 0
    if unparsed:
        return "bad_json", 0
    if fail is not None:
        return f"failed_{pages[fail].http_status}", 0
    return "failed_incomplete", 0


def run_records(pages: dict, m: int):
    """(conforming, records) for an ok run: records as staged rows without keys."""
    rows, conforming = [], True
    for p in range(1, m + 1):
        _, value = _parse(pages[p].body)
        if not isinstance(value, list):
            conforming = False
            continue
        for i, e in enumerate(value):
            if element_problem(e) is not None:
                conforming = False
            else:
                rows.append((p, i, e["client"], e["purchase_date"], e["product"], e["price"]))
    return conforming, rows


def staged(log: pd.DataFrame, newest_good: bool = False) -> list[tuple]:
    """Staged rows (shop_id, ds, page, position, client, purchase_date, product, price)."""
    runs = final_pages(log)
    meta = log.groupby("run_id").agg(shop_id=("shop_id", "first"), ds=("ds", "first"))
    by_day = defaultdict(list)
    for run_id, pages in runs.items():
        shop, ds = meta.loc[run_id, "shop_id"], meta.loc[run_id, "ds"]
        by_day[(shop, ds)].append(run_id)
    out = []
    for (shop, ds), run_ids in by_day.items():
        candidates = sorted(run_ids, reverse=True)
        if not newest_good:
            candidates = candidates[:1]
        for run_id in candidates:
            status, m = run_verdict(runs[run_id])
            if status != "ok":
                continue
            good, rows = run_records(runs[run_id], m)
            if good:
                out.extend((shop, ds, *r) for r in rows)
                break
    return out
