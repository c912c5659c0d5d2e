"""Following the API until every shop-day has succeeded once."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd

import sales_oracle as O
from salesflow.plans.stream_jobs import sales_api_follow
from salesflow.schema import RESPONSE_LOG_SCHEMA
from salesflow.streaming.api_follow import follow_sales_api, open_shop_days
from table_folders import data_dir


def followed(log: pd.DataFrame) -> set[tuple]:
    """The pages of each shop-day's first run that succeeds when it is asked for again."""
    days = defaultdict(dict)
    for r in log.drop_duplicates(["run_id", "page", "attempt"]).sort_values(["run_id", "attempt"]).itertuples():
        days[r.shop_id, r.ds].setdefault(r.run_id, defaultdict(list))[r.page].append((r.http_status, r.body))
    pages = set()
    for (shop, ds), runs in days.items():
        for run in sorted(runs):
            page, found, status = 0, [], 200
            while status == 200:
                page += 1
                for _ in (1, 2):
                    status, body = runs[run][page].pop(0) if runs[run][page] else (500, None)
                    if status != 429 and status < 500:
                        break
                if status == 200:
                    found.append((shop, ds, page, run, body))
            if status == 404 and found and all(O._parse(row[4])[0] for row in found):
                pages |= set(found)
                break
    return pages


def test_pages_of_the_first_good_visit(spark):
    folder = data_dir("sf0.01")
    got = [tuple(row) for row in sales_api_follow(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == followed(pd.read_parquet(f"{folder}/sales_pages.parquet"))


def test_finished_days_are_not_asked_for_again(spark, scratch):
    day, asked = dt.date(2024, 3, 15), []

    def ask(requests):
        """A made-up API: shop 1 succeeds at once, shop 2 at the third visit, shop 3 is unknown after two."""
        rows = []
        for r in requests.collect():
            asked.append((r.shop_id, r.visit))
            good = r.visit >= {1: 1, 2: 3}.get(r.shop_id, 9)
            answers = [(200, "[]"), (404, None)] if good else [(500, None)]
            if r.shop_id != 3 or r.visit < 3:
                rows += [(r.shop_id, r.ds, page, 1, status, dt.datetime(2024, 3, 20), body, r.shop_id * 10 + r.visit) for page, (status, body) in enumerate(answers, 1)]
        return spark.createDataFrame(rows, RESPONSE_LOG_SCHEMA)

    days = lambda *shops: spark.createDataFrame([(shop, day) for shop in shops], "shop_id long, ds date")
    assert follow_sales_api(spark, days(1, 3), ask, scratch).count() == 1
    first = sorted(asked)
    assert first == [(1, 1), (3, 1), (3, 2), (3, 3)]
    assert sorted((r.shop_id, r.run_id) for r in follow_sales_api(spark, days(1, 2, 3), ask, scratch).collect()) == [(1, 11), (2, 23)]
    assert sorted(asked) == sorted(first + [(2, 1), (2, 2), (2, 3)])
    assert [tuple(r) for r in open_shop_days(spark, scratch).collect()] == [(3, day, 2, "failed_500")]
    assert follow_sales_api(spark, days(), ask, f"{scratch}/nothing").count() == 0
