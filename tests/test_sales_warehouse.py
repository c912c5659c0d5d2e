"""The sales warehouse: lasting ids, whole facts, corrected days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesflow.functions.text import normal_name
from salesflow.plans.sales_reports import staged_records
from salesflow.plans.sales_warehouse import load_sales_warehouse
from table_folders import data_dir

KEY = ("shop_id", "ds", "page", "position")
STAGED = "shop_id long, ds date, page int, position int, client string, purchase_date string, product string, price int"


def named_facts(spark, target):
    """Facts by key with names in place of ids."""
    clients, products = spark.read.parquet(f"{target}/clients"), spark.read.parquet(f"{target}/products")
    for dimension, columns in ((clients, ("client_id", "normal_client")), (products, ("product_id", "product"))):
        for column in columns:
            assert dimension.count() == dimension.select(column).distinct().count()
    facts = spark.read.parquet(f"{target}/sales").join(clients, "client_id").join(products, "product_id")
    return sorted((r.shop_id, str(r.ds), r.page, r.position, r.normal_client, r.product, r.purchase_day or dt.date.min, r.price) for r in facts.collect())


def test_loading_in_parts_gives_the_facts_of_one_load(spark, scratch):
    staged = staged_records(spark.read.parquet(f"{data_dir('sf0.001')}/sales_pages.parquet")).cache()
    days = sorted(r.ds for r in staged.select("ds").distinct().collect())
    load_sales_warehouse(staged, f"{scratch}/whole", days)
    for part in (days[::2], days[1::2]):
        load_sales_warehouse(staged.where(F.col("ds").isin(part)), f"{scratch}/parts", part)
    whole = named_facts(spark, f"{scratch}/whole")
    assert named_facts(spark, f"{scratch}/parts") == whole
    assert [(*f[:4], f[4], f[5], f[7]) for f in whole] == sorted(
        (r.shop_id, str(r.ds), r.page, r.position, normal_name(r.client), r.product, r.price) for r in staged.collect())


def test_ids_keep_their_meaning_when_a_day_is_corrected(spark, scratch):
    # made-up sales
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = [(1, first, 1, 0, "Ann  Lee", "2024-03-01", "Pen", 3), (1, second, 1, 0, "Bo", "soon", "Cup", 5)]
    before = load_sales_warehouse(spark.createDataFrame(rows, STAGED), scratch, [first, second]).collect()
    ids = {r.ds: (r.client_id, r.product_id) for r in before}
    assert {r.ds: r.purchase_day for r in before} == {first: first, second: None}
    corrected = [(1, first, 1, 0, "Al", "2024-03-01", "Ink", 1), (1, first, 1, 1, " ann lee", "2024-03-01", "Cup", 4)]
    after = {(r.ds, r.position): r for r in load_sales_warehouse(spark.createDataFrame(corrected, STAGED), scratch, [first]).collect()}
    assert len(after) == 3
    assert after[first, 1].client_id == ids[first][0] and after[first, 1].product_id == ids[second][1]
    assert (after[second, 0].client_id, after[second, 0].product_id) == ids[second]
    assert after[first, 0].client_id not in {c for c, _ in ids.values()}
    emptied = load_sales_warehouse(spark.createDataFrame([], STAGED), scratch, [first])
    assert [r.ds for r in emptied.collect()] == [second]
