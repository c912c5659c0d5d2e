"""Rewriting Avro files of several writers, on files that Spark wrote under drifted schemas."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from salesflow.operators.sinks import AVRO_FORMAT
from salesflow.plans.staged_files import staged_avro_schema_check, staged_schema_check
from salesflow.plans.staged_rewrite import read_quarantine, rewrite_staged_files
from table_folders import data_dir

#: A made-up sale as the current record holds it.
SALE = {"client": "Ann", "purchase_date": "2024-03-01", "product": "Lamp", "price": 7, "shop_id": 1, "page": 1, "position": 0}
FULL = "client string, purchase_date string, product string, price int, shop_id long, page int, position int"


def avro_file(spark, folder, rows, schema) -> bytes:
    spark.createDataFrame(rows, schema).coalesce(1).write.format(AVRO_FORMAT).save(str(folder))
    return next(Path(folder).glob("*.avro")).read_bytes()


def test_drifted_writers(spark, tmp_path):
    sale = lambda **changes: SALE | changes
    good = avro_file(spark, tmp_path / "a", [sale(), sale()], FULL)  # equal sales are two sales
    wide = avro_file(spark, tmp_path / "b", [sale(price=9, coupon="x"), sale(price=2**31, coupon="y"), sale(client=None, coupon=None)],
                     "coupon string, position int, page int, shop_id long, price long, product string, purchase_date string, client string")
    text = avro_file(spark, tmp_path / "c", [sale(price="7")], FULL.replace("price int", "price string"))
    short = avro_file(spark, tmp_path / "d", [sale()], FULL.replace("purchase_date string, ", ""))
    files = [("ds=2024-03-01/a.avro", good), ("ds=2024-03-02/b.avro", wide), ("x/ds=2024-03-02/c.avro", text), ("ds=2024-03-03/d é.avro", short),
             ("ds=2024-03-03/e.avro", good[:-1]), ("ds=2024-03-03/f.avro", None), ("_temporary/ds=2024-03-01/a.avro", good), ("ds=2024-03-01/.a.avro", good)]
    tree = spark.createDataFrame(files, "path string, content binary")
    target = f"{tmp_path}/stg"
    for _ in range(2):  # a rerun gives the same rows
        result = rewrite_staged_files(tree, target)
        assert sorted((r.ds.day, r.client, r.price) for r in result.rows.collect()) == [(1, "Ann", 7), (1, "Ann", 7), (2, "Ann", 9)]
        assert sorted(r.path for r in result.rejected.collect()) == ["ds=2024-03-03/e.avro", "ds=2024-03-03/f.avro"]
        aside = read_quarantine(spark, target).collect()
        assert sorted((r.path, r.reason, r.field) for r in aside) == [
            ("ds=2024-03-02/b.avro", "null_field", "client"), ("ds=2024-03-02/b.avro", "out_of_range", "price"),
            ("ds=2024-03-03/d é.avro", "missing_field", "purchase_date"), ("x/ds=2024-03-02/c.avro", "wrong_type", "price")]
        assert {json.loads(r.record)["price"] for r in aside} == {2**31, 7, "7"}
    assert staged_schema_check(tree).selectExpr("sum(records)").first()[0] == 3 + 4


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_record_is_lost(spark, scratch, scale):
    folder = data_dir(scale)
    result = rewrite_staged_files(spark.read.parquet(f"{folder}/staged_files.parquet"), f"{scratch}/stg")
    aside = read_quarantine(spark, f"{scratch}/stg").count()
    counted = staged_avro_schema_check(spark, folder).selectExpr("sum(records)", "sum(unreadable)").first()
    assert result.rows.count() + aside == counted[0] and aside > 0
    assert result.rejected.count() == counted[1]


def test_empty_tree(spark, scratch):
    result = rewrite_staged_files(spark.createDataFrame([], "path string, content binary"), f"{scratch}/stg")
    assert result.rows.count() == 0 and read_quarantine(spark, f"{scratch}/stg").count() == 0
