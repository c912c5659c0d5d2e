"""The check of staged Avro files, on files that Spark wrote and on damaged copies of them."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb

from salesflow.operators.sinks import AVRO_FORMAT, write_staged
from salesflow.plans.staged_files import staged_avro_schema_check, staged_schema_check
from salesflow.schema import STAGED_SCHEMA
from table_folders import data_dir


def test_whole_drifted_and_damaged_files(spark, tmp_path):
    day = dt.date(2024, 3, 1)
    # made-up sales for the test
    rows = [{"shop_id": 1, "ds": day, "page": 1, "position": i, "client": f"c{i}", "purchase_date": "2024-03-01", "product": "p", "price": i} for i in range(300)]
    sales = spark.createDataFrame(rows, STAGED_SCHEMA)
    write_staged(sales.coalesce(1), f"{tmp_path}/good", replace="all")
    sales.drop("ds").coalesce(1).write.format(AVRO_FORMAT).save(f"{tmp_path}/drifted")  # nullable fields
    good, drifted = (next(Path(tmp_path, name).rglob("*.avro")).read_bytes() for name in ("good", "drifted"))
    files = [
        ("ds=2024-03-01/a.avro", good), ("x/ds=2024-03-01/b.avro", good),
        ("ds=2024-03-02/a.avro", good), ("ds=2024-03-02/b.avro", drifted), ("ds=2024-03-02/c.avro", good[:-1]),
        ("ds=2024-03-03/a.avro", b""), ("ds=2024-03-03/b.avro", None), ("ds=2024-03-03/c.avro", good[:40]),
        ("ds=2024-03-04/.a.avro", good), ("_temporary/ds=2024-03-04/a.avro", good), ("ds=2024-03-04/a.AVRO", good), ("a.avro", good),
    ]
    got = staged_schema_check(spark.createDataFrame(files, "path string, content binary")).orderBy("ds").collect()
    assert [(r.ds.day, *r[1:]) for r in got] == [(1, True, 600, 2, 0, 0), (2, False, 600, 3, 1, 1), (3, False, 0, 3, 0, 3)]


def test_every_counted_file_is_judged(spark):
    folder = data_dir("sf0.01")
    got = staged_avro_schema_check(spark, folder).collect()
    files = duckdb.sql(f"""SELECT COUNT(*) FROM '{folder}/staged_files.parquet'
                           WHERE path LIKE '%.avro' AND NOT regexp_matches(path, '(^|/)[_.]')""").fetchall()[0][0]
    assert sum(r.files for r in got) == files
    assert any(r.schema_ok for r in got) and any(r.drifted for r in got)
