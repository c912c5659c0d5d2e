"""Physical-plan properties that matter at scale: pruning, pushdown, shuffles, no Python."""

from __future__ import annotations

import re

from table_folders import data_dir
from salesflow.plans import rental_jobs, rental_reports, sales_reports
from salesflow.streaming import actor_rentals


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_rental_scans_read_only_needed_columns(spark):
    text = formatted(rental_jobs.top_category_by_revenue(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert "struct<rental_id:bigint,amount:decimal(5,2)>" in schemas
    assert all("last_update" not in s and "payment_date" not in s for s in schemas)


def test_watermark_filter_reaches_the_scan(spark):
    t = rental_jobs.Tables(spark, data_dir("sf0.01"))
    text = formatted(rental_reports.rental_changes_since(t.rental, "2024-06-01T00:00:00"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(last_update", text)


def test_day_filter_reaches_the_log_scan(spark):
    from pyspark.sql import functions as F

    log = spark.read.parquet(f"{data_dir('sf0.01')}/sales_pages.parquet").where(F.col("ds") == F.lit("2024-03-15").cast("date"))
    text = formatted(sales_reports.staged_records(log))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ds,", text)


def _exchange_blocks(text: str) -> list[tuple[str, str]]:
    """(input, arguments) of every shuffle Exchange node in a formatted plan."""
    blocks = []
    for block in re.split(r"\n(?=\(\d+\) )", text):
        if re.match(r"\(\d+\) Exchange", block):
            inputs = re.search(r"Input \[\d+\]: \[([^\]]*)\]", block)
            args = re.search(r"Arguments: ([^\n]*)", block)
            blocks.append((inputs.group(1) if inputs else "", args.group(1) if args else ""))
    return blocks


def test_staging_runs_without_python_and_shuffles_bodies_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        log = spark.read.parquet(f"{data_dir('sf0.01')}/sales_pages.parquet")
        staged = sales_reports.staged_records(log)
        plan, text = plan_of(staged), formatted(staged)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    with_body = [args for inputs, args in _exchange_blocks(text) if re.search(r"\bbody#", inputs)]
    # bodies move in one shuffle, by (run_id, page); a second branch may reuse it
    assert with_body
    assert {re.sub(r"#\d+L?|plan_id=\d+", "", a) for a in with_body} == {
        re.sub(r"#\d+L?|plan_id=\d+", "", with_body[0])
    }
    assert "hashpartitioning(run_id" in with_body[0] and "page" in with_body[0]


def test_casts_are_shuffled_once_for_actor_changes(spark):
    moves = spark.createDataFrame([(1, 1), (1, 1), (2, -1), (3, 1), (None, 1)], "inventory_id long, change long")
    inventory = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "inventory_id long, film_id long")
    film_actor = spark.createDataFrame([(7, 10), (7, 10), (8, 10), (8, 20), (9, None), (None, 20)], "actor_id long, film_id long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream that keeps state
    try:
        changes = actor_rentals.actor_changes(moves, inventory, film_actor)
        text, rows = formatted(changes), {r.actor_id: r.change for r in changes.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rows == {7: 2, 8: 1, None: -1}  # a pair that comes twice counts once
    assert len([inputs for inputs, _ in _exchange_blocks(text) if "actor_id#" in inputs and "film_id#" in inputs]) == 1
