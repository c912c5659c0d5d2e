"""Rental reports against DuckDB reference queries and brute-force checks."""

from __future__ import annotations

import math
import pandas as pd
import pytest

from table_folders import data_dir
from oracle import assert_same
from salesflow.plans import rental_jobs, rental_reports

WITH_SQL = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(rental_reports)
    if name.endswith("_SQL") and not name.startswith("_")
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(rental_jobs, name)(spark, folder)
    assert_same(df, folder, getattr(rental_reports, name.upper() + "_SQL"))


def test_known_small_answers(spark):
    folder = data_dir("sf0.01")
    fpc = rental_jobs.films_per_category(spark, folder).collect()
    counts = [r.film_count for r in fpc]
    assert counts == sorted(counts, reverse=True)
    assert min(counts) == 0  # one category has no films
    top = rental_jobs.top_actors_by_rentals(spark, folder).collect()
    assert len(top) == 10
    assert [r.rental_count for r in top] == sorted((r.rental_count for r in top), reverse=True)


def test_children_is_case_sensitive(spark):
    folder = data_dir("sf0.01")
    t = rental_jobs.Tables(spark, folder)
    children = rental_reports.top_actors_in_category(t.actor, t.film_actor, t.film_category, t.category, name="Children")
    lower = rental_reports.top_actors_in_category(t.actor, t.film_actor, t.film_category, t.category, name="children")
    assert children.collect() != lower.collect() or children.count() == 0


def _fold(s):
    return s.strip().casefold()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_film_title_duplicates_brute_force(spark, scale):
    folder = data_dir(scale)
    film = pd.read_parquet(f"{folder}/film.parquet")
    groups: dict = {}
    for fid, title in zip(film.film_id, film.title):
        groups.setdefault(_fold(title), []).append(int(fid))
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.normal_title: list(r.film_ids) for r in rental_jobs.film_title_duplicates(spark, folder).collect()}
    assert got == expected


def test_title_case_law(spark):
    # made-up titles for the test: case and outer blanks differ only
    rows = [(1, "Ab"), (2, " aB "), (3, "STRASSE"), (4, "straße"), (5, "Solo")]
    film = spark.createDataFrame(rows, "film_id long, title string")
    got = {r.normal_title: (r.films, list(r.film_ids)) for r in rental_reports.film_title_duplicates(film).collect()}
    assert got == {"ab": (2, [1, 2]), "strasse": (2, [3, 4])}
    upper = spark.createDataFrame([(i, t.upper()) for i, t in rows], "film_id long, title string")
    assert {r.normal_title for r in rental_reports.film_title_duplicates(upper).collect()} == set(got)


def test_stratified_sample_bounds_and_reproducibility(spark):
    folder = data_dir("sf0.1")
    t = rental_jobs.Tables(spark, folder)
    sample = rental_reports.stratified_rental_sample(t.rental, t.inventory, fraction=0.01, seed=7)
    again = rental_reports.stratified_rental_sample(t.rental, t.inventory, fraction=0.01, seed=7)
    assert sorted(r.rental_id for r in sample.collect()) == sorted(r.rental_id for r in again.collect())
    strata = t.rental.join(t.inventory.select("inventory_id", "store_id"), "inventory_id", "left").groupBy("store_id").count()
    got = {r.store_id: r["count"] for r in sample.groupBy("store_id").count().collect()}
    for r in strata.collect():
        n = r["count"]
        k = got.get(r.store_id, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sample.select("rental_id").distinct().count() == sample.count()


def test_top_k_per_group_with_hot_group(spark):
    from pyspark.sql import functions as F

    from salesflow.operators.ordering import top_k_per_group

    # made-up rows: group 1 is hot (most rows), ties broken by id
    rows = [(1, i, i % 50) for i in range(5000)] + [(2, i, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g int, id int, v int")
    top = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3, split_col="id", splits=8)
    got = sorted((r.g, r.rank, r.id) for r in top.collect())
    assert got == [(1, 1, 49), (1, 2, 99), (1, 3, 149), (2, 1, 2), (2, 2, 1), (2, 3, 0)]


def test_consecutive_gaps_across_buckets(spark):
    from pyspark.sql import functions as F

    from salesflow.operators.ordering import consecutive_gaps

    rows = [("a", 3, 30), ("a", 1, 10), ("a", 2, 10), ("b", 9, 5), ("a", 4, 95)]
    df = spark.createDataFrame(rows, "k string, id int, t int")
    out = consecutive_gaps(df, "k", "t", "id", bucket=F.floor(F.col("t") / 20))
    got = sorted((r.id, r.prev_id, r.seq) for r in out.collect())
    assert got == [(1, None, 1), (2, 1, 2), (3, 2, 3), (4, 3, 4), (9, None, 1)]
