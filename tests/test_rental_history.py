"""Account statements, stockouts and the rental warehouse against plain SQL and small cases."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same
from salesflow.plans import rental_history, rental_warehouse
from salesflow.sources.tables import Tables
from table_folders import data_dir

UTC = dt.timezone.utc


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (rental_history.customer_account_statement, rental_history.ACCOUNT_STATEMENT_SQL),
    (rental_history.customer_debt_ageing, rental_history.DEBT_AGEING_SQL),
    (rental_history.store_film_stockouts, rental_history.FILM_STOCKOUTS_SQL),
    (rental_warehouse.rental_warehouse_load, rental_warehouse.RENTAL_FACTS_SQL),
])
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_stockouts_touch_overlap_and_cross_months(spark):
    day = lambda n: dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)
    # made up for the test: film 7 has two copies in store 1, film 8 one copy that is never back
    inventory = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 8, 1), (4, None, 1), (5, 9, 2)], "inventory_id long, film_id long, store_id int")
    rental = spark.createDataFrame(
        [(1, day(0), day(100)), (2, day(10), day(20)), (2, day(20), day(70)), (2, day(15), day(18)), (2, day(80), day(81)),
         (3, day(180), None), (4, day(1), day(2)), (5, day(5), day(5)), (5, day(400), None)],
        "inventory_id long, rental_date timestamp, return_date timestamp",
    )
    got = sorted(tuple(r) for r in rental_history.film_stockouts(inventory, rental).collect())
    assert got == [(1, 7, 2, 2, 61 * 24.0, 60 * 24.0), (1, 8, 1, 1, 48.0, 48.0)]


def test_warehouse_dimensions_and_stray_payments(spark, tmp_path):
    tables = Tables(spark, data_dir("sf0.001"))
    facts = rental_warehouse.load_warehouse(tables, str(tmp_path))
    films = spark.read.parquet(f"{tmp_path}/films")
    assert films.count() == tables.film.count()
    days = [r.day for r in spark.read.parquet(f"{tmp_path}/days").orderBy("day").collect()]
    first, last = facts.selectExpr("min(rental_day)", "max(rental_day)").first()
    assert days == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    strays = spark.read.parquet(f"{tmp_path}/payments_without_rental")
    assert strays.count() + facts.selectExpr("sum(payments)").first()[0] == tables.payment.count()


def test_oldest_debts_are_paid_first(spark):
    at = lambda days: dt.datetime(2024, 7, 1, tzinfo=UTC) - dt.timedelta(days=days)
    inventory = spark.createDataFrame([(1, 1)], "inventory_id long, film_id long")
    film = spark.createDataFrame([(1, 4)], "film_id long, rental_rate int")
    # made up for the test: customer 1 owes 4.00 from each of three times and paid 5.00 late; customer 2 paid too much
    rental = spark.createDataFrame([(1, 1, 1, at(100)), (2, 1, 1, at(61)), (3, 1, 1, at(30.5)), (4, 1, 2, at(31)), (5, 1, 1, at(0))],
                                   "rental_id long, inventory_id long, customer_id long, rental_date timestamp")
    payment = spark.createDataFrame([(1, 1, 5, at(1)), (2, 2, 9, at(90)), (3, 2, -1, at(2)), (4, 3, 0, at(5))],
                                    "payment_id long, customer_id long, amount int, payment_date timestamp")
    got = {r[0]: tuple(map(float, r[1:])) for r in rental_history.debt_ageing(rental, payment, inventory, film).collect()}
    assert got == {1: (4.0, 0.0, 3.0, 0.0, 0.0), 2: (0.0, 0.0, 0.0, 0.0, 4.0), 3: (0.0,) * 5}
