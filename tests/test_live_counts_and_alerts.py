"""Streams that correct themselves: actors' rental counts and late payment alerts."""

from __future__ import annotations

import os
import shutil

import pandas as pd

from oracle import assert_same
from salesflow.streaming import actor_rentals, late_payments, stream_table
from salesflow.streaming.rental_stream import PAYMENT_SCHEMA, RENTAL_SCHEMA
from table_folders import data_dir


def arrive(rows: pd.DataFrame, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    rows.to_parquet(f"{folder}/{name}.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def recount(rental: pd.DataFrame, inventory: pd.DataFrame, film_actor: pd.DataFrame, actors: pd.Series) -> dict[int, int]:
    """Counts by brute force over the newest version of each rental."""
    newest = rental.sort_values("last_update").drop_duplicates("rental_id", keep="last")
    films = newest.merge(inventory[["inventory_id", "film_id"]].dropna(), on="inventory_id")
    per_actor = films.merge(film_actor[["actor_id", "film_id"]].drop_duplicates(), on="film_id").groupby("actor_id").size()
    return {a: int(per_actor.get(a, 0)) for a in actors}


def test_actor_counts_equal_a_recount_after_every_arrival(spark, scratch):
    folder = data_dir("sf0.001")
    rental, inventory, film_actor, actor = (pd.read_parquet(f"{folder}/{t}.parquet") for t in ("rental", "inventory", "film_actor", "actor"))
    earlier = rental.iloc[::3].copy()  # corrected later, or before they arrive
    earlier["inventory_id"] = earlier["inventory_id"].sample(frac=1.0, random_state=5).to_numpy()
    earlier["last_update"] -= pd.Timedelta(hours=1)
    changes = pd.concat([rental, earlier]).sample(frac=1.0, random_state=7)
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("inventory", "film_actor", "actor")}

    def follow() -> dict[int, int]:
        stream = stream_table(spark, f"{scratch}/in", RENTAL_SCHEMA)
        actor_rentals.follow_actor_rentals(stream, tables["inventory"], tables["film_actor"], f"{scratch}/counts", f"{scratch}/ck")
        return {r.actor_id: r.rental_count for r in actor_rentals.actor_rental_counts(tables["actor"], f"{scratch}/counts").collect()}

    third = len(changes) // 3
    for n, end in enumerate((third, 2 * third, len(changes))):
        arrive(changes.iloc[n * third:end], f"{scratch}/in", f"part-{n}")
        assert follow() == recount(changes.iloc[:end], inventory, film_actor, actor["actor_id"])
    assert_same(actor_rentals.actor_rental_counts(tables["actor"], f"{scratch}/counts"), folder, actor_rentals.ACTOR_RENTAL_COUNTS_SQL)
    # the last batch is run again, as after a stop before its commit: nothing counts twice
    commits = sorted((f for f in os.listdir(f"{scratch}/ck/commits") if f.isdigit()), key=int)
    shutil.copytree(f"{scratch}/ck", f"{scratch}/ck-stopped", ignore=lambda d, names: [n for n in names if d.endswith("commits") and commits[-1] in n])
    stream = stream_table(spark, f"{scratch}/in", RENTAL_SCHEMA)
    actor_rentals.follow_actor_rentals(stream, tables["inventory"], tables["film_actor"], f"{scratch}/counts", f"{scratch}/ck-stopped")
    assert_same(actor_rentals.actor_rental_counts(tables["actor"], f"{scratch}/counts"), folder, actor_rentals.ACTOR_RENTAL_COUNTS_SQL)


def test_late_payments_equal_sql_for_any_arrival(spark, scratch):
    folder = data_dir("sf0.01")
    rental, payment = (pd.read_parquet(f"{folder}/{t}.parquet").sample(frac=1.0, random_state=2) for t in ("rental", "payment"))
    payment["rental_id"] = payment["rental_id"].astype("Int64")  # pandas reads nullable ids as floats
    for n in range(2):
        arrive(rental.iloc[n::2], f"{scratch}/rental", f"part-{n}")
        arrive(payment.iloc[n::2], f"{scratch}/payment", f"part-{n}")
        streams = stream_table(spark, f"{scratch}/rental", RENTAL_SCHEMA), stream_table(spark, f"{scratch}/payment", PAYMENT_SCHEMA)
        late_payments.follow_payments(*streams, f"{scratch}/verdicts", f"{scratch}/ck")
    assert_same(late_payments.late_payments(spark, f"{scratch}/verdicts"), folder, late_payments.LATE_PAYMENT_ALERTS_SQL)


def test_an_alert_is_withdrawn_when_its_payment_arrives(spark, scratch):
    day = lambda n: pd.Timestamp("2024-01-01", tz="UTC") + pd.Timedelta(days=n)
    rental = pd.DataFrame({"rental_id": [1, 2, 3], "rental_date": [day(0)] * 3, "customer_id": [7, 8, 9], "last_update": [day(0)] * 3})
    arrive(rental, f"{scratch}/rental", "a")
    paid = pd.DataFrame({"payment_id": [1], "rental_id": [3], "payment_date": [day(12)]})
    arrive(paid, f"{scratch}/payment", "a")

    def alerts(**options) -> dict:
        streams = stream_table(spark, f"{scratch}/rental", RENTAL_SCHEMA), stream_table(spark, f"{scratch}/payment", PAYMENT_SCHEMA)
        late_payments.follow_payments(*streams, f"{scratch}/verdicts", f"{scratch}/ck")
        return {r.rental_id: r.paid_at and r.paid_at.day for r in late_payments.late_payments(spark, f"{scratch}/verdicts", **options).collect()}

    assert alerts() == {1: None, 2: None, 3: 13}
    arrive(pd.DataFrame({"payment_id": [2, 3], "rental_id": [1, 2], "payment_date": [day(10), day(11)]}), f"{scratch}/payment", "b")
    assert alerts() == {2: 12, 3: 13}  # paid on the last day, and a day late
    assert alerts(as_of=day(9).to_pydatetime()) == {}
