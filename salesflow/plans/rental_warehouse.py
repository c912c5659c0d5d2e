"""The rental warehouse: a fact table of rentals beside film and day dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.time import utc_date, whole_days_between
from salesflow.operators.rental_links import DEC, cast_links, category_links, payments_per_rental
from salesflow.session import new_work_dir
from salesflow.sources.tables import Tables


def rental_facts(rental: DataFrame, inventory: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per rental with its film, store, length and money; unknown links stay null."""
    copies = inventory.select("inventory_id", "film_id", "store_id")
    returned = F.col("return_date") >= F.col("rental_date")
    return (
        rental.join(copies, "inventory_id", "left")
        .join(payments_per_rental(payment), "rental_id", "left")
        .select(
            "rental_id", "customer_id", "staff_id", "inventory_id", "film_id", "store_id",
            utc_date(F.col("rental_date")).alias("rental_day"),
            F.when(returned, whole_days_between(F.col("return_date"), F.col("rental_date"))).alias("days_out"),
            F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
            F.coalesce("revenue", F.lit(0)).cast(DEC).alias("paid"),
        )
    )


RENTAL_FACTS_SQL = """
SELECT r.rental_id, r.customer_id, r.staff_id, r.inventory_id, i.film_id, i.store_id,
       (r.rental_date AT TIME ZONE 'UTC')::DATE AS rental_day,
       CASE WHEN r.return_date >= r.rental_date
            THEN ((epoch_us(r.return_date) - epoch_us(r.rental_date)) // 86400000000)::INTEGER END AS days_out,
       COALESCE(p.n, 0)::BIGINT AS payments, COALESCE(p.paid, 0)::DECIMAL(15,2) AS paid
FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN (SELECT rental_id, COUNT(*) AS n, SUM(amount) AS paid FROM payment GROUP BY 1) p ON p.rental_id = r.rental_id
"""


def film_dimension(film: DataFrame, film_category, category, film_actor, actor) -> DataFrame:
    """One row per film with the names of its categories and the ids and names of its actors."""
    categories = category_links(film_category).join(category.select("category_id", "name"), "category_id").groupBy("film_id").agg(
        F.sort_array(F.collect_list("name")).alias("categories"))
    people = actor.select("actor_id", "first_name", "last_name")
    cast = cast_links(film_actor).join(people, "actor_id").groupBy("film_id").agg(
        F.sort_array(F.collect_list(F.struct("actor_id", "first_name", "last_name"))).alias("actors"))
    return film.drop("last_update").join(categories, "film_id", "left").join(cast, "film_id", "left")


def day_dimension(facts: DataFrame) -> DataFrame:
    """Every date from the first rental day to the last; none without rentals."""
    ends = facts.agg(F.min("rental_day").alias("first"), F.max("rental_day").alias("last")).where(F.col("first").isNotNull())
    day = F.col("day")
    return ends.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        day, F.year(day).alias("year"), F.month(day).alias("month"), F.weekofyear(day).alias("iso_week"), (F.weekday(day) + 1).alias("iso_weekday"))


def load_warehouse(tables: Tables, target: str) -> DataFrame:
    """Write ``rentals`` (by month), ``films``, ``days`` and ``payments_without_rental`` under ``target``.

    Returns the rentals as written. Each table replaces the one of an earlier load.
    """
    facts = rental_facts(tables.rental, tables.inventory, tables.payment)
    by_month = facts.withColumn("rental_month", F.date_format("rental_day", "yyyy-MM")).hint("rebalance", "rental_month")
    by_month.write.mode("overwrite").partitionBy("rental_month").parquet(f"{target}/rentals")
    written = tables.spark.read.schema(facts.schema).parquet(f"{target}/rentals").select(*facts.columns)
    films = film_dimension(tables.film, tables.film_category, tables.category, tables.film_actor, tables.actor)
    films.write.mode("overwrite").parquet(f"{target}/films")
    day_dimension(written).write.mode("overwrite").parquet(f"{target}/days")
    strays = tables.payment.join(written.select("rental_id"), "rental_id", "left_anti")
    strays.write.mode("overwrite").parquet(f"{target}/payments_without_rental")
    return written


def rental_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a fresh warehouse from the tables in ``folder`` and read its rentals back."""
    return load_warehouse(Tables(spark, folder), new_work_dir(spark, "warehouse"))
