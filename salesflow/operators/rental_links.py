"""Link steps between the rental tables, pre-aggregated before each join.

``rental`` and ``payment`` are the large tables. Every path from them to
films, stores and categories first aggregates on the join key (partial,
map-side aggregation absorbs hot keys), so each join moves one row per key
instead of one row per rental or payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEC = "decimal(15,2)"


def film_links(inventory: DataFrame) -> DataFrame:
    """inventory_id -> film_id for copies that name a film."""
    return inventory.where(F.col("film_id").isNotNull()).select("inventory_id", "film_id")


def category_links(film_category: DataFrame) -> DataFrame:
    """Distinct (film_id, category_id) pairs."""
    return film_category.select("film_id", "category_id").dropDuplicates()


def cast_links(film_actor: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) pairs."""
    return film_actor.select("actor_id", "film_id").dropDuplicates()


def rentals_per_inventory(rental: DataFrame) -> DataFrame:
    return rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """film_id, rentals: rentals whose copy names the film."""
    return (
        rentals_per_inventory(rental)
        .join(film_links(inventory), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("rentals").alias("rentals"))
    )


def payments_per_rental(payment: DataFrame) -> DataFrame:
    """rental_id, revenue, payments for payments that name a rental."""
    return (
        payment.where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )


def revenue_per_inventory(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """inventory_id, revenue, payments over payments that reach a rental."""
    return (
        payments_per_rental(payment)
        .join(rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    )


def revenue_per_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """film_id, revenue, payments over payments that reach a film."""
    return (
        revenue_per_inventory(payment, rental)
        .join(film_links(inventory), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    )


def activity_per_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """film_id, rentals, revenue, payments in one pass over the rentals; revenue is null without payments."""
    totals = lambda df, key, rentals: df.groupBy(key).agg(
        rentals.alias("rentals"), F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    paid = rental.select("rental_id", "inventory_id").join(payments_per_rental(payment), "rental_id", "left")
    per_copy = totals(paid, "inventory_id", F.count(F.lit(1)))
    return totals(per_copy.join(film_links(inventory), "inventory_id"), "film_id", F.sum("rentals"))


def revenue_per_category(payment, rental, inventory, film_category) -> DataFrame:
    """category_id, revenue, payments; a film in two categories counts in both."""
    return (
        revenue_per_film(payment, rental, inventory)
        .join(category_links(film_category), "film_id")
        .groupBy("category_id")
        .agg(F.sum("revenue").cast(DEC).alias("revenue"), F.sum("payments").alias("payments"))
    )
