"""Approximate rental statistics from mergeable sketches.

Each sketch is built before the large table is joined: HLL sketches per
copy are unioned per film, quantile summaries merge across partitions, and
heavy hitters come from bounded Misra-Gries summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.time import hours_between
from salesflow.operators.rental_links import category_links, film_links, payments_per_rental
from salesflow.operators.sketches import heavy_hitters


def approx_distinct_customers_per_film(rental: DataFrame, inventory: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct customers per film (HLL, about 1.6% standard error)."""
    per_copy = rental.groupBy("inventory_id").agg(F.hll_sketch_agg("customer_id", lg_k).alias("sk"))
    return (
        per_copy.join(film_links(inventory), "inventory_id")
        .groupBy("film_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("long").alias("est_customers"))
    )


def approx_rental_duration_quantiles(rental: DataFrame, inventory: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50/p95 rental length in hours per store."""
    returned = rental.where(F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
    hours = hours_between(F.col("return_date"), F.col("rental_date"))
    return (
        returned.select("inventory_id", hours.alias("h"))
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.percentile_approx("h", [0.5, 0.95], accuracy).alias("_q"))
        .select(F.col("store_id").cast("int"), "rentals", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours"))
    )


def approx_top_films_by_rentals(rental: DataFrame, inventory: DataFrame, support: float = 0.001) -> DataFrame:
    """Films holding at least ``support`` of all linked rentals, with estimated counts."""
    linked = rental.select("inventory_id").join(film_links(inventory), "inventory_id").select("film_id")
    return heavy_hitters(linked, "film_id", support=support, est_col="est_rentals")


def category_revenue_estimate(category, film_category, inventory, rental, payment, share: float = 0.05, seed: int = 0) -> DataFrame:
    """Each category's revenue, estimated from a random ``share`` of the rentals, with a 95% confidence interval.

    A hash of the rental's id and the seed decides whether it is drawn, so a drawn rental brings
    all its payments and both tables are cut down before they are joined. ``sampled`` counts the
    drawn rentals that have a payment; with few of them the interval says little.
    """
    parts = 1 << 32
    drawn = lambda df: df.where(F.pmod(F.xxhash64(F.lit(seed), "rental_id"), F.lit(parts)) < int(share * parts))
    paid = payments_per_rental(drawn(payment)).join(drawn(rental).select("rental_id", "inventory_id"), "rental_id")
    sums = lambda df, key: df.groupBy(key).agg(*(F.sum(name).alias(name) for name in ("total", "squares", "sampled")))
    revenue = F.col("revenue").cast("double")
    per_copy = sums(paid.select("inventory_id", revenue.alias("total"), (revenue * revenue).alias("squares"), F.lit(1).alias("sampled")), "inventory_id")
    per_film = sums(per_copy.join(film_links(inventory), "inventory_id"), "film_id")
    per_category = sums(per_film.join(category_links(film_category), "film_id"), "category_id")
    estimate = F.coalesce(F.col("total") / share, F.lit(0.0))
    # a rental is in the sample or not, apart from all others
    margin = F.coalesce(1.96 * F.sqrt((1 - share) * F.col("squares")) / share, F.lit(0.0))
    return category.join(per_category, "category_id", "left").select(
        "category_id", "name", estimate.alias("revenue_est"), (estimate - margin).alias("low"), (estimate + margin).alias("high"),
        F.coalesce("sampled", F.lit(0)).cast("long").alias("sampled"))
