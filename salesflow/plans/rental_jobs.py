"""Rental reports as jobs over a folder of warehouse tables: ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.plans import rental_reports as rr
from salesflow.sources.tables import Tables


def films_per_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.films_per_category(t.category, t.film_category)


def top_actors_by_rentals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.top_actors_by_rentals(t.actor, t.film_actor, t.inventory, t.rental)


def top_category_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.top_category_by_revenue(t.category, t.film_category, t.inventory, t.rental, t.payment)


def films_not_in_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.films_not_in_inventory(t.film, t.inventory)


def top_actors_in_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.top_actors_in_category(t.actor, t.film_actor, t.film_category, t.category)


def category_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.category_revenue_ranking(t.category, t.film_category, t.inventory, t.rental, t.payment)


def film_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.film_revenue(t.film, t.inventory, t.rental, t.payment)


def top_films_per_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.top_films_per_category(t.category, t.film_category, t.film, t.inventory, t.rental)


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.monthly_revenue_by_category(t.category, t.film_category, t.inventory, t.rental, t.payment)


def store_month_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.store_month_revenue_rollup(t.inventory, t.rental, t.payment)


def actor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.actor_revenue(t.actor, t.film_actor, t.inventory, t.rental, t.payment)


def staff_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.staff_monthly_performance(t.rental, t.payment)


def payment_customer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.payment_customer_mismatch(t.payment, t.rental)


def payment_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.payment_lag_histogram(t.payment, t.rental)


def rating_mix_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.rating_mix_by_store(t.rental, t.inventory, t.film)


def film_title_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.film_title_duplicates(t.film)


def customer_spend_deciles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.customer_spend_deciles(t.payment)


def actor_costar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.actor_costar_pairs(t.film_actor, t.actor)


def actor_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.actor_category_profile(t.film_actor, t.film_category, t.category)


def customer_rental_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.customer_rental_gaps(t.rental)


def daily_rentals_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.daily_rentals_moving_avg(t.rental)


def customer_top_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.customer_top_category(t.rental, t.inventory, t.film_category)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.customer_lifetime_value(t.rental, t.payment)


def customer_monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.customer_monthly_retention(t.rental)


def overdue_rentals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.overdue_rentals(t.rental, t.inventory, t.film)


def rental_duration_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.rental_duration_by_category(t.rental, t.inventory, t.film_category, t.category)


def inventory_utilization(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.inventory_utilization(t.inventory, t.rental)


def never_rented_films(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.never_rented_films(t.film, t.inventory, t.rental)


def unpaid_rentals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.unpaid_rentals(t.rental, t.payment, t.inventory, t.film)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.orphan_references(t.film, t.category, t.actor, t.film_category, t.film_actor, t.inventory, t.rental, t.payment)


def late_updated_rentals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.late_updated_rentals(t.rental)


def stratified_rental_sample(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.stratified_rental_sample(t.rental, t.inventory)


def rental_changes_since(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals changed after 2024-06-01 00:00 UTC; stores the new watermark for the next run."""
    from salesflow.session import checkpoint_root

    t = Tables(spark, folder)
    changes = rr.rental_changes_since(t.rental, "2024-06-01T00:00:00")
    # always in one place, where the next run finds it with rr.load_watermark
    rr.save_watermark(changes, f"{checkpoint_root(spark)}/salesflow/rental-changes-watermark")
    return changes


# --- co-star graph -----------------------------------------------------------

def actor_costar_components(spark: SparkSession, folder: str) -> DataFrame:
    from salesflow.operators.graph import connected_components

    t = Tables(spark, folder)
    return connected_components(t.actor, t.film_actor)


def actor_costar_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    from salesflow.operators.graph import pagerank

    t = Tables(spark, folder)
    return pagerank(t.actor, t.film_actor)


def actor_degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    from salesflow.operators.graph import hops_from

    t = Tables(spark, folder)
    return hops_from(t.actor, t.film_actor, source=1)


# --- sketches ------------------------------------------------------------------

def approx_distinct_customers_per_film(spark: SparkSession, folder: str) -> DataFrame:
    from salesflow.plans.rental_approx import approx_distinct_customers_per_film as job

    t = Tables(spark, folder)
    return job(t.rental, t.inventory)


def approx_rental_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from salesflow.plans.rental_approx import approx_rental_duration_quantiles as job

    t = Tables(spark, folder)
    return job(t.rental, t.inventory)


def approx_top_films_by_rentals(spark: SparkSession, folder: str) -> DataFrame:
    from salesflow.plans.rental_approx import approx_top_films_by_rentals as job

    t = Tables(spark, folder)
    return job(t.rental, t.inventory)


def category_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    from salesflow.plans.rental_approx import category_revenue_estimate as job

    t = Tables(spark, folder)
    return job(t.category, t.film_category, t.inventory, t.rental, t.payment)


# --- models --------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    from salesflow.plans.rental_models import customer_segments_kmeans as job

    t = Tables(spark, folder)
    return job(t.rental, t.payment)


def film_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    from salesflow.plans.rental_models import film_recommendations as job

    t = Tables(spark, folder)
    return job(t.rental, t.inventory, t.film)


def churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    from salesflow.plans.rental_models import churn_risk_model as job

    t = Tables(spark, folder)
    return job(t.rental, t.payment)


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from salesflow.plans.rental_models import daily_revenue_forecast as job

    t = Tables(spark, folder)
    return job(t.payment, t.rental, t.inventory)


def film_co_rental_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rr.film_co_rental_pairs(t.rental, t.inventory)
