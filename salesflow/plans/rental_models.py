"""Customer models over the rental tables: segments, recommendations, churn and a revenue forecast."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.time import MICROS_PER_DAY, days_between, utc_date
from salesflow.operators.models import als_recommendations, fit_forecast, kmeans_segments, logistic_scores
from salesflow.operators.rental_links import film_links


def customer_features(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per customer with a rental: rentals, paid (all payments), mean returned length in days."""
    returned = F.when(F.col("return_date").isNotNull(), days_between(F.col("return_date"), F.col("rental_date")))
    r = rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"), F.avg(returned).alias("avg_days"))
    p = payment.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    return r.join(p, "customer_id", "left").select(
        "customer_id",
        F.log1p(F.col("rentals").cast("double")).alias("f_rentals"),
        F.log1p(F.greatest(F.coalesce(F.col("paid"), F.lit(0)).cast("double"), F.lit(0.0))).alias("f_paid"),
        F.coalesce(F.col("avg_days"), F.lit(0.0)).alias("f_days"),
    )


def customer_segments_kmeans(rental: DataFrame, payment: DataFrame, k: int = 5) -> DataFrame:
    """Five behaviour segments by k-means on standardised rental count, spend and rental length."""
    feats = customer_features(rental, payment)
    return kmeans_segments(feats, "customer_id", ["f_rentals", "f_paid", "f_days"], k=k)


def film_recommendations(rental: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """Ten films per customer that they have not rented, from implicit-feedback ALS."""
    interactions = (
        rental.groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("n"))
        .join(film_links(inventory), "inventory_id")
        .join(film.select("film_id"), "film_id", "left_semi")
        .groupBy("customer_id", "film_id")
        .agg(F.sum("n").cast("float").alias("strength"))
    )
    recs = als_recommendations(interactions, "customer_id", "film_id", k=k)
    return recs.join(film.select("film_id", "title"), "film_id").select("customer_id", "rank", "film_id", "title", "score")


def churn_dataset(rental: DataFrame, payment: DataFrame, horizon_days: int = 60, test_share: float = 0.2) -> DataFrame:
    """One row per customer active before the cutoff (last rental minus ``horizon_days``).

    Features use history before the cutoff only; ``churned`` is true when the
    customer has no rental in the ``horizon_days`` after it. ``is_test``
    holds out a hash-chosen share of customers for evaluation.
    """
    newest = rental.agg(F.max(F.unix_micros("rental_date"))).first()[0] or 0  # without rentals any cutoff gives no rows
    cutoff_us = newest - horizon_days * MICROS_PER_DAY
    cutoff = F.timestamp_micros(F.lit(cutoff_us))
    before = rental.where(F.col("rental_date") < cutoff)
    after = rental.where((F.col("rental_date") >= cutoff) & (F.unix_micros("rental_date") < F.lit(cutoff_us + horizon_days * MICROS_PER_DAY)))
    hist = before.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("rental_date").alias("first"),
        F.max("rental_date").alias("last"),
        F.countDistinct("inventory_id").alias("copies"),
    )
    paid = payment.where(F.col("payment_date") < cutoff).groupBy("customer_id").agg(
        F.sum("amount").cast("double").alias("paid"), F.count(F.lit(1)).alias("payments")
    )
    active = after.select("customer_id").dropDuplicates().withColumn("_active", F.lit(True))
    return (
        hist.join(paid, "customer_id", "left")
        .join(active, "customer_id", "left")
        .select(
            "customer_id",
            F.col("rentals").cast("double").alias("rentals"),
            days_between(cutoff, F.col("last")).alias("recency_days"),
            days_between(cutoff, F.col("first")).alias("tenure_days"),
            F.col("copies").cast("double").alias("copies"),
            F.coalesce("paid", F.lit(0.0)).alias("paid"),
            F.coalesce("payments", F.lit(0)).cast("double").alias("payments"),
            F.col("_active").isNull().cast("double").alias("churned"),
            (F.pmod(F.xxhash64("customer_id", F.lit(17)), F.lit(1000)) < F.lit(int(test_share * 1000))).alias("is_test"),
        )
    )


CHURN_FEATURES = ["rentals", "recency_days", "tenure_days", "copies", "paid", "payments"]


def churn_risk_model(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Churn probability per customer from logistic regression on pre-cutoff history."""
    data = churn_dataset(rental, payment)
    scores, _auc = logistic_scores(data, "customer_id", CHURN_FEATURES, "churned", "is_test")
    return scores.select(
        "customer_id",
        F.col("churn_probability").cast("double"),
        (F.col("prediction") > 0.5).alias("predicted_churn"),
        (F.col("churned") > 0.5).alias("churned"),
        "is_test",
    )


def daily_store_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Revenue per store and UTC payment day, over a full calendar per store (0 on quiet days)."""
    per_rental_day = payment.where(F.col("rental_id").isNotNull()).groupBy(
        "rental_id", utc_date(F.col("payment_date")).alias("day")
    ).agg(F.sum("amount").alias("revenue"))
    per_store_day = (
        per_rental_day.join(rental.select("rental_id", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "day")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )
    lo, hi = per_store_day.agg(F.min("day"), F.max("day")).first()
    if lo is None:
        return per_store_day.select("store_id", "day", "revenue")
    # every store gets the full calendar of the data's span (two dates)
    grid = per_store_day.select("store_id").dropDuplicates().select(
        "store_id", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return grid.join(per_store_day, ["store_id", "day"], "left").select(
        "store_id", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


def daily_revenue_forecast(payment: DataFrame, rental: DataFrame, inventory: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecast revenue per store for each of the ``horizon`` days after the data ends.

    Each store's daily series (one row per day, bounded by the calendar span)
    is fitted in its own pandas group: linear trend plus a day-of-week profile.
    """
    series = daily_store_revenue(payment, rental, inventory)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        s = pdf.assign(day=pd.to_datetime(pdf["day"]))
        out = fit_forecast(s[["day", "revenue"]], horizon)
        out.insert(0, "store_id", pdf["store_id"].iloc[0])
        out["day"] = out["day"].dt.date
        return out

    return series.groupBy("store_id").applyInPandas(fit, "store_id int, day date, forecast double")
