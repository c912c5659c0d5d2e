"""Film-rental reports over the normalised rental tables.

Each report takes DataFrames and returns a DataFrame; nothing is collected.
Paths from ``rental``/``payment`` to films, stores and categories go through
the pre-aggregating link steps in ``salesflow.operators.rental_links``.
Entities are grouped by id, never by name, because names repeat.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.time import (
    add_days,
    days_between,
    micros_between,
    month_index,
    utc_date,
    utc_month,
    whole_days_between,
    MICROS_PER_DAY,
)
from salesflow.operators.ordering import consecutive_gaps, global_positions, top_k_per_group
from salesflow.operators.rental_links import (
    DEC,
    activity_per_film,
    cast_links,
    category_links,
    film_links,
    rentals_per_film,
    rentals_per_inventory,
    revenue_per_category,
    revenue_per_film,
)


def _ts(value: str) -> F.Column:
    """A UTC instant literal, independent of the session time zone."""
    t = dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


# ---------------------------------------------------------------------------
# The five catalogue questions
# ---------------------------------------------------------------------------

def films_per_category(category: DataFrame, film_category: DataFrame) -> DataFrame:
    """Films linked to each category (0 for none), largest first, ties by id."""
    counts = film_category.groupBy("category_id").agg(F.count_distinct("film_id").alias("film_count"))
    return (
        category.select("category_id", "name")
        .join(counts, "category_id", "left")
        .select("category_id", "name", F.coalesce("film_count", F.lit(0)).cast("long").alias("film_count"))
        .orderBy(F.desc("film_count"), "category_id")
    )


FILMS_PER_CATEGORY_SQL = """
SELECT c.category_id, c.name, COALESCE(n.film_count, 0)::BIGINT AS film_count
FROM category c
LEFT JOIN (SELECT category_id, COUNT(DISTINCT film_id) AS film_count FROM film_category GROUP BY 1) n
  ON n.category_id = c.category_id
ORDER BY film_count DESC, c.category_id
"""


def top_actors_by_rentals(actor, film_actor, inventory, rental, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films were rented most; a rental counts for each actor of its film."""
    per_film = rentals_per_film(rental, inventory)
    per_actor = (
        cast_links(film_actor)
        .join(per_film, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("rentals").cast("long").alias("rental_count"))
    )
    ranked = per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    return (
        ranked.orderBy(F.desc("rental_count"), "actor_id")
        .limit(k)
        .select("actor_id", "first_name", "last_name", "rental_count")
    )


TOP_ACTORS_BY_RENTALS_SQL = """
WITH per_film AS (
  SELECT i.film_id, COUNT(*) AS rentals
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE i.film_id IS NOT NULL GROUP BY 1),
fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
per_actor AS (
  SELECT fa.actor_id, SUM(p.rentals)::BIGINT AS rental_count
  FROM fa JOIN per_film p ON p.film_id = fa.film_id GROUP BY 1)
SELECT a.actor_id, a.first_name, a.last_name, p.rental_count
FROM per_actor p JOIN actor a ON a.actor_id = p.actor_id
ORDER BY rental_count DESC, actor_id LIMIT 10
"""


def top_category_by_revenue(category, film_category, inventory, rental, payment, k: int = 1) -> DataFrame:
    """The category (or ``k`` categories) with the most payment revenue, ties to the lower id."""
    per_cat = revenue_per_category(payment, rental, inventory, film_category)
    return (
        per_cat.join(category.select("category_id", "name"), "category_id")
        .orderBy(F.desc("revenue"), "category_id")
        .limit(k)
        .select("category_id", "name", "revenue")
    )


_REVENUE_LINKS_SQL = """
pay AS (SELECT rental_id, amount FROM payment WHERE rental_id IS NOT NULL),
pf AS (
  SELECT i.film_id, p.amount
  FROM pay p JOIN rental r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE i.film_id IS NOT NULL),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
cat_rev AS (
  SELECT fc.category_id, CAST(SUM(pf.amount) AS DECIMAL(15,2)) AS revenue
  FROM pf JOIN fc ON fc.film_id = pf.film_id GROUP BY 1)
"""

TOP_CATEGORY_BY_REVENUE_SQL = f"""
WITH {_REVENUE_LINKS_SQL}
SELECT c.category_id, c.name, r.revenue
FROM cat_rev r JOIN category c ON c.category_id = r.category_id
ORDER BY r.revenue DESC, c.category_id LIMIT 1
"""


def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films with no copy, as an anti join (a NULL inventory film_id excludes nothing)."""
    copies = inventory.where(F.col("film_id").isNotNull()).select("film_id")
    return film.join(copies, "film_id", "left_anti").select("film_id", "title")


FILMS_NOT_IN_INVENTORY_SQL = """
SELECT f.film_id, f.title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def top_actors_in_category(actor, film_actor, film_category, category, name: str = "Children", k: int = 3) -> DataFrame:
    """The ``k`` actors with the most distinct films in categories named exactly ``name``."""
    cats = category.where(F.col("name") == F.lit(name)).select("category_id")
    films = film_category.join(cats, "category_id", "left_semi").select("film_id").dropDuplicates()
    per_actor = (
        cast_links(film_actor)
        .join(films, "film_id", "left_semi")
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("film_count"))
    )
    return (
        per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
        .orderBy(F.desc("film_count"), "actor_id")
        .limit(k)
        .select("actor_id", "first_name", "last_name", "film_count")
    )


TOP_ACTORS_IN_CATEGORY_SQL = """
WITH films AS (
  SELECT DISTINCT fc.film_id FROM film_category fc
  JOIN category c ON c.category_id = fc.category_id WHERE c.name = 'Children'),
per_actor AS (
  SELECT fa.actor_id, COUNT(DISTINCT fa.film_id)::BIGINT AS film_count
  FROM film_actor fa JOIN films f ON f.film_id = fa.film_id GROUP BY 1)
SELECT a.actor_id, a.first_name, a.last_name, p.film_count
FROM per_actor p JOIN actor a ON a.actor_id = p.actor_id
ORDER BY film_count DESC, actor_id LIMIT 3
"""


# ---------------------------------------------------------------------------
# Revenue reporting
# ---------------------------------------------------------------------------

def category_revenue_ranking(category, film_category, inventory, rental, payment) -> DataFrame:
    """Revenue, rentals and dense revenue rank for every category row."""
    per_category = (
        activity_per_film(payment, rental, inventory)
        .join(category_links(film_category), "film_id")
        .groupBy("category_id")
        .agg(F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"))
    )
    base = (
        category.select("category_id", "name")
        .join(per_category, "category_id", "left")
        .select(
            "category_id",
            "name",
            F.coalesce("revenue", F.lit(0).cast(DEC)).cast(DEC).alias("revenue"),
            F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
        )
    )
    # one row per category: a small table, ranked in one window
    return base.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("revenue"))).cast("int"))


CATEGORY_REVENUE_RANKING_SQL = f"""
WITH {_REVENUE_LINKS_SQL},
cat_rentals AS (
  SELECT fc.category_id, COUNT(*) AS rentals
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN fc ON fc.film_id = i.film_id GROUP BY 1),
base AS (
  SELECT c.category_id, c.name, COALESCE(r.revenue, 0)::DECIMAL(15,2) AS revenue,
         COALESCE(n.rentals, 0)::BIGINT AS rentals
  FROM category c LEFT JOIN cat_rev r ON r.category_id = c.category_id
  LEFT JOIN cat_rentals n ON n.category_id = c.category_id)
SELECT *, CAST(DENSE_RANK() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM base
"""


def film_revenue(film, inventory, rental, payment) -> DataFrame:
    """Copies, rentals, revenue and mean payment for every film row."""
    copies = inventory.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    activity = activity_per_film(payment, rental, inventory)
    return film.select("film_id", "title").join(copies, "film_id", "left").join(activity, "film_id", "left").select(
        "film_id",
        "title",
        F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
        F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
        F.coalesce("revenue", F.lit(0)).cast(DEC).alias("revenue"),
        (F.col("revenue").cast("double") / F.col("payments")).alias("avg_payment"),
    )


FILM_REVENUE_SQL = """
WITH copies AS (SELECT film_id, COUNT(*) AS copies FROM inventory WHERE film_id IS NOT NULL GROUP BY 1),
rent AS (SELECT i.film_id, COUNT(*) AS rentals FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1),
pay AS (
  SELECT i.film_id, SUM(p.amount) AS revenue, AVG(p.amount::DOUBLE) AS avg_payment
  FROM payment p JOIN rental r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1)
SELECT f.film_id, f.title, COALESCE(c.copies, 0)::BIGINT AS copies, COALESCE(n.rentals, 0)::BIGINT AS rentals,
       COALESCE(p.revenue, 0)::DECIMAL(15,2) AS revenue, p.avg_payment
FROM film f LEFT JOIN copies c ON c.film_id = f.film_id LEFT JOIN rent n ON n.film_id = f.film_id
LEFT JOIN pay p ON p.film_id = f.film_id
"""


def top_films_per_category(category, film_category, film, inventory, rental, k: int = 5) -> DataFrame:
    """Up to ``k`` most rented films per category, ties to the lower film_id."""
    per_film = rentals_per_film(rental, inventory).join(film.select("film_id", "title"), "film_id")
    linked = category_links(film_category).join(per_film, "film_id")
    top = top_k_per_group(linked, ["category_id"], [F.desc("rentals"), F.asc("film_id")], k, split_col="film_id")
    return top.select(
        "category_id", F.col("rank").cast("int").alias("rank"), "film_id", "title", F.col("rentals").cast("long").alias("rentals")
    )


TOP_FILMS_PER_CATEGORY_SQL = """
WITH per_film AS (
  SELECT i.film_id, COUNT(*) AS rentals FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE i.film_id IS NOT NULL GROUP BY 1),
linked AS (
  SELECT fc.category_id, p.film_id, f.title, p.rentals
  FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc
  JOIN per_film p ON p.film_id = fc.film_id JOIN film f ON f.film_id = p.film_id),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY rentals DESC, film_id) AS rank FROM linked)
SELECT category_id, rank::INTEGER AS rank, film_id, title, rentals::BIGINT AS rentals FROM ranked WHERE rank <= 5
"""


def monthly_revenue_by_category(category, film_category, inventory, rental, payment) -> DataFrame:
    """Revenue and payment count per category and UTC month of payment."""
    per_rental_month = (
        payment.where(F.col("rental_id").isNotNull())
        .withColumn("month", utc_month(F.col("payment_date")))
        .groupBy("rental_id", "month")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )
    per_film_month = (
        per_rental_month.join(rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id", "month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
        .join(film_links(inventory), "inventory_id")
        .groupBy("film_id", "month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    )
    return (
        per_film_month.join(category_links(film_category), "film_id")
        .groupBy("category_id", "month")
        .agg(F.sum("revenue").cast(DEC).alias("revenue"), F.sum("payments").cast("long").alias("payments"))
    )


MONTHLY_REVENUE_BY_CATEGORY_SQL = """
WITH pf AS (
  SELECT i.film_id, p.amount, DATE_TRUNC('month', timezone('UTC', p.payment_date))::DATE AS month
  FROM payment p JOIN rental r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id WHERE i.film_id IS NOT NULL)
SELECT fc.category_id, pf.month, SUM(pf.amount)::DECIMAL(15,2) AS revenue, COUNT(*)::BIGINT AS payments
FROM pf JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = pf.film_id
GROUP BY 1, 2
"""


def store_month_revenue_rollup(inventory, rental, payment) -> DataFrame:
    """Revenue per (store, month), per store and overall, as one rollup."""
    per_rental_month = (
        payment.where(F.col("rental_id").isNotNull())
        .withColumn("month", utc_month(F.col("payment_date")))
        .groupBy("rental_id", "month")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )
    per_store_month = (
        per_rental_month.join(rental.select("rental_id", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    )
    rolled = per_store_month.rollup("store_id", "month").agg(
        F.sum("revenue").cast(DEC).alias("revenue"),
        F.sum("payments").cast("long").alias("payments"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "store_month").when(F.col("_g") == 1, "store").otherwise("all")
    return rolled.select(level.alias("level"), F.col("store_id").cast("int"), "month", "revenue", "payments")


STORE_MONTH_REVENUE_ROLLUP_SQL = """
WITH p AS (
  SELECT i.store_id, DATE_TRUNC('month', timezone('UTC', p.payment_date))::DATE AS month, p.amount
  FROM payment p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id)
SELECT CASE GROUPING(store_id, month) WHEN 0 THEN 'store_month' WHEN 1 THEN 'store' ELSE 'all' END AS level,
       store_id::INTEGER AS store_id, month, SUM(amount)::DECIMAL(15,2) AS revenue, COUNT(*)::BIGINT AS payments
FROM p GROUP BY ROLLUP (store_id, month)
"""


def actor_revenue(actor, film_actor, inventory, rental, payment) -> DataFrame:
    """Payment revenue of each actor's films (once per actor of a film) and film count."""
    links = cast_links(film_actor)
    rev = (
        links.join(revenue_per_film(payment, rental, inventory), "film_id")
        .groupBy("actor_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    films = links.groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"))
    return actor.select("actor_id").join(rev, "actor_id", "left").join(films, "actor_id", "left").select(
        "actor_id",
        F.coalesce("revenue", F.lit(0)).cast(DEC).alias("revenue"),
        F.coalesce("films", F.lit(0)).cast("long").alias("films"),
    )


ACTOR_REVENUE_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
pf AS (
  SELECT i.film_id, SUM(p.amount) AS revenue
  FROM payment p JOIN rental r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1),
rev AS (SELECT fa.actor_id, SUM(pf.revenue) AS revenue FROM fa JOIN pf ON pf.film_id = fa.film_id GROUP BY 1),
films AS (SELECT actor_id, COUNT(*) AS films FROM fa GROUP BY 1)
SELECT a.actor_id, COALESCE(rev.revenue, 0)::DECIMAL(15,2) AS revenue, COALESCE(films.films, 0)::BIGINT AS films
FROM actor a LEFT JOIN rev ON rev.actor_id = a.actor_id LEFT JOIN films ON films.actor_id = a.actor_id
"""


def staff_monthly_performance(rental, payment) -> DataFrame:
    """Rentals handled and payments taken per staff member and UTC month."""
    r = (
        rental.groupBy("staff_id", utc_month(F.col("rental_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    p = (
        payment.groupBy("staff_id", utc_month(F.col("payment_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("collected"))
    )
    return r.join(p, ["staff_id", "month"], "full").select(
        F.col("staff_id").cast("int"),
        "month",
        F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("collected", F.lit(0)).cast(DEC).alias("collected"),
    )


STAFF_MONTHLY_PERFORMANCE_SQL = """
WITH r AS (SELECT staff_id, DATE_TRUNC('month', timezone('UTC', rental_date))::DATE AS month, COUNT(*) AS rentals
           FROM rental GROUP BY 1, 2),
p AS (SELECT staff_id, DATE_TRUNC('month', timezone('UTC', payment_date))::DATE AS month, COUNT(*) AS payments,
             SUM(amount) AS collected FROM payment GROUP BY 1, 2)
SELECT COALESCE(r.staff_id, p.staff_id)::INTEGER AS staff_id, COALESCE(r.month, p.month) AS month,
       COALESCE(rentals, 0)::BIGINT AS rentals, COALESCE(payments, 0)::BIGINT AS payments,
       COALESCE(collected, 0)::DECIMAL(15,2) AS collected
FROM r FULL JOIN p ON r.staff_id = p.staff_id AND r.month = p.month
"""


# ---------------------------------------------------------------------------
# Consistency checks between tables
# ---------------------------------------------------------------------------

def payment_customer_mismatch(payment, rental) -> DataFrame:
    """Payments whose customer differs from their rental's customer."""
    r = rental.select("rental_id", F.col("customer_id").alias("rental_customer"))
    return (
        payment.where(F.col("rental_id").isNotNull())
        .select("payment_id", "rental_id", F.col("customer_id").alias("payment_customer"))
        .join(r, "rental_id")
        .where(F.col("payment_customer") != F.col("rental_customer"))
        .select("payment_id", "rental_id", "payment_customer", "rental_customer")
    )


PAYMENT_CUSTOMER_MISMATCH_SQL = """
SELECT p.payment_id, p.rental_id, p.customer_id AS payment_customer, r.customer_id AS rental_customer
FROM payment p JOIN rental r ON r.rental_id = p.rental_id WHERE p.customer_id <> r.customer_id
"""


def payment_lag_histogram(payment, rental) -> DataFrame:
    """Payments and amount per whole-day delay from renting to paying."""
    joined = payment.where(F.col("rental_id").isNotNull()).select("rental_id", "amount", "payment_date").join(
        rental.select("rental_id", "rental_date"), "rental_id"
    )
    return (
        joined.withColumn("lag_days", whole_days_between(F.col("payment_date"), F.col("rental_date")))
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(DEC).alias("amount"))
    )


PAYMENT_LAG_HISTOGRAM_SQL = """
SELECT FLOOR((epoch_us(p.payment_date) - epoch_us(r.rental_date)) / 86400000000.0)::INTEGER AS lag_days,
       COUNT(*)::BIGINT AS payments, SUM(p.amount)::DECIMAL(15,2) AS amount
FROM payment p JOIN rental r ON r.rental_id = p.rental_id GROUP BY 1
"""


def rating_mix_by_store(rental, inventory, film) -> DataFrame:
    """Rentals per film rating in each store and each rating's share of the store."""
    per_copy = rentals_per_inventory(rental)
    linked = (
        per_copy.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
        .join(film.select("film_id", "rating"), "film_id")
        .groupBy("store_id", "rating")
        .agg(F.sum("rentals").cast("long").alias("rentals"))
    )
    # one row per (store, rating): small, so a window per store is cheap
    total = F.sum("rentals").over(Window.partitionBy("store_id"))
    return linked.select(
        F.col("store_id").cast("int"), "rating", "rentals", (F.col("rentals") / total).cast("double").alias("share")
    )


RATING_MIX_BY_STORE_SQL = """
WITH l AS (
  SELECT i.store_id, f.rating, COUNT(*) AS rentals
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  GROUP BY 1, 2)
SELECT store_id::INTEGER AS store_id, rating, rentals::BIGINT AS rentals,
       rentals::DOUBLE / SUM(rentals) OVER (PARTITION BY store_id) AS share
FROM l
"""


def orphan_references(film, category, actor, film_category, film_actor, inventory, rental, payment) -> DataFrame:
    """Counts of rows whose references point at nothing, one row per check.

    Each checked table is read once and counted by reference before it is matched, so that frequent
    or missing references don't weigh on the joins.
    """
    def referring(df: DataFrame, known: dict[str, DataFrame], *also: Column) -> DataFrame:
        """``rows`` for each combination of references, with ``has_<key>`` null where a key is unknown."""
        counted = df.groupBy(*known).agg(F.count(F.lit(1)).alias("rows"), *also)
        for key, table in known.items():
            counted = counted.join(table.select(key).dropDuplicates().withColumn(f"has_{key}", F.lit(True)), key, "left")
        return counted

    def totals(df: DataFrame, **checks: Column) -> DataFrame:
        row = df.agg(*(F.coalesce(F.sum(rows), F.lit(0)).alias(name) for name, rows in checks.items()))
        return row.select(F.inline(F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(name).alias("bad_rows")) for name in checks))))

    rows_where = lambda bad: F.when(bad, F.col("rows"))
    unknown = lambda key: F.col(f"has_{key}").isNull()
    missing = lambda key: F.col(key).isNull()
    early = F.count_if(F.col("return_date") < F.col("rental_date")).alias("early")
    parts = [
        totals(
            referring(inventory, {"film_id": film}),
            inventory_null_film=rows_where(missing("film_id")), inventory_unknown_film=rows_where(~missing("film_id") & unknown("film_id"))),
        totals(
            referring(rental, {"inventory_id": inventory}, early),
            rental_unknown_inventory=rows_where(unknown("inventory_id")), rental_return_before_start=F.col("early")),
        totals(
            referring(payment, {"rental_id": rental}),
            payment_no_rental=rows_where(missing("rental_id")), payment_unknown_rental=rows_where(~missing("rental_id") & unknown("rental_id"))),
        totals(
            referring(film_category, {"film_id": film, "category_id": category}),
            film_category_unknown=rows_where(unknown("film_id") | unknown("category_id"))),
        totals(
            referring(film_actor, {"film_id": film, "actor_id": actor}),
            film_actor_unknown=rows_where(unknown("film_id") | unknown("actor_id"))),
    ]
    return reduce(DataFrame.unionByName, parts)


ORPHAN_REFERENCES_SQL = """
SELECT 'inventory_null_film' AS check_name, COUNT(*)::BIGINT AS bad_rows FROM inventory WHERE film_id IS NULL
UNION ALL SELECT 'inventory_unknown_film', COUNT(*) FROM inventory i
  WHERE film_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM film f WHERE f.film_id = i.film_id)
UNION ALL SELECT 'rental_unknown_inventory', COUNT(*) FROM rental r
  WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
UNION ALL SELECT 'payment_no_rental', COUNT(*) FROM payment WHERE rental_id IS NULL
UNION ALL SELECT 'payment_unknown_rental', COUNT(*) FROM payment p
  WHERE rental_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
UNION ALL SELECT 'film_category_unknown', COUNT(*) FROM film_category x
  WHERE NOT EXISTS (SELECT 1 FROM film f WHERE f.film_id = x.film_id)
     OR NOT EXISTS (SELECT 1 FROM category c WHERE c.category_id = x.category_id)
UNION ALL SELECT 'film_actor_unknown', COUNT(*) FROM film_actor x
  WHERE NOT EXISTS (SELECT 1 FROM film f WHERE f.film_id = x.film_id)
     OR NOT EXISTS (SELECT 1 FROM actor a WHERE a.actor_id = x.actor_id)
UNION ALL SELECT 'rental_return_before_start', COUNT(*) FROM rental WHERE return_date < rental_date
"""


def late_updated_rentals(rental, days: int = 30) -> DataFrame:
    """Rentals whose last_update is more than ``days`` after they closed (or started, if still out)."""
    ref = F.coalesce(F.col("return_date"), F.col("rental_date"))
    gap = micros_between(F.col("last_update"), ref)
    return rental.where(gap > F.lit(days * MICROS_PER_DAY)).select(
        "rental_id", "last_update", days_between(F.col("last_update"), ref).alias("gap_days")
    )


LATE_UPDATED_RENTALS_SQL = """
SELECT rental_id, last_update,
       (epoch_us(last_update) - epoch_us(COALESCE(return_date, rental_date))) / 86400000000.0 AS gap_days
FROM rental WHERE epoch_us(last_update) - epoch_us(COALESCE(return_date, rental_date)) > 2592000000000
"""


def rental_changes_since(rental, since: str = "2024-06-01T00:00:00") -> DataFrame:
    """Rental rows with last_update strictly after the ``since`` watermark (UTC)."""
    return rental.where(F.col("last_update") > _ts(since)).select(
        "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update"
    )


RENTAL_CHANGES_SINCE_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM rental WHERE last_update > TIMESTAMPTZ '2024-06-01 00:00:00+00'
"""


def film_title_duplicates(film) -> DataFrame:
    """Normalised titles (trimmed, case-folded) held by two or more films."""
    from salesflow.functions.text import fold_title

    distinct_titles = film.select("title").dropDuplicates()
    normal = distinct_titles.select("title", fold_title(F.col("title")).alias("normal_title"))
    return (
        film.select("film_id", "title")
        .join(normal, "title")
        .groupBy("normal_title")
        .agg(F.count(F.lit(1)).alias("films"), F.sort_array(F.collect_list("film_id")).alias("film_ids"))
        .where(F.col("films") >= 2)
    )


def customer_spend_deciles(payment) -> DataFrame:
    """Spend decile 1..10 of every paying customer, by exact global position."""
    paid = payment.groupBy("customer_id").agg(F.sum("amount").cast(DEC).alias("paid"))
    pos = global_positions(paid, [F.asc("paid"), F.asc("customer_id")], total_col="_n")
    return pos.select(
        "customer_id",
        "paid",
        (F.floor(F.lit(10) * (F.col("pos") - 1) / F.col("_n")) + 1).cast("int").alias("decile"),
    )


CUSTOMER_SPEND_DECILES_SQL = """
WITH paid AS (SELECT customer_id, SUM(amount)::DECIMAL(15,2) AS paid FROM payment GROUP BY 1),
pos AS (SELECT *, ROW_NUMBER() OVER (ORDER BY paid, customer_id) AS i, COUNT(*) OVER () AS n FROM paid)
SELECT customer_id, paid, (FLOOR(10 * (i - 1) / n) + 1)::INTEGER AS decile FROM pos
"""


def actor_costar_pairs(film_actor, actor, k: int = 100) -> DataFrame:
    """The ``k`` actor pairs sharing the most films, ties to the smaller (actor_a, actor_b)."""
    links = cast_links(film_actor)
    a = links.select(F.col("film_id"), F.col("actor_id").alias("actor_a"))
    b = links.select(F.col("film_id"), F.col("actor_id").alias("actor_b"))
    pairs = (
        a.join(b, "film_id")
        .where(F.col("actor_a") < F.col("actor_b"))
        .groupBy("actor_a", "actor_b")
        .agg(F.count(F.lit(1)).alias("shared_films"))
    )
    top = pairs.orderBy(F.desc("shared_films"), "actor_a", "actor_b").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("shared_films"), "actor_a", "actor_b")).cast("int").alias("rank"),
        "actor_a",
        "actor_b",
        "shared_films",
    )


ACTOR_COSTAR_PAIRS_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
p AS (SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, COUNT(*)::BIGINT AS shared_films
      FROM fa a JOIN fa b ON a.film_id = b.film_id AND a.actor_id < b.actor_id GROUP BY 1, 2)
SELECT ROW_NUMBER() OVER (ORDER BY shared_films DESC, actor_a, actor_b)::INTEGER AS rank, actor_a, actor_b, shared_films
FROM p ORDER BY shared_films DESC, actor_a, actor_b LIMIT 100
"""


def actor_category_profile(film_actor, film_category, category) -> DataFrame:
    """Films per (actor, category) and their share of the actor's distinct films."""
    links = cast_links(film_actor)
    totals = links.groupBy("actor_id").agg(F.count(F.lit(1)).alias("_total"))
    per = (
        links.join(category_links(film_category), "film_id")
        .groupBy("actor_id", "category_id")
        .agg(F.count(F.lit(1)).alias("films"))
    )
    names = category.select("category_id", F.col("name").alias("category_name"))
    return per.join(totals, "actor_id").join(names, "category_id", "left").select(
        "actor_id", "category_id", "category_name", "films", (F.col("films") / F.col("_total")).cast("double").alias("share")
    )


ACTOR_CATEGORY_PROFILE_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
t AS (SELECT actor_id, COUNT(*) AS total FROM fa GROUP BY 1),
p AS (SELECT fa.actor_id, fc.category_id, COUNT(*) AS films FROM fa JOIN fc ON fc.film_id = fa.film_id GROUP BY 1, 2)
SELECT p.actor_id, p.category_id, c.name AS category_name, p.films::BIGINT AS films, p.films::DOUBLE / t.total AS share
FROM p JOIN t ON t.actor_id = p.actor_id LEFT JOIN category c ON c.category_id = p.category_id
"""


# ---------------------------------------------------------------------------
# Customer behaviour
# ---------------------------------------------------------------------------

def customer_rental_gaps(rental) -> DataFrame:
    """Hours since the customer's previous rental, for every rental that has one."""
    gaps = consecutive_gaps(
        rental.select("customer_id", "rental_id", "rental_date"),
        key_col="customer_id",
        time_col="rental_date",
        id_col="rental_id",
        bucket=utc_date(F.col("rental_date")),
    )
    return gaps.where(F.col("prev_id").isNotNull()).select(
        "customer_id",
        "rental_id",
        F.col("prev_id").alias("prev_rental_id"),
        "seq",
        (micros_between(F.col("rental_date"), F.col("prev_time")) / F.lit(3_600_000_000.0)).alias("gap_hours"),
    )


CUSTOMER_RENTAL_GAPS_SQL = """
WITH o AS (
  SELECT customer_id, rental_id, rental_date,
         LAG(rental_id) OVER w AS prev_rental_id, LAG(rental_date) OVER w AS prev_date,
         ROW_NUMBER() OVER w AS seq
  FROM rental WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id))
SELECT customer_id, rental_id, prev_rental_id, seq::BIGINT AS seq,
       (epoch_us(rental_date) - epoch_us(prev_date)) / 3600000000.0 AS gap_hours
FROM o WHERE prev_rental_id IS NOT NULL
"""


def daily_rentals_moving_avg(rental) -> DataFrame:
    """Rentals per UTC day over the full calendar range, with a trailing 7-day mean."""
    per_day = rental.groupBy(utc_date(F.col("rental_date")).alias("day")).agg(F.count(F.lit(1)).alias("rentals"))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    filled = calendar.join(per_day, "day", "left").select("day", F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"))
    # one row per calendar day: the window runs over a small, bounded table
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.select("day", "rentals", F.avg("rentals").over(w).cast("double").alias("avg_7d"))


DAILY_RENTALS_MOVING_AVG_SQL = """
WITH d AS (SELECT timezone('UTC', rental_date)::DATE AS day, COUNT(*) AS rentals FROM rental GROUP BY 1),
cal AS (SELECT UNNEST(generate_series((SELECT MIN(day) FROM d), (SELECT MAX(day) FROM d), INTERVAL 1 DAY))::DATE AS day),
f AS (SELECT cal.day, COALESCE(d.rentals, 0)::BIGINT AS rentals FROM cal LEFT JOIN d ON d.day = cal.day)
SELECT day, rentals, AVG(rentals) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::DOUBLE AS avg_7d FROM f
"""


def customer_top_category(rental, inventory, film_category) -> DataFrame:
    """Each customer's most rented category (ties to the lower id) and its share."""
    per_cust_film = (
        rental.groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("n"))
        .join(film_links(inventory), "inventory_id")
        .groupBy("customer_id", "film_id")
        .agg(F.sum("n").alias("n"))
    )
    cats = category_links(film_category)
    per_cat = per_cust_film.join(cats, "film_id").groupBy("customer_id", "category_id").agg(F.sum("n").alias("rentals"))
    linked_films = cats.select("film_id").dropDuplicates()
    totals = (
        per_cust_film.join(linked_films, "film_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.sum("n").alias("_total"))
    )
    best = per_cat.groupBy("customer_id").agg(
        F.max(F.struct(F.col("rentals"), (-F.col("category_id")).alias("neg_cat"))).alias("_b")
    )
    return best.join(totals, "customer_id").select(
        "customer_id",
        (-F.col("_b.neg_cat")).alias("category_id"),
        F.col("_b.rentals").cast("long").alias("rentals"),
        (F.col("_b.rentals") / F.col("_total")).cast("double").alias("share"),
    )


CUSTOMER_TOP_CATEGORY_SQL = """
WITH fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
rl AS (SELECT r.rental_id, r.customer_id, i.film_id FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
       WHERE i.film_id IN (SELECT film_id FROM fc)),
pc AS (SELECT rl.customer_id, fc.category_id, COUNT(*) AS rentals FROM rl JOIN fc ON fc.film_id = rl.film_id GROUP BY 1, 2),
t AS (SELECT customer_id, COUNT(DISTINCT rental_id) AS total FROM rl GROUP BY 1),
b AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY rentals DESC, category_id) AS rn FROM pc)
SELECT b.customer_id, b.category_id, b.rentals::BIGINT AS rentals, b.rentals::DOUBLE / t.total AS share
FROM b JOIN t ON t.customer_id = b.customer_id WHERE rn = 1
"""


def customer_lifetime_value(rental, payment) -> DataFrame:
    """Per customer in rental or payment: rentals, first/last rental, amount paid, payments."""
    r = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"), F.max("rental_date").alias("last_rental")
    )
    p = payment.groupBy("customer_id").agg(F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments"))
    return r.join(p, "customer_id", "full").select(
        "customer_id",
        F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
        "first_rental",
        "last_rental",
        F.coalesce("paid", F.lit(0)).cast(DEC).alias("paid"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH r AS (SELECT customer_id, COUNT(*) AS rentals, MIN(rental_date) AS first_rental, MAX(rental_date) AS last_rental
           FROM rental GROUP BY 1),
p AS (SELECT customer_id, SUM(amount) AS paid, COUNT(*) AS payments FROM payment GROUP BY 1)
SELECT COALESCE(r.customer_id, p.customer_id) AS customer_id, COALESCE(rentals, 0)::BIGINT AS rentals,
       first_rental, last_rental, COALESCE(paid, 0)::DECIMAL(15,2) AS paid, COALESCE(payments, 0)::BIGINT AS payments
FROM r FULL JOIN p ON p.customer_id = r.customer_id
"""


def customer_monthly_retention(rental) -> DataFrame:
    """Active customers per (first-rental cohort month, later month)."""
    active = rental.select("customer_id", utc_month(F.col("rental_date")).alias("month")).dropDuplicates()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohort, "customer_id")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "cohort")
        .select(
            "cohort",
            "month",
            (month_index(F.col("month")) - month_index(F.col("cohort"))).cast("int").alias("month_offset"),
            F.col("active").cast("long"),
            F.col("cohort_size").cast("long"),
        )
    )


CUSTOMER_MONTHLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, DATE_TRUNC('month', timezone('UTC', rental_date))::DATE AS month FROM rental),
c AS (SELECT customer_id, MIN(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, a.month,
       ((YEAR(a.month) * 12 + MONTH(a.month)) - (YEAR(c.cohort) * 12 + MONTH(c.cohort)))::INTEGER AS month_offset,
       COUNT(*)::BIGINT AS active, ANY_VALUE(s.cohort_size)::BIGINT AS cohort_size
FROM a JOIN c ON c.customer_id = a.customer_id JOIN s ON s.cohort = c.cohort GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Stock and returns
# ---------------------------------------------------------------------------

def overdue_rentals(rental, inventory, film, as_of: str = "2024-07-01T00:00:00") -> DataFrame:
    """Rentals returned (or still out at ``as_of``) after the film's allowed rental period."""
    linked = (
        rental.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
        .join(film_links(inventory), "inventory_id")
        .join(film.select("film_id", "rental_duration"), "film_id")
    )
    end = F.coalesce(F.col("return_date"), _ts(as_of))
    limit = add_days(F.col("rental_date"), F.col("rental_duration"))
    return linked.where(end > limit).select(
        "rental_id",
        "customer_id",
        "film_id",
        whole_days_between(end, limit).alias("days_late"),
        F.col("return_date").isNull().alias("still_out"),
    )


OVERDUE_RENTALS_SQL = """
WITH l AS (
  SELECT r.rental_id, r.customer_id, i.film_id, r.return_date,
         epoch_us(COALESCE(r.return_date, TIMESTAMPTZ '2024-07-01 00:00:00+00')) AS end_us,
         epoch_us(r.rental_date) + f.rental_duration::BIGINT * 86400000000 AS limit_us
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id)
SELECT rental_id, customer_id, film_id, FLOOR((end_us - limit_us) / 86400000000.0)::INTEGER AS days_late,
       return_date IS NULL AS still_out
FROM l WHERE end_us > limit_us
"""


def rental_duration_by_category(rental, inventory, film_category, category) -> DataFrame:
    """Count, mean, max and sample stddev of returned rental length (days) per category.

    Moments are computed per copy first (count, mean, M2, max) and merged per
    category with the parallel-variance formula, so the rental table is
    aggregated before any join.
    """
    returned = rental.where(F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
    length = days_between(F.col("return_date"), F.col("rental_date"))
    per_copy = returned.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(length).alias("mean"),
        (F.coalesce(F.var_pop(length), F.lit(0.0)) * F.count(F.lit(1))).alias("m2"),
        F.max(length).alias("mx"),
    )
    per_cat_copy = per_copy.join(film_links(inventory), "inventory_id").join(category_links(film_category), "film_id")
    totals = per_cat_copy.groupBy("category_id").agg(
        F.sum("n").alias("rentals"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("avg_days"),
        F.max("mx").alias("max_days"),
    )
    merged = (
        per_cat_copy.join(totals.select("category_id", F.col("avg_days").alias("_mu")), "category_id")
        .groupBy("category_id")
        .agg(F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("_mu")) ** 2).alias("m2"))
    )
    return (
        totals.join(merged, "category_id")
        .join(category.select("category_id", "name"), "category_id", "left")
        .select(
            "category_id",
            "name",
            F.col("rentals").cast("long"),
            "avg_days",
            "max_days",
            F.when(F.col("rentals") > 1, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("rentals") - 1))).alias("stddev_days"),
        )
    )


RENTAL_DURATION_BY_CATEGORY_SQL = """
WITH l AS (
  SELECT fc.category_id, (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000.0 AS d
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
  WHERE r.return_date IS NOT NULL AND r.return_date >= r.rental_date)
SELECT l.category_id, c.name, COUNT(*)::BIGINT AS rentals, AVG(d) AS avg_days, MAX(d) AS max_days, STDDEV_SAMP(d) AS stddev_days
FROM l LEFT JOIN category c ON c.category_id = l.category_id GROUP BY l.category_id, c.name
"""


def inventory_utilization(inventory, rental) -> DataFrame:
    """Rentals, days out and last rental for every copy."""
    valid = F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    per = rental.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum(F.when(valid, days_between(F.col("return_date"), F.col("rental_date")))).alias("days_out"),
        F.max("rental_date").alias("last_rented"),
    )
    return inventory.select("inventory_id", "film_id", "store_id").join(per, "inventory_id", "left").select(
        "inventory_id",
        "film_id",
        F.col("store_id").cast("int"),
        F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
        F.coalesce("days_out", F.lit(0.0)).cast("double").alias("days_out"),
        "last_rented",
    )


INVENTORY_UTILIZATION_SQL = """
WITH p AS (
  SELECT inventory_id, COUNT(*) AS rentals,
         SUM(CASE WHEN return_date IS NOT NULL AND return_date >= rental_date
                  THEN (epoch_us(return_date) - epoch_us(rental_date)) / 86400000000.0 END) AS days_out,
         MAX(rental_date) AS last_rented
  FROM rental GROUP BY 1)
SELECT i.inventory_id, i.film_id, i.store_id::INTEGER AS store_id, COALESCE(p.rentals, 0)::BIGINT AS rentals,
       COALESCE(p.days_out, 0.0)::DOUBLE AS days_out, p.last_rented
FROM inventory i LEFT JOIN p ON p.inventory_id = i.inventory_id
"""


def never_rented_films(film, inventory, rental) -> DataFrame:
    """Films with at least one copy and no rental of any copy."""
    copies = inventory.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    rented = rentals_per_film(rental, inventory).select("film_id")
    return (
        film.select("film_id", "title")
        .join(copies, "film_id")
        .join(rented, "film_id", "left_anti")
        .select("film_id", "title", F.col("copies").cast("long"))
    )


NEVER_RENTED_FILMS_SQL = """
SELECT f.film_id, f.title, COUNT(*)::BIGINT AS copies
FROM film f JOIN inventory i ON i.film_id = f.film_id
WHERE NOT EXISTS (SELECT 1 FROM rental r JOIN inventory j ON j.inventory_id = r.inventory_id WHERE j.film_id = f.film_id)
GROUP BY f.film_id, f.title
"""


def unpaid_rentals(rental, payment, inventory, film) -> DataFrame:
    """Rentals with no payment row, with the film's rental rate when linked."""
    paid = payment.where(F.col("rental_id").isNotNull()).select("rental_id").dropDuplicates()
    unpaid = rental.select("rental_id", "customer_id", "rental_date", "inventory_id").join(paid, "rental_id", "left_anti")
    rate = film_links(inventory).join(film.select("film_id", F.col("rental_rate").alias("rate")), "film_id")
    return unpaid.join(rate.select("inventory_id", "rate"), "inventory_id", "left").select(
        "rental_id", "customer_id", "rental_date", F.col("rate").cast("decimal(4,2)")
    )


UNPAID_RENTALS_SQL = """
SELECT r.rental_id, r.customer_id, r.rental_date, f.rental_rate AS rate
FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""


def stratified_rental_sample(rental, inventory, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample with the same fraction in every store.

    Each rental is kept when a seeded hash of its rental_id falls below
    ``fraction``: the choice depends only on the row and the seed, not on
    partitioning or task retries, and is independent across strata.
    """
    u = (F.pmod(F.xxhash64(F.col("rental_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    with_store = rental.join(inventory.select("inventory_id", "store_id"), "inventory_id", "left")
    return with_store.where(u < F.lit(fraction)).select(
        "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update",
        F.col("store_id").cast("int"),
    )


def save_watermark(changes: DataFrame, path: str) -> None:
    """Store the greatest last_update of an extract as the next run's watermark (one row)."""
    (
        changes.agg(F.max("last_update").alias("watermark"))
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(path)
    )


def load_watermark(spark, path: str, default: str) -> str:
    """The stored watermark as an ISO UTC string, or ``default`` when none is stored."""
    from salesflow.operators.sinks import path_exists

    if not path_exists(spark, path):
        return default
    row = spark.read.parquet(path).select(F.unix_micros("watermark").alias("micros")).first()
    if row is None or row.micros is None:
        return default
    # whole microseconds since 1970 in UTC do not depend on the session's time zone
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=row.micros)).isoformat(timespec="microseconds")


def film_co_rental_pairs(rental, inventory, shared_account: int = 1, min_customers: int = 3) -> DataFrame:
    """Film pairs rented by at least ``min_customers`` common customers (shared account excluded).

    Each customer's films are de-duplicated before pairing, so repeat rentals
    never multiply the pairs; the shared counter account, which rents nearly
    everything, is left out as the question requires.
    """
    per_copy = (
        rental.where(F.col("customer_id") != F.lit(shared_account))
        .select("customer_id", "inventory_id")
        .dropDuplicates()
    )
    films = per_copy.join(film_links(inventory), "inventory_id").select("customer_id", "film_id").dropDuplicates()
    a = films.withColumnRenamed("film_id", "film_a")
    b = films.withColumnRenamed("film_id", "film_b")
    return (
        a.join(b, "customer_id")
        .where(F.col("film_a") < F.col("film_b"))
        .groupBy("film_a", "film_b")
        .agg(F.count(F.lit(1)).alias("shared_customers"))
        .where(F.col("shared_customers") >= min_customers)
    )


FILM_CO_RENTAL_PAIRS_SQL = """
WITH cf AS (
  SELECT DISTINCT r.customer_id, i.film_id
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE i.film_id IS NOT NULL AND r.customer_id <> 1)
SELECT a.film_id AS film_a, b.film_id AS film_b, COUNT(*)::BIGINT AS shared_customers
FROM cf a JOIN cf b ON a.customer_id = b.customer_id AND a.film_id < b.film_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""
