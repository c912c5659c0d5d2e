"""Rental reports that follow accounts and copies through time.

A few customers and copies take part in a large share of all rentals. Their history is
therefore cut into slices of 30 days that are worked on apart; only one row per slice, or
what crosses a slice's edge, is then put together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
from salesflow.operators.rental_links import DEC, film_links
from salesflow.sources.tables import Tables

SLICE = 30 * MICROS_PER_DAY
DEBTS_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
STOCKOUTS_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _slice_of(micros: F.Column) -> F.Column:
    return F.floor(micros / F.lit(SLICE))


def account_entries(rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Each rental charged and each payment received: ``customer_id, entry_at, kind, ref_id, change``.

    A rental costs its film's rate, nothing if its copy or film is unknown.
    """
    rates = film_links(inventory).join(film.select("film_id", "rental_rate"), "film_id")
    charges = rental.join(rates, "inventory_id", "left").select(
        "customer_id", F.col("rental_date").alias("entry_at"), F.lit("rental").alias("kind"),
        F.col("rental_id").alias("ref_id"), F.coalesce("rental_rate", F.lit(0)).cast("decimal(5,2)").alias("change"),
    )
    receipts = payment.select(
        "customer_id", F.col("payment_date").alias("entry_at"), F.lit("payment").alias("kind"),
        F.col("payment_id").alias("ref_id"), (-F.col("amount")).cast("decimal(5,2)").alias("change"),
    )
    return charges.unionByName(receipts)


def account_statement(rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Each customer's rentals charged and payments received, in time order, with the running balance.

    Entries of the same instant come rentals first, then by id.
    """
    entries = account_entries(rental, payment, inventory, film).withColumn("slice", _slice_of(F.unix_micros("entry_at")))
    earlier = Window.partitionBy("customer_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = entries.groupBy("customer_id", "slice").agg(F.count(F.lit(1)).alias("n"), F.sum("change").alias("total")).select(
        "customer_id", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("entries_before"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("balance_before"),
    )
    in_order = Window.partitionBy("customer_id", "slice").orderBy("entry_at", F.desc("kind"), "ref_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        entries.withColumn("no", F.row_number().over(in_order))
        .withColumn("sum", F.sum("change").over(so_far))
        .join(carried, ["customer_id", "slice"])
        .select(
            "customer_id", (F.col("entries_before") + F.col("no")).alias("entry_no"), "entry_at", "kind", "ref_id", "change",
            (F.col("balance_before") + F.col("sum")).cast(DEC).alias("balance"),
        )
    )


_ENTRIES_SQL = """entries AS (
  SELECT r.customer_id, r.rental_date AS entry_at, 'rental' AS kind, r.rental_id AS ref_id,
         COALESCE(f.rental_rate, 0)::DECIMAL(5,2) AS change
  FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
  UNION ALL
  SELECT customer_id, payment_date, 'payment', payment_id, (-amount)::DECIMAL(5,2) FROM payment)"""

ACCOUNT_STATEMENT_SQL = f"""WITH {_ENTRIES_SQL}
SELECT customer_id, ROW_NUMBER() OVER w AS entry_no, entry_at, kind, ref_id, change,
       (SUM(change) OVER (w ROWS UNBOUNDED PRECEDING))::DECIMAL(15,2) AS balance
FROM entries WINDOW w AS (PARTITION BY customer_id ORDER BY entry_at, kind DESC, ref_id)
"""


def debt_ageing(rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame, as_of: dt.datetime = DEBTS_AS_OF) -> DataFrame:
    """What each customer still owes at ``as_of``, by the age of the debt in days, and what is left of their credits.

    All credits together pay the oldest debts first. Debts of one age need no order among
    themselves, so each customer has at most one row for each day of age, however many entries.
    """
    entries = account_entries(rental, payment, inventory, film).where(F.col("entry_at") < F.lit(as_of))
    age = F.floor((F.lit(round(as_of.timestamp()) * 1_000_000) - F.unix_micros("entry_at")) / F.lit(MICROS_PER_DAY))
    days = entries.groupBy("customer_id", age.alias("age")).agg(
        F.sum(F.greatest("change", F.lit(0))).alias("debt"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("credit"))
    customer = Window.partitionBy("customer_id")
    up_to_here = customer.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unpaid = F.sum("debt").over(up_to_here) - F.sum("credit").over(customer)
    days = days.withColumn("open", F.greatest(F.least("debt", unpaid), F.lit(0)))
    bounds = {"open_0_30": (0, 30), "open_31_60": (31, 60), "open_61_90": (61, 90), "open_over_90": (91, 1 << 40)}
    money = lambda column, name: F.coalesce(column, F.lit(0)).cast(DEC).alias(name)
    return days.groupBy("customer_id").agg(
        *(money(F.sum(F.when(F.col("age").between(*ages), F.col("open"))), name) for name, ages in bounds.items()),
        money(F.greatest(F.sum("credit") - F.sum("debt"), F.lit(0)), "credit_left"))


DEBT_AGEING_SQL = f"""WITH {_ENTRIES_SQL},
dated AS (SELECT customer_id, change, entry_at, kind, ref_id,
                 FLOOR((epoch_us(TIMESTAMP '2024-07-01') - epoch_us(entry_at)) / 86400000000.0) AS age
          FROM entries WHERE epoch_us(entry_at) < epoch_us(TIMESTAMP '2024-07-01')),
credits AS (SELECT customer_id, COALESCE(SUM(-change) FILTER (change < 0), 0) AS credit, COALESCE(SUM(change) FILTER (change > 0), 0) AS debt
            FROM dated GROUP BY 1),
debts AS (SELECT d.customer_id, age,
                 GREATEST(LEAST(change, SUM(change) OVER (PARTITION BY d.customer_id ORDER BY entry_at, kind, ref_id ROWS UNBOUNDED PRECEDING) - credit), 0) AS open
          FROM dated d JOIN credits c ON c.customer_id = d.customer_id WHERE change > 0)
SELECT c.customer_id, COALESCE(SUM(open) FILTER (age <= 30), 0)::DECIMAL(15,2) AS open_0_30,
       COALESCE(SUM(open) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(15,2) AS open_31_60,
       COALESCE(SUM(open) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(15,2) AS open_61_90,
       COALESCE(SUM(open) FILTER (age > 90), 0)::DECIMAL(15,2) AS open_over_90,
       GREATEST(ANY_VALUE(c.credit - c.debt), 0)::DECIMAL(15,2) AS credit_left
FROM credits c LEFT JOIN debts d ON d.customer_id = c.customer_id GROUP BY c.customer_id"""


def film_stockouts(inventory: DataFrame, rental: DataFrame, as_of: dt.datetime = STOCKOUTS_AS_OF) -> DataFrame:
    """How often and how long each store had all its copies of a film out at once, up to ``as_of``.

    A copy is out from rental to return, or still out without a return. Rentals that end
    before they begin do not count; films never out of stock have no row.
    """
    end = F.lit(round(as_of.timestamp()) * 1_000_000)
    out = rental.select(
        "inventory_id", F.unix_micros("rental_date").alias("start"),
        F.least(F.coalesce(F.unix_micros("return_date"), end), end).alias("end"),
    ).where(F.col("start") < F.col("end"))
    sliced = out.withColumn("slice", F.explode(F.sequence(_slice_of(F.col("start")), _slice_of(F.col("end") - 1)))).select(
        "inventory_id", "slice",
        F.greatest("start", F.col("slice") * SLICE).alias("start"), F.least("end", (F.col("slice") + 1) * SLICE).alias("end"),
    )
    copy_out = _joined_periods(sliced, "inventory_id", "slice")

    title = ["store_id", "film_id"]
    copies = inventory.where(F.col("film_id").isNotNull()).select("inventory_id", *title)
    changes = copy_out.join(copies, "inventory_id").select(
        *title, "slice", F.inline(F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
        )),
    )
    # a copy that leaves as another comes back changes nothing
    steps = changes.groupBy(*title, "slice", "at").agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    in_order = Window.partitionBy(*title, "slice").orderBy("at")
    levels = steps.select(*title, "slice", F.col("at").alias("start"), F.lead("at").over(in_order).alias("end"), F.sum("change").over(in_order).alias("out"))
    none_left = levels.join(copies.groupBy(*title).agg(F.count(F.lit(1)).alias("copies")), title).where(F.col("out") == F.col("copies"))

    # only periods that reach an edge of their slice can go on in the next one
    at_edge = (F.col("start") == F.col("slice") * SLICE) | (F.col("end") == (F.col("slice") + 1) * SLICE)
    periods = _joined_periods(none_left.withColumn("slice", F.when(~at_edge, F.col("slice"))), *title, "copies", "slice")
    hours = (F.col("end") - F.col("start")) / F.lit(float(MICROS_PER_HOUR))
    return periods.groupBy(*title, "copies").agg(
        F.count(F.lit(1)).alias("stockouts"), F.sum(hours).alias("hours_out"), F.max(hours).alias("longest_hours")
    ).select(*title, "copies", "stockouts", "hours_out", "longest_hours")


def _joined_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Periods ``start, end`` that overlap or touch within the same keys, made one."""
    before = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)
    numbered = periods.withColumn("reached", reached).withColumn(
        "period", F.sum(opens).over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "period").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("period")


FILM_STOCKOUTS_SQL = """
WITH copies AS (SELECT inventory_id, store_id, film_id FROM inventory WHERE film_id IS NOT NULL),
spans AS (
  SELECT c.*, r.rental_date AS s, LEAST(COALESCE(r.return_date, TIMESTAMPTZ '2024-07-01 00:00:00+00'), TIMESTAMPTZ '2024-07-01 00:00:00+00') AS e
  FROM rental r JOIN copies c ON c.inventory_id = r.inventory_id),
ends AS (
  SELECT store_id, film_id, inventory_id, s AS moment, 1 AS d FROM spans WHERE s < e
  UNION ALL SELECT store_id, film_id, inventory_id, e, -1 FROM spans WHERE s < e),
copy_level AS (
  SELECT store_id, film_id, inventory_id, moment, SUM(SUM(d)) OVER (PARTITION BY inventory_id ORDER BY moment) AS n
  FROM ends GROUP BY store_id, film_id, inventory_id, moment),
copy_change AS (
  SELECT store_id, film_id, moment,
         (n > 0)::INT - (COALESCE(LAG(n) OVER (PARTITION BY inventory_id ORDER BY moment), 0) > 0)::INT AS d
  FROM copy_level),
film_change AS (SELECT store_id, film_id, moment, SUM(d) AS d FROM copy_change GROUP BY ALL HAVING SUM(d) <> 0),
film_level AS (
  SELECT store_id, film_id, moment, LEAD(moment) OVER w AS until, SUM(d) OVER w AS n
  FROM film_change WINDOW w AS (PARTITION BY store_id, film_id ORDER BY moment)),
held AS (SELECT store_id, film_id, COUNT(*) AS copies FROM copies GROUP BY ALL)
SELECT l.store_id, l.film_id, h.copies, COUNT(*) AS stockouts,
       SUM(epoch_us(until) - epoch_us(moment)) / 3.6e9 AS hours_out, MAX(epoch_us(until) - epoch_us(moment)) / 3.6e9 AS longest_hours
FROM film_level l JOIN held h ON h.store_id = l.store_id AND h.film_id = l.film_id AND h.copies = l.n
GROUP BY ALL
"""


def customer_account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Account statements of all customers of the tables in ``folder``."""
    t = Tables(spark, folder)
    return account_statement(t.rental, t.payment, t.inventory, t.film)


def store_film_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    """Stockouts up to 1 July 2024 of all stores of the tables in ``folder``."""
    t = Tables(spark, folder)
    return film_stockouts(t.inventory, t.rental)


def customer_debt_ageing(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return debt_ageing(t.rental, t.payment, t.inventory, t.film)
