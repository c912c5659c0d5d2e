"""Reports over the sales response log and the staged sales records.

Log reports take the raw response log. Record reports take ``staged``: rows
``shop_id, ds, page, position, client, purchase_date, product, price`` as
written by the staging jobs (or derived in the same plan by
``staged_records``). Strings are compared exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.time import date_midnight_utc, utc_date, whole_days_between
from salesflow.operators.conform import explode_records, page_problems
from salesflow.operators.extract import ResponseLog, distinct_responses, landed_pages
from salesflow.operators.sketches import heavy_hitters


# ---------------------------------------------------------------------------
# From the response log
# ---------------------------------------------------------------------------

def staged_records(log: DataFrame) -> DataFrame:
    """The whole staged table the log yields: each shop-day's latest run, when it
    succeeded and all its pages conform; one row per array element."""
    return explode_records(ResponseLog(log).staged_pages())


def landed_raw_pages(log: DataFrame) -> DataFrame:
    """Pages 1..m of each successful latest run, bodies unchanged."""
    return ResponseLog(log).landed().select("shop_id", "ds", "page", "body")


def extract_day_status(log: DataFrame) -> DataFrame:
    """Verdict of each shop-day's latest run with landed page and record counts."""
    return ResponseLog(log).latest().select(
        "shop_id", "ds", "run_id", "status", "pages", "records", "runs"
    )


def sales_page_quarantine(log: DataFrame) -> DataFrame:
    """Every landed page or element that fails the record schema, with its first problem."""
    return page_problems(ResponseLog(log).landed())


def api_retry_summary(log: DataFrame) -> DataFrame:
    """Requests, shops and retried requests per (ds, http_status) over all runs."""
    return (
        distinct_responses(log)
        .groupBy("ds", "http_status")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("shop_id").alias("shops"),
            F.sum((F.col("attempt") > 1).cast("long")).alias("retried"),
        )
        .select("ds", "http_status", "requests", "shops", F.col("retried").cast("long"))
    )


API_RETRY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id, page, attempt) * FROM sales_pages)
SELECT ds, http_status, COUNT(*)::BIGINT AS requests, COUNT(DISTINCT shop_id)::BIGINT AS shops,
       SUM(CASE WHEN attempt > 1 THEN 1 ELSE 0 END)::BIGINT AS retried
FROM d GROUP BY 1, 2
"""


def late_landing_days(log: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Shop-days whose earliest successful run started ``min_lag_days`` or more after ds."""
    rl = ResponseLog(log)
    ok = rl.verdicts.where(F.col("status") == "ok")
    first_ok = ok.groupBy("shop_id", "ds").agg(F.min("run_id").alias("run_id"))
    started = rl.log.groupBy("run_id").agg(F.min("fetched_at").alias("first_ok_at"))
    lag = whole_days_between(F.col("first_ok_at"), date_midnight_utc(F.col("ds")))
    return (
        first_ok.join(started, "run_id")
        .select("shop_id", "ds", "first_ok_at", lag.alias("lag_days"))
        .where(F.col("lag_days") >= min_lag_days)
    )


def refetch_changes(log: DataFrame) -> DataFrame:
    """Record count and price total of each good run versus the shop-day's previous good run."""
    rl = ResponseLog(log)
    good = rl.verdicts.where(F.col("conforming")).select("shop_id", "ds", "run_id", "pages")
    totals = (
        explode_records(landed_pages(rl.facts, good), keep=("run_id",))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("price").cast("long")).alias("price_total"))
    )
    runs = good.drop("pages").join(totals, "run_id", "left").select(
        "shop_id", "ds", "run_id",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("price_total", F.lit(0)).cast("long").alias("price_total"),
    )
    # one row per good run: small; the window per shop-day holds only its runs
    w = Window.partitionBy("shop_id", "ds").orderBy("run_id")
    return (
        runs.select(
            "*",
            F.lag("run_id").over(w).alias("prev_run_id"),
            F.lag("records").over(w).alias("_pr"),
            F.lag("price_total").over(w).alias("_pp"),
        )
        .where(F.col("prev_run_id").isNotNull())
        .select(
            "shop_id", "ds", "run_id", "prev_run_id", "records", "price_total",
            (F.col("records") - F.col("_pr")).alias("records_delta"),
            (F.col("price_total") - F.col("_pp")).alias("price_delta"),
        )
    )


# ---------------------------------------------------------------------------
# Over staged records
# ---------------------------------------------------------------------------

def daily_sales_totals(staged: DataFrame) -> DataFrame:
    """Records, price total, shops and exact distinct clients per requested day."""
    return staged.groupBy("ds").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("price").cast("long")).alias("price_total"),
        F.count_distinct("shop_id").alias("shops"),
        F.count_distinct("client").alias("clients"),
    )


def sales_by_product_day(staged: DataFrame) -> DataFrame:
    """Records, price total and mean price per (ds, product)."""
    return staged.groupBy("ds", "product").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("price").cast("long")).alias("price_total"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def duplicate_sales_records(staged: DataFrame) -> DataFrame:
    """Groups of two or more equal records within a shop-day, with the pages they sit on."""
    keys = ["shop_id", "ds", "client", "purchase_date", "product", "price"]
    return (
        staged.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("page").alias("pages"))
        .where(F.col("copies") >= 2)
    )


def iso_date(text: Column) -> Column:
    """``text`` as a date if it is one written YYYY-MM-DD, else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def purchase_date_mismatch(staged: DataFrame) -> DataFrame:
    """Records whose purchase_date text differs from ds, with the parsed date and offset."""
    parsed = iso_date(F.col("purchase_date"))
    return staged.where(F.col("purchase_date") != F.date_format("ds", "yyyy-MM-dd")).select(
        "shop_id", "ds", "page", "position", "purchase_date",
        parsed.alias("parsed_date"),
        F.datediff(parsed, F.col("ds")).cast("int").alias("days_off"),
    )


def client_name_variants(staged: DataFrame) -> DataFrame:
    """Normal client forms (blanks squeezed, case folded) spelled two or more ways."""
    from salesflow.functions.text import fold_name

    per_raw = staged.groupBy("client").agg(F.count(F.lit(1)).alias("records"))
    folded = per_raw.withColumn("normal_client", fold_name(F.col("client")))
    return (
        folded.groupBy("normal_client")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("records").alias("records"),
            F.sort_array(F.collect_list("client")).alias("spellings"),
        )
        .where(F.col("variants") >= 2)
        .select("normal_client", "variants", F.col("records").cast("long"), "spellings")
    )


def top_clients_by_spend(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the largest spend; ties to the smaller client in byte order."""
    per = staged.groupBy("client").agg(
        F.sum(F.col("price").cast("long")).alias("spend"), F.count(F.lit(1)).alias("purchases")
    )
    order = [F.desc("spend"), F.col("client").cast("binary").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "client", "spend", "purchases"
    )


def client_first_last_purchase(staged: DataFrame) -> DataFrame:
    """First and last day, active days, purchases and spend per client."""
    return staged.groupBy("client").agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count_distinct("ds").alias("active_days"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("price").cast("long")).alias("spend"),
    )


def approx_distinct_clients_per_day(staged: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct clients per day from mergeable HLL sketches (about 1.6% standard error)."""
    return staged.groupBy("ds").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("client"), lg_k)).cast("long").alias("est_clients")
    )


def price_quantiles_by_product(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact record count and approximate p50/p90/p99 price per product."""
    q = F.percentile_approx(F.col("price"), [0.5, 0.9, 0.99], accuracy)
    return staged.groupBy("product").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "product", "records",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"),
    )


def sales_running_total_by_shop(staged: DataFrame) -> DataFrame:
    """Day total, running total and day rank per shop over its days with records."""
    per_day = staged.groupBy("shop_id", "ds").agg(F.sum(F.col("price").cast("long")).alias("day_total"))
    # one row per shop-day: the per-shop window holds at most one row per day
    w = Window.partitionBy("shop_id").orderBy("ds")
    return per_day.select(
        "shop_id", "ds", "day_total",
        F.sum("day_total").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running_total"),
        F.row_number().over(w).cast("int").alias("day_rank"),
    )


def shop_day_sales_rollup(staged: DataFrame) -> DataFrame:
    """Records and price total per (shop, day), per shop and overall."""
    per = staged.groupBy("shop_id", "ds").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("price").cast("long")).alias("price_total")
    )
    rolled = per.rollup("shop_id", "ds").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum("price_total").cast("long").alias("price_total"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "shop_day").when(F.col("_g") == 1, "shop").otherwise("all")
    return rolled.select(level.alias("level"), "shop_id", "ds", "records", "price_total")


def product_week_cube(staged: DataFrame) -> DataFrame:
    """Cube of records and price total over product and ISO week (Monday start)."""
    per = staged.withColumn("week", F.date_trunc("week", F.col("ds")).cast("date")).groupBy("product", "week").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("price").cast("long")).alias("price_total")
    )
    cubed = per.cube("product", "week").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum("price_total").cast("long").alias("price_total"),
        F.grouping("product").alias("_gp"),
        F.grouping("week").alias("_gw"),
    )
    return cubed.select(
        "product", "week",
        (F.col("_gp") == 0).alias("grouped_product"),
        (F.col("_gw") == 0).alias("grouped_week"),
        "records", "price_total",
    )


def product_pairs_same_basket(staged: DataFrame) -> DataFrame:
    """Baskets (distinct products of one shop, day and client) holding each product pair.

    A client's repeated purchases count once. Each basket is gathered in one row and paired
    there: joining the records with themselves would read them twice, and Spark, which
    takes unpacked records to be as small as their file, would broadcast them all.
    """
    baskets = (
        staged.where(F.col("shop_id").isNotNull() & F.col("ds").isNotNull() & F.col("client").isNotNull())
        .groupBy("shop_id", "ds", "client")
        .agg(F.array_sort(F.collect_set("product")).alias("products"))
        .where(F.size("products") > 1)
    )
    return (
        baskets.select("products", F.posexplode("products").alias("i", "product_a"))
        .select("product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


def heavy_hitter_clients(staged: DataFrame, support: float = 0.01) -> DataFrame:
    """Clients with at least ``support`` of all records, from bounded-memory summaries."""
    return heavy_hitters(staged.select("client"), "client", support=support, est_col="est_records")


# DuckDB reference queries over the staged table (registered as view ``staged``)

DAILY_SALES_TOTALS_SQL = """
SELECT ds, COUNT(*)::BIGINT AS records, SUM(price)::BIGINT AS price_total,
       COUNT(DISTINCT shop_id)::BIGINT AS shops, COUNT(DISTINCT client)::BIGINT AS clients
FROM staged GROUP BY ds
"""

SALES_BY_PRODUCT_DAY_SQL = """
SELECT ds, product, COUNT(*)::BIGINT AS records, SUM(price)::BIGINT AS price_total, AVG(price::DOUBLE) AS avg_price
FROM staged GROUP BY 1, 2
"""

DUPLICATE_SALES_RECORDS_SQL = """
SELECT shop_id, ds, client, purchase_date, product, price, COUNT(*)::BIGINT AS copies,
       COUNT(DISTINCT page)::BIGINT AS pages
FROM staged GROUP BY 1, 2, 3, 4, 5, 6 HAVING COUNT(*) >= 2
"""

PURCHASE_DATE_MISMATCH_SQL = """
SELECT shop_id, ds, page, position, purchase_date,
       CASE WHEN regexp_matches(purchase_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(purchase_date AS DATE) END AS parsed_date,
       (CASE WHEN regexp_matches(purchase_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(purchase_date AS DATE) END - ds)::INTEGER AS days_off
FROM staged WHERE purchase_date <> strftime(ds, '%Y-%m-%d')
"""

TOP_CLIENTS_BY_SPEND_SQL = """
WITH p AS (SELECT client, SUM(price)::BIGINT AS spend, COUNT(*)::BIGINT AS purchases FROM staged GROUP BY 1)
SELECT ROW_NUMBER() OVER (ORDER BY spend DESC, encode(client))::INTEGER AS rank, client, spend, purchases
FROM p ORDER BY spend DESC, encode(client) LIMIT 10
"""

CLIENT_FIRST_LAST_PURCHASE_SQL = """
SELECT client, MIN(ds) AS first_ds, MAX(ds) AS last_ds, COUNT(DISTINCT ds)::BIGINT AS active_days,
       COUNT(*)::BIGINT AS purchases, SUM(price)::BIGINT AS spend
FROM staged GROUP BY client
"""

SALES_RUNNING_TOTAL_BY_SHOP_SQL = """
WITH d AS (SELECT shop_id, ds, SUM(price)::BIGINT AS day_total FROM staged GROUP BY 1, 2)
SELECT shop_id, ds, day_total,
       SUM(day_total) OVER (PARTITION BY shop_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total,
       ROW_NUMBER() OVER (PARTITION BY shop_id ORDER BY ds)::INTEGER AS day_rank
FROM d
"""

SHOP_DAY_SALES_ROLLUP_SQL = """
SELECT CASE GROUPING(shop_id, ds) WHEN 0 THEN 'shop_day' WHEN 1 THEN 'shop' ELSE 'all' END AS level,
       shop_id, ds, COUNT(*)::BIGINT AS records, SUM(price)::BIGINT AS price_total
FROM staged GROUP BY ROLLUP (shop_id, ds)
"""

PRODUCT_WEEK_CUBE_SQL = """
WITH s AS (SELECT product, DATE_TRUNC('week', ds)::DATE AS week, price FROM staged)
SELECT product, week, GROUPING(product) = 0 AS grouped_product, GROUPING(week) = 0 AS grouped_week,
       COUNT(*)::BIGINT AS records, SUM(price)::BIGINT AS price_total
FROM s GROUP BY CUBE (product, week)
"""

PRODUCT_PAIRS_SAME_BASKET_SQL = """
WITH b AS (SELECT DISTINCT shop_id, ds, client, product FROM staged)
SELECT x.product AS product_a, y.product AS product_b, COUNT(*)::BIGINT AS baskets
FROM b x JOIN b y ON x.shop_id = y.shop_id AND x.ds = y.ds AND x.client = y.client
 AND encode(x.product) < encode(y.product)
GROUP BY 1, 2
"""


def sales_restatement_history(log: DataFrame) -> DataFrame:
    """How each day's staged figures changed with every date on which extraction runs ended.

    On any date the newest run ended by then decides a shop-day; a failing run leaves it
    without records. Dates that change neither figure of a day have no row.
    """
    rl = ResponseLog(log)
    good_pages = landed_pages(rl.facts, rl.verdicts.where(F.col("conforming")))
    figures = explode_records(good_pages, keep=("run_id",)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("price").cast("long")).alias("price_total")
    )
    ended = rl.log.groupBy("run_id").agg(utc_date(F.max("fetched_at")).alias("known_on"))
    runs = rl.verdicts.select("shop_id", "ds", "run_id").join(ended, "run_id").join(figures, "run_id", "left")
    newest = runs.fillna(0, ["records", "price_total"]).groupBy("shop_id", "ds", "known_on").agg(
        F.max(F.struct("run_id", "records", "price_total")).alias("run")
    )
    shop_day = Window.partitionBy("shop_id", "ds").orderBy("known_on")
    decided = newest.withColumn("run", F.max("run").over(shop_day)).withColumn("before", F.lag("run").over(shop_day))
    change = lambda name: F.sum(F.col(f"run.{name}") - F.coalesce(F.col(f"before.{name}"), F.lit(0)))
    changes = decided.groupBy("ds", "known_on").agg(
        change("records").alias("more_records"), change("price_total").alias("more_price")
    ).where((F.col("more_records") != 0) | (F.col("more_price") != 0))
    day = Window.partitionBy("ds").orderBy("known_on")
    return changes.select(
        "ds", "known_on", F.datediff("known_on", "ds").alias("lag_days"),
        F.sum("more_records").over(day).alias("records"), F.sum("more_price").over(day).alias("price_total"),
    )
