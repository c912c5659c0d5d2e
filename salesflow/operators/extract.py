"""Evaluate extraction runs from the paged API response log.

The log has one row per HTTP response: ``shop_id, ds, page, attempt,
http_status, fetched_at, body, run_id``. A run asks pages 1, 2, ... of one
(shop_id, ds) until a 404. These operators

* keep each page's final response (greatest attempt; repeated log rows collapse),
* derive page facts (parsed JSON, array size, record conformance) once, on the
  executors, with built-in expressions,
* aggregate the facts to one verdict row per run (no bodies are shuffled for it),
* and select the landed pages of the runs a job wants.

Bodies move through one shuffle (to pick final attempts); everything keyed by
run is a small table of verdicts, joined back by run_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.record_rules import accept_repeated_keys, array_conforms, as_array, first_problem, parse_json

LOG_COLUMNS = ("shop_id", "ds", "page", "attempt", "http_status", "fetched_at", "body", "run_id")


def distinct_responses(log: DataFrame) -> DataFrame:
    """Drop log rows written twice: one row per (run_id, page, attempt)."""
    return log.dropDuplicates(["run_id", "page", "attempt"])


def final_responses(log: DataFrame) -> DataFrame:
    """One row per (run_id, page): the response with the greatest attempt.

    The shuffle by (run_id, page) uses the session's full partition count:
    parsing and checking bodies after it is CPU-bound, so AQE must not fold
    it into a few tasks just because compressed bodies are small. The window
    reuses this partitioning, and a page's attempts are a tiny group, so no
    key can skew it.
    """
    n = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = Window.partitionBy("run_id", "page").orderBy(F.desc("attempt"))
    # filtering here keeps both branches of later joins alike, so Spark shuffles the log once
    spread = log.where(F.col("run_id").isNotNull() & F.col("page").isNotNull()).repartition(n, "run_id", "page")
    return spread.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def page_facts(final: DataFrame) -> DataFrame:
    """Add per-page facts: ``is_200, parses, is_array, n_records, conforms, first_problem``.

    ``first_problem`` is the 0-based position of the first element that does not conform.
    """
    ok = F.col("http_status").eqNullSafe(200)  # a request without a response has no status
    v = F.when(ok, parse_json(F.col("body")))
    facts = final.withColumn("_v", v).withColumn("_arr", as_array(F.col("_v")))
    return facts.select(
        *[c for c in final.columns],
        ok.alias("is_200"),
        (ok & F.col("_v").isNotNull()).alias("parses"),
        F.col("_arr").isNotNull().alias("is_array"),
        F.size(F.col("_arr")).alias("n_records"),
        F.coalesce(array_conforms(F.col("_arr")), F.lit(False)).alias("conforms"),
        first_problem(F.col("_arr")).alias("first_problem"),
    ).withColumn("n_records", F.when(F.col("is_array"), F.col("n_records")))


def run_verdicts(facts: DataFrame) -> DataFrame:
    """One row per run: ``shop_id, ds, run_id, status, pages, records, conforming``.

    ``status`` is ``ok`` when pages 1..m end in 200 with parseable bodies and
    page m+1 ends in 404 (m >= 1); ``no_data`` when page 1 ends in 404;
    ``bad_json`` when some 200 body does not parse; otherwise
    ``failed_<code>`` with the first failing page's final status, ``failed_network``
    if it got no response.
    ``conforming`` is true for an ``ok`` run whose pages all hold conforming
    record arrays.
    """
    s200 = F.col("is_200")
    agg = facts.groupBy("shop_id", "ds", "run_id").agg(
        F.max(F.when(F.col("page") == 1, F.col("http_status"))).alias("_p1"),
        # first non-200 page and its status, packed in one long so the
        # aggregate stays a hash aggregate (statuses are below 1000)
        F.min(F.when(~s200, F.col("page").cast("long") * 1000 + F.coalesce("http_status", F.lit(0)))).alias("_fail"),
        F.sum(s200.cast("int")).alias("_n200"),
        F.max(F.when(s200, F.col("page"))).alias("_max200"),
        F.sum((s200 & ~F.col("parses")).cast("int")).alias("_unparsed"),
        F.sum((s200 & ~F.col("conforms")).cast("int")).alias("_nonconforming"),
        F.sum(F.when(s200 & F.col("is_array"), F.col("n_records"))).alias("_records"),
    )
    fail_page = F.floor(F.col("_fail") / 1000)
    fail_status = F.pmod(F.col("_fail"), F.lit(1000))
    m = fail_page - 1
    ok = (
        (fail_status == 404)
        & (m >= 1)
        & (F.col("_n200") == m)
        & (F.coalesce(F.col("_max200"), F.lit(0)) <= m)
        & (F.col("_unparsed") == 0)
    )
    status = (
        F.when(ok, F.lit("ok"))
        .when(F.col("_p1") == 404, F.lit("no_data"))
        .when(F.col("_unparsed") > 0, F.lit("bad_json"))
        .when(fail_status == 0, F.lit("failed_network"))
        .when(F.col("_fail").isNotNull(), F.concat(F.lit("failed_"), fail_status.cast("string")))
        .otherwise(F.lit("failed_incomplete"))
    )
    return agg.select(
        "shop_id",
        "ds",
        "run_id",
        status.alias("status"),
        F.when(ok, m).otherwise(F.lit(0)).cast("int").alias("pages"),
        F.when(ok, F.coalesce(F.col("_records"), F.lit(0))).cast("long").alias("records"),
        (ok & (F.col("_nonconforming") == 0)).alias("conforming"),
    )


def latest_runs(verdicts: DataFrame) -> DataFrame:
    """The verdict of each shop-day's run with the greatest run_id, plus ``runs``.

    A window over the verdict table (one row per run) keeps the plan to a
    single pass over the log.
    """
    w = Window.partitionBy("shop_id", "ds")
    return (
        verdicts.withColumn("_latest", F.max("run_id").over(w))
        .withColumn("runs", F.count(F.lit(1)).over(w).cast("int"))
        .where(F.col("run_id") == F.col("_latest"))
        .drop("_latest")
    )


def landed_pages(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Pages 1..m of the chosen successful runs (``runs`` holds run_id and pages).

    The chosen runs are expanded to their (run_id, page) keys, a small table,
    and joined on both keys: the pages, already partitioned by (run_id, page)
    for picking final attempts, are not shuffled again, and the pages of one
    large run stay spread over many tasks.
    """
    chosen = runs.where(F.col("pages") >= 1).select(
        "run_id", F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page")
    ).dropDuplicates()
    return facts.where(F.col("is_200")).join(chosen, ["run_id", "page"], "left_semi")


class ResponseLog:
    """The response log with its page facts and run verdicts, built once per job."""

    def __init__(self, log: DataFrame):
        accept_repeated_keys(log.sparkSession)
        self.log = log.select(*LOG_COLUMNS)
        self.facts = page_facts(final_responses(self.log))
        self.verdicts = run_verdicts(self.facts)

    def latest(self) -> DataFrame:
        return latest_runs(self.verdicts)

    def landed(self, latest: DataFrame | None = None) -> DataFrame:
        """Final 200 pages of each shop-day's latest run, when that run succeeded.

        A job that has stored the rows of ``latest()`` passes them, so that no body is checked again.
        """
        latest = self.latest() if latest is None else latest
        return landed_pages(self.facts, latest.where(F.col("status") == "ok"))

    def staged_pages(self) -> DataFrame:
        """Pages of each shop-day's latest run when it succeeded and all its pages conform."""
        good = self.latest().where(F.col("conforming"))
        return landed_pages(self.facts, good)

    def newest_conforming_pages(self) -> DataFrame:
        """Pages of each shop-day's newest run that succeeded and conforms (older good runs win
        over a failing newer one)."""
        good = self.verdicts.where(F.col("conforming"))
        newest = good.withColumn("_newest", F.max("run_id").over(Window.partitionBy("shop_id", "ds")))
        return landed_pages(self.facts, newest.where(F.col("run_id") == F.col("_newest")))
