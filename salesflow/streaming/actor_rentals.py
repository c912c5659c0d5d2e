"""Rental counts of actors, kept current from the stream of rental changes.

A change may move a rental to another copy, and so to another film and cast. The stream keeps
the copy that each rental stands for; when it changes, the rental is taken from the actors of
the old film and given to those of the new one. Work follows the changes, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.rental_links import cast_links, film_links
from salesflow.operators.sinks import path_exists
from salesflow.streaming import run_available_now

COUNTS_SCHEMA = "actor_id long, rental_count long, batch long"


def copy_moves(changes: DataFrame) -> DataFrame:
    """``inventory_id, change`` from a stream of rental versions; the greatest last_update of a rental counts.

    A rental adds -1 to the copy that it leaves and 1 to the one that it reaches. Of versions equally
    new, the one with the greater inventory_id counts. Versions without rental_id or inventory_id
    belong to no rental or copy and are left out.
    """
    known = changes.where(F.col("rental_id").isNotNull() & F.col("inventory_id").isNotNull())
    version = F.struct(F.coalesce(F.unix_micros("last_update"), F.lit(0)).alias("changed_at"), "inventory_id")
    # in a stream, the current time is that of the batch: it tells what has just come from what was there
    arrived = known.select("rental_id", F.struct(version.alias("version"), F.current_timestamp().alias("at")).alias("arrival"))
    held = arrived.groupBy("rental_id").agg(F.collect_set("arrival").alias("arrivals")).withColumn("now", F.current_timestamp())
    before = F.filter("arrivals", lambda a: a["at"] != F.col("now"))
    newest = lambda arrivals: F.array_max(F.transform(arrivals, lambda a: a["version"]))["inventory_id"]
    moved = held.select(newest(before).alias("left"), newest(F.col("arrivals")).alias("reached"))
    moved = moved.where(~F.col("left").eqNullSafe(F.col("reached")))
    move = lambda copy, change: F.struct(F.col(copy).alias("inventory_id"), F.lit(change).cast("long").alias("change"))
    return moved.select(F.inline(F.array(move("left", -1), move("reached", 1)))).where(F.col("inventory_id").isNotNull())


def actor_changes(moves: DataFrame, inventory: DataFrame, film_actor: DataFrame) -> DataFrame:
    """``actor_id, change``: what the moves ``inventory_id, change`` give to and take from each actor."""
    per_copy = moves.groupBy("inventory_id").agg(F.sum("change").alias("change"))
    per_film = per_copy.join(film_links(inventory), "inventory_id").groupBy("film_id").agg(F.sum("change").alias("change"))
    casts = cast_links(film_actor.repartition("film_id"))  # one shuffle for the distinct pairs and for the join
    return per_film.join(casts, "film_id").groupBy("actor_id").agg(F.sum("change").alias("change"))


def _newest_counts(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], "actor_id long, rental_count long")
    published = spark.read.schema(COUNTS_SCHEMA).parquet(target)
    if before is not None:
        published = published.where(F.col("batch") < before)
    return published.groupBy("actor_id").agg(F.max_by("rental_count", "batch").alias("rental_count"))


def follow_actor_rentals(changes: DataFrame, inventory: DataFrame, film_actor: DataFrame, target: str, checkpoint: str) -> None:
    """Count everything that the stream ``changes`` holds beyond the checkpoint.

    Each batch publishes the new counts of the actors whose count changed, under ``<target>/batch=<number>``.
    A batch that is repeated after a failure starts from the counts before it, so nothing counts twice.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        per_actor = actor_changes(batch, inventory, film_actor)
        before = _newest_counts(batch.sparkSession, target, batch_id)
        counts = per_actor.where(F.col("change") != 0).join(before, "actor_id", "left").select(
            "actor_id", (F.coalesce("rental_count", F.lit(0)) + F.col("change")).alias("rental_count"))
        counts.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    run_available_now(copy_moves(changes).writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def actor_rental_counts(actor: DataFrame, target: str) -> DataFrame:
    """``actor_id, rental_count`` for every row of ``actor`` as last published; 0 without rentals."""
    newest = _newest_counts(actor.sparkSession, target)
    return actor.select("actor_id").join(newest, "actor_id", "left").select("actor_id", F.coalesce("rental_count", F.lit(0)).alias("rental_count"))


# DuckDB statement of the counts over the final state of the rentals
ACTOR_RENTAL_COUNTS_SQL = """
SELECT a.actor_id, COUNT(r.rental_id)::BIGINT AS rental_count
FROM actor a
LEFT JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) fa ON fa.actor_id = a.actor_id
LEFT JOIN inventory i ON i.film_id = fa.film_id
LEFT JOIN rental r ON r.inventory_id = i.inventory_id
GROUP BY a.actor_id
"""
