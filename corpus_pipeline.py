"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables beside the
documents, and works on what the stage before it kept. ``run`` writes every result as
Parquet under the shared folder and hands it on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.llm import decontamination, quality_trees, simhash_dedup, source_mixing, token_shards
from salesflow.llm.jobs import tokenizer_file
from salesflow.session import new_work_dir, written
from salesflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_trees.good_documents(docs, read_table(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash_dedup.keep_first_of_each_group(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return source_mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token shards of all documents, and a row for each document in them."""
    target = new_work_dir(spark, "token-shards")
    token_shards.write_token_shards(docs, target, tokenizer_file("word_bpe_49k.json"))
    return token_shards.read_token_shards(spark, target)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_unleaked),
    ("mixing", mix),
    ("token_shards", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the last one's rows."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
