"""The corpus operators as jobs over a folder of tables, each ``job(spark, folder)``.

``folder`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``
as ``<table>.parquet``. Tokenizer files are taken from the folder that the environment
variable ``TOKENIZER_DIR`` names on the driver and on all executors.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import decontamination, token_shards
from salesflow.llm.language_model import fit_language_model, score_texts
from salesflow.llm.licence_scan import licence_scan
from salesflow.llm.nearest_neighbours import nearest_neighbours
from salesflow.llm.page_text import page_texts
from salesflow.llm.personal_data import personal_data, personal_data_digest
from salesflow.llm.quality_trees import score_quality
from salesflow.llm.simhash_dedup import near_duplicates
from salesflow.llm.source_mixing import mix_sources
from salesflow.llm.token_counts import token_counts
from salesflow.llm.whitening import whitened_components
from salesflow.session import new_work_dir
from salesflow.sources.tables import read_table

#: Documents whose id has this CRC-32 remainder modulo 4 are held out from fitting.
HELD_OUT = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many greedy word pieces every document takes."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, reworded in numbers, names or units or not."""
    leaks = decontamination.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "coverage")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to new shards and reports what the files hold."""
    target = new_work_dir(spark, "token-shards")
    token_shards.write_token_shards(read_table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"))
    return token_shards.read_token_shards(spark, target).drop("shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from trees that never saw the held-out quarter."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_digest(personal_data(read_table(spark, folder, "documents")))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return page_texts(read_table(spark, folder, "pages"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licence_scan(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 32 components of largest variance."""
    found = whitened_components(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a word-pair model that never saw a tenth of them."""
    docs = read_table(spark, folder, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(docs, fit_language_model(docs.where(~unseen)))
    return scored.select("doc_id", unseen.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
