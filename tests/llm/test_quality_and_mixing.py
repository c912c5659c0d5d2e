"""The quality classifier on held-out rows, source targets against a loop, and the whole pipeline."""

from __future__ import annotations

import math
import random

import numpy as np
import corpus_pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from table_folders import data_dir

from salesflow.llm.jobs import document_quality, mixed_sources
from salesflow.llm.quality_trees import FlatTrees, score_quality
from salesflow.llm.source_mixing import fill_targets, mix_sources, mixed_documents


def test_flat_trees_score_as_the_model_does(spark):
    rng = np.random.default_rng(0)
    x = rng.random((400, 3))
    y = (x[:, 0] + x[:, 1] > 1).astype(float)
    df = spark.createDataFrame(
        [(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"])
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(df)
    want = [r.probability[1] for r in model.transform(df).collect()]
    assert np.allclose(FlatTrees.of_model(model).scores(x), want)


def test_quality_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = document_quality(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (None, "good text", 1.0), (2, "", 0.0), (3, "x " * 200_000, 0.0)], "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, none).collect()] == [0.5] * 5
    ones = spark.createDataFrame([(2, 1), (None, 0), (3, None)], "doc_id long, quality int")
    assert all(r.score > 0.99 and r.predicted == 1 for r in score_quality(docs, ones).collect())


def filled(sizes: list[float], weights: list[float], limit: float) -> list[float]:
    """Clamp whatever is above its limit and share the excess anew, until nothing is."""
    targets, free, budget = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        share = {i: budget * weights[i] / total if total else 0.0 for i in free}
        over = {i for i in free if share[i] > limit * sizes[i]}
        if not over:
            for i in free:
                targets[i] = share[i]
            break
        for i in over:
            targets[i] = limit * sizes[i]
            budget -= targets[i]
        free -= over
    return targets


def test_targets_equal_repeated_clamping(spark):
    random.seed(1)
    for n in (1, 2, 7, 20):
        rows = [(f"s{i:02}", random.choice([0, 5, 50, 5000]), float(random.choice([1, 2, 3]))) for i in range(n)]
        got = {r.source: r.target for r in fill_targets(spark.createDataFrame(rows, "source string, source_size long, weight double")).collect()}
        want = filled([r[1] for r in rows], [r[2] for r in rows], 3.0)
        assert all(math.isclose(got[r[0]], t, abs_tol=1e-6) for r, t in zip(rows, want)), (rows, got, want)


def test_mix_of_tables(spark):
    folder = data_dir("sf0.1")
    rows = mixed_sources(spark, folder).collect()
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect()}
    by = {}
    for r in rows:
        assert r.taken <= 3 * r["size"] and (r["size"] == 0 or r.taken % r["size"] == 0)
        by.setdefault(source[r.doc_id], []).append(r)
    for found in by.values():
        assert sum(r["size"] for r in found) == found[0].source_size
        assert abs(sum(r.taken for r in found) - found[0].target) <= max(r["size"] for r in found) / 2 + 1
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed_sources(spark, folder).collect()))


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b c", None), (2, None, "x"), (3, "", "x"), (None, "d e", "y"), (4, " f\tg\x0b h ", "y"), (4, " f\tg\x0b h ", "y"), (5, "w " * 100_000, "z")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    got = mix_sources(docs).collect()
    assert sorted((r.doc_id or 0, r["size"]) for r in got) == [(0, 2), (1, 3), (2, 0), (3, 0), (4, 3), (4, 3), (5, 100_000)]
    assert all(r.taken <= 3 * r["size"] for r in got) and len({r.taken for r in got if r.doc_id == 4}) == 1
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs).count() == sum(r.copies for r in got)
    assert mix_sources(docs.limit(0)).count() == 0


def test_pipeline(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.schema.simpleString() == docs.schema.simpleString()
        docs = result.checkpoint()
        after = [r.doc_id for r in docs.select("doc_id").collect()]
        assert set(after) <= before and after
        if name == "quality":
            assert np.mean([i in set(after) for i in before if labels.get(i) == 1]) > 0.98
        elif name != "mixing":
            assert len(after) == len(set(after))
        before = set(after)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count() and tokens.agg(F.min("n_tokens")).first()[0] >= 1


def test_pipeline_of_no_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_columns_may_have_any_names(spark):
    names = ["copies", "source_size", "target", "turn", "slice", "a.b", "document"]
    docs = spark.createDataFrame([(i, "some words", "ab"[i % 2], *range(7)) for i in range(20)], ["doc_id", "text", "source", *names])
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and {tuple(row)[3:] for row in mixed.collect()} == {tuple(range(7))}
