"""Quality classifier: gradient-boosted trees over statistics of a document's text.

Spark fits the trees on histograms of the statistics. They are then flattened into a
few arrays, and numpy walks a whole batch of documents down all trees at once, so
scoring needs neither the fitted model nor a row at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.texts import text_bytes
from salesflow.session import written

STATISTICS = (
    "words", "characters_per_word", "distinct_words", "repeated_words", "distinct_lines", "words_per_line",
    "upper_case", "digits", "bars", "marks", "symbols", "sentence_ends", "other_bytes",
)
#: Labelled documents that the trees are fitted on, at most; chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.7
_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"!?", b"#$%&*+/<=>@[\\]^_`{}~", b".:;", bytes(range(128, 256)),
)


def text_statistics(text: bytes) -> list[float]:
    """One number for each of ``STATISTICS``; all 0 for a text without words.

    Most are shares: of distinct words, of words equal to the one before, of distinct
    lines, and of bytes in some class of characters.
    """
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in text.split(b"\n") if line]
    size = len(text)
    return [
        float(np.log1p(len(words))),
        sum(map(len, words)) / len(words),
        len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        float(np.log1p(len(words) / len(lines))),
        *((size - len(text.translate(None, kind))) / size for kind in _CLASSES),
    ]


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, stats array<double>`` for every row of ``docs``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_statistics(text) for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, stats array<double>")


class FlatTrees:
    """Boosted trees as arrays over all nodes; a leaf leads to itself."""

    def __init__(self, nodes: list[tuple[int, float, int, int, float]], roots: list[int], weights: list[float], depth: int):
        feature, threshold, left, right, value = zip(*nodes)
        self.feature, self.left, self.right = np.array(feature), np.array(left), np.array(right)
        self.threshold, self.value = np.array(threshold), np.array(value)
        self.roots, self.weights, self.depth = np.array(roots), np.array(weights), depth

    @classmethod
    def constant(cls, share: float) -> FlatTrees:
        """A single leaf that gives every document the score ``share``."""
        margin = float(np.arctanh(np.clip(2 * share - 1, -1 + 1e-9, 1 - 1e-9)))
        return cls([(0, 0.0, 0, 0, margin)], [0], [1.0], 0)

    @classmethod
    def of_model(cls, model: GBTClassificationModel) -> FlatTrees:
        nodes: list[tuple[int, float, int, int, float]] = []

        def add(node) -> int:
            at = len(nodes)
            nodes.append((0, 0.0, at, at, node.prediction()))
            if node.numDescendants():
                split = node.split()
                nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
            return at

        roots = [add(tree._call_java("rootNode")) for tree in model.trees]
        return cls(nodes, roots, model.treeWeights, max(tree.depth for tree in model.trees))

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        rows = np.arange(len(stats))[:, None]
        node = np.broadcast_to(self.roots, (len(stats), len(self.roots)))
        for _ in range(self.depth):
            lower = stats[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(lower, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * (self.value[node] @ self.weights)))


def _sampled(labels: DataFrame, sample_rows: int) -> DataFrame:
    """``doc_id, label`` of the labelled documents to fit on; few enough to send to all executors."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("quality").alias("label"))
    return F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))


def fit_quality(stats: DataFrame, labels: DataFrame, trees: int = 20, depth: int = 4, sample_rows: int = SAMPLE_ROWS) -> FlatTrees:
    """Fits trees on rows of ``doc_id, stats`` that have a row ``doc_id, quality`` with label 0 or 1.

    At most ``sample_rows`` labelled documents are used, those with the smallest hash
    of their id. Without both labels among them there is nothing to tell apart, and
    every document gets the share of label 1, or 0.5 if there are no labels.
    """
    rows = written(stats.join(_sampled(labels, sample_rows), "doc_id").select(F.col("label").cast("double").alias("label"), "stats"), "quality-sample")
    total, good = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, total):
        return FlatTrees.constant(good / total if total else 0.5)
    # the sample is small and bounded: few partitions keep the many short jobs short
    sample = rows.select("label", array_to_vector("stats").alias("features")).coalesce(2)
    booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, maxBins=64, minInstancesPerNode=2, seed=0, checkpointInterval=-1)
    return FlatTrees.of_model(booster.fit(sample))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **fit) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; ``labels`` has ``doc_id, quality``.

    ``score`` is the probability of quality 1 and ``predicted`` is 1 from 0.7 on. The
    text alone decides: a null or empty text gets the score of a text without words.
    Repeated rows each give a row, null ids included; other columns are ignored.
    """
    stats = written(with_statistics(docs, id_col, text_col), "text-statistics")
    trees = fit_quality(stats, labels, **fit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(STATISTICS))
            score = trees.scores(values)
            predicted = pa.array((score >= THRESHOLD).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), predicted], ["doc_id", "score", "predicted"])

    return stats.mapInArrow(run, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` (with ``doc_id, text``) that the classifier accepts, all columns kept.

    A null text is judged as an empty one. Rows are judged by their text alone, so repeated rows and
    equal texts stay or go together, whatever their ids.
    """
    trees = fit_quality(with_statistics(docs.join(_sampled(labels, sample_rows), "doc_id", "left_semi")), labels, sample_rows=sample_rows)

    @F.pandas_udf("boolean")
    def accepted(texts):
        stats = np.array([text_statistics((text or "").encode("utf-8", "replace")) for text in texts]).reshape(len(texts), len(STATISTICS))
        return pd.Series(trees.scores(stats) >= THRESHOLD)

    return docs.where(accepted(F.col("text")))
