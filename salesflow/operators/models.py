"""Learned models over rental behaviour, trained with Spark MLlib or per-group pandas."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as arrow_data
from pyarrow import fs as arrow_fs
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.session import new_work_dir, written


def kmeans_segments(features: DataFrame, id_col: str, cols: list[str], k: int = 5, seeds=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    """``id_col, segment``: k-means on standardised ``cols``, best of several seeded runs.

    The runs stop when their centres hardly move. The best one then goes on until no row
    changes its segment, so the returned assignment is a fixed point: every row is
    nearest to its own segment's mean.
    Without rows there are no segments.
    """
    features = written(features, "segment-features")
    if features.isEmpty():
        return features.select(id_col, F.lit(0).alias("segment"))
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(features)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    scaled = scaled.select(id_col, vector_to_array("features").alias("x"), "features").cache()
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=500, featuresCol="features", predictionCol="segment").fit(scaled)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, np.array(model.clusterCenters()))
    points = scaled.select(id_col, "x")
    return points.mapInArrow(_nearest(_settled(points.select("x"), best[1])), f"{points.select(id_col)._jdf.schema().toDDL()}, segment int")


def _segments(x: pa.Array, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points as rows, and the nearest centre of each."""
    points = x.flatten().to_numpy().reshape(len(x), centres.shape[1])
    return points, np.argmin(np.stack([((points - centre) ** 2).sum(axis=1) for centre in centres]), axis=0)


def _settled(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Moves each centre to the mean of its nearest points until no point changes its centre."""
    earlier = None
    while True:
        def sums(batches, now=centres, before=earlier):
            """Points and their sum for each centre, and how many of them are new there."""
            total = np.zeros((len(now), now.shape[1] + 2))
            for batch in batches:
                if batch.num_rows:
                    x, at = _segments(batch.column(0), now)
                    moved = at != _segments(batch.column(0), before)[1] if before is not None else np.ones(len(at))
                    total += np.stack([np.bincount(at, column, len(now)) for column in (np.ones(len(at)), moved, *x.T)], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(total.ravel())], ["total"])

        parts = [row.total for row in points.mapInArrow(sums, "total double").collect()]  # a few numbers from each task
        total = np.array(parts).reshape(-1, len(centres), centres.shape[1] + 2).sum(axis=0)
        if not total[:, 1].any():
            return centres
        filled = total[:, :1] > 0
        earlier, centres = centres, np.where(filled, total[:, 2:] / np.maximum(total[:, :1], 1), centres)


def _nearest(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _segments(batch.column(1), centres)[1] if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(at.astype(np.int32))], [batch.schema.names[0], "segment"])

    return run


def als_recommendations(interactions: DataFrame, user_col: str, item_col: str, k: int = 10, seed: int = 7) -> DataFrame:
    """``user, item, rank, score``: top ``k`` unseen items per user from implicit-feedback ALS.

    Scores come from ALS on interaction counts. Each task compares its users with all
    items and keeps their ``k`` best only, so that no candidates are stored or shuffled.
    """
    from salesflow.operators.ordering import global_positions

    # ALS takes 32-bit ids: number users and items densely (0-based)
    users = global_positions(interactions.select(user_col).dropDuplicates(), [F.col(user_col)], "_u")
    if users.isEmpty():
        return interactions.select(user_col, item_col, F.lit(0).alias("rank"), F.lit(0.0).alias("score"))
    items = global_positions(interactions.select(item_col).dropDuplicates(), [F.col(item_col)], "_i")
    users = users.select(user_col, (F.col("_u") - 1).cast("int").alias("_u"))
    items = items.select(item_col, (F.col("_i") - 1).cast("int").alias("_i"))
    indexed = interactions.join(users, user_col).join(items, item_col).select("_u", "_i", "strength")
    als = ALS(
        userCol="_u", itemCol="_i", ratingCol="strength", implicitPrefs=True,
        rank=16, maxIter=10, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop",
        checkpointInterval=2,  # lets ALS remove the shuffle files of earlier rounds
    )
    model = als.fit(indexed)
    # long vectors first: they give high scores early, and the rest can be passed over sooner
    norm = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    vectors = new_work_dir(interactions.sparkSession, "item-vectors")
    model.itemFactors.orderBy(norm.desc(), "id").write.parquet(vectors)
    seen = indexed.groupBy(F.col("_u").alias("id")).agg(F.collect_list("_i").alias("seen"))
    best = model.userFactors.join(seen, "id").mapInArrow(_best_unseen(vectors, k), "_u int, _i int, rank int, score double")
    return best.join(users, "_u").join(items, "_i").select(user_col, item_col, "rank", "score")


def _best_unseen(vectors: str, k: int):
    """The ``k`` items of highest score for each user; the item vectors are read block by block from their folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = arrow_fs.FileSystem.from_uri(vectors)
        stored = arrow_data.dataset(root, filesystem=files, format="parquet")
        for batch in batches:
            if not batch.num_rows:
                continue
            of_user = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            lengths = np.linalg.norm(of_user, axis=1)
            seen = batch.column(2)
            seen_item = seen.flatten().to_numpy()
            seen_user = np.repeat(np.arange(batch.num_rows), seen.value_lengths().to_numpy())
            order = np.argsort(seen_item, kind="stable")
            seen_item, seen_user = seen_item[order], seen_user[order]
            user, item, score = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.float32)
            least = np.full(batch.num_rows, -np.inf, np.float32)  # score of each user's k-th item so far
            for block in stored.to_batches(["id", "features"], batch_size=1024):
                if not block.num_rows:
                    continue
                ids, of_item = block.column(0).to_numpy(), block.column(1).flatten().to_numpy().reshape(block.num_rows, -1)
                # no score is above the product of both lengths; the margin is for rounding
                open_ = np.flatnonzero(lengths * np.linalg.norm(of_item, axis=1).max() * 1.0001 + 1e-6 >= least)
                if not len(open_):
                    continue
                scores = of_user[open_] @ of_item.T
                by_id = np.argsort(ids)
                at = np.searchsorted(ids[by_id], seen_item).clip(max=len(ids) - 1)
                row = np.searchsorted(open_, seen_user).clip(max=len(open_) - 1)
                known = (ids[by_id[at]] == seen_item) & (open_[row] == seen_user)
                scores[row[known], by_id[at[known]]] = -np.inf
                if block.num_rows > k and np.isneginf(least[open_]).any():
                    least[open_] = np.maximum(least[open_], np.partition(scores, -k, axis=1)[:, -k])
                rows, columns = np.nonzero((scores >= least[open_, None]) & (scores > -np.inf))
                if not len(rows):
                    continue
                user, item = np.append(user, open_[rows]), np.append(item, ids[columns])
                score = np.append(score, scores[rows, columns])
                order = np.lexsort((item, -score, user))
                user, item, score = user[order], item[order], score[order]
                place = np.arange(len(user)) - np.searchsorted(user, user)
                last = place == k - 1
                least[user[last]] = score[last]
                user, item, score = user[place < k], item[place < k], score[place < k]
            rank = np.arange(len(user)) - np.searchsorted(user, user) + 1
            ids = batch.column(0).to_numpy()[user]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(item), pa.array(rank.astype(np.int32)), pa.array(score.astype(np.float64))], ["_u", "_i", "rank", "score"])

    return run


def logistic_scores(labelled: DataFrame, id_col: str, cols: list[str], label_col: str, test_col: str):
    """Train on rows with ``test_col`` false, score every row; returns (scores, held-out AUC).

    Without training rows nothing is known: probabilities are null and no row is flagged.
    """
    labelled = written(labelled, "labelled")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=100, regParam=0.01),
    ])
    train = labelled.where(~F.col(test_col))
    if train.isEmpty():
        unknown = F.lit(None).cast("double").alias("churn_probability")
        return labelled.select(id_col, unknown, F.lit(0.0).alias("prediction"), label_col, test_col), float("nan")
    model = pipe.fit(train)
    scored = model.transform(labelled)
    test = scored.where(F.col(test_col))
    auc = BinaryClassificationEvaluator(labelCol=label_col).evaluate(test) if test.limit(1).count() else float("nan")
    out = scored.select(id_col, vector_to_array("probability")[1].alias("churn_probability"), label_col, test_col)
    # flag as large a share as has the label among the training rows; half is no natural bound for a rare label
    share = train.agg(F.avg(label_col)).first()[0] or 0.0
    cut = out.where(~F.col(test_col)).agg(F.percentile_approx("churn_probability", 1.0 - share, 10_000)).first()[0]
    flagged = (F.col("churn_probability") >= F.lit(cut)) & F.lit(share > 0)
    return out.select(id_col, "churn_probability", F.coalesce(flagged, F.lit(False)).cast("double").alias("prediction"), label_col, test_col), auc


def fit_forecast(series: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Least-squares trend plus day-of-week profile for one series; ``horizon`` future days.

    ``series`` holds ``day`` (datetime64) and ``revenue`` (float) over a
    contiguous calendar. Returns ``day, forecast``.
    """
    series = series.sort_values("day")
    t = (series["day"] - series["day"].min()).dt.days.to_numpy(dtype=float)
    dow = series["day"].dt.dayofweek.to_numpy()
    y = series["revenue"].to_numpy(dtype=float)

    def design(t_values, dows):
        cols = [np.ones_like(t_values), t_values]
        for d in range(1, 7):
            cols.append((dows == d).astype(float))
        return np.column_stack(cols)

    coef, *_ = np.linalg.lstsq(design(t, dow), y, rcond=None)
    last = series["day"].max()
    future = pd.date_range(last + pd.Timedelta(days=1), periods=horizon, freq="D")
    ft = (future - series["day"].min()).days.to_numpy(dtype=float)
    pred = design(ft, future.dayofweek.to_numpy()) @ coef
    return pd.DataFrame({"day": future, "forecast": np.maximum(pred, 0.0)})
