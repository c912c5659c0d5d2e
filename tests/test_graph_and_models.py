"""Co-star graph jobs against numpy brute force; sketches and models against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict, deque

import numpy as np
import pandas as pd
import pytest

from table_folders import data_dir
from salesflow.plans import rental_jobs


@pytest.fixture(scope="module")
def costar():
    folder = data_dir("sf0.01")
    actors = sorted(pd.read_parquet(f"{folder}/actor.parquet").actor_id.astype(int))
    fa = pd.read_parquet(f"{folder}/film_actor.parquet")[["actor_id", "film_id"]].drop_duplicates()
    fa = fa[fa.actor_id.isin(set(actors))]
    films = defaultdict(list)
    for a, f in zip(fa.actor_id, fa.film_id):
        films[f].append(int(a))
    weight = defaultdict(float)
    for cast in films.values():
        for i in cast:
            for j in cast:
                if i != j:
                    weight[(i, j)] += 1.0
    return actors, weight


def test_components(spark, costar):
    actors, weight = costar
    parent = {a: a for a in actors}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (i, j) in weight:
        ri, rj = find(i), find(j)
        if ri != rj:
            parent[max(ri, rj)] = min(ri, rj)
    comp = {a: find(a) for a in actors}
    members = defaultdict(list)
    for a, c in comp.items():
        members[c].append(a)
    expected = {a: (min(members[c]), len(members[c])) for a, c in comp.items()}
    got = {r.actor_id: (r.component, r.size) for r in rental_jobs.actor_costar_components(spark, data_dir("sf0.01")).collect()}
    assert got == expected


def test_degrees_of_separation(spark, costar):
    actors, weight = costar
    adj = defaultdict(list)
    for (i, j) in weight:
        adj[i].append(j)
    dist = {1: 0} if 1 in set(actors) else {}
    q = deque(dist)
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    got = {r.actor_id: r.hops for r in rental_jobs.actor_degrees_of_separation(spark, data_dir("sf0.01")).collect()}
    assert got == dist


def test_pagerank(spark, costar):
    actors, weight = costar
    idx = {a: i for i, a in enumerate(actors)}
    n = len(actors)
    w = np.zeros((n, n))
    for (i, j), v in weight.items():
        w[idx[i], idx[j]] = v
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        nz = out > 0
        flow += (r[nz] / out[nz]) @ w[nz]
        flow += r[~nz].sum() / n
        r_new = 0.15 / n + 0.85 * flow
        if np.abs(r_new - r).sum() < 1e-14:
            r = r_new
            break
        r = r_new
    got = {row.actor_id: row.pagerank for row in rental_jobs.actor_costar_pagerank(spark, data_dir("sf0.01")).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for a in actors:
        assert abs(got[a] - r[idx[a]]) <= 1e-4 * r[idx[a]]


def test_rental_sketches(spark):
    folder = data_dir("sf0.1")
    rent = pd.read_parquet(f"{folder}/rental.parquet")
    inv = pd.read_parquet(f"{folder}/inventory.parquet")
    linked = rent.merge(inv[inv.film_id.notna()][["inventory_id", "film_id"]], on="inventory_id")
    exact = linked.groupby("film_id").customer_id.nunique()
    for r in rental_jobs.approx_distinct_customers_per_film(spark, folder).collect():
        true = exact[r.film_id]
        assert abs(r.est_customers - true) <= 0.08 * true
        if true < 100:
            assert r.est_customers == true
    n = len(linked)
    counts = linked.film_id.value_counts()
    got = {r.film_id: r.est_rentals for r in rental_jobs.approx_top_films_by_rentals(spark, folder).collect()}
    for f, c in counts.items():
        if c >= 0.001 * n:
            assert f in got
        if c < 0.0005 * n:
            assert f not in got
    for f, est in got.items():
        assert abs(est - counts[f]) <= 0.0005 * n
    withstore = rent.merge(inv[["inventory_id", "store_id"]], on="inventory_id")
    ok = withstore[withstore.return_date.notna() & (withstore.return_date >= withstore.rental_date)]
    hours = (ok.return_date - ok.rental_date).dt.total_seconds() / 3600
    for r in rental_jobs.approx_rental_duration_quantiles(spark, folder).collect():
        vals = np.sort(hours[ok.store_id == r.store_id].to_numpy())
        assert r.rentals == len(vals)
        for q, v in ((0.5, r.p50_hours), (0.95, r.p95_hours)):
            ranks = np.nonzero(np.isclose(vals, v, rtol=0, atol=1e-9))[0] + 1
            assert len(ranks)
            assert np.min(np.abs(ranks - math.ceil(q * len(vals)))) <= 0.01 * len(vals) + 1


def test_kmeans_fixed_point(spark):
    from pyspark.sql import functions as F

    from salesflow.plans.rental_models import customer_features

    folder = data_dir("sf0.01")
    t = rental_jobs.Tables(spark, folder)
    seg = rental_jobs.customer_segments_kmeans(spark, folder)
    feats = customer_features(t.rental, t.payment).join(seg, "customer_id").toPandas()
    x = feats[["f_rentals", "f_paid", "f_days"]].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = feats.segment.to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    centres = np.stack([x[labels == k].mean(axis=0) for k in range(5)])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).all()


def test_recommendations_are_unseen(spark):
    folder = data_dir("sf0.01")
    recs = rental_jobs.film_recommendations(spark, folder).toPandas()
    rent = pd.read_parquet(f"{folder}/rental.parquet")
    inv = pd.read_parquet(f"{folder}/inventory.parquet")
    seen = set(zip(*rent.merge(inv, on="inventory_id")[["customer_id", "film_id"]].to_numpy().T))
    assert not any((c, f) in seen for c, f in zip(recs.customer_id, recs.film_id))
    assert recs.groupby("customer_id").size().max() <= 10
    films = pd.read_parquet(f"{folder}/film.parquet").film_id
    n_films = int(inv[inv.film_id.isin(set(films))].film_id.nunique())
    seen_per_customer = pd.Series([c for c, _ in seen]).value_counts()
    sizes = recs.groupby("customer_id").size()
    for customer, n_seen in seen_per_customer.items():
        if n_films - n_seen >= 10:
            assert sizes.get(customer, 0) == 10, customer
    assert (recs.groupby("customer_id")["rank"].apply(lambda s: sorted(s) == list(range(1, len(s) + 1)))).all()


def test_churn_model_learns_a_planted_signal(spark):
    import datetime as dt
    import random

    from pyspark.sql import functions as F

    from salesflow.operators.models import logistic_scores
    from salesflow.plans.rental_models import CHURN_FEATURES, churn_dataset

    # made-up rental history: loyal customers rent all along, fading ones stop early
    rnd = random.Random(5)
    start = dt.datetime(2023, 1, 1)
    rentals, payments, rid = [], [], 0
    for cust in range(1, 401):
        fading = cust % 2 == 0
        stop = rnd.randint(150, 260) if fading else 365
        day = rnd.randint(0, 6)
        while day < stop:
            rid += 1
            t = start + dt.timedelta(days=day, hours=rnd.randint(0, 23))
            rentals.append((rid, t, 1, cust, t + dt.timedelta(days=3), 1, t))
            payments.append((rid, cust, 1, rid, 2.99, t))
            day += rnd.randint(2, 9)
    rental = spark.createDataFrame(rentals, "rental_id long, rental_date timestamp, inventory_id long, customer_id long, "
                                            "return_date timestamp, staff_id int, last_update timestamp")
    payment = spark.createDataFrame(payments, "payment_id long, customer_id long, staff_id int, rental_id long, "
                                              "amount double, payment_date timestamp")
    payment = payment.withColumn("amount", F.col("amount").cast("decimal(5,2)"))
    data = churn_dataset(rental, payment)
    scores, auc = logistic_scores(data, "customer_id", CHURN_FEATURES, "churned", "is_test")
    assert auc > 0.9
    probs = [r.churn_probability for r in scores.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_churn_job_scores_every_active_customer(spark):
    folder = data_dir("sf0.01")
    out = rental_jobs.churn_risk_model(spark, folder)
    rows = out.collect()
    assert rows and len({r.customer_id for r in rows}) == len(rows)
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_forecast_backtest(spark):
    from salesflow.operators.models import fit_forecast
    from salesflow.plans.rental_models import daily_store_revenue

    folder = data_dir("sf0.1")
    t = rental_jobs.Tables(spark, folder)
    series = daily_store_revenue(t.payment, t.rental, t.inventory).toPandas()
    series["day"] = pd.to_datetime(series["day"])
    for store, s in series.groupby("store_id"):
        s = s.sort_values("day")
        train, test = s.iloc[:-30], s.iloc[-30:]
        pred = fit_forecast(train[["day", "revenue"]], 30)
        model_err = np.abs(pred.forecast.to_numpy() - test.revenue.to_numpy()).mean()
        naive_err = np.abs(train.revenue.iloc[-1] - test.revenue.to_numpy()).mean()
        assert model_err <= naive_err * 1.5 + 1e-9
    out = rental_jobs.daily_revenue_forecast(spark, folder).toPandas()
    assert out.groupby("store_id").size().eq(30).all()


def test_a_long_chain_of_actors_is_one_component(spark):
    from salesflow.operators.graph import connected_components

    n = 130
    actor = spark.createDataFrame([(i,) for i in range(n)], "actor_id long")
    cast = spark.createDataFrame([(i + j, i) for i in range(n - 1) for j in (0, 1)], "actor_id long, film_id long")
    assert {tuple(r) for r in connected_components(actor, cast).collect()} == {(i, 0, n) for i in range(n)}


def test_frequent_items_with_more_items_than_the_sketch_tracks(spark):
    from salesflow.operators.sketches import heavy_hitters

    df = spark.range(200_000).selectExpr("CASE WHEN id % 20 = 0 THEN 'often' WHEN id % 125 = 1 THEN 'less' ELSE CAST(id AS STRING) END AS item")
    true = {r.item: r["count"] for r in df.groupBy("item").count().where("count > 1").collect()}
    found = {r.item: r.est_count for r in heavy_hitters(df, "item", 0.02).collect()}
    assert set(found) == {"often"} and abs(found["often"] - true["often"]) <= 0.005 * 200_000


def test_best_unseen_items_equal_brute_force(spark, scratch):
    import pyarrow as pa

    from salesflow.operators.models import _best_unseen

    rng, k = np.random.default_rng(3), 10
    users, items = rng.normal(size=(300, 4)).astype(np.float32), (rng.normal(size=(3000, 4)) * rng.random((3000, 1))).astype(np.float32)
    items = items[np.argsort(-np.linalg.norm(items, axis=1))]
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "id int, features array<float>").coalesce(1).write.parquet(f"{scratch}/items")
    seen = [rng.choice(3000, n, replace=False) for n in [2995, 3000, *rng.integers(1, 40, 298)]]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(300), pa.int32()), pa.array(users.tolist(), pa.list_(pa.float32())), pa.array([s.tolist() for s in seen], pa.list_(pa.int32()))],
        ["id", "features", "seen"])
    got = defaultdict(list)
    for part in _best_unseen(f"file://{scratch}/items", k)(iter([batch])):
        for row in part.to_pylist():
            got[row["_u"]].append((row["rank"], row["_i"]))
    scores = users @ items.T
    for user, known in enumerate(seen):
        scores[user, known] = -np.inf
        best = [i for i in np.argsort(-scores[user], kind="stable")[:k] if scores[user, i] > -np.inf]
        assert got[user] == list(enumerate(best, 1))


def test_centres_settle_where_no_point_changes_its_segment(spark):
    from salesflow.operators.models import _settled

    x = np.random.default_rng(4).normal(size=(3000, 2))
    points = spark.createDataFrame([(row.tolist(),) for row in x], "x array<double>")
    centres = _settled(points, x[:4].copy())
    nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose(centres, [x[nearest == i].mean(axis=0) for i in range(4)], atol=1e-12)
