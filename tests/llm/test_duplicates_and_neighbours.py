"""Near-duplicate groups and nearest neighbours against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from table_folders import data_dir

from salesflow.llm.nearest_neighbours import nearest_neighbours
from salesflow.llm.simhash_dedup import fingerprint, fingerprint_links, golay_keys, keep_first_of_each_group, near_duplicates
from salesflow.operators.components import linked_components


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int]) -> list[int]:
    """Smallest index that each fingerprint is connected with."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_golay_keys_survive_two_errors():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 1 << 23, 3000)
    keys = [set(k) for k in golay_keys(words)]
    assert {len(k) for k in keys} == {1, 6}
    for _ in range(4):
        near = words ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
        assert all(k & set(n) for k, n in zip(keys, golay_keys(near)))


def test_links_connect_just_what_is_near(spark):
    random.seed(3)
    prints = {random.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:25]:  # chains of near copies
        for _ in range(12):
            p ^= 1 << random.randrange(64) ^ (random.random() < 0.6 and 1 << random.randrange(64))
            prints.add(p % 2**64)
    prints = sorted(prints)
    signed = [p - (p >> 63 << 64) for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    found = {r.node: r.component for r in linked_components(links).collect()}
    got = {}
    for i, p in enumerate(signed):
        got.setdefault(found.get(p, p), []).append(i)
    want = {}
    for i, label in enumerate(groups(prints)):
        want.setdefault(label, []).append(i)
    assert sorted(got.values()) == sorted(want.values())


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i % 977}" for i in range(150_000))
    rows = [(5, "A b c d"), (4, "a  B\tC d"), (4, "a  B\tC d"), (7, None), (6, ""), (8, " \n"), (None, "a b c d"), (2, "é É"), (9, long), (3, long + " end"), (None, "alone")]
    got = near_duplicates(spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, print int, key string")).collect()
    of = {}
    for r in got:
        of.setdefault(r.doc_id, []).append((r.fingerprint, r.component_id))
    assert len(got) == len(rows)
    assert all(int(of[i][0][0], 16) == fingerprint((t or "").encode()) == plain_fingerprint(t or "") for i, t in rows if i and i not in (9, 3))
    assert [of[i][0][1] for i in (5, 4, 7, 6, 8, 2, 9, 3)] == [4, 4, 6, 6, 6, 2, 3, 3]
    assert sorted(x[1] or 0 for x in of[None]) == [0, 4]
    kept = keep_first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 2, 3, 4, 6]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_group_keeps_one_document(spark):
    rows = [(None, "one two three"), (None, "four five six"), (None, "four five six"), (7, "seven eight nine"), (7, "ten eleven twelve"), (None, "ten eleven twelve")]
    kept = keep_first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in kept) == [(0, "four five six"), (0, "one two three"), (7, "seven eight nine"), (7, "ten eleven twelve")]


def test_near_duplicates_of_real_texts(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    texts = sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
    label = groups([fingerprint(t.encode()) for _, t in texts])
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {i: texts[label[n]][0] for n, (i, _) in enumerate(texts)}


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(4).shuffle(order)
    edges = [*zip(order, order[1:]), (5, 5), (None, 7), (1000, 1001)]
    got = {r.node: r.component for r in linked_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(300)}, 1000: 1000, 1001: 1000}


def brute(vectors: dict[int, np.ndarray], queries, k: int) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for q in queries:
        scores = [(-float(np.dot(vectors[q].astype(float), v.astype(float))), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def test_neighbours_are_found(spark):
    table = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")
    vectors = {r.vec_id: np.array(r.embedding) for r in table.collect()}
    want = brute(vectors, [i for i in vectors if i % 20 == 0], 20)
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score, r.rank))
    assert {len(v) for v in got.values()} == {20} and got.keys() == want.keys()
    assert all([x[2] for x in v] == list(range(1, 21)) for v in got.values())
    assert all(abs(s - vectors[q].astype(float) @ vectors[i].astype(float)) < 1e-9 for q, v in got.items() for i, s, _ in v)
    assert np.mean([len({i for i, _ in want[q]} & {x[0] for x in got[q]}) / 20 for q in want]) >= 0.9


def test_neighbours_of_odd_rows(spark):
    # made up for the test: many equal vectors, other lengths, and rows that take no part
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(60)] + [(100, [0.0, 1.0, 0.0]), (100, [0.0, 1.0, 0.0]), (101, [0.5, 0.5, 0.0])]
    rows += [(200, [1.0, 2.0]), (201, [2.0, 1.0]), (300, None), (301, []), (302, [0.0, 0.0, 0.0]), (303, [1.0, None, 0.0]), (304, [float("nan"), 1.0, 1.0]), (305, [float("inf"), 1.0, 1.0]), (None, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, size int")
    got = {}
    for r in nearest_neighbours(table, table, k=5, tables=4, probes=8).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    vectors = {i: np.array(v) for i, v in rows if i is not None and i < 300}
    assert got == brute(vectors, vectors, 5)
    assert nearest_neighbours(table.limit(0), table, k=5).count() == 0


@pytest.mark.parametrize("n", [22, 60, 200])
def test_small_tables_give_all_k_neighbours(spark, n):
    rng = np.random.default_rng(n)
    vectors = rng.standard_normal((n, 64))
    vectors[: n // 2] = np.abs(vectors[: n // 2]) + 3  # half of them crowd in one corner
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table, k=20).groupBy("query_id").count().collect()
    assert len(found) == n and {row["count"] for row in found} == {20}
