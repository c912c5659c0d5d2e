"""The word-pair model against exact counts, and its two ways of looking pairs up against each other."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from salesflow.llm import language_model
from salesflow.llm.language_model import MEAN_COUNTS, FrequencyFilter, fit_language_model, levels_of, score_texts


def tokens_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return lowered.split() + [" "]


def made_up_texts(seed: int, n: int) -> list[str]:
    """Each word is usually followed by one of three others."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        at, words = rng.randrange(300), []
        for _ in range(rng.randint(0, 60)):
            words.append(rng.choice(["W%d", "w%d"]) % at)
            at = (at * 7 + rng.randrange(3)) % 300 if rng.random() < 0.9 else rng.randrange(300)
        texts.append("  ".join(words))
    return texts


def test_filter_gives_levels_back():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 63, 40_000, np.uint64) >> np.uint64(16)  # one region
    counts = rng.zipf(1.5, 20_000).clip(max=10**9)
    entries = FrequencyFilter([0], [FrequencyFilter.region(keys[:20_000], counts)])
    found, exact = entries.counts(keys[:20_000]), MEAN_COUNTS[levels_of(counts)]
    assert (found >= exact).all() and (found == exact).mean() > 0.97
    assert (entries.counts(keys[20_000:]) > 0).mean() < 0.03
    assert np.abs(np.log(exact / counts)).max() < 0.41 and (exact[counts < 4] == counts[counts < 4]).all()
    assert FrequencyFilter([], []).counts(keys[:5]).tolist() == [0] * 5


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(1, 400), made_up_texts(2, 60) + [None, "", "unheard words unheard", "Ärger K"]


@pytest.mark.parametrize("frequent", [1 << 18, 50])
def test_scores(spark, monkeypatch, texts, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "GROUP_TOKENS", 100)
    train, held_out = texts
    frame = lambda rows: spark.createDataFrame([(i, text, 5) for i, text in enumerate(rows)], "doc_id long, text string, n_tokens int")
    model = fit_language_model(frame(train))
    counts = Counter(token for text in train for token in tokens_of(text))
    total = sum(counts.values())
    assert (model.tokens, model.words) == (total, len(counts))
    got = {row.doc_id: row for row in score_texts(frame(held_out), model).collect()}
    assert len(got) == len(held_out)
    for i, text in enumerate(held_out):
        tokens = tokens_of(text)
        base = sum(log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert got[i].base_score == pytest.approx(base, abs=1e-9)
    # what comes before a word tells much about it here
    assert sum(row.score for row in got.values()) > 0.75 * sum(row.base_score for row in got.values())


def test_scores_follow_exact_pair_counts(spark, texts):
    train, held_out = texts
    model = fit_language_model(spark.createDataFrame([(t,) for t in train], "text string"))
    counts, pairs = Counter(), Counter()
    for text in train:
        tokens = tokens_of(text)
        counts.update(tokens)
        pairs.update(zip([" "] + tokens, tokens))
    total, words = sum(counts.values()), len(counts)
    exact = 0.0
    for text in held_out:
        tokens = tokens_of(text)
        for before, token in zip([" "] + tokens, tokens):
            plain = (counts[token] + 0.1) / (total + 0.1 * (words + 1))
            exact += log10((pairs[before, token] + 20 * plain) / (counts[before] + 20))
    got = score_texts(spark.createDataFrame([(1, t) for t in held_out], "doc_id long, text string"), model).collect()
    assert sum(row.score for row in got) == pytest.approx(exact, rel=0.03)


def test_large_filters_are_looked_up_in_parts(spark, texts):
    train, held_out = texts
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(held_out)], "doc_id long, text string")
    whole, parts = (fit_language_model(spark.createDataFrame([(t,) for t in train], "text string"), part_bytes=size) for size in (1 << 28, 3000))
    assert len(whole.parts) == 1 and len(parts.parts) > 3
    a, b = ({row.doc_id: row for row in score_texts(docs, model).collect()} for model in (whole, parts))
    for i, row in a.items():
        assert b[i].score == pytest.approx(row.score, abs=1e-9) and b[i].base_score == pytest.approx(row.base_score, abs=1e-9)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    model = fit_language_model(nothing)
    assert (model.tokens, model.words) == (0, 0)
    assert score_texts(nothing, model).count() == 0
    row = score_texts(spark.createDataFrame([(None, "a b")], "doc_id long, text string"), model).first()
    assert row.n_tokens == 3 and row.n_known == 0 and row.base_score == 0 == row.train_tokens


def test_a_filter_in_parts_is_read_once_for_many_texts(spark, monkeypatch, texts):
    train, _ = texts
    model = fit_language_model(spark.createDataFrame([(t,) for t in train], "text string"), part_bytes=3000)
    monkeypatch.setattr(language_model, "GROUP_TOKENS", 100)
    loads, load = [], language_model._load_regions
    monkeypatch.setattr(language_model, "_load_regions", lambda *part: loads.append(part) or load(*part))
    ids = pa.array(range(len(train)))
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(train)], ["row", "doc_id", "text"])
    found = list(language_model._look_up(model, 20.0, None)(iter([batch])))
    assert len(found) > 1 and sum(part.num_rows for part in found) == len(train)
    assert len(loads) == len(model.parts) > 3
