"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

import pytest

from salesflow.llm import repetitions
from salesflow.llm.repetitions import longest_run_digest, repeated_runs, text_runs


def runs_by_trial(words: list, length: int, exponent: int) -> list[tuple]:
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end + period - start
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + size - p)) for p in range(1, period))
            if end > start and size >= max(length, exponent * period) and not shorter:
                found.append((start, size, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("length, exponent", [(6, 4), (2, 2), (5, 3)])
def test_runs_of_random_texts(monkeypatch, length, exponent):
    monkeypatch.setattr(repetitions, "GROUP_WORDS", 250)
    rng = random.Random(exponent)
    for _ in range(250):
        texts = []
        for _ in range(rng.randint(1, 6)):
            words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 70))]
            at, period = rng.randint(0, len(words)), rng.randint(1, 12)
            if at + period < len(words):  # periodic from some word on
                words = words[:at] + (words[at : at + period] * len(words))[: len(words) - at]
            texts.append(words)
        got = [[tuple(run) for run in found.tolist()] for found in text_runs(texts, length, exponent)]
        assert got == [runs_by_trial(words, length, exponent) for words in texts]


def test_long_texts_take_long_periods():
    unit = [b"%d" % i for i in range(3000)]
    texts = [[b"x"] + unit * 5 + [b"y"], [b"same"] * 50_000]
    assert [found.tolist() for found in text_runs(texts)] == [[[1, 15_000, 3000]], [[0, 50_000, 1]]]


def test_rows_and_digest(spark):
    # made-up texts; the last row repeats another, and a column clashes with a result
    texts = [(1, "a b a b  a\nb a b c"), (2, None), (None, ""), (3, "ä b " * 3), (1, "a b a b  a\nb a b c")]
    docs = spark.createDataFrame([(*row, 7) for row in texts], "doc_id long, text string, runs int")
    found = {row.doc_id: row for row in repeated_runs(docs).collect()}
    assert [tuple(run) for run in found[1].runs] == [(0, 8, 2)] and found[1].collapsed == "a b c" and found[1].n_words == 9
    assert found[2].runs == [] == found[None].runs and found[2].collapsed == ""
    assert found[3].collapsed == "ä b ä b ä b"
    digest = longest_run_digest(repeated_runs(docs)).collect()
    assert len(digest) == 5
    rows = {row.doc_id: row for row in digest}
    assert rows[1][1:6] == (1, 0, 8, 2, 4000) and rows[2][1:6] == (0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_of_equal_runs_the_first_is_reported(spark):
    docs = spark.createDataFrame([(1, "b b b b b b x a a a a a a")], "doc_id long, text string")
    assert longest_run_digest(repeated_runs(docs)).first()[1:5] == (2, 0, 6, 1)
    assert repeated_runs(docs.limit(0)).count() == 0
