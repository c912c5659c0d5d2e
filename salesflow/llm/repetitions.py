"""Periodic runs: stretches of words that repeat themselves several times in a row.

A square is a block of words followed at once by its copy. Squares are caught on dyadic
blocks: of every size 1, 2, 4, … each completed block of a text gets a catcher, which
compares it with what is appended after it, at the distances between about two and four
times the block's size. Any square holds such a block in its first half, so one of its
catchers sees the copy. A caught copy is followed word by word in both directions; all
squares of one period that follow on each other are then one run.

Suffixes are compared through hashes of their dyadic blocks, so a comparison of any
length takes a few steps, and numpy advances the catchers of one block size together for
all texts of a batch. Work is proportional to n log n for n words, however they repeat.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.texts import text_bytes

#: Words whose catchers advance together, unless one text has more.
GROUP_WORDS = 100_000
RUN = "struct<start: long, length: long, period: long>"


def _block_hashes(words: np.ndarray, levels: int) -> list[np.ndarray]:
    """Entry ``i`` of level ``k`` stands for the words ``i`` to ``i + 2**k - 1``."""
    odd, spread = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)
    hashes = [(words.astype(np.uint64) + np.uint64(1)) * odd]
    for level in range(levels):
        after = np.zeros_like(hashes[-1])
        after[: -(1 << level) or None] = hashes[-1][1 << level :]
        mixed = (hashes[-1] ^ (hashes[-1] >> spread)) * odd + after
        hashes.append((mixed ^ (mixed >> spread)) * odd)
    return hashes


def _same_stretch(hashes: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far around ``at`` words equal those ``period`` later: first such word and end."""
    first, end = at.copy(), at.copy()
    for level in range(len(hashes) - 1, -1, -1):
        size, block = 1 << level, hashes[level]
        # two blocks of one size may follow each other, as the longest stretch can exceed twice the largest block
        for _ in range(2):
            end += size * (block[end] == block[end + period])
            before = np.maximum(first - size, 0)
            first -= size * ((first >= size) & (block[before] == block[before + period]))
    return first, end


def find_runs(words: np.ndarray, longest: int, exponent: int = 2) -> np.ndarray:
    """Runs of at least ``exponent`` (2 or more) periods: rows of start, end and smallest period.

    ``words`` are numbers. Texts may follow one another in it if a number that occurs
    nowhere else closes each of them, the last one too; ``longest`` is the length of the longest.
    """
    most = longest // exponent  # no period is longer
    hashes = _block_hashes(words, max(1, int(longest).bit_length()))
    runs, reach = np.empty((0, 3), np.int64), None
    size = 1
    while 2 * size - 1 <= most:
        block = hashes[size.bit_length() - 1]
        ahead = sliding_window_view(np.append(block, np.zeros(4 * size, np.uint64)), 2 * size)[2 * size - 1 :: size]
        caught, later = np.nonzero(ahead[: len(block[::size])] == block[::size, None])
        at, period = caught * size, later + 2 * size - 1
        if reach is not None:  # inside a run of a short period, longer distances only repeat it
            new = reach[at] < at + period + size
            at, period = at[new], period[new]
        if len(at):
            first, end = _same_stretch(hashes, at, period)
            square = end - first >= period * (exponent - 1)
            caught_runs = np.stack([first, end + period, period], axis=1)[square]
            runs = np.unique(np.concatenate([runs, caught_runs]), axis=0)
        size *= 2
        short = runs[runs[:, 2] <= size]
        if len(short):
            reach = np.zeros(len(words), np.int64)
            np.maximum.at(reach, short[:, 0], short[:, 1])
            reach = np.maximum.accumulate(reach)
    if len(runs):  # sorted by start, end and period: the first of a stretch has its smallest period
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))]
    return runs


def text_runs(texts: list[list[bytes]], length: int = 6, exponent: int = 4) -> list[np.ndarray]:
    """Runs of each text, given as words: rows of start, length and period, by start, then period."""
    found = [np.empty((0, 3), np.int64)] * len(texts)
    by_length = sorted((i for i in range(len(texts)) if len(texts[i]) >= length), key=lambda i: len(texts[i]))
    while by_length:
        group, total = [], 0
        while by_length and (not group or total + len(texts[by_length[-1]]) <= GROUP_WORDS):
            group.append(by_length.pop())
            total += len(texts[group[-1]]) + 1
        numbers = defaultdict(itertools.count(len(group)).__next__)  # smaller numbers close the texts
        words = np.empty(total, np.int64)
        starts = np.cumsum([0] + [len(texts[i]) + 1 for i in group])
        for place, i in enumerate(group):
            words[starts[place] : starts[place + 1] - 1] = np.fromiter(map(numbers.__getitem__, texts[i]), np.int64, len(texts[i]))
            words[starts[place + 1] - 1] = place
        runs = find_runs(words, len(texts[group[0]]), exponent)
        runs = runs[runs[:, 1] - runs[:, 0] >= length]
        of_text = np.searchsorted(starts, runs[:, 0], "right") - 1
        rows = np.stack([runs[:, 0] - starts[of_text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
        order = np.lexsort((rows[:, 2], rows[:, 0], of_text))
        cuts = np.searchsorted(of_text[order], np.arange(len(group) + 1))
        for place in np.flatnonzero(np.diff(cuts)):
            found[group[place]] = rows[order[cuts[place] : cuts[place + 1]]]
    return found


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that are in no run after its first period."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]


def repeated_runs(
    docs: DataFrame, length: int = 6, exponent: int = 4, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists each stretch of at least ``length`` words and ``exponent`` (2 or more)
    periods that no neighbouring word extends, as ``start, length, period`` in words from 0,
    with its smallest period, sorted by start, then period. ``collapsed`` is the text with
    every run cut to its first period and its words joined by one space. Words are runs of
    characters other than ASCII white space. A null or empty text has no runs and collapses
    to an empty one. Every row gives one row, repeated rows and null ids included; other
    columns are ignored.
    """
    if exponent < 2:
        raise ValueError("a run has at least two periods")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.split() for text in text_bytes(batch.column(1))]
            runs = text_runs(texts, length, exponent)
            parts = np.concatenate([np.empty((0, 3), np.int64), *runs])
            offsets = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            listed = pa.StructArray.from_arrays([pa.array(parts[:, i]) for i in range(3)], ["start", "length", "period"])
            collapsed = [b" ".join(_without_repeats(words, found)) for words, found in zip(texts, runs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([*map(len, texts)], pa.int64()), pa.ListArray.from_arrays(offsets, listed),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, n_words long, runs array<{RUN}>, collapsed string")


def longest_run_digest(found: DataFrame) -> DataFrame:
    """Per text of ``repeated_runs``: its number of runs, the longest of them and digests of all results.

    Of equally long runs the one that starts first counts, then the one of the smaller period.
    """
    order = "array_sort(runs, (a, b) -> CASE WHEN a.length <> b.length THEN sign(b.length - a.length) ELSE sign(a.start - b.start) * 2 + sign(a.period - b.period) END :: int)"
    longest = F.try_element_at(F.expr(order), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
