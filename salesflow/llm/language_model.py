"""Scores texts with a word-pair model whose counts live in a log-frequency Bloom filter.

A count c is kept as its level on a logarithmic scale, 1 + floor(log c). A Bloom filter
holds the key of a word or a pair of words once for each level up to its own. Asking for
level 1, 2, … until one is missing gives the level back, at some ten bits for each entry
and whatever the words' length. A pair that is missing may be found by mistake at level 1,
once in 64, and at each further level again only once in 64.

Spark counts and builds the filter in 65,536 regions, so that no task holds more than a
share of it. It grows with the training texts. As long as it is smaller than a limit it
is broadcast to the workers; a larger one stays in the shared folder, and each task goes
through it part by part, with the pairs of millions of tokens at once. Exact word
counts are needed for the plain word score: the frequent words, whose number is bounded,
are broadcast, and the counts of the others are joined to the texts that hold them.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as arrow_data
import xxhash
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.texts import text_bytes
from salesflow.session import new_work_dir, written

#: Ratio of the counts of neighbouring levels.
STEP = 1.5
#: Bits set for each level of an entry, and bits that the filter has for each of them.
HASHES, ROOM = 6, 8.7
SLOTS = 1 << 16
#: Words that make up less than one in this many tokens are rare; so there are fewer frequent ones.
FREQUENT = 1 << 18
#: Tokens handled together, and pairs counted before they leave a task.
GROUP_TOKENS, PAIR_BUFFER = 200_000, 2_000_000
#: Words kept with their keys in a task before its table starts anew.
REMEMBERED_WORDS = 500_000
#: Tokens that a task holds before it goes through a filter in parts once, and parts that fill the room of a whole one.
HELD_TOKENS, PARTS = 8_000_000, 4
#: Closes every text; no word holds a space.
END = b" "

_ODD, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HOME, _LOW = np.uint64(0xFFF << 52), np.uint64(0xFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _SECOND
    return x ^ (x >> np.uint64(29))


def _keys(history: np.ndarray, word: np.ndarray | None = None) -> np.ndarray:
    """Keys of words (odd) or of pairs (even). The first 12 bits are those of the history, the first 16 name the region."""
    mixed = _mixed(history * _ODD + (word if word is not None else np.uint64(0)))
    return (history & _HOME) | (mixed >> np.uint64(12)) & ~np.uint64(1) | np.uint64(word is None)


def levels_of(counts: np.ndarray) -> np.ndarray:
    return (np.floor(np.log(counts) / np.log(STEP) + 1e-9) + 1).astype(np.int64)


def _mean_counts() -> np.ndarray:
    """The count that stands for each level: the middle of the whole numbers it holds; 0 for level 0."""
    edges = np.ceil(STEP ** np.arange(110) - 1e-9)
    return np.concatenate([[0], np.maximum(edges[:-1], (edges[:-1] + edges[1:] - 1) / 2)])


MEAN_COUNTS = _mean_counts()


def _halves(keys: np.ndarray, level: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of 32 bits for one level of each key."""
    mixed = _mixed(keys + np.asarray(level, np.uint64) * _ODD)
    return mixed & _LOW, mixed >> np.uint64(32) | np.uint64(1)


def _place(halves: tuple[np.ndarray, np.ndarray], i: int, size: np.ndarray) -> np.ndarray:
    """The ``i``-th bit that stands for them in a region of this size."""
    return ((halves[0] + np.uint64(i) * halves[1] & _LOW) * size) >> np.uint64(32)


class FrequencyFilter:
    """Regions of the filter, each a row of bits."""

    def __init__(self, slots: list[int], regions: list[bytes]):
        self.sizes, self.starts = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.uint64)
        lengths = np.array([len(region) * 8 for region in regions], np.uint64)
        self.sizes[slots] = lengths
        self.starts[slots] = np.cumsum(lengths) - lengths
        self.bits = np.frombuffer(b"".join(regions) or b"\0", np.uint8)

    @staticmethod
    def region(keys: np.ndarray, counts: np.ndarray) -> bytes:
        """The bits of one region, sized for its entries."""
        levels = levels_of(counts)
        bits = np.zeros(int(levels.sum() * ROOM) // 8 * 8 + 64, bool)
        repeated = np.repeat(keys, levels)
        level = np.arange(len(repeated)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
        halves = _halves(repeated, level)
        for i in range(HASHES):
            bits[_place(halves, i, np.uint64(len(bits))).astype(np.int64)] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """About how often each key was counted; 0 for keys that were not."""
        found, slots = np.zeros(len(keys), np.int64), (keys >> np.uint64(48)).astype(np.int64)
        asked = np.flatnonzero(self.sizes[slots])
        for level in range(1, len(MEAN_COUNTS)):
            halves = _halves(keys[asked], level)
            for i in range(HASHES):  # most missing keys fail at the first bits
                place = _place(halves, i, self.sizes[slots[asked]]) + self.starts[slots[asked]]
                byte = self.bits[(place >> np.uint64(3)).astype(np.int64)]
                present = (byte >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                asked, halves = asked[present], (halves[0][present], halves[1][present])
            if not len(asked):
                break
            found[asked] = level
        return MEAN_COUNTS[found]


class _Words:
    """Numbers the words of a task and keeps their hashes."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.numbers = defaultdict(itertools.count().__next__)
        self.hashes = np.empty(0, np.uint64)

    def of_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all tokens of the texts, and where each text ends."""
        tokens, ends = [], []
        for text in texts:
            tokens += text.lower().split()
            tokens.append(END)
            ends.append(len(tokens))
        numbers = np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens))
        new = itertools.islice(self.numbers, len(self.hashes), None)
        self.hashes = np.append(self.hashes, np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64))
        return numbers, np.array(ends)


def _in_groups(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in groups of ordinary size, with the place of the first."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > 6 * GROUP_TOKENS:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def _counted(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs, several for one key at times."""
    words, totals, pairs, waiting = _Words(), np.empty(0, np.int64), [], 0

    def word_counts() -> pa.RecordBatch:
        return _counted(_keys(words.hashes), totals)

    for batch in batches:
        for _, texts in _in_groups(text_bytes(batch.column(0))):
            numbers, _ = words.of_texts(texts)
            counts = np.bincount(numbers, minlength=len(words.hashes))
            counts[: len(totals)] += totals
            totals = counts
            history = np.append(words.numbers[END], numbers[:-1])  # a text begins after an end
            pairs.append(_keys(words.hashes[history], words.hashes[numbers]))
            waiting += len(numbers)
            if waiting > PAIR_BUFFER:
                yield _counted(*np.unique(np.concatenate(pairs), return_counts=True))
                pairs, waiting = [], 0
            if len(totals) > REMEMBERED_WORDS:
                yield word_counts()
                words.clear()
                totals = np.empty(0, np.int64)
    if pairs:
        yield _counted(*np.unique(np.concatenate(pairs), return_counts=True))
    if len(totals):
        yield word_counts()


def _build_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regions of the filter from all entries of some regions; the exact word counts are passed on."""
    names, keys, counts = ["slot", "bits", "size", "key", "n"], [], []
    for batch in batches:
        some, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        keys.append(some.view(np.uint64))
        counts.append(n)
        word = some & 1 == 1
        nothing = [pa.nulls(int(word.sum()), kind) for kind in (pa.int32(), pa.binary(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*nothing, pa.array(some[word]), pa.array(n[word])], names)
    if not keys:
        return
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    slots, starts = np.unique(keys >> np.uint64(48), return_index=True)
    for slot, a, b in zip(slots.tolist(), starts, [*starts[1:], len(keys)]):
        region = FrequencyFilter.region(keys[a:b], counts[a:b])
        yield pa.RecordBatch.from_arrays(
            [pa.array([slot], pa.int32()), pa.array([region]), pa.array([len(region)]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())], names)


@dataclass
class LanguageModel:
    """A fitted model: where its filter and word counts lie, and its frequent words."""

    folder: str
    tokens: int  # of the training texts
    words: int  # different ones among them
    frequent_keys: np.ndarray  # sorted
    frequent_counts: np.ndarray
    parts: list[tuple[int, int]]  # first and last region of each part of the filter; a single one if it is small

    @property
    def rare_count(self) -> float:
        """The mean count of the words that are not frequent, one unknown word among them."""
        return (self.tokens - int(self.frequent_counts.sum())) / (self.words - len(self.frequent_keys) + 1)

    def chance(self, counts: np.ndarray | float) -> np.ndarray:
        """The plain chance of words counted so often."""
        return (counts + 0.1) / (self.tokens + 0.1 * (self.words + 1))


def _load_regions(folder: str, first: int, last: int) -> FrequencyFilter:
    files, root = arrow_fs.FileSystem.from_uri(folder)
    slot = arrow_data.field("slot")
    found = arrow_data.dataset(root, filesystem=files, format="parquet").to_table(["slot", "bits"], filter=(slot >= first) & (slot <= last))
    return FrequencyFilter(found["slot"].to_pylist(), found["bits"].to_pylist())


def fit_language_model(texts: DataFrame, text_col: str = "text", part_bytes: int = 256 << 20) -> LanguageModel:
    """Counts the words and pairs of words of all texts and puts them into a filter.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; an end
    follows the last word of each text, also of a null or empty one. No part of the filter is larger than
    ``part_bytes``, unless a single region is; a filter that needs several has smaller ones. An empty table gives a model without words.
    """
    spark = texts.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partial = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_count_tokens, "key long, n long")
    slot = F.shiftrightunsigned("key", 48)
    # the counts are added up where the regions are built
    counts = partial.repartition(tasks, slot.alias("slot")).groupBy(slot.alias("slot"), "key").agg(F.sum("n").alias("n")).select("key", "n")
    folder = new_work_dir(spark, "language-model")
    form = "slot int, bits binary, size long, key long, n long"
    counts.mapInArrow(_build_regions, form).write.parquet(folder)
    stored = spark.read.schema(form).parquet(folder)
    total = stored.where("key IS NOT NULL").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = stored.where(F.col("n") >= max(1, total[0] // FREQUENT + 1)).select("key", "n").toPandas().sort_values("key")
    sizes = stored.where("slot IS NOT NULL").select("slot", "size").orderBy("slot").collect()  # at most one for each region
    most = part_bytes if sum(row["size"] for row in sizes) <= part_bytes else part_bytes // PARTS
    parts, size = [], 0
    for row in sizes:
        size += row["size"]
        if size > most or not parts:
            parts.append((row["slot"], row["slot"]))
            size = row["size"]
        parts[-1] = (parts[-1][0], row["slot"])
    parts = parts or [(0, SLOTS - 1)]
    return LanguageModel(folder, total[0], total[1], frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), parts)


def _counts_in_parts(model: LanguageModel, asked: list[np.ndarray]) -> list[np.ndarray]:
    """Counts of the keys in sorted arrays, from one part of the filter after the other."""
    found, slots = [np.zeros(len(keys)) for keys in asked], [keys >> np.uint64(48) for keys in asked]
    for first, last in model.parts:
        entries = _load_regions(model.folder, first, last)
        for keys, slot, counts in zip(asked, slots, found):
            a, b = np.searchsorted(slot, np.array([first, last + 1], np.uint64))
            counts[a:b] = entries.counts(keys[a:b])
    return found


def _look_up(model: LanguageModel, prior: float, whole):
    """Token counts and scores of each text, and its rare words, which are looked up elsewhere."""
    names = ["row", "doc_id", "n_tokens", "n_known", "base_score", "rare", "times", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        known = keys = before = np.empty(0, np.int64)
        held, waiting = [], 0

        def scored() -> Iterator[pa.RecordBatch]:
            """The held texts. A word's chance after one counted ``before`` times is smoothed by ``prior`` plain words."""
            nonlocal before
            new, place = np.unique(keys[len(before) :].view(np.uint64), return_inverse=True)
            asked = [new, *(pairs for _, pairs, _, _, _ in held)]
            counts = _counts_in_parts(model, asked) if whole is None else [whole.value.counts(some) for some in asked]
            before = np.append(before, counts[0][place])
            for (columns, _, at, numbers, starts), found in zip(held, counts[1:]):
                count, earlier = known[numbers], before[np.append(words.numbers[END], numbers[:-1])]
                plain = model.chance(np.where(count > 0, count, model.rare_count))
                chances = np.log10((np.minimum(found[at], earlier) + prior * plain) / (earlier + prior))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.add.reduceat(chances, starts))], names)

        for batch in batches:
            for first, texts in _in_groups(text_bytes(batch.column(2))):
                if len(words.hashes) > REMEMBERED_WORDS:
                    if held:
                        yield from scored()
                    held, waiting = [], 0
                    words.clear()
                    known = keys = before = np.empty(0, np.int64)
                numbers, ends = words.of_texts(texts)
                new = _keys(words.hashes[len(keys) :]).view(np.int64)
                at = np.searchsorted(model.frequent_keys, new)
                at[at == len(model.frequent_keys)] = 0
                frequent = model.frequent_keys[at] == new if len(model.frequent_keys) else np.zeros(len(new), bool)
                known = np.append(known, np.where(frequent, model.frequent_counts[at] if len(model.frequent_keys) else 0, 0))
                keys = np.append(keys, new)

                count = known[numbers]
                starts = np.append(0, ends[:-1])
                text_of = np.repeat(np.arange(len(texts)), np.diff(np.append(0, ends)))
                sums = np.add.reduceat(np.where(count > 0, np.log10(model.chance(count)), 0), starts)
                # rare words, once for each text
                rare = np.flatnonzero(count == 0)
                order = rare[np.lexsort((keys[numbers[rare]], text_of[rare]))]
                rare_key, rare_text = keys[numbers[order]], text_of[order]
                firsts = np.flatnonzero(np.append(True, (rare_key[1:] != rare_key[:-1]) | (rare_text[1:] != rare_text[:-1]))[: len(order)])
                cuts = pa.array(np.searchsorted(rare_text[firsts], np.arange(len(texts) + 1)).astype(np.int32))
                times = np.diff(np.append(firsts, len(order)))

                # pairs that repeat are looked up once: the frequent ones take the most probes
                history = np.append(words.numbers[END], numbers[:-1])
                pairs, at = np.unique(_keys(words.hashes[history], words.hashes[numbers]), return_inverse=True)
                rows = batch.slice(first, len(texts))
                columns = [
                    rows.column(0), rows.column(1), pa.array(np.diff(np.append(0, ends))), pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)),
                    pa.array(sums), pa.ListArray.from_arrays(cuts, pa.array(rare_key[firsts])), pa.ListArray.from_arrays(cuts, pa.array(times))]
                held.append((columns, pairs, at.astype(np.int32), numbers.astype(np.int32), starts))
                waiting += len(numbers)
                if whole is not None or waiting > HELD_TOKENS:
                    yield from scored()
                    held, waiting = [], 0
        if held:
            yield from scored()

    return run


def score_texts(docs: DataFrame, model: LanguageModel, prior: float = 20.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``score`` is log10 of the text's probability under the model, its end included. A word's chance
    after another comes from how often the pair was counted, smoothed by ``prior`` further words
    drawn without regard to what comes before. ``base_score`` is that of words drawn so alone, from
    exact counts; ``n_known`` counts the tokens that the training texts hold, of ``n_tokens``.

    A null or empty text has its end alone. Repeated rows and null ids are kept, other columns
    are ignored.
    """
    spark = docs.sparkSession
    # a single part is below the limit that the model was fitted with
    whole = spark.sparkContext.broadcast(_load_regions(model.folder, *model.parts[0])) if len(model.parts) == 1 else None
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    form = (f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, "
            "rare array<long>, times array<long>, score double")
    found = written(rows.mapInArrow(_look_up(model, prior, whole), form), "scored-texts")

    counts = spark.read.schema("key long, n long").parquet(model.folder).where("key IS NOT NULL")
    rare = found.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("key"), F.col("r.times").alias("times"))
    n = F.coalesce("n", F.lit(0))
    chance = (n + 0.1) / (model.tokens + 0.1 * (model.words + 1))
    sums = rare.join(counts, "key", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(chance)).alias("rare_score"), F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    result = found.join(sums, "row", "left")
    return result.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")
