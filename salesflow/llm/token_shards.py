"""Token ids in binary shards with constant-time access by document.

A shard holds the documents of one range of ids in two files:

* ``<name>.ids``: the token ids of its documents one after the other, in ascending
  order of document id, as little-endian unsigned integers of 2 bytes (4 if the
  vocabulary needs them);
* ``<name>.index.npz``: where each document starts, and a minimal perfect hash
  index from document id to its row.

``manifest`` is a Parquet table with one row per shard. Only files that it names
belong to the data: a task that runs twice leaves unnamed files, never damaged ones.
"""

from __future__ import annotations

import functools
import io
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.key_index import KeyIndex
from salesflow.llm.texts import text_bytes

#: Words that each Python worker keeps with their ids, some 25 bytes each.
REMEMBERED_WORDS = 500_000
REMEMBERED_BYTES = 64
#: Punctuation that may close a word.
CLOSING = ".,;:!?%*#&$"
#: What keeps a word's upper case: marks that could join a letter, or the start of a special token.
CASED = r"[\x{300}-\x{37f}]|<\|"
#: Words encoded in one line, and bytes of text whose words are looked up together.
LINE_WORDS = 100
GROUP_BYTES = 8_000_000
#: Token ids of a shard that are read at a time, unless one document has more.
READ_TOKENS = 4_000_000
MANIFEST = ("shard int, name string, width int, n_docs long, n_keys long, n_tokens long, "
            "first_key long, last_key long")


def _plain(words: pa.Array) -> pa.Array:
    """Words in lower case and with closing punctuation apart, so that fewer differ."""
    words = pc.if_else(pc.match_substring_regex(words, CASED), words, pc.ascii_lower(words))
    return pc.replace_substring_regex(words, f"([A-Za-z0-9])([{CLOSING}]+)$", r"\1 \2")


def _by_word(texts: pa.Array, ids_of: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """The ids of all words of each text, one after the other; ``ids_of`` gets each different word once."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids_of(words.dictionary).take(words.indices)), b"")


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The tokenizer, the bytes of an id, and whether it takes lower-case words and closing punctuation one by one."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return tokenizer, width, ids(f" To \n be7{CLOSING}") == ids("to") + ids("be7") + ids(CLOSING)


class _WordIds:
    """Words with their token ids, encoded when first asked for.

    Both are Arrow columns, which take a small part of the memory of as many Python
    objects: the table stays in its worker while that runs other jobs.
    """

    def __init__(self, path: str):
        self.tokenizer, self.width, self.by_word = _tokenizer(path)
        self.clear()

    def __len__(self) -> int:
        return len(self.words)

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.words.to_pylist())

    def clear(self) -> None:
        self.words = self.ids = pa.array([], pa.binary())

    def encode(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, f"<u{self.width}").tobytes()

    def learn(self, words: list[bytes]) -> None:
        """Encode unknown words in lines of many, which costs half as much as one by one.

        A token belongs to the word in which it starts.
        """
        unknown = [word for word in words if len(word) <= REMEMBERED_BYTES]
        ids, ends, size = [], [np.zeros(1, np.int32)], 0
        for at in range(0, len(unknown), LINE_WORDS):
            texts = [word.decode("utf-8", "replace") for word in unknown[at : at + LINE_WORDS]]
            encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            cuts = np.searchsorted([start for start, _ in encoded.offsets], np.cumsum([len(text) + 1 for text in texts]))
            ids.append(np.array(encoded.ids, f"<u{self.width}").tobytes())
            ends.append((size + cuts * self.width).astype(np.int32))
            size += len(ids[-1])
        buffers = [None, pa.py_buffer(np.concatenate(ends)), pa.py_buffer(b"".join(ids))]
        self.words = pa.concat_arrays([self.words, pa.array(unknown, pa.binary())])
        self.ids = pa.concat_arrays([self.ids, pa.Array.from_buffers(pa.binary(), len(unknown), buffers)])

    def of_words(self, words: pa.Array) -> pa.Array:
        """The ids of each of some different words."""
        words, before = words.cast(pa.binary()), len(self)
        at = pc.index_in(words, self.words)
        self.learn(words.filter(at.is_null()).to_pylist())
        ids = self.ids.take(pc.coalesce(at, pc.add(pc.index_in(words, self.words.slice(before)), before)))
        if ids.null_count:  # words too long to keep
            ids = pc.replace_with_mask(ids, ids.is_null(), pa.array([*map(self.encode, words.filter(ids.is_null()).to_pylist())], pa.binary()))
        if len(self) > REMEMBERED_WORDS:  # the words in use now are the likeliest to come again
            short = pc.less_equal(pc.binary_length(words), REMEMBERED_BYTES)
            self.words, self.ids = words.filter(short), ids.filter(short)
        return ids

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """A tokenizer that drops white space gives a text the ids of its words, most of which are known."""
        if not self.by_word:
            return pa.array([*map(self.encode, text_bytes(texts))], pa.binary())
        texts = texts.cast(options=pc.CastOptions(pa.string(), allow_invalid_utf8=True)).fill_null("")
        return _by_word(texts, lambda words: _by_word(_plain(words), self.of_words))


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in groups of some ``GROUP_BYTES`` of text."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [*np.unique(ends // GROUP_BYTES, return_index=True)[1].tolist(), len(batch)]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


@functools.lru_cache(maxsize=1)
def _known_words(path: str) -> _WordIds:
    """The word table of this worker, which later tasks find filled."""
    return _WordIds(path)


def _open(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(folder)


def _write_shards(folder: str, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Writes the sorted documents of one task as a shard."""
    files, root = _open(folder)
    files.create_dir(root, recursive=True)
    name, shard, keys, sizes, nulls = uuid.uuid4().hex, None, [], [], 0
    with files.open_output_stream(f"{root}/{name}.ids") as out:
        for batch in batches:
            shard = batch.column(0)[0].as_py() if len(batch) else shard
            nulls += batch.column(1).null_count
            keys.append(batch.column(1).drop_null().to_numpy(zero_copy_only=False))
            for ids in batch.column(2):
                data = ids.as_buffer()
                sizes.append(data.size // width)
                out.write(data)
    if shard is None:
        return
    keys = np.concatenate(keys).astype(np.int64)
    distinct, first = np.unique(keys, return_index=True)
    index = KeyIndex.build(distinct, first + nulls)  # rows without a key come first
    starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    packed = io.BytesIO()
    np.savez(packed, starts=starts, keys=keys, **index.arrays)
    with files.open_output_stream(f"{root}/{name}.index.npz") as out:
        out.write(packed.getvalue())
    row = [shard, name, width, len(sizes), len(distinct), int(starts[-1]), *((int(keys[0]), int(keys[-1])) if len(keys) else (None, None))]
    names = [part.split()[0] for part in MANIFEST.split(", ")]
    yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema=pa.schema(
        [(n, t) for n, t in zip(names, [pa.int32(), pa.string(), pa.int32(), *[pa.int64()] * 5])]))


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, shards: int | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` and write the ids to a new ``folder``.

    ``folder`` is a URI or path that all executors share, ``tokenizer`` a tokenizers
    JSON file that they can read. There is a shard for each range of ids that has
    documents, ``shards`` at most (by default as many as shuffle partitions). A null
    text counts as empty and gives the end id alone. Rows with the same id stay side
    by side, ordered by their token ids; the index leads to the first. Rows without
    an id come first of all and cannot be looked up.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    cuts = rows.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else []
    cuts = np.unique(np.array(cuts, np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_words(tokenizer)
        end = np.array([end_id], f"<u{known.width}").tobytes()
        for group in (group for batch in batches for group in _groups(batch)):
            keys = group.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            ids = pc.binary_join_element_wise(known.of_texts(group.column(1)), end, b"")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(cuts, keys), pa.int32()), group.column(0), ids],
                ["shard", "doc_id", "ids"],
            )
            # the worker stays for other jobs, which need the memory that Arrow would keep
            pa.default_memory_pool().release_unused()

    width = _tokenizer(tokenizer)[1]
    encoded = rows.mapInArrow(encode, "shard int, doc_id long, ids binary")
    placed = encoded.repartitionById(len(cuts) + 1, F.col("shard")).sortWithinPartitions(F.asc_nulls_first("doc_id"), "ids")
    placed.mapInArrow(lambda batches: _write_shards(folder, width, batches), MANIFEST).write.parquet(f"{folder}/manifest")


class Shard:
    """One shard, opened for reading."""

    def __init__(self, folder: str, name: str, width: int):
        self.files, self.root = _open(folder)
        self.name, self.width = name, width
        with self.files.open_input_file(f"{self.root}/{name}.index.npz") as file:
            arrays = dict(np.load(io.BytesIO(file.read())))
        self.starts, self.keys, self.index = arrays.pop("starts"), arrays.pop("keys"), KeyIndex(arrays)

    def read(self, first: int, last: int) -> np.ndarray:
        """Token ids of rows ``first`` to ``last``, the last excluded."""
        start, end = (int(self.starts[i]) * self.width for i in (first, last))
        with self.files.open_input_file(f"{self.root}/{self.name}.ids") as file:
            return np.frombuffer(file.read_at(end - start, start), f"<u{self.width}")

    def ids_of(self, key: int) -> np.ndarray | None:
        """Token ids of one document; None if it is not in this shard."""
        row = int(self.index.find(np.array([key]))[0])
        return None if row < 0 else self.read(row, row + 1)


@functools.lru_cache(maxsize=4)
def _opened(folder: str, name: str, width: int) -> Shard:
    """Shards last read, with their indexes; their names are never used again for other rows."""
    return Shard(folder, name, width)


def document_ids(spark: SparkSession, folder: str, key: int) -> np.ndarray | None:
    """Token ids of one document: one manifest row, one look-up, one read. None if it is unknown.

    The first look-up in a shard reads its index, which the next ones find opened.
    """
    row = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").where(F.lit(key).between(F.col("first_key"), F.col("last_key"))).first()
    return row and _opened(folder, row["name"], row["width"]).ids_of(key)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, shard`` for each document in the files.

    ``start`` counts the ids of all documents before it, over all shards, and
    ``ids_crc32`` is taken over its ids as little-endian unsigned 32-bit integers.
    Rows are found through the index, which proves every key's entry on the way.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # one row per shard
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = manifest.select("shard", "name", "width", before.alias("base"))
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(folder, row["name"], row["width"])
                starts, keys = shard.starts, shard.keys
                nulls, total = len(starts) - 1 - len(keys), len(starts) - 1
                # the index gives the first row of a key; its other rows follow
                repeats = np.arange(len(keys)) - np.searchsorted(keys, keys)
                rows = np.concatenate([np.arange(nulls), shard.index.find(keys) + repeats]).astype(np.int64)
                if not np.array_equal(rows, np.arange(total)):
                    raise ValueError(f"the index of {row['name']} does not fit its keys")
                ids = pa.array([None] * nulls + keys.tolist(), pa.int64())
                first = 0
                while first < total:
                    last = max(first + 1, int(np.searchsorted(starts, starts[first] + READ_TOKENS, "right")) - 1)
                    data = memoryview(shard.read(first, last).astype("<u4").tobytes())
                    place = (starts[first : last + 1] - starts[first]) * 4
                    sums = [zlib.crc32(data[a:b]) for a, b in zip(place[:-1].tolist(), place[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [ids[first:last], pa.array(starts[first:last] + row["base"]), pa.array(np.diff(starts[first : last + 1])),
                         pa.array(sums, pa.int64()), pa.array(np.full(last - first, row["shard"], np.int32))],
                        ["doc_id", "start", "n_tokens", "ids_crc32", "shard"],
                    )
                    first = last

    return placed.repartitionById(tasks, F.col("shard")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, shard int"
    )
