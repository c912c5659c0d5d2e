"""SimHash near-duplicates, found with Golay codes.

The perfect binary Golay code puts every 23-bit word within three bits of exactly
one codeword. A word gets as keys the codewords within four bits of it, one or six
of them. Two words that differ in two bits or fewer both lie within one bit of some
word between them, so they share the codeword nearest to that one: a key in common
survives two errors without trying any bit flips.

A 64-bit fingerprint is cut into three segments. Of two errors, at least one
segment gets none, so a link is met under (that segment as it is, a Golay key of
the next one). Fingerprints that share such a key with another are candidates.
They are verified without forming the pairs of a key, whose number would grow with
the square of a group of near copies: each candidate names itself and the 64
fingerprints one bit away as meeting points. All that meet at one point are at most
65 and differ in two bits at most, and any two that do so meet somewhere. So one
chain of links per meeting point keeps every connection, and the work grows with the
number of distinct fingerprints whatever the size of a group.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.texts import text_bytes
from salesflow.operators.components import linked_components
from salesflow.session import written

#: Generator x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the Golay code of length 23.
GENERATOR = 0b110001110101
#: (lowest bit, length) of the segments of a fingerprint.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
MAX_BITS = 2
HASH_SEED = 42
#: Shingles of a text whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """A bit is 1 if it is set in over half the XXH64 values of the text's word shingles.

    A-Z count as lower case, words are split at ASCII white space and repeated
    shingles count each time. A text with fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        size = min(BLOCK, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), HASH_SEED) for _ in range(size)), np.uint64, size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > total))


def _remainder(word: int) -> int:
    for shift in range(11, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= GENERATOR << shift
    return word


@functools.lru_cache(maxsize=1)
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 23 single bits; by remainder, the errors that lead to the codewords within four bits."""
    bits = [_remainder(1 << i) for i in range(23)]
    errors: dict[int, list[int]] = {}
    for weight in range(5):
        for places in combinations(range(23), weight):
            rest = error = 0
            for i in places:
                rest ^= bits[i]
                error |= 1 << i
            errors.setdefault(rest, []).append(error)
    # six keys or one; one is repeated to fill its row and dropped later
    return np.array(bits), np.array([(errors[r] * 6)[:6] for r in range(2048)], np.int64)


def golay_keys(words: np.ndarray) -> np.ndarray:
    """For 23-bit words, the 12-bit indices of the codewords within four bits: six columns, the first repeated if alone."""
    bits, errors = _decoder()
    rest = np.zeros(len(words), np.int64)
    for i in range(23):
        rest ^= np.where(words >> i & 1, bits[i], 0)
    return (words[:, None] ^ errors[rest]) >> 11


def _segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        segments = [prints >> low & (1 << size) - 1 for low, size in SEGMENTS]
        for i, exact in enumerate(segments):
            near = golay_keys(segments[(i + 1) % len(segments)])
            new = np.ones(near.shape, bool)
            new[:, 1:] = near[:, 1:] != near[:, :1]
            keys = (exact[:, None] << 14) | (near << 2) | i
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new]), pa.array(np.broadcast_to(prints[:, None], near.shape)[new])], ["key", "print"]
            )


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """``a, b``: links that connect all fingerprints differing in two bits or fewer.

    ``prints`` has one column ``print`` of distinct longs. Linked fingerprints are
    connected through these rows, though not each pair has a row of its own.
    """
    keyed = prints.mapInArrow(_segment_keys, "key long, print long")
    # a key with two different fingerprints: its least and greatest differ
    shared = keyed.groupBy("key").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low < high")
    candidates = written(keyed.join(shared, "key", "left_semi").select("print").distinct(), "fingerprint-candidates")
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    met = candidates.select("print", F.explode(flips).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("point")
    )
    groups = met.groupBy("point").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    links = groups.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
    return links.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).distinct()


def _grouped(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_hash, print, component, component_id`` for every row; ``component`` tells groups apart that have no id."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(values.view(np.int64))], ["doc_id", "text_hash", "print"])

    marked = written(rows.mapInArrow(prints, f"doc_id {kind}, text_hash long, print long"), "fingerprints")
    classes = written(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    linked = linked_components(fingerprint_links(classes.select("print"))).withColumnRenamed("node", "print")
    # one row per linked fingerprint; all others are components of their own
    lowest = (
        linked.join(classes, "print").groupBy("component").agg(F.min("first_id").alias("component_id"))
        .join(linked, "component").select("print", "component", "component_id")
    )
    of_print = classes.join(lowest, "print", "left").select(
        "print", F.coalesce("component", "print").alias("component"), F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(of_print, "print")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is written as 16 hex digits. Documents are linked if their
    fingerprints differ in at most two bits; ``component_id`` is the smallest id
    reachable over links, the document's own included. Null, empty and blank
    texts share fingerprint 0. Rows with a null id take part and get the smallest
    id of their component, null if it has none. Repeated rows each give a row.
    """
    return _grouped(docs, shingle_words, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_each_group(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate group does.

    The document with the smallest id stays, once if its row is repeated. Rows with a
    null id come after all others, and texts that share an id are told apart, so every
    group keeps one document.
    """
    groups = _grouped(docs, shingle_words, id_col, text_col).groupBy("component")
    first = groups.agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_kept"), F.col("first.text_hash").alias("_kept_hash"))
    hashed = docs.withColumn("_text_hash", F.xxhash64(text_col))
    kept = hashed.join(first, hashed[id_col].eqNullSafe(first["_kept"]) & (hashed["_text_hash"] == first["_kept_hash"]), "left_semi")
    return kept.dropDuplicates([id_col, "_text_hash"]).drop("_text_hash")
