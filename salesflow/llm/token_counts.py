"""Token counts: greedy word-piece lengths from one pass over the bytes of a word.

A trie of the vocabulary gets failure links. When a word leaves the trie at some
node, the link leads to the node of what remains after the longest pieces have
been taken off, and a number kept beside the link says how many those were. So a
word's count takes time linear in its length and no piece is ever built.
"""

from __future__ import annotations

import functools
import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.texts import text_bytes

#: Words kept with their counts in each Python worker before the table starts anew.
REMEMBERED_WORDS = 300_000
#: Longer words are counted each time, so that the table stays small.
REMEMBERED_BYTES = 64


class PieceCounter:
    """Counts the pieces that greedy longest-match splitting takes for a string.

    A string that the pieces cannot spell counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.step: dict[int, int] = {}  # node * 256 + byte -> node
        ends = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                node = self.step.setdefault(node << 8 | byte, len(ends))
                ends.setdefault(node, False)
            ends[node] = bool(piece)
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, node in self.step.items():
            children.setdefault(edge >> 8, []).append((edge & 255, node))
        self.link = [-1] * len(ends)  # -1: nothing can be taken off here
        self.popped = [0] * len(ends)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children.get(parent, ()):
                queue.append(node)
                if ends[node]:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                rest, taken = self.link[parent], self.popped[parent]
                while rest >= 0 and rest << 8 | byte not in self.step:
                    taken += self.popped[rest]
                    rest = self.link[rest]
                if rest >= 0:
                    self.link[node], self.popped[node] = self.step[rest << 8 | byte], taken

    def count(self, string: bytes) -> int:
        step, link, popped = self.step, self.link, self.popped
        node = total = 0
        for byte in string:
            while (following := step.get(node << 8 | byte)) is None:
                if link[node] < 0:
                    return 1
                total += popped[node]
                node = link[node]
            node = following
        while node:
            if link[node] < 0:
                return 1
            total += popped[node]
            node = link[node]
        return total


def byte_level_pieces(path: str) -> list[bytes]:
    """The vocabulary of a byte-level tokenizer file (tokenizers JSON) as byte strings.

    Such files write each byte as one printable character: printable Latin-1
    characters stand for themselves, the other bytes follow from code point 256.
    A piece that begins a word begins with a space.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return [bytes(byte_of[c] for c in piece) for piece in vocabulary if all(c in byte_of for c in piece)]


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(byte_level_pieces(path))


class _WordCounts(dict):
    """Piece counts by word, worked out when first asked for."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        count = self.counter.count(b" " + word)
        if len(word) <= REMEMBERED_BYTES:
            self[word] = count
        return count


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words long, n_tokens long`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space; each is split
    greedily into the longest pieces of the ``vocabulary`` file, which every
    executor must be able to read. A null or empty text has no words and no
    tokens. Every row gives one row, repeated rows and null ids included; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _WordCounts(_counter(vocabulary))
        for batch in batches:
            words, tokens = [], []
            for text in text_bytes(batch.column(1)):
                split = text.split()
                words.append(len(split))
                tokens.append(sum(map(counts.__getitem__, split)))
                if len(counts) > REMEMBERED_WORDS:
                    counts.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
