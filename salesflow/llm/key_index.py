"""A minimal perfect hash index over 64-bit keys, held in a few numpy arrays.

Keys are hashed into a bit table; those that get a place of their own keep it and
the others move on to a next, smaller table, until none is left. The number of set
bits before a key's bit is its slot, so n keys fill exactly n slots. Each slot keeps
a row number and a fingerprint of its key, which tells strangers from members.
"""

from __future__ import annotations

import numpy as np

#: Bits of a table for each key that is still without a place.
BITS_PER_KEY = 2


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    """The splitmix64 finaliser, started anew for each level."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 2**64 - 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _mark(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, -2) >> np.uint64(32)).astype(np.uint32)


class KeyIndex:
    """Finds the row of a key in constant time; ``arrays`` is all there is to store."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    @classmethod
    def build(cls, keys: np.ndarray, rows: np.ndarray) -> KeyIndex:
        """``keys`` must be distinct."""
        left, tables, sizes = np.asarray(keys, np.int64), [], [0]
        while len(left):
            words = -(-len(left) * BITS_PER_KEY // 64)
            place = _mix(left, len(tables)) % np.uint64(words * 64)
            alone = np.bincount(place.astype(np.int64), minlength=words * 64) == 1
            tables.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(sizes[-1] + words)
            left = left[~alone[place.astype(np.int64)]]
        bits = np.concatenate(tables) if tables else np.zeros(0, np.uint64)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        index = cls({"bits": bits, "before": before, "levels": np.array(sizes), "rows": np.zeros(len(keys), np.int64),
                     "marks": np.zeros(len(keys), np.uint32)})
        slots = index._slots(keys)
        index.arrays["rows"][slots], index.arrays["marks"][slots] = rows, _mark(np.asarray(keys, np.int64))
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        a, keys = self.arrays, np.asarray(keys, np.int64)
        slots, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(a["levels"][:-1], a["levels"][1:])):
            place = _mix(keys[open_], level) % np.uint64((end - start) * 64)
            word, bit = start + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            here = (a["bits"][word] >> bit & np.uint64(1)).astype(bool)
            below = a["bits"][word] & ((np.uint64(1) << bit) - np.uint64(1))
            slots[open_[here]] = (a["before"][word] + np.bitwise_count(below))[here]
            open_ = open_[~here]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 where it is not in the index (but for one stranger in four thousand million)."""
        keys = np.asarray(keys, np.int64)
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.arrays["marks"][slots[known]] == _mark(keys[known])
        return np.where(known, self.arrays["rows"][slots] if len(self.arrays["rows"]) else -1, -1)
