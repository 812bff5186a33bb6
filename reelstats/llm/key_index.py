"""Minimal perfect hashing of integer keys, built and read with numpy.

Keys are hashed into a bit array; those alone in their place stay there, the others go on
to the next, smaller level. A key's number is the count of bits set before its own, so n keys
get the numbers 0 to n - 1. Keys aren't stored: a fingerprint per number tells foreign keys apart.
"""

from __future__ import annotations

import numpy as np

from reelstats.llm.texts import mixed

SLOTS_PER_KEY = 2
WORD = 64


def _hashes(keys: np.ndarray, level: int) -> np.ndarray:
    return mixed(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64)))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that the levels' hashes don't share."""
    return (_hashes(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class KeyIndex:
    """Levels of bit arrays as 64-bit words, with the number of bits set before each word."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        self._level_starts = np.concatenate([[0], np.cumsum(sizes // WORD)]).astype(np.int64)
        self._ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """The index of distinct keys."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = -(-len(left) * SLOTS_PER_KEY // WORD) * WORD
            places = (_hashes(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[places]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, "<u8"))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 or any number for a key that the index was not built with."""
        found = np.full(len(keys), -1, np.int64)
        for level, size in enumerate(self.sizes):
            open_keys = np.flatnonzero(found < 0)
            places = (_hashes(keys[open_keys], level) % np.uint64(size)).astype(np.int64)
            word, bit = self._level_starts[level] + places // WORD, (places % WORD).astype(np.uint64)
            content = self.words[word]
            there = (content >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(content & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_keys[there]] = (self._ranks[word] + below)[there]
        return found
