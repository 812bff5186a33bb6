"""Token ids of texts by way of a table of their distinct words, each encoded once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from reelstats.llm import texts

TABLE_WORDS = 1_500_000
TABLE_IDS = 10_000_000
"""The table starts afresh beyond this many words or ids; results don't depend on it."""


class WordTable:
    """Ids of distinct words end to end, found by 64-bit hashes of the words' bytes.

    `encode` turns a list of distinct words into a list of id lists.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]]) -> None:
        self._encode, self._hasher = encode, texts.SpanHasher()
        self._clear()

    def _clear(self) -> None:
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._encode(words)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        numbers = np.arange(len(self._ends) - 1, len(self._ends) - 1 + len(words), dtype=np.int32)
        places = np.searchsorted(self._hashes, hashes)
        self._hashes, self._numbers = np.insert(self._hashes, places, hashes), np.insert(self._numbers, places, numbers)
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))])

    def __call__(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts (bytes and offsets) that are cut at the given starts, end to end, and the offsets of each text's ids."""
        ends = np.append(starts[1:], len(data))
        if len(self._hashes) > TABLE_WORDS or len(self._ids) > TABLE_IDS:
            self._clear()
        hashes, one, which = np.unique(self._hasher(data, starts, ends), return_index=True, return_inverse=True)
        places = np.searchsorted(self._hashes, hashes)
        new = np.flatnonzero((places == len(self._hashes)) | (np.append(self._hashes, np.uint64(0))[places] != hashes))
        if len(new):
            content = data.tobytes()
            spans = zip(starts[one[new]].tolist(), ends[one[new]].tolist(), strict=True)
            self._add(hashes[new], [content[a:b].decode() for a, b in spans])
        numbers = self._numbers[np.searchsorted(self._hashes, hashes)][which]
        begins = self._ends[numbers]
        lengths = self._ends[numbers + 1] - begins
        ids = self._ids[np.repeat(begins, lengths) + texts.runs(lengths)]
        return ids, np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
