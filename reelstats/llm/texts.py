"""Words and word hashes of whole Arrow text columns, computed on bytes with numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def lower_case_table() -> np.ndarray:
    """Byte table that maps A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


def alphanumeric_bytes() -> np.ndarray:
    """Bytes of words made of digits, letters and all characters beyond ASCII (after lower-casing)."""
    table = np.zeros(256, dtype=bool)
    table[ord("0") : ord("9") + 1] = True
    table[ord("a") : ord("z") + 1] = True
    table[0x80:] = True
    return table


def non_space_bytes() -> np.ndarray:
    """Bytes of words separated by ASCII white space."""
    table = np.ones(256, dtype=bool)
    table[0x09:0x0E] = False
    table[0x20] = False
    return table


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows holding about `limit` bytes of text: (first row, row after the last, bytes, offsets).

    Nulls read as empty texts. A text longer than the limit forms a run of its own, whole.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (with a final total)."""
    inside = word_bytes[data]
    if not len(inside):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class SpanHasher:
    """64-bit hashes of many byte spans at once, from running sums of a polynomial in a fixed base."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self._symbols = mixed(np.arange(1, 257, dtype=np.uint64))
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._up) < size:
            up, down = np.full(size, self.BASE, np.uint64), np.full(size, pow(self.BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self._up, self._down = np.cumprod(up), np.cumprod(down)

    def over(self, data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function from starts and ends to the hashes of those spans of `data`."""
        self._grow(max(len(data) + 1, BLOCK_BYTES))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._symbols[data] * self._up[: len(data)], out=sums[1:])
        return lambda starts, ends: mixed((sums[ends] - sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.over(data)(starts, ends)


def runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the given counts, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
