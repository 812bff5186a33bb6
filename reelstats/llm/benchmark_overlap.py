"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search.

Texts are reduced to their words with single blanks between them, so an occurrence of a
passage is a plain substring. A table over short blocks of bytes says how far the search may
move on without missing a passage; where it says nowhere, the block's hash selects the
passages that can end there, and those are compared byte by byte. All texts of a run of rows
are searched in step, one cursor for each stretch of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import texts

WINDOW_WORDS = 10
PATTERN_BYTES = 32 << 20
"""Most bytes of passages that are searched for, and sent to tasks, at once."""
STRETCH_BYTES = 512
BLOCK_BYTES = 1 << 18
TABLE_BITS = 20
BLANK = ord(" ")


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text as " word word word ", and the offsets of these forms; a text without words is one blank."""
    lower, word_bytes = texts.lower_case_table(), texts.alphanumeric_bytes()
    data = lower[data]
    starts, ends, first = texts.word_spans(data, offsets, word_bytes)
    lengths = ends - starts + 1
    places = np.concatenate([[0], np.cumsum(lengths)]) + np.searchsorted(first[1:], np.arange(len(starts) + 1), side="right") + 1
    total = int(lengths.sum()) + len(offsets) - 1
    out = np.full(total, BLANK, dtype=np.uint8)
    inside = np.repeat(starts, lengths - 1) + texts.runs(lengths - 1)
    out[np.repeat(places[:-1], lengths - 1) + texts.runs(lengths - 1)] = data[inside]
    word_ends = np.concatenate([[0], np.cumsum(lengths)])
    return out, word_ends[first] + np.arange(len(offsets))


class PatternSet:
    """Shift table and buckets for patterns of one length class.

    Only the first `length` bytes of each pattern, those of the shortest, take part in the tables.
    """

    def __init__(self, patterns: list[bytes]) -> None:
        self.patterns = patterns
        self.length = min(map(len, patterns))
        self.block = max(1, min(8, self.length - 1, 2 + len(patterns).bit_length() // 3))
        self._mask = np.uint64((1 << 8 * self.block) - 1)
        heads = np.frombuffer(b"".join(p[: self.length] for p in patterns) + bytes(8), np.uint8)
        shifts = np.full(1 << TABLE_BITS, self.length - self.block + 1, dtype=np.int32)
        firsts = np.arange(len(patterns)) * self.length
        for left in range(self.length - self.block, -1, -1):
            hashed = self._hash(heads, firsts + self.length - self.block - left)
            shifts[hashed] = np.minimum(shifts[hashed], left)
        self.shifts = shifts
        ending = self._hash(heads, firsts + self.length - self.block)
        self._by_bucket = np.argsort(ending, kind="stable")
        self._buckets = ending[self._by_bucket]

    def _hash(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Table places of the blocks that start at the given bytes; `data` ends with eight spare bytes."""
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[at] & self._mask
        return ((words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def occurrences(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """(first byte, pattern number) of every occurrence, overlapping ones included."""
        last = len(data) - 8 - self.length
        if last < 0:
            return
        cursors = np.arange(0, last + 1, STRETCH_BYTES)
        limits = np.minimum(cursors + STRETCH_BYTES, last + 1)
        content = data.tobytes()
        while len(cursors):
            hashed = self._hash(data, cursors + self.length - self.block)
            shifts = self.shifts[hashed]
            stopped = np.flatnonzero(shifts == 0)
            if len(stopped):
                low = np.searchsorted(self._buckets, hashed[stopped])
                high = np.searchsorted(self._buckets, hashed[stopped], side="right")
                for at, a, b in zip(cursors[stopped].tolist(), low.tolist(), high.tolist(), strict=True):
                    for number in self._by_bucket[a:b].tolist():
                        if content.startswith(self.patterns[number], at):
                            yield at, number
            cursors = cursors + np.maximum(shifts, 1)
            going = cursors < limits
            cursors, limits = cursors[going], limits[going]


def length_classes(patterns: list[bytes]) -> list[list[bytes]]:
    """Patterns grouped so that the longest of a group has less than twice the bytes of the shortest."""
    groups: dict[int, list[bytes]] = {}
    for pattern in patterns:
        groups.setdefault(len(pattern).bit_length(), []).append(pattern)
    return list(groups.values())


def item_windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from (item, text) to (item, passage): every run of `size` words, or all words of a shorter text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, passages = [], []
            for row, _, data, offsets in texts.text_blocks(batch.column(1)):
                out, places = spaced_words(data, offsets)
                for k, (a, b) in enumerate(zip(places[:-1], places[1:], strict=True)):
                    words = out[a:b].tobytes().split()
                    for i in range(max(len(words) - size + 1, min(len(words), 1))):
                        items.append(batch.column(0)[row + k].as_py())
                        passages.append(b" " + b" ".join(words[i : i + size]) + b" ")
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(passages, pa.binary())], ["item", "passage"])

    return cut


def searcher(items: dict[bytes, list[str]], keep_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that adds the occurrences of passages to rows (id, text, n_words, hits, items).

    `items` has the item ids of each passage. The text is passed on only if another search follows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = [PatternSet(group) for group in length_classes(list(items))]
        spare = np.zeros(8 + max((s.length for s in sets), default=0), np.uint8)
        for batch in batches:
            for row, end, data, offsets in texts.text_blocks(batch.column(1), BLOCK_BYTES):
                out, places = spaced_words(data, offsets)
                blanks = np.flatnonzero(out == BLANK)
                first_blank = np.searchsorted(blanks, places)
                covered, found = np.zeros(len(blanks) + 1, dtype=np.int64), [set(known) for known in batch.column(4)[row:end].to_pylist()]
                for patterns in sets:
                    for at, number in patterns.occurrences(np.concatenate([out, spare])):
                        word, passage = int(np.searchsorted(blanks, at)), patterns.patterns[number]
                        covered[word] += 1
                        covered[word + passage.count(b" ") - 1] -= 1
                        found[int(np.searchsorted(places, at, side="right")) - 1].update(items[passage])
                inside, known = np.cumsum(covered)[:-1] > 0, batch.column(3)[row:end]
                inside[known.flatten().to_numpy() + np.repeat(first_blank[:-1], known.value_lengths().to_numpy())] = True
                hit = np.flatnonzero(inside)
                ends = np.searchsorted(hit, first_blank)
                hits = hit - np.repeat(first_blank[:-1], np.diff(ends))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[row:end],
                        batch.column(1)[row:end] if keep_text else pa.nulls(end - row, pa.string()),
                        pa.array(np.diff(first_blank) - 1),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hits)),
                        pa.array([sorted(f) for f in found], pa.list_(pa.string())),
                    ],
                    names=batch.schema.names,
                )

    return search


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", keep_text: bool = False) -> DataFrame:
    """(id, n_words, hits, items) per document row: which words lie in passages of which benchmark items.

    Words are runs of digits, letters (A-Z lower-cased) and characters beyond ASCII. A passage is
    `window_words` consecutive words of an item, or all words of a shorter item. `hits` are word
    positions from 0; `items` are item ids as sorted strings. Null and wordless texts have no hits,
    items without an id mark words but are not listed, and repeated document rows each return a row.
    With `keep_text` the text follows the id.

    Benchmarks beyond PATTERN_BYTES of passages are searched for in several passes over the
    documents, each with a bounded part of the passages.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    windows = items.mapInArrow(item_windows(window_words), "item string, passage binary")
    passages = windows.groupBy("passage").agg(F.array_sort(F.collect_set("item")).alias("items"))
    n_parts = max(1, -(-(passages.agg(F.sum(F.octet_length("passage"))).first()[0] or 0) // PATTERN_BYTES))
    found = documents.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for k in range(n_parts):
        part = passages.where(F.pmod(F.xxhash64("passage"), F.lit(n_parts)) == k).collect()
        found = found.mapInArrow(searcher({bytes(row.passage): row["items"] for row in part}, keep_text=keep_text or k < n_parts - 1), found.schema)
    return found if keep_text else found.drop("text")
