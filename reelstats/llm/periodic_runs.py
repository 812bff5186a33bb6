"""Stretches of texts in which a sequence of words repeats over and over.

Texts are cut into overlapping tiles, larger ones for longer periods: one scale for all periods below
SMALL_PERIODS and one for each doubling beyond. Every tile is solved by itself. Boundaries stand in it at
regular distances, and the Z-values there (how far the words from a boundary on agree with those one
period later, forwards and backwards) give the part of each run that the tile holds. The parts are then
shuffled by document and period and stitched to whole runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm import texts

SMALL_PERIODS = 512
"""Periods below this are searched for in tiles of one size; it is a power of two."""
TILE_PERIODS, STEP_PERIODS = 32, 26
"""Length of a tile, and distance from one to the next, in multiples of half its longest period."""
TILE_BATCH_WORDS = 1 << 19

KEY = ("id", "digest")
TILES = "id {id}, digest long, half long, first long, final boolean, words binary"
PARTS = "id {id}, digest long, period long, start long, end long"


def word_codes(data: np.ndarray, offsets: np.ndarray, hasher: texts.SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word (a run of characters other than ASCII white space), and each text's first word."""
    starts, ends, first = texts.word_spans(data, offsets, texts.non_space_bytes())
    return hasher(data, starts, ends), first


def tile_starts(n_words: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """(half, start, end) of all tiles of a text: `half` is the least power of two that a tile's longest period is below twice of."""
    half = SMALL_PERIODS // 2
    while n_words > 1 and (half == SMALL_PERIODS // 2 or repeats * half <= n_words):
        for start in range(0, n_words, STEP_PERIODS * half):
            yield half, start, min(start + TILE_PERIODS * half, n_words)
            if start + TILE_PERIODS * half >= n_words:
                break
        half *= 2


def tiler(repeats: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from (id, digest, text) to the tiles of every text."""

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = texts.SpanHasher()
        for batch in batches:
            for row, end, data, offsets in texts.text_blocks(batch.column(2)):
                codes, first = word_codes(data, offsets, hasher)
                n_words = np.diff(first)
                tiles = [(k, *t) for k in range(end - row) for t in tile_starts(int(n_words[k]), repeats)]
                while tiles:
                    sizes = np.cumsum([stop - start for _, _, start, stop in tiles])
                    now, tiles = tiles[: (cut := int(np.searchsorted(sizes, TILE_BATCH_WORDS)) + 1)], tiles[cut:]
                    owners = pa.array([k + row for k, *_ in now], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(owners),
                            batch.column(1).take(owners),
                            pa.array([half for _, half, _, _ in now], pa.int64()),
                            pa.array([start for _, _, start, _ in now], pa.int64()),
                            pa.array([bool(stop == n_words[k]) for k, _, _, stop in now]),
                            pa.array([codes[first[k] + start : first[k] + stop].tobytes() for k, _, start, stop in now], pa.binary()),
                        ],
                        ["id", "digest", "half", "first", "final", "words"],
                    )

    return tile


class Agreement:
    """How far the words from two places on agree, by codes of all stretches of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.levels = [words]
        while 2 << len(self.levels) - 1 <= min(longest, len(words)):
            size, below = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(texts.mixed(below[:-size] * np.uint64(0x9E3779B97F4A7C15) + texts.mixed(below[size:])))

    def _agree(self, level: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        there = (low >= 0) & (high < len(level))
        there[there] = level[low[there]] == level[high[there]]
        return there

    def forwards(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The Z-values: number of words from `low` on that equal those from `high` on."""
        length = np.zeros(len(low), np.int64)
        for k in [len(self.levels) - 1, *range(len(self.levels) - 1, -1, -1)]:
            length += self._agree(self.levels[k], low + length, high + length) << k
        return length

    def backwards(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The mirrored Z-values: number of words before `low` that equal those before `high`."""
        length = np.zeros(len(low), np.int64)
        for k in [len(self.levels) - 1, *range(len(self.levels) - 1, -1, -1)]:
            step = 1 << k
            length += self._agree(self.levels[k], low - length - step, high - length - step) << k
        return length


def prime_factors(number: int) -> list[int]:
    found, factor = [], 2
    while factor * factor <= number:
        if number % factor == 0:
            found.append(factor)
            while number % factor == 0:
                number //= factor
        factor += 1
    return [*found, number] if number > 1 else found


def repeated_parts(words: np.ndarray, half: int, least_half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, start, end) of places whose word recurs one period later, in maximal stretches.

    Finds all stretches of at least twice `half` for periods from `half` to twice that, and so for every smaller
    power of two from `least_half` on. Periods that are made of a shorter one are left out.
    """
    agreement, found = Agreement(words, TILE_PERIODS * half), [np.zeros((3, 0), np.int64)]
    size = least_half
    while size <= half and 2 * size <= len(words):
        stretches = agreement.levels[size.bit_length() - 1]
        later = np.arange(size, len(stretches))
        same = stretches[later] == stretches[(later // size - 1) * size]
        first = same.copy()
        first[size:] &= ~same[:-size]
        high = later[first]
        low = (high // size - 1) * size
        found.append(np.stack([high - low, low - agreement.backwards(low, high), low + agreement.forwards(low, high)]))
        size *= 2
    periods, starts, ends = np.concatenate(found, axis=1)
    factors = [prime_factors(period) for period in periods.tolist()]
    which = np.repeat(np.arange(len(periods)), [len(f) for f in factors])
    shorter = periods[which] // np.array([f for own in factors for f in own], np.int64)
    made_up = agreement.forwards(starts[which], starts[which] + shorter) >= periods[which] - shorter
    kept = np.ones(len(periods), dtype=bool)
    kept[which[made_up]] = False
    return periods[kept], starts[kept], ends[kept]


def solver(least_words: int, repeats: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from tiles to the parts of runs that they hold: (id, digest, period, start, end), in places that recur one period later."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves, first = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            final, content = batch.column(4).to_numpy(zero_copy_only=False), batch.column(5)
            sizes = np.cumsum(pc.binary_length(content).to_numpy()) // (8 * TILE_BATCH_WORDS)
            for half, group in np.unique(np.stack([halves, sizes]), axis=1).T.tolist():
                rows = np.flatnonzero((halves == half) & (sizes == group))
                between = texts.mixed(np.arange(len(rows), dtype=np.uint64) + np.uint64(1 << 62))
                pieces = [np.frombuffer(content[k].as_buffer(), np.uint64) for k in rows.tolist()]
                bounds = np.concatenate([[0], np.cumsum([len(p) + 1 for p in pieces])])
                joined = np.concatenate([part for k, piece in enumerate(pieces) for part in (piece, between[k : k + 1])])
                periods, starts, ends = repeated_parts(joined, half, 1 if half == SMALL_PERIODS // 2 else half)
                tile = np.searchsorted(bounds, starts, side="right") - 1
                owners, begins, stops = rows[tile], starts - bounds[tile], ends - bounds[tile]
                cut_before = (begins == 0) & (first[owners] > 0)
                cut_after = (stops + periods == np.diff(bounds)[tile] - 1) & ~final[owners]
                kept = np.flatnonzero(cut_before | cut_after | (stops - begins + periods >= np.maximum(least_words, repeats * periods)))
                owners = owners[kept]
                ids, digests = (batch.column(k).take(pa.array(owners)) for k in range(2))
                places = (pa.array(periods[kept]), pa.array(begins[kept] + first[owners]), pa.array(stops[kept] + first[owners]))
                yield pa.RecordBatch.from_arrays([ids, digests, *places], ["id", "digest", "period", "start", "end"])

    return solve


def _stitched(parts: DataFrame) -> DataFrame:
    """Parts of one document and period that overlap, joined."""
    order = Window.partitionBy(*KEY, "period").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = parts.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("long"))
    numbered = apart.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*KEY, "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def collapser() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from (id, text, runs) to (id, runs, collapsed)."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in texts.text_blocks(batch.column(1)):
                starts, ends, first = texts.word_spans(data, offsets, texts.non_space_bytes())
                runs = batch.column(2)[row:end]
                at, period, length = (runs.flatten().field(k).to_numpy() for k in range(3))
                begins = np.repeat(first[:-1], runs.value_lengths().to_numpy()) + at
                covered = np.zeros(len(starts) + 1, np.int64)
                np.add.at(covered, begins + period, 1)
                np.add.at(covered, begins + length, -1)
                kept = np.flatnonzero(np.cumsum(covered)[:-1] == 0)
                lengths = ends[kept] - starts[kept] + 1
                inside = np.repeat(starts[kept], lengths) + texts.runs(lengths)
                out = np.append(data, np.uint8(0))[inside]
                word_ends = np.concatenate([[0], np.cumsum(lengths)])
                out[word_ends[1:] - 1] = ord(" ")
                places = word_ends[np.searchsorted(kept, first)].tolist()
                content = out.tobytes()
                collapsed = [content[a : max(a, b - 1)] for a, b in zip(places[:-1], places[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], runs, pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    return collapse


def periodic_runs(documents: DataFrame, *, least_words: int = 6, repeats: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, runs, collapsed) per document row: its periodic runs, and its text with each sequence said once.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch in which every word equals the
    one `period` words later, with no shorter period; it can't be extended and has at least `least_words` words and
    `repeats` (3 or more) periods. `runs` holds structs (start, period, length) by start, then period. `collapsed` has the words that no
    run contains after its first period, joined by single blanks. Null and empty texts have no runs and an empty
    collapsed text; repeated rows each return a row; other columns are not read.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("digest"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    tiles = rows.mapInArrow(tiler(repeats), TILES.format(id=kind))
    parts = tiles.mapInArrow(solver(least_words, repeats), PARTS.format(id=kind))
    length = F.col("end") - F.col("start") + F.col("period")
    runs = _stitched(parts).withColumn("length", length).where(length >= F.greatest(F.lit(least_words), repeats * F.col("period")))
    listed = runs.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    found = listed.select(F.col("id").alias("run_id"), F.col("digest").alias("run_digest"), "runs")
    same: Column = F.col("id").eqNullSafe(F.col("run_id")) & (F.col("digest") == F.col("run_digest"))
    none = F.array().cast("array<struct<start: bigint, period: bigint, length: bigint>>")
    joined = rows.join(found, same, "left").select("id", "text", F.coalesce("runs", none).alias("runs"))
    return joined.mapInArrow(collapser(), f"id {kind}, runs array<struct<start: bigint, period: bigint, length: bigint>>, collapsed string")
