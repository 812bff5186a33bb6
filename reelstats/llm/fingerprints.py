"""Document fingerprints from content-defined chunks.

A rolling gear hash sees the last 32 bytes and proposes boundaries, so equal passages are cut
alike wherever they stand. Boundaries are rarer before the usual chunk size and more frequent
after it, which keeps chunk sizes close together. A fingerprint is the set of chunk digests with
their lengths; containment is the length that two sets share, measured against the first text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm import texts

LEAST, USUAL, MOST = 16, 48, 256
"""Chunk sizes in bytes: none is shorter (save the last of a text), the usual one, none is longer."""
RARE_BITS, FREQUENT_BITS = 7, 4
"""Leading hash bits that are zero at a boundary before and after the usual size."""
GEAR_WINDOW = 32


def gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: h = 2 h + gear[byte] on 32 bits, starting afresh with each text."""
    gear = (texts.mixed(np.arange(5000, 5256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
    hashes = gear[data]
    since_start = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    seen = 1
    while seen < GEAR_WINDOW:
        earlier = np.zeros_like(hashes)
        earlier[seen:] = hashes[:-seen] << np.uint32(seen)
        earlier[since_start < seen] = 0
        hashes = hashes + earlier
        seen *= 2
    return hashes


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and end byte of every chunk, in order; all texts are cut in step."""
    hashes = gear_hashes(data, offsets)
    frequent = np.flatnonzero(hashes >> np.uint32(32 - FREQUENT_BITS) == 0) + 1
    rare = frequent[hashes[frequent - 1] >> np.uint32(32 - RARE_BITS) == 0]
    beyond = np.iinfo(np.int64).max
    frequent, rare = np.append(frequent, beyond), np.append(rare, beyond)
    active = np.flatnonzero(np.diff(offsets))
    at, limits = offsets[active], offsets[active + 1]
    owners, ends = [], []
    while len(active):
        early = rare[np.searchsorted(rare, at + LEAST)]
        late = frequent[np.searchsorted(frequent, at + USUAL)]
        at = np.minimum(np.minimum(np.where(early < at + USUAL, early, late), at + MOST), limits)
        owners.append(active)
        ends.append(at)
        going = at < limits
        active, at, limits = active[going], at[going], limits[going]
    if not ends:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owners, ends = np.concatenate(owners), np.concatenate(ends)
    order = np.argsort(ends, kind="stable")
    return owners[order], ends[order]


def chunk_digests(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of rows, the distinct (digest << 16 | length) of every text's chunks end to end, sorted within
    a text, and their offsets."""
    hasher = texts.SpanHasher()
    for _, _, data, offsets in texts.text_blocks(column):
        owners, ends = chunk_ends(data, offsets)
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        coded = hasher(data, starts, ends) & ~np.uint64(0xFFFF) | (ends - starts).astype(np.uint64)
        order = np.lexsort((coded, owners))
        coded, owners = coded[order], owners[order]
        new = np.ones(len(coded), dtype=bool)
        new[1:] = (coded[1:] != coded[:-1]) | (owners[1:] != owners[:-1])
        yield coded[new], np.searchsorted(owners[new], np.arange(len(offsets)))


def printer(n_texts: int, keep_texts: bool, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that puts fingerprints after, or in the place of, the last `n_texts` columns; `names` are those it returns."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_in, prints = batch.columns[batch.num_columns - n_texts :], []
            for column in texts_in:
                hexed = [
                    coded[a:b].astype(">u8").tobytes().hex()
                    for coded, places in chunk_digests(column)
                    for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)
                ]
                prints.append(pa.array(hexed, pa.string()))
            others = batch.columns[: batch.num_columns - n_texts]
            yield pa.RecordBatch.from_arrays([*others, *(texts_in if keep_texts else []), *prints], names=names)

    return fingerprint


def with_fingerprints(rows: DataFrame, columns: dict[str, str], *, keep_texts: bool = False) -> DataFrame:
    """`rows` plus a fingerprint of each given text column under the name it is mapped to.

    The texts themselves are returned only if asked for; other columns are kept, save any that already
    has such a name. A fingerprint is a string of 16 hexadecimal digits per distinct chunk, 12 of its
    digest and 4 of its length, in ascending order. Null and empty texts have the empty fingerprint;
    equal texts have equal ones.
    """
    others = [c for c in rows.columns if c not in {*columns, *columns.values()}]
    ready = rows.select(*[F.col(f"`{c}`") for c in others], *[F.col(f"`{c}`").alias(f"{k} text") for k, c in enumerate(columns)])
    texts_kept = [T.StructField(c, T.StringType()) for c in columns] if keep_texts else []
    schema = T.StructType([*ready.schema[: len(others)], *texts_kept, *[T.StructField(name, T.StringType()) for name in columns.values()]])
    return ready.mapInArrow(printer(len(columns), keep_texts, schema.names), schema)


def _contained(first: str, second: str) -> float:
    if first == second:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(f), ">u8") for f in (first, second))
    length = int((a & 0xFFFF).sum())
    return float((np.intersect1d(a, b, assume_unique=True) & 0xFFFF).sum()) / length if length else 0.0


@F.pandas_udf(T.DoubleType())
def containment(first: pd.Series, second: pd.Series) -> pd.Series:
    """Share, from 0 to 1, of the first fingerprint's chunked length that the second has too.

    Equal fingerprints give 1, an empty one is contained in none but itself. Nulls read as empty.
    """
    return pd.Series([_contained(a, b) for a, b in zip(first.fillna(""), second.fillna(""), strict=True)], dtype="float64")
