"""Near-duplicate documents: word-shingle sets linked by their Jaccard similarity.

Texts with the same set form one class, found by a digest of the set. For each class,
minima of many universal hashes over its shingles are grouped in bands; classes that share
a band are candidates. Candidates are gathered by connected components, large components
are dealt out in pairs of bounded blocks, and inside each the signatures pick the pairs
whose full sets are compared. Verified links give the final components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import texts
from reelstats.llm.graph import connected_components
from reelstats.session import fresh_dir

BAND_ROWS = 8
MISSED_PAIRS = 1e-4
"""Largest chance that two sets right at the similarity bound share no band."""
SIGNATURE_SLACK = 0.15
"""How far below the bound a signature's estimate may lie for the full sets to be compared (over six standard deviations)."""
BLOCK_WEIGHT = 400_000
"""Shingles per block of a large component; each document counts 200 more."""


def band_count(similarity: float) -> int:
    """Bands needed for the chance of missing a pair at the bound to stay below MISSED_PAIRS."""
    return math.ceil(math.log(MISSED_PAIRS) / math.log(1 - similarity**BAND_ROWS))


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingle hashes of whole texts, by runs of rows: (first row, hashes end to end, offsets of each text's hashes).

    Words are runs of non-white-space with A-Z lower-cased; a text of fewer words than `size` has one shingle.
    """
    lower, word_bytes, hasher = texts.lower_case_table(), texts.non_space_bytes(), texts.SpanHasher()
    factors = texts.mixed(np.arange(1000, 1000 + size, dtype=np.uint64)) | np.uint64(1)
    for row, _, data, offsets in texts.text_blocks(column):
        data = lower[data]
        starts, ends, first = texts.word_spans(data, offsets, word_bytes)
        words = hasher(data, starts, ends)
        n_words = np.diff(first)
        n_shingles = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
        at = np.repeat(first[:-1], n_shingles) + texts.runs(n_shingles)
        last = np.repeat(first[1:], n_shingles)
        shingles = np.zeros(len(at), dtype=np.uint64)
        for k in range(size):
            there = at + k < last
            shingles[there] += words[at[there] + k] * factors[k]
        yield row, texts.mixed(shingles), np.concatenate([[0], np.cumsum(n_shingles)])


def signature_minima(shingles: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """For each of `count` universal hashes, its minimum over every text's shingles; texts without any are left out."""
    drawn = np.random.default_rng(20_011).integers(0, 1 << 32, (count, 2), dtype=np.uint32)
    starts = offsets[:-1][np.diff(offsets) > 0]
    values, out = (shingles >> np.uint64(32)).astype(np.uint32), np.full((count, len(starts)), 0xFFFFFFFF, np.uint32)
    piece = 1 << 16
    for begin in range(0, len(values), piece):
        part = values[begin : begin + piece]
        low = np.searchsorted(starts, begin, side="right") - 1
        high = np.searchsorted(starts, begin + len(part))
        places = np.maximum(starts[low:high] - begin, 0)
        hashed = np.empty_like(part)
        for k, (factor, shift) in enumerate(drawn):
            np.multiply(part, factor | np.uint32(1), out=hashed)
            np.add(hashed, shift, out=hashed)
            out[k, low:high] = np.minimum(out[k, low:high], np.minimum.reduceat(hashed, places))
    return out


def signer(size: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from (id, text) to (id, n_shingles, set_key, bands)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, offsets in shingle_sets(batch.column(1), size):
                counts = np.diff(offsets)
                full = np.flatnonzero(counts)
                minima = signature_minima(shingles, offsets, bands * BAND_ROWS)
                factors = texts.mixed(np.arange(1, 1 + bands * BAND_ROWS, dtype=np.uint64)) | np.uint64(1)
                mixed = texts.mixed(minima.astype(np.uint64) + np.uint64(1)) * factors[:, None]
                keys = texts.mixed(mixed.reshape(bands, BAND_ROWS, -1).sum(axis=1, dtype=np.uint64)).view(np.int64)
                sizes, digests, per_row = np.zeros(len(counts), np.int64), [None] * len(counts), [None] * len(counts)
                for k, i in enumerate(full):
                    distinct = np.unique(shingles[offsets[i] : offsets[i + 1]])
                    sizes[i], digests[i] = len(distinct), hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()
                    per_row[i] = keys[:, k]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(counts)), pa.array(sizes), pa.array(digests, pa.binary()), pa.array(per_row, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "set_key", "bands"],
                )

    return sign


def linked_pairs(sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Positions (i, j) of sets with 100 * shared >= percent * union, enough of them to connect all that are linked."""
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    coded = np.split(codes, ends[:-1])
    sizes, marked = np.diff(ends, prepend=0), np.zeros(codes.max() + 1, dtype=bool)
    group, links = np.arange(len(sets)), []
    least = (percent / 100 - SIGNATURE_SLACK) * signatures.shape[1]
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
        others = others[np.count_nonzero(signatures[others] == signatures[i], axis=1) >= least]
        marked[coded[i]] = True
        for j in others:
            if group[j] != group[i]:
                shared = np.count_nonzero(marked[coded[j]])
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    group[group == group[j]] = group[i]
                    links.append((i, int(j)))
        marked[coded[i]] = False
    return links


def linker(size: int, percent: int, bands: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pandas function from the documents of one pair of blocks to verified links (u, v)."""

    def link(block: pd.DataFrame) -> pd.DataFrame:
        sets, signatures = [], []
        for _, shingles, offsets in shingle_sets(pa.array(block["text"], pa.string()), size):
            sets += [np.unique(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True) if a < b]
            signatures.append(signature_minima(shingles, offsets, bands * BAND_ROWS).astype(np.uint8).T)
        signatures = np.concatenate(signatures)
        ids = block["id"].to_numpy()
        return pd.DataFrame([(ids[i], ids[j]) for i, j in linked_pairs(sets, signatures, percent)], columns=["u", "v"], dtype="int64")

    return link


def _in_block_pairs(members: DataFrame) -> DataFrame:
    """Members (id, component, n_shingles, ...) of each component dealt out so that any two meet in one group (component, i, j)."""
    weight = F.sum(F.col("n_shingles") + 200)
    blocks = members.groupBy("component").agg(F.ceil(weight / BLOCK_WEIGHT).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda other: F.struct(F.least(other, own).alias("i"), F.greatest(other, own).alias("j")))
    dealt = members.join(blocks, "component").withColumn("pair", F.explode(pairs))
    return dealt.where("n_blocks = 1 OR pair.i < pair.j").select("*", "pair.i", "pair.j").drop("pair", "n_blocks")


def near_duplicates(documents: DataFrame, *, shingle_words: int = 5, similarity_percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles, component_id (smallest id it is linked with) and kept.

    Two documents are linked when 100 * shared shingles >= similarity_percent * all their shingles.
    Null and blank texts have no shingles and no links. Rows that repeat an id count as one document and
    each return a row; a row without an id links with nothing, has a null component and is kept. Other
    columns are not read.
    """
    spark, bands = documents.sparkSession, band_count(similarity_percent / 100)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed_path = fresh_dir(spark, "signatures")
    rows.mapInArrow(signer(shingle_words, bands), "id long, n_shingles long, set_key binary, bands array<long>").write.parquet(signed_path)
    signed = spark.read.parquet(signed_path)

    named = signed.where("set_key IS NOT NULL AND id IS NOT NULL")
    classes = named.groupBy("set_key").agg(F.min("id").alias("class_id"))
    first = named.join(classes.select(F.col("class_id").alias("id"), "set_key"), ["id", "set_key"], "left_semi")
    banded = first.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("v"), F.max("id").alias("top")).where("v < top").select("band", "v")
    near = connected_components(banded.join(hubs, "band").select(F.col("id").alias("u"), "v"))

    sizes = first.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    dealt = rows.where("text IS NOT NULL").join(_in_block_pairs(sizes.join(near.withColumnRenamed("node", "id"), "id")), "id")
    links = dealt.groupBy("component", "i", "j").applyInPandas(linker(shingle_words, similarity_percent, bands), "u long, v long")
    linked = connected_components(links)

    reached = classes.join(linked.withColumnRenamed("node", "class_id"), "class_id", "left").select("set_key", F.coalesce("component", "class_id").alias("reached"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("reached", "id"))
    found = signed.select("id", "n_shingles", "set_key").join(reached, "set_key", "left")
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
