"""Token ids of documents in binary shard files with keyed access.

A shard holds the ids of consecutive documents end to end as 16- or 32-bit little-endian
integers, then the documents' keys and offsets, a minimal perfect hash index from key to
document, and a footer that says where each part lies:

    ids | keys i64 | offsets i64 | index sizes i64 | index words u64 | documents u32 | fingerprints u32 | footer

The footer is eight 64-bit integers: the item count of each part, then the bytes per id.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm import texts
from reelstats.llm.key_index import KeyIndex, fingerprints
from reelstats.llm.word_table import WordTable
from reelstats.session import fresh_dir

SHARD_BYTES = 256 << 20
RANGE_BYTES = 32 << 20
"""Text per task that writes shards: each task encodes its distinct words once, so larger ranges encode fewer."""
FOOTER_BYTES = 64
PARTS = ("<i8", "<i8", "<i8", "<u8", "<u4", "<u4")
MANIFEST = "part int, shard int, path string, n_documents long, n_tokens long"


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes where texts can be cut for encoding: each text's first, and single blanks between two other characters.

    The tokenizer's own split always cuts there. Next to characters that may be Unicode white space no cut is made.
    """
    space, rare = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
    space[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
    rare[[0xC2, 0xE1, 0xE2, 0xE3]] = True
    spaces, rares = space[data], rare[data]
    cut = data == ord(" ")
    cut[1:] &= ~spaces[:-1]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= ~rares[:-3]
    cut[:-1] &= ~(spaces | rares)[1:]
    cut[-1:] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def _open(path: str):
    """The file system and path of a local path or a URI, as every executor sees it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if re.match(r"\w+:", path) else Path(path).absolute().as_uri())


class Shard:
    """A shard file being written under a name of its own."""

    def __init__(self, folder: str, kind: np.dtype) -> None:
        self.path, self.kind = f"{folder}/{uuid.uuid4().hex}.ids", kind
        store, place = _open(self.path)
        store.create_dir(os.path.dirname(place), recursive=True)
        self._file = store.open_output_stream(place)
        self.keys: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.n_tokens = 0

    def add(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._file.write(ids.astype(self.kind).tobytes())
        self.keys.append(keys)
        self.lengths.append(lengths)
        self.n_tokens += len(ids)

    def close(self) -> tuple[str, int, int]:
        keys = np.concatenate(self.keys)
        distinct, documents = np.unique(keys, return_index=True)
        index, by_number = KeyIndex.build(distinct), np.zeros(len(distinct), np.uint32)
        numbers, marks = index.numbers(distinct), np.zeros(len(distinct), np.uint32)
        by_number[numbers], marks[numbers] = documents, fingerprints(distinct)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(self.lengths))])
        parts = [part.astype(kind) for part, kind in zip((keys, offsets, index.sizes, index.words, by_number, marks), PARTS, strict=True)]
        for part in parts:
            self._file.write(part.tobytes())
        self._file.write(np.array([self.n_tokens, *map(len, parts), self.kind.itemsize], "<i8").tobytes())
        self._file.close()
        return self.path, len(keys), self.n_tokens


class ShardReader:
    """Keyed and sequential access to one shard; only the ids asked for are read."""

    def __init__(self, path: str) -> None:
        store, place = _open(path)
        self._file = store.open_input_file(place)
        size = self._file.size()
        n_tokens, *counts, width = np.frombuffer(self._file.read_at(FOOTER_BYTES, size - FOOTER_BYTES), "<i8").tolist()
        self._kind, at, parts = np.dtype(f"<u{width}"), n_tokens * width, []
        for kind, count in zip(PARTS, counts, strict=True):
            parts.append(np.frombuffer(self._file.read_at(count * int(kind[-1]), at), kind))
            at += count * int(kind[-1])
        self.keys, self.offsets, sizes, words, self._documents, self._marks = parts
        self._index = KeyIndex(sizes, words)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The document number of each key, -1 where the shard has none (save one foreign key in four billion)."""
        numbers = self._index.numbers(keys)
        known = numbers >= 0
        known[known] = self._marks[numbers[known]] == fingerprints(keys[known])
        return np.where(known, self._documents[np.where(known, numbers, 0)].astype(np.int64), -1) if len(self._documents) else np.full(len(keys), -1)

    def ids(self, document: int) -> np.ndarray:
        first, end = self.offsets[document : document + 2].tolist()
        return np.frombuffer(self._file.read_at((end - first) * self._kind.itemsize, first * self._kind.itemsize), self._kind)


def writer(folder: str, tokenizer: str, end_id: int, shard_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that writes (key, text) rows to shards in `folder` and returns a manifest row for each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(tokenizer)
        kind = np.dtype("<u2" if max(model.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        table = WordTable(lambda words: [found.ids for found in model.encode_batch_fast(words, add_special_tokens=False)])
        shard, written = None, []
        for batch in batches:
            column = pc.fill_null(batch.column(1), "")
            for first, end, data, places in texts.text_blocks(column, 4 * texts.BLOCK_BYTES):
                ids, offsets = table(data, places, word_starts(data, places))
                shard = shard or Shard(folder, kind)
                shard.add(batch.column(0)[first:end].to_numpy(zero_copy_only=False), np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1)
                if shard.n_tokens * kind.itemsize >= shard_bytes:
                    written.append(shard.close())
                    shard = None
        if shard:
            written.append(shard.close())
        rows = [(TaskContext.get().partitionId(), k, *row) for k, row in enumerate(written)]
        if rows:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["part", "shard", "path", "n_documents", "n_tokens"]).astype({"part": "int32", "shard": "int32"}))

    return write


def write_token_shards(documents: DataFrame, tokenizer_file: str, *, end_id: int, shard_bytes: int = SHARD_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write each whole text's ids and `end_id` to shards in ascending id order; returns the manifest.

    The manifest (path, n_documents, n_tokens, first_token: ids in all shards before it) is itself
    a stored table, written last: shards of lost or repeated tasks are in no manifest. Null texts are
    empty; rows without an id are left out; rows that repeat an id are all stored, and keyed access
    finds the first of them. The folder must be one that executors share.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "token-shards")
    rows = documents.select(F.col(id_column).cast("long").alias("key"), F.col(text_column).alias("text")).where("key IS NOT NULL")
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges = max(spark.sparkContext.defaultParallelism, -(-n_bytes // RANGE_BYTES))
    ordered = rows.repartitionByRange(n_ranges, "key").sortWithinPartitions("key")
    ordered.mapInArrow(writer(f"{folder}/ids", Path(tokenizer_file).read_text(), end_id, shard_bytes), MANIFEST).write.parquet(f"{folder}/manifest")
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.select("path", "n_documents", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"))


def _summaries(shards: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in shards:
        for path, first_token in zip(batch["path"], batch["first_token"], strict=True):
            reader = ShardReader(path)
            numbers = reader.find(reader.keys)
            repeated = np.flatnonzero(reader.keys[1:] == reader.keys[:-1]) + 1
            numbers[repeated] = repeated
            checks = [zlib.crc32(reader.ids(number).astype("<u4").tobytes()) for number in numbers]
            yield pd.DataFrame({"key": reader.keys, "start": first_token + reader.offsets[numbers], "n_tokens": np.diff(reader.offsets)[numbers], "ids_crc32": checks})


def summarize_shards(manifest: DataFrame) -> DataFrame:
    """Every stored document, looked up by its key: key, start (ids before it in all shards), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""
    return manifest.repartition(max(1, manifest.count()), "path").mapInPandas(_summaries, "key long, start long, n_tokens long, ids_crc32 long")
