"""SentencePiece ids of whole texts and the texts of such ids.

No piece of the model crosses from a word into the white-space marker of the next one,
so a text's ids are those of its marked words, one after the other. Each task keeps a table
of the distinct words it has met, lets the library segment every one once, and joins the ids
back by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from reelstats.llm import texts
from reelstats.llm.word_table import WordTable

MARKER = "▁"
DECODED_IDS = 1 << 19
"""About as many ids are decoded at a time."""


def load_model(path: str) -> bytes:
    """The model file's content, which tasks receive so that executors need no copy of the file.

    Raises ValueError for a model whose pieces hold a marker after another character.
    """
    content = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=content)
    if any(MARKER in processor.id_to_piece(i).lstrip(MARKER) for i in range(processor.get_piece_size())):
        raise ValueError(f"pieces of {path} cross white-space markers; its texts can't be encoded word by word")
    return content


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The first byte of each text and of each run of markers in normalised texts."""
    first, second, third = MARKER.encode()
    marks = np.zeros(len(data) + 3, dtype=bool)
    marks[3:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    starts = marks[3:] & ~marks[:-3]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


def word_encoder(processor: SentencePieceProcessor) -> Callable[[list[str]], list[list[int]]]:
    """Encodes words that begin with a marker; the library itself puts one before what it is given."""
    marker = [processor.piece_to_id(MARKER)]
    return lambda words: [ids or marker for ids in processor.encode([word.removeprefix(MARKER) for word in words], num_threads=1)]


def encoder(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that replaces the last column, a text, by its piece ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        table = WordTable(word_encoder(processor))
        for batch in batches:
            column = pc.fill_null(batch.column(batch.num_columns - 1), "")
            for first, end, _, _ in texts.text_blocks(column, 2 * texts.BLOCK_BYTES):
                normalized = pa.array(map(processor.normalize, column[first:end].to_pylist()), pa.large_string(), size=end - first)
                _, _, data, places = next(texts.text_blocks(normalized, limit=1 << 40))
                ids, offsets = table(data, places, word_starts(data, places))
                encoded = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                kept = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*kept.columns[:-1], encoded], names=[*kept.schema.names[:-1], "ids"])

    return encode


def decoder(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that appends the text of the last column, a list of piece ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            column = pc.fill_null(batch.column(batch.num_columns - 1), [])
            ids, offsets = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy())])
            first = 0
            while first < len(column):
                end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + DECODED_IDS, side="right")) - 1)
                lists = [ids[a:b].tolist() for a, b in zip(offsets[first:end], offsets[first + 1 : end + 1], strict=True)]
                decoded = pa.array(processor.decode(lists, num_threads=1), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, decoded], names=[*batch.schema.names, "decoded"])
                first = end

    return decode


def encode_pieces(documents: DataFrame, model: bytes, *, kept: Sequence[str] = ("doc_id",), text_column: str = "text", decoded: bool = False) -> DataFrame:
    """The `kept` columns and `ids`: the piece ids of every whole text, as the library's own encode gives them.

    Null and empty texts have none; repeated rows each return a row. With `decoded`, that column follows as `decode_pieces`
    adds it, from the same Python process: a second one per task would hold the model and many texts once more.
    """
    rows = documents.select(*kept, text_column)
    schema = T.StructType([*rows.schema[:-1], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    encode, decode = encoder(model), decoder(model)
    if decoded:
        return rows.mapInArrow(lambda batches: decode(encode(batches)), T.StructType([*schema, T.StructField("decoded", T.StringType())]))
    return rows.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """`encoded` (its last column: piece ids) with a column `decoded`, as the library's own decode gives it; null ids read as none."""
    return encoded.mapInArrow(decoder(model), T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
