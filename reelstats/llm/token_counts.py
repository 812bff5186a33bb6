"""Token counts of whole texts under a unigram model, without encoding them.

A text is cut into pre-tokens, and each distinct one is scored once. They are arranged in a trie, so
that words with a common beginning share the work for it (very long ones, as in texts without blanks, are scored alone): the best score of every prefix is computed
once, level by level, from those of shorter prefixes and the piece that leads on. Nodes where a
pre-token ends store how many tokens its best path has.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelstats.llm import texts

UNKNOWN_PENALTY = 10.0
"""How much less likely, in nats, than the rarest piece a character that is no piece is; it counts one token per byte."""
TABLE_WORDS = 2_000_000
"""The table of counted pre-tokens starts afresh beyond this size; results don't depend on it."""
LONG_WORD = 1_000
"""Pre-tokens of more bytes share too little with others for a trie, and are scored one by one."""
BLANK = ord(" ")


def zipf_vocabulary(path: str) -> dict[bytes, float]:
    """The text pieces of a SentencePiece model file with log probabilities that fall with their rank.

    Markers are blanks here. The file's own scores are ranks, not probabilities.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    kept = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {model.id_to_piece(i).replace("▁", " ").encode(): -math.log(rank + 2) for rank, i in enumerate(kept)}


class PieceTable:
    """Hashes of pieces, ascending, with their scores, and the hashes of all that pieces end with, to stop a search early."""

    def __init__(self, vocabulary: dict[bytes, float]) -> None:
        data = np.frombuffer(b"".join(vocabulary), np.uint8)
        lengths = np.array([len(piece) for piece in vocabulary])
        ends = np.cumsum(lengths)
        hashed = texts.SpanHasher().over(data)
        hashes = hashed(ends - lengths, ends)
        order = np.argsort(hashes)
        self.longest, self.hashes, self.scores = int(lengths.max()), hashes[order], np.array(list(vocabulary.values()))[order]
        self.unknown = float(self.scores.min()) - UNKNOWN_PENALTY
        last = np.repeat(ends, lengths)
        self._endings = np.unique(hashed(last - texts.runs(lengths) - 1, last))

    def scores_of(self, hashes: np.ndarray) -> np.ndarray:
        """The score of each piece; minus infinity for what is none."""
        places = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[places] == hashes, self.scores[places], -np.inf)

    def may_end(self, hashes: np.ndarray) -> np.ndarray:
        places = np.minimum(np.searchsorted(self._endings, hashes), len(self._endings) - 1)
        return self._endings[places] == hashes


def trie_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: PieceTable, hasher: texts.SpanHasher) -> np.ndarray:
    """Tokens on the likeliest path of each of the given distinct words; of equally likely ones, the fewest.

    Level d has one node for each distinct prefix of d bytes. Words keep their node's number per level,
    and levels that no piece reaches back to are dropped.
    """
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    hashed, counts = hasher.over(data), np.zeros(len(order), dtype=np.int64)
    levels = {0: (np.zeros(len(order), np.int64), np.zeros(1), np.zeros(1, np.int64))}
    follows = np.append(data[1:] & 0xC0 == 0x80, False)
    for depth in range(1, int(lengths.max(initial=0)) + 1):
        n_open = int(np.searchsorted(-lengths, -depth, side="right"))
        begin, at = starts[:n_open], starts[:n_open] + depth
        _, one, node = np.unique(hashed(begin, at), return_index=True, return_inverse=True)
        score, tokens = np.full(len(one), -np.inf), np.zeros(len(one), np.int64)
        going = np.flatnonzero(~follows[at[one] - 1])
        character = np.zeros(len(one), np.int64)
        for length in range(1, min(depth, max(table.longest, 4)) + 1):
            if not len(going):
                break
            words = one[going]
            end = at[words]
            piece = hashed(end - length, end)
            value, added = table.scores_of(piece), np.ones(len(going), np.int64)
            first = (character[going] == 0) & (data[end - length] & 0xC0 != 0x80)
            character[going[first]] = length
            unknown = first & np.isinf(value)
            value[unknown], added[unknown] = table.unknown, length
            before, scores, paths = levels[depth - length]
            parent = before[words]
            total, path = scores[parent] + value, paths[parent] + added
            better = (total > score[going]) | (total == score[going]) & (path < tokens[going])
            score[going[better]], tokens[going[better]] = total[better], path[better]
            going = going[table.may_end(piece) | (character[going] == 0)]
        levels[depth] = (node, score, tokens)
        levels.pop(depth - max(table.longest, 4), None)
        finished = np.flatnonzero(lengths[:n_open] == depth)
        counts[order[finished]] = tokens[node[finished]]
    return counts


def long_word_count(data: np.ndarray, start: int, end: int, table: PieceTable, hashed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> int:
    """Tokens on the likeliest path of one word, as :func:`trie_counts` finds them, in one pass from its start to its end."""
    going = np.flatnonzero(np.append(data[start + 1 : end] & 0xC0 != 0x80, True)) + start + 1
    character = np.zeros(end - start + 1, np.int64)
    steps = []
    for length in range(1, max(table.longest, 4) + 1):
        going = going[going - length >= start]
        if not len(going):
            break
        piece = hashed(going - length, going)
        value = table.scores_of(piece)
        first = (character[going - start] == 0) & (data[going - length] & 0xC0 != 0x80)
        character[going[first] - start] = length
        unknown = first & np.isinf(value)
        value[unknown] = table.unknown
        is_step = np.isfinite(value)
        steps.append((going[is_step] - start, np.full(is_step.sum(), length), value[is_step], np.where(unknown, length, 1)[is_step]))
        going = going[table.may_end(piece) | (character[going - start] == 0)]
    ends, lengths, values, added = (np.concatenate(parts) for parts in zip(*steps, strict=True))
    order = np.argsort(ends, kind="stable")
    scores, tokens = [-math.inf] * (end - start + 1), [0] * (end - start + 1)
    scores[0] = 0.0
    for at, length, value, more in zip(*(part[order].tolist() for part in (ends, lengths, values, added)), strict=True):
        total, path = scores[at - length] + value, tokens[at - length] + more
        if total > scores[at] or (total == scores[at] and path < tokens[at]):
            scores[at], tokens[at] = total, path
    return tokens[-1]


def word_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: PieceTable, hasher: texts.SpanHasher) -> np.ndarray:
    """Tokens of each of the given distinct words."""
    counts, long = np.zeros(len(starts), np.int64), ends - starts > LONG_WORD
    counts[~long] = trie_counts(data, starts[~long], ends[~long], table, hasher)
    if long.any():
        hashed = hasher.over(data)
        counts[long] = [long_word_count(data, start, end, table, hashed) for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]
    return counts


def counter(table: PieceTable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that replaces the last column, a text, by its number of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known, counts = texts.SpanHasher(), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            totals = []
            for _, _, data, offsets in texts.text_blocks(batch.column(batch.num_columns - 1), 4 * texts.BLOCK_BYTES):
                filled = np.flatnonzero(np.diff(offsets))
                data = np.insert(data, offsets[filled], BLANK)
                offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
                blank = data == BLANK
                begins = blank.copy()
                begins[1:] &= ~blank[:-1]
                begins[offsets[filled]] = True
                starts = np.flatnonzero(begins)
                ends = np.append(starts[1:], len(data))
                words, one, which = np.unique(hasher(data, starts, ends), return_index=True, return_inverse=True)
                if len(known) > TABLE_WORDS:
                    known, counts = known[:0], counts[:0]
                new = np.flatnonzero(~np.isin(words, known, assume_unique=True))
                places = np.searchsorted(known, words[new])
                counts = np.insert(counts, places, word_counts(data, starts[one[new]], ends[one[new]], table, hasher))
                known = np.insert(known, places, words[new])
                sums = np.concatenate([[0], np.cumsum(counts[np.searchsorted(known, words)][which])])
                totals.append(np.diff(sums[np.searchsorted(starts, offsets)]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate([*totals, np.zeros(0, np.int64)]))], names=[*batch.schema.names[:-1], "n_tokens"])

    return count


def count_tokens(documents: DataFrame, vocabulary: dict[bytes, float], *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens) per row: tokens of the whole text's likeliest segmentation into pieces.

    A text counts as if a blank stood before it; no piece may hold a blank after another character.
    Null and empty texts have 0 tokens.
    """
    if crossing := [piece for piece in vocabulary if b" " in piece.lstrip(b" ")]:
        raise ValueError(f"pieces cross from word to word: {crossing[:3]}")
    rows = documents.select(id_column, text_column)
    return rows.mapInArrow(counter(PieceTable(vocabulary)), T.StructType([rows.schema[0], T.StructField("n_tokens", T.LongType())]))
