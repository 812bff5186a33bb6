import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstats.llm import pieces, token_counts, token_shards
from reelstats.llm.key_index import KeyIndex
from tests.llm.documents import LONG_TEXTS, ODD_TEXTS, frame, words

TEXTS = ODD_TEXTS | {i: words(i, 40 * i) for i in range(1, 12)} | {20: "tab\tand \n mixed  blanks 　 it's</s> <|endoftext|>", 21: "<|endoftext|>", 22: "a <|endoftext|> b<|endoftext|><|endoftext|>  c <|endof text|>"}


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    return os.environ["TOKENIZER_DIR"]


def test_pieces_are_those_of_the_library_and_decode_alike(spark, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    library, model = SentencePieceProcessor(model_file=path), pieces.load_model(path)
    rows = pieces.decode_pieces(pieces.encode_pieces(frame(spark, TEXTS), model), model).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids))
    assert pieces.encode_pieces(frame(spark, {}), model).count() == 0
    at_once = pieces.encode_pieces(frame(spark, TEXTS), model, decoded=True)
    assert sorted(at_once.collect()) == sorted(rows)


def test_shards_hold_the_ids_in_order_of_documents(spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    library, at, expected = Tokenizer.from_file(path), 0, {}
    for i, text in sorted(TEXTS.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    for shard_bytes in (token_shards.SHARD_BYTES, 100):
        manifest = token_shards.write_token_shards(frame(spark, [*TEXTS.items(), (None, "left out")]), path, end_id=2, shard_bytes=shard_bytes)
        assert {r.key: tuple(r)[1:] for r in token_shards.summarize_shards(manifest).collect()} == expected
    assert token_shards.summarize_shards(manifest).rdd.getNumPartitions() == manifest.count() > 1
    one = token_shards.ShardReader(manifest.first().path)
    assert one.find(one.keys).tolist() == list(range(len(one.keys)))
    assert one.find(np.array([987_654_321])).tolist() == [-1]


def test_repeated_ids_and_empty_tables_in_shards(spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    twice = token_shards.write_token_shards(frame(spark, [(1, "same"), (1, "same"), (2, None)]), path, end_id=2)
    assert sorted((r.key, r.start) for r in token_shards.summarize_shards(twice).collect()) == [(1, 0), (1, 2), (2, 4)]
    assert token_shards.summarize_shards(token_shards.write_token_shards(frame(spark, {}), path, end_id=2)).count() == 0


def test_key_index_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(-(2**60), 2**60, 5000))
    numbers = KeyIndex.build(keys).numbers(keys)
    assert sorted(numbers.tolist()) == list(range(len(keys)))
    assert KeyIndex.build(keys[:0]).numbers(keys[:2]).tolist() == [-1, -1]


def fewest_likeliest(text, vocabulary):
    """Token count of the best path, by trying every piece at every character."""
    if not text:
        return 0
    text, unknown = f" {text}", min(vocabulary.values()) - token_counts.UNKNOWN_PENALTY
    best = [(0.0, 0)] + [(-np.inf, 0)] * len(text)
    for i in range(len(text)):
        for j in range(i + 1, min(len(text), i + 20) + 1):
            piece = text[i:j].encode()
            if piece in vocabulary or j == i + 1:
                score, count = (vocabulary[piece], 1) if piece in vocabulary else (unknown, len(piece))
                best[j] = max(best[j], (best[i][0] + score, best[i][1] - count))
    return -best[-1][1]


def test_counts_are_those_of_the_likeliest_path(spark, tokenizers):
    vocabulary = token_counts.zipf_vocabulary(f"{tokenizers}/piece_bpe_32k.model")
    known = TEXTS | LONG_TEXTS
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(frame(spark, known), vocabulary).collect()}
    assert found == {i: fewest_likeliest(text, vocabulary) for i, text in known.items()}
    with pytest.raises(ValueError):
        token_counts.count_tokens(frame(spark, {}), {b"a b": -1.0})
