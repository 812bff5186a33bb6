import numpy as np
from pyspark.sql import functions as F

from reelstats.llm.fingerprints import FREQUENT_BITS, LEAST, MOST, RARE_BITS, USUAL, chunk_ends, containment, gear_hashes, with_fingerprints
from tests.llm.documents import ODD_TEXTS, frame, words


def cut_one_by_one(hashes, size):
    """Chunk ends of one text, byte by byte."""
    ends, start = [], 0
    for i in range(1, size + 1):
        bits = RARE_BITS if i - start < USUAL else FREQUENT_BITS
        if i == size or i - start >= MOST or i - start >= LEAST and int(hashes[i - 1]) >> (32 - bits) == 0:
            ends.append(i)
            start = i
    return ends


def test_texts_cut_in_step_are_cut_as_if_alone():
    texts = [words(i, 20 * i).encode() for i in range(8)] + [b"", b"a", b"z" * 2000]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    owners, ends = chunk_ends(data, offsets)
    for k, text in enumerate(texts):
        alone = gear_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert (ends[owners == k] - offsets[k]).tolist() == cut_one_by_one(alone, len(text))


def test_containment_survives_shifts_and_tells_texts_apart(spark):
    first, other = words(1, 2000), words(2, 2000)
    half = len(first) // 2
    pairs = {1: first, 2: f"x{first}", 3: first[:half] + other[half:], 4: other}
    rows = frame(spark, pairs).withColumn("original", F.lit(first))
    found = with_fingerprints(rows, {"text": "a", "original": "b"}).select("doc_id", containment("b", "a").alias("share"))
    shares = {r.doc_id: r.share for r in found.collect()}
    assert shares[1] == 1 and shares[2] > 0.98 and 0.45 < shares[3] < 0.55 and shares[4] < 0.02


def test_odd_texts(spark):
    rows = with_fingerprints(frame(spark, [*ODD_TEXTS.items(), (103, "a")]), {"text": "id"})
    found = [(r.doc_id, r.id) for r in rows.collect()]
    assert len(found) == len(ODD_TEXTS) + 1 and len({f for i, f in found if i == 103}) == 1
    assert {f for i, f in found if i in (100, 101)} == {""}
    shares = rows.select(containment("id", "id").alias("own"), containment(F.lit(None).cast("string"), "id").alias("none"), "id").collect()
    assert all(r.own == 1 and r.none == float(r.id == "") for r in shares)
    assert with_fingerprints(frame(spark, {}), {"text": "f"}).count() == 0
