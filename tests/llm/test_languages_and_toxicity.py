import re
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from reelstats.llm import deobfuscation, language, toxicity
from tests.llm.documents import LONG_TEXTS, ODD_TEXTS, frame, words

SYLLABLES = {"aa": "ka lo mi ter an do", "bb": "sch ung ver ein ich", "cc": "eau ique ment ouais"}
INSULTS = ["grumbol", "snarvick", "plodwit"]
"""Invented insults; the toxic texts of these tests are made up around them."""


def test_language_of_held_out_and_mixed_texts(spark):
    texts = {(k * 100 + i): (name, words(k * 1000 + i, 5 + i, SYLLABLES[name])) for k, name in enumerate(SYLLABLES) for i in range(40)}
    rows = frame(spark, {i: t for i, (_, t) in texts.items()}).withColumn("lang", F.element_at(F.create_map(*[F.lit(x) for k, n in enumerate(SYLLABLES) for x in (k, n)]), F.floor(F.col("doc_id") / 100).cast("int")))
    model = language.fit_languages(rows.where("doc_id % 4 != 2"))
    found = {r.doc_id: r for r in language.identify_languages(rows, model).collect()}
    assert np.mean([found[i].language == name for i, (name, _) in texts.items() if i % 4 == 2]) >= 0.95
    mixed = f"{words(1, 30, SYLLABLES['aa'])} {words(2, 60, SYLLABLES['bb'])}"
    result = language.identify_languages(frame(spark, {1: mixed}), model).first()
    assert result.language == "bb" and 0.25 < result.shares["aa"] < 0.42


def test_texts_without_letters_and_models_without_languages(spark):
    rows = frame(spark, [*ODD_TEXTS.items(), (110, "123 -- !"), (111, "— …"), (None, "ka lo")], lang="aa")
    model = language.fit_languages(rows)
    found = {r.doc_id: (r.language, r.score) for r in language.identify_languages(rows, model).collect()}
    assert len(found) == rows.count()
    assert {i for i, (name, _) in found.items() if name == "und"} == {100, 101, 102, 110, 111}
    assert all(0 <= score <= 1 for _, score in found.values())
    nothing = language.fit_languages(frame(spark, {1: "ka"}))
    assert language.identify_languages(frame(spark, {1: "ka"}), nothing).first().language == "und"
    assert language.identify_languages(frame(spark, {}), model).count() == 0


def test_forward_backward_matches_all_labellings():
    draw = np.random.default_rng(2)
    scores, transitions = draw.normal(size=(4, 2)), draw.normal(size=(2, 2))
    shares, changes = language.chain_shares(scores, np.array([0]), np.array([4]), transitions)
    expected, seen, total = np.zeros((4, 2)), np.zeros((2, 2)), 0.0
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[t, k] for t, k in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:], strict=False)))
        total += weight
        for t, k in enumerate(path):
            expected[t, k] += weight
        for a, b in zip(path, path[1:], strict=False):
            seen[a, b] += weight
    assert np.allclose(shares, expected / total) and np.allclose(changes, seen / total)


def toxic_texts():
    texts = {i: words(i, 60) for i in range(400)}
    labels = [(i, int(i % 4 == 0)) for i in texts]
    for i, toxic in labels:
        if toxic:
            texts[i] = f"{texts[i]} {INSULTS[i // 4 % 3]} {words(i + 1000, 30)}"
    return texts, labels


def test_toxicity_of_held_out_and_disguised_texts(spark):
    texts, labels = toxic_texts()
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(frame(spark, texts), table.where("doc_id % 5 != 0"))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, texts), model).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(toxic) for i, toxic in labels if i % 5 == 0]) >= 0.95
    disguised = {1: "ka lo gr0mbol".replace("0", "u"), 2: "mi p l o d w i t an", 3: "snaaaarv1ck do", 4: "mi an do 3 lo", 5: None}
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, disguised), model).collect()}
    assert min(scores[2], scores[3]) > 0.5 > max(scores[4], scores[5])


def test_toxicity_with_odd_rows_and_labels(spark):
    rows = frame(spark, [*ODD_TEXTS.items(), *LONG_TEXTS.items(), (100, None), (None, "a")])
    for labels in ([], [(103, 1), (104, None)], [(103, 0), (106, 0)]):
        model = toxicity.fit_toxicity(rows, spark.createDataFrame(labels, "doc_id long, toxic int"))
        found = toxicity.score_toxicity(rows, model).collect()
        assert len(found) == rows.count() and all(0 <= r.score <= 1 for r in found)


def model_of(text):
    counts = np.full((28, 28, 28), 0.1)
    codes = [0, 0, *[ord(c) - 96 if c.isalpha() else 0 for c in text]]
    for a, b, c in zip(codes, codes[1:], codes[2:], strict=False):
        counts[a, b, c] += 1
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def test_restoring_prefers_likely_letters():
    restorer = deobfuscation.Restorer(model_of("the idle clown is silent and a solid stone lies in the field; an idiot, an ass " * 20))
    # Disguises made up for the test: at the end of words, of three letters, with wide gaps, and marks that disguise nothing.
    written = ["a55 idio7, a$$!", "an a s s", "t  h  e  idle", "1 2 3 4", "field! 42", "so e.g. a stone"]
    plain = ["ass idiot, ass!", "an ass", "the  idle", "1 2 3 4", "field! 42", "so e.g. a stone"]
    assert restorer.column(pa.array(written)).to_pylist() == plain
    assert restorer.text("a CL0WN, s0l1d; s i l e n t fiiiield 42 x") == "a clown, solid; silent field 42 x"


def test_decoder_finds_the_best_of_all_paths():
    model = model_of("the idle clown is silent and a solid stone lies in the field " * 20)

    def score(letters):
        codes = [0, 0, *[ord(c) - 96 if c.isalpha() else 0 for c in letters], 0]
        return sum(model[a, b, c] for a, b, c in zip(codes, codes[1:], codes[2:], strict=False))

    for written in ("1d1e", "s0l1d", "f|||eeeld", "11", "9++1", "sssst0nnn3", "2|x", "a"):
        options = []
        for match in re.finditer(r"(.)\1*", written):
            n = len(match[0])
            kept = {n: 0.0} if n < 3 else {1: 0.0, 2: deobfuscation.REPEAT_COST}
            options.append([(letter * k, cost) for letter in deobfuscation.LOOK_ALIKES.get(match[1], match[1]) for k, cost in kept.items()])
        paths = {"".join(a for a, _ in path): sum(c for _, c in path) for path in product(*options)}
        best = max(score(letters) - cost for letters, cost in paths.items())
        found = deobfuscation.Restorer(model).word(written)
        assert np.isclose(score(found) - paths[found], best)


def test_language_training_draws_enough_words():
    """Short texts need many known words, so training must not shrink to a few chains."""
    sample = pd.DataFrame({"text": [words(k, 200, s) for k, s in enumerate(SYLLABLES.values())], "lang": list(SYLLABLES)})
    _, counts, labels = language._training_chains(sample, sorted(SYLLABLES))
    assert len(counts) == len(labels) >= 190_000


def test_language_training_keeps_the_features_of_a_long_word_once():
    sample = pd.DataFrame({"text": ["z" * 20_000, "ka lo " * 100], "lang": ["aa", "bb"]})
    (buckets, counts), chained, _ = language._training_chains(sample, ["aa", "bb"])
    assert len(counts) == 3 and len(buckets) == counts.sum() < 50_000 and (chained == 0).sum() > 50_000
