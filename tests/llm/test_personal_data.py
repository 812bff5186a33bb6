import random
import re

import pandas as pd

from reelstats.llm import personal_data
from tests.llm.documents import ODD_TEXTS, frame, words

# All names, addresses and numbers here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, written):
    digits = [int(d) for d in re.sub("[^0-9]", "", written)]
    if kind == "ip":
        return all(int(part) <= 255 for part in written.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plainly_found(text):
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if is_valid(kind, m[0])]


TRICKY = [
    "a@b.c_d@e.f x@y @z.w q@@r.s a.b@c-d.e.f.",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111110000 7 4111111111111111",
    "+1 (985) 555-6201, +44 20, ++1234567890 +1+1+12345678 +123456789012345678",
    "9" * 4000 + ".1.1.1",
]


def test_certain_spans_are_those_of_the_plain_patterns():
    for text in [*TRICKY, *[t or "" for t in ODD_TEXTS.values()]]:
        assert personal_data.certain_spans(text) == plainly_found(text)


def test_disguised_data_is_added_and_redacted(spark):
    texts = {}
    for i in range(300):
        card = f"4{i:014d}"
        card += next(str(d) for d in range(10) if personal_data.passes_luhn(card + str(d)))
        data = [f"joe.{i}@mail{i}.example.com", f"10.{i % 250}.3.{i % 200}", card, f"+1 (985) 555-{1000 + i}"][i % 4]
        texts[i] = f"{words(i, 12)} {data} {words(i + 999, 12)} v{i}.2 {i}"
    model = personal_data.fit_personal_data(frame(spark, texts))
    rows = frame(spark, [*texts.items(), (900, "pay 4111.1111.1111.1111 now"), (901, "see 2021-03-14 15 and 3.2"), *ODD_TEXTS.items(), (None, "x")])
    found = rows.select("doc_id", "text", personal_data.personal_data_spans(model)("text").alias("spans")).collect()
    clean = {r.doc_id: r.text for r in personal_data.redact_documents(rows, model).collect()}
    assert len(found) == rows.count() and set(clean) == set(texts) | set(ODD_TEXTS) | {900, 901, None}
    by_id = {r.doc_id: r for r in found}
    for r in found:
        assert [tuple(s)[:3] for s in r.spans if s.certain] == plainly_found(r.text or "")
    assert clean[900] == "pay [CARD] now"
    assert clean[901] == by_id[901].text and clean[100] is None
    assert clean[0] == by_id[0].text.replace("joe.0@mail0.example.com", "[EMAIL]")


def test_every_document_is_learned_from(spark, monkeypatch):
    """Made-up addresses stand in a few of very many documents, so that a sample would hardly hold any."""
    monkeypatch.setattr(personal_data, "MOST_HELD", 50)
    rows = spark.range(60_000).selectExpr("id AS doc_id", "if(id % 3000 = 7, concat('write to joe', id, '@mail', id, '.example.com or 5 @ 3.50'), 'plain words') AS text")
    seen = []
    fit = personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, learned: seen.append(learned) or fit(self, learned))
    personal_data.fit_personal_data(rows)
    assert seen[0].where("label = 1").agg({"weight": "sum"}).first()[0] >= 20


def test_nothing_to_learn_from_leaves_certain_spans(spark):
    for texts in ({}, {1: "plain words"}):
        model = personal_data.fit_personal_data(frame(spark, texts))
        assert personal_data.all_spans("at 1.2.3.4 now", model) == [("ip", 3, 10, True)]
    assert personal_data.redact_documents(frame(spark, {}), model).count() == 0


def test_covered_parts_match_a_comparison_with_every_span():
    draw = random.Random(2)
    spans = [(a, a + draw.randint(1, 9)) for a in draw.choices(range(400), k=60)]
    covered = personal_data.Covered(spans)
    for _ in range(300):
        a = draw.randint(0, 400)
        b = a + draw.randint(1, 5)
        touched = any(a < end and start < b for start, end in spans)
        assert covered.touches(a, b) == touched
        if not touched:
            covered.add(a, b)
            spans.append((a, b))


def test_a_long_text_full_of_addresses():
    addresses = " ".join(f"10.{i % 250}.3.{i // 250}" for i in range(20_000))
    model = personal_data.PersonalDataModel([1.0], dict.fromkeys(personal_data.KINDS, 0.5))
    assert len(personal_data.all_spans(addresses, model)) == 20_000


def test_disguised_data_that_the_corpus_holds_is_found(spark):
    """The texts that the trees are fitted on hold made-up data in disguise, and odd numbers beside it."""
    texts, disguised = {}, {}
    for i in range(600):
        certain = [f"joe.{i}@mail{i}.example.com", f"+1 ({200 + i}) 555-{1000 + i}"][i % 2]
        texts[i] = f"{words(i, 12)} {certain} {words(i + 999, 12)}"
        if i % 3 == 0:
            disguised[i] = [f"jane{i} (at) site{i} (dot) org", f"1 ({200 + i}) 555-{2000 + i}", f"{200 + i}-555-{3000 + i}"][i // 3 % 3]
            texts[i] += f" {disguised[i]} {words(i + 5000, 12)}"
        elif i % 3 == 1:
            texts[i] += f" {['2020-01-12 10', f'{100 + i}-12-{4000 + i}', f'{i + 123456789}'][i // 3 % 3]} {words(i + 5000, 12)}"
    model = personal_data.fit_personal_data(frame(spark, texts))
    for i, text in texts.items():
        assert [text[a:b] for _, a, b, certain in personal_data.all_spans(text, model) if not certain] == ([disguised[i]] if i in disguised else []), text


def test_threshold_keeps_its_precision_despite_a_high_false_example():
    counts = pd.DataFrame({"score": [1.5, 1.2, 0.4, -0.3], "true": [0, 60, 5, 2], "n": [1, 60, 25, 90]})
    assert 0.4 < personal_data._threshold(counts) <= 1.2
    assert personal_data._threshold(counts.assign(true=0)) == float("inf")
