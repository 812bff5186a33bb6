import re

from reelstats.llm import benchmark_overlap as overlap
from tests.llm.documents import ODD_TEXTS, frame, words


def word_list(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(texts, items, size):
    """Hit word positions and items of every text, by trying every window at every word."""
    result = {}
    for i, text in texts.items():
        found, hits, named = word_list(text), set(), set()
        for item, content in items:
            window = word_list(content)
            for start in range(max(len(window) - size + 1, min(len(window), 1))):
                part = window[start : start + size]
                for at in range(len(found) - len(part) + 1):
                    if found[at : at + len(part)] == part:
                        hits |= set(range(at, at + len(part)))
                        named |= {str(item)} if item is not None else set()
        result[i] = (len(found), sorted(hits), sorted(named))
    return result


ITEMS = [(1, words(50, 25)), (2, words(51, 9)), (10, "Only four words here"), (3, None), (4, "?!"), (5, words(50, 14)), (None, words(52, 12)), (5, words(50, 14))]
TEXTS = ODD_TEXTS | {
    1: f"{words(1, 20)} {words(50, 25).upper()} {words(2, 20)}",
    2: words(51, 9).replace(" ", " -- "),
    3: "only four, words; here only four words here",
    4: " ".join(words(50, 25).split()[5:14]),
    5: f"x {words(52, 12)}",
    6: words(50, 25) * 2,
}


def found_in(spark, texts, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return {r.id: (r.n_words, r.hits, r["items"]) for r in overlap.benchmark_overlap(frame(spark, texts), benchmark).collect()}


def test_hits_and_items_match_a_search_at_every_word(spark):
    assert found_in(spark, TEXTS, ITEMS) == expected(TEXTS, ITEMS, 10)


def test_a_benchmark_searched_in_parts_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(overlap, "PATTERN_BYTES", 600)
    assert found_in(spark, TEXTS, ITEMS) == expected(TEXTS, ITEMS, 10)


def test_empty_tables(spark):
    assert found_in(spark, {}, ITEMS) == {}
    assert found_in(spark, {1: "a b"}, []) == {1: (2, [], [])}
