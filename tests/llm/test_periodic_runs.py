import re

import numpy as np

from reelstats.llm import periodic_runs as runs_module
from reelstats.llm.periodic_runs import periodic_runs
from tests.llm.documents import ODD_TEXTS, frame, words


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def all_runs(found, least_words=6, repeats=4):
    """(start, period, length) of all runs, by comparing every word with the one each period later."""
    runs, taken = [], set()
    for period in range(1, len(found) // repeats + 1):
        start = 0
        for i in range(len(found) - period + 1):
            if i == len(found) - period or found[i] != found[i + period]:
                length = i - start + period
                if i > start and length >= max(least_words, repeats * period) and (start, length) not in taken:
                    taken.add((start, length))
                    runs.append((start, period, length))
                start = i + 1
    return sorted(runs)


def collapsed(found, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(found) if i not in dropped)


def check(spark, texts, **options):
    found = periodic_runs(frame(spark, texts), **options).collect()
    assert len(found) == len(texts)
    for row in found:
        split = plain_words(texts[row.id])
        expected = all_runs(split, **options)
        assert [tuple(r) for r in row.runs] == expected, row.id
        assert row.collapsed == collapsed(split, expected), row.id
    return found


def test_runs_match_a_comparison_of_all_periods(spark):
    draw = np.random.default_rng(1)
    texts = {i: " ".join(draw.choice(["a", "b", "c"][: 2 + i % 2], 10 + 2 * i)) for i in range(150)}
    for i in range(150, 200):
        loop = words(i, int(draw.integers(1, 40)))
        texts[i] = f"{words(i + 1, 9)} " + f"{loop}\n" * int(draw.integers(3, 8)) + words(i + 2, 9)
    nested = "x x x x x x y " * 5
    texts |= {300: nested * 2 + "z", 301: f"{nested} b " * 4, 302: "a b a b a b a b a b a a a a a a", 303: "a a a a a", 304: "a a a a a a", 305: "a b c " * 4}
    assert any(len(r.runs) > 2 for r in check(spark, texts))


def test_runs_across_tiles_are_stitched(spark, monkeypatch):
    monkeypatch.setattr(runs_module, "SMALL_PERIODS", 4)
    draw = np.random.default_rng(2)
    texts = {i: " ".join(draw.choice(["a", "b"], 40)) + " " + f"{words(i, i)} " * int(draw.integers(3, 30)) + "end " + "b a " * i for i in range(1, 60)}
    assert max(len(r.runs) for r in check(spark, texts)) > 2
    check(spark, texts, least_words=9, repeats=3)


def test_odd_rows_have_defined_results(spark):
    check(spark, {i: t for i, t in ODD_TEXTS.items() if i != 106})
    rows = [(None, "b " * 7), (None, None), (1, "a " * 8), (1, "a " * 8), (1, "a c"), (106, ODD_TEXTS[106]), (107, f"{ODD_TEXTS[106]} " * 4)]
    found = periodic_runs(frame(spark, rows)).collect()
    own = sorted((r.id or 0, [tuple(run) for run in r.runs if run.period in (1, 30_000)]) for r in found if r.id != 106)
    assert own == [(0, []), (0, [(0, 1, 7)]), (1, []), (1, [(0, 1, 8)]), (1, [(0, 1, 8)]), (107, [(0, 30_000, 120_000)])]
    assert periodic_runs(frame(spark, {})).count() == 0


def test_a_long_loop_of_one_word(spark):
    row = periodic_runs(frame(spark, {1: "na " * 1_000_000})).first()
    assert ([tuple(r) for r in row.runs], row.collapsed) == ([(0, 1, 1_000_000)], "na")
