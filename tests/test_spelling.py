"""Misspelt titles against a comparison of all pairs in plain Python."""

from __future__ import annotations

import random
import unicodedata
from collections import defaultdict
from itertools import combinations

import pytest

from reelstats import queries as q
from reelstats import schemas
from reelstats.plans.spelling import misspelt_titles
from tests.conftest import tables_folder


def edits(one: str, other: str) -> int:
    """The fewest characters to insert, remove or replace."""
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def all_pairs(rows) -> set[tuple]:
    ids, by_digits = {}, defaultdict(list)
    for movie_id, title in rows:
        folded = " ".join(unicodedata.normalize("NFC", title or "").lower().split())
        if folded:
            ids[folded] = min(movie_id, ids.get(folded, movie_id))
    for title in sorted(ids):
        by_digits["".join(c for c in title if c in "0123456789")].append(title)
    return {
        (one, other, n, ids[one], ids[other])
        for titles in by_digits.values()
        for one, other in combinations(titles, 2)
        if abs(len(one) - len(other)) <= 2 and (n := edits(one, other)) <= 2
    }


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pairs_of_the_catalog(spark, data_dir, name):
    folder = tables_folder(data_dir, name)
    found = q.misspelt_titles(spark, folder).collect()
    rows = spark.read.parquet(f"{folder}/movies.parquet").select("movie_id", "title").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == all_pairs(rows)


def test_edits_anywhere_in_titles_of_any_length(spark):
    # Titles made up for the test: random letters, each with several random edits.
    dice, titles = random.Random(5), ["", " ", None, "a", "b", "ab", "é", "é", "7", "8", "(7)", "7 a", "Ａ７", "日本", "日木", "?"]
    for length in (1, 2, 3, 4, 5, 7, 9, 12, 30, 400):
        for _ in range(3):
            title = "".join(dice.choice("abcde (1é日") for _ in range(length))
            titles.append(title)
            for n_edits in (1, 2, 2, 2, 3):
                changed = title
                for _ in range(n_edits):
                    at, kind = dice.randrange(len(changed) + 1), dice.randrange(3)
                    changed = changed[:at] + ("" if kind == 0 else dice.choice("abcxé日 ")) + changed[at + (kind < 2) :]
                titles.append(changed)
    rows = [(i % 90, title) for i, title in enumerate(titles + titles[:20])]
    found = misspelt_titles(spark.createDataFrame([(*row, None) for row in rows], schemas.MOVIES)).collect()
    expected = all_pairs(rows)
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected


def test_tried_titles_are_never_broadcast(spark, data_dir):
    found = q.misspelt_titles(spark, tables_folder(data_dir, "sf0.001"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_titles(spark):
    assert misspelt_titles(spark.createDataFrame([], schemas.MOVIES)).count() == 0
