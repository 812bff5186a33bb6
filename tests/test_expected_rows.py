"""Queries on a few rows whose results are written out by hand."""

from __future__ import annotations

import pytest

from reelstats import queries as q
from reelstats import schemas
from tests.conftest import scratch_dir

DECEMBER, JUNE = 1_291_200_000, 1_276_000_000
RATINGS = [
    (1, 10, 5.0, DECEMBER),
    (1, 10, 5.0, DECEMBER),
    (1, 11, 2.0, JUNE),
    (2, 10, 3.0, JUNE),
    (2, 12, 4.0, 0),
    (None, 12, 1.0, DECEMBER),
    (2, 99, 2.5, JUNE),
    (3, 99, 2.5, JUNE),
    (3, 98, 1.0, JUNE),
]
MOVIES = [
    (10, "Ten (1990)", "Comedy|Drama"),
    (10, "Ten again (1990)", "Comedy"),
    (11, "Eleven (1991)", "Comedy"),
    (12, "Twélve  (1992)", "Drama"),
    (13, " twélve (1992)", None),
]

EXPECTED = {
    "filter_having_max": [(10, 5.0), (12, 4.0)],
    "join_has_rating": [(10, "Ten (1990)", "Comedy|Drama"), (10, "Ten again (1990)", "Comedy")],
    "agg_count_distinct": [(5,)],
    "orphan_ratings": [(98, 1, 1), (99, 2, 2)],
    "user_genre_preferences": [
        (1, "Comedy", 3, 4.0, 1.0),
        (1, "Drama", 2, 5.0, 2 / 3),
        (2, "Comedy", 1, 3.0, 0.5),
        (2, "Drama", 2, 3.5, 1.0),
    ],
    "genre_month_cube": [
        ("Comedy", 12, False, False, 2, 5.0),
        ("Comedy", 6, False, False, 2, 2.5),
        ("Comedy", None, False, True, 4, 3.75),
        ("Drama", 12, False, False, 3, 11 / 3),
        ("Drama", 6, False, False, 1, 3.0),
        ("Drama", None, False, False, 1, 4.0),
        ("Drama", None, False, True, 5, 3.6),
        (None, 12, True, False, 3, 11 / 3),
        (None, 6, True, False, 5, 2.2),
        (None, None, True, False, 1, 4.0),
        (None, None, True, True, 9, 26 / 9),
    ],
    "titles_under_several_ids": [(" twélve (1992)", 2, 12, 2, 2.5)],
    "next_rated_movies": [(10, 1, 99, 1), (11, 1, 10, 1), (98, 1, 99, 1)],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = scratch_dir()
    spark.createDataFrame(RATINGS, schemas.RATINGS).write.parquet(f"{path}/ratings.parquet")
    spark.createDataFrame(MOVIES, schemas.MOVIES).write.parquet(f"{path}/movies.parquet")
    return path


def close(row) -> tuple:
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_rows_are_those_written_out(spark, folder, name):
    found = [close(r) for r in getattr(q, name)(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(map(close, EXPECTED[name]), key=str)


def test_titles_agree_in_composed_lower_case(spark):
    path = scratch_dir()
    spark.createDataFrame(RATINGS, schemas.RATINGS).write.parquet(f"{path}/ratings.parquet")
    movies = [*MOVIES, (14, "TWE\u0301LVE (1992)", "War"), (12, "TWÉLVE (1992)", "War"), (15, " ", "War"), (16, "", "War"), (17, None, "War")]
    spark.createDataFrame(movies, schemas.MOVIES).write.parquet(f"{path}/movies.parquet")
    assert [tuple(r) for r in q.titles_under_several_ids(spark, path).collect()] == [(" twélve (1992)", 3, 12, 2, 2.5)]


def test_retention_counts_months_from_the_first(spark, folder):
    found = {(str(r[0]), *r[1:]) for r in q.user_retention_by_cohort(spark, folder).collect()}
    assert found == {("2010-06-01", 0, 3, 3, 1.0), ("2010-06-01", 6, 1, 3, 1 / 3)}
