"""Estimated raters per period and movies liked together, against exact counts in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from itertools import combinations, pairwise

import numpy as np
import pytest

from reelstats import queries as q
from reelstats import schemas
from reelstats.operators import walks
from reelstats.plans import audience
from tests.conftest import tables_folder


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_raters_per_period_are_close_to_exact_counts(spark, data_dir, name):
    folder, exact = tables_folder(data_dir, name), defaultdict(set)
    for row in spark.read.parquet(f"{folder}/ratings.parquet").where("user_id IS NOT NULL AND ts <> 0").collect():
        year = datetime.fromtimestamp(row.ts, UTC).year
        for first, last in ((year, year), (year // 10 * 10, year // 10 * 10 + 9)):
            exact[row.movie_id, date(first, 1, 1), date(last, 12, 1)].add(row.user_id)
    found = {tuple(r)[:3]: r.n_users_approx for r in q.raters_in_any_period(spark, folder).collect()}
    assert set(found) == set(exact)
    errors = [abs(found[key] - len(users)) for key, users in exact.items()]
    assert all(e <= max(1, 0.15 * len(users)) for e, users in zip(errors, exact.values(), strict=True))
    assert sum(e <= 0.05 * len(users) for e, users in zip(errors, exact.values(), strict=True)) >= 0.95 * len(exact)


def test_periods_may_overlap_and_be_empty(spark):
    ratings = spark.createDataFrame([(u, 7, 3.0, 86_400 * day) for u, day in ((1, 5), (1, 40), (2, 40), (3, 70), (None, 5))], schemas.RATINGS)
    january, march = date(1970, 1, 1), date(1970, 3, 1)
    monthly = audience.monthly_raters(ratings)
    found = audience.raters_in_periods(monthly, [(january, january), (january, march), (march, march), (date(1980, 1, 1), date(1980, 2, 1))])
    assert sorted(tuple(r) for r in found.collect()) == [(7, january, january, 1), (7, january, march, 3), (7, march, march, 1)]
    assert audience.raters_in_periods(monthly.limit(0)).count() == 0


def test_movies_liked_together_match_a_count_of_all_sets(spark):
    likes = {u: [m for m in range(1, 9) if (u * m + u // 7) % 5 < 2 or m == 3] for u in range(120)}
    rows = [(u, m, 4.5, 5) for u, movies in likes.items() for m in movies] * 2 + [(u, 9, 3.5, 5) for u in range(200)] + [(None, 1, 5.0, 5)]
    counts = Counter(s for movies in likes.values() for size in range(2, 9) for s in combinations(movies, size))
    for share, users in ((0.02, 40), (0.15, 10)):
        found = audience.movies_liked_together(spark.createDataFrame(rows, schemas.RATINGS), least_share=share, least_users=users).collect()
        expected = {s: n for s, n in counts.items() if n >= max(users, share * 200)}
        assert len(found) == len(expected) > 0 and {tuple(r.movie_ids): r.n_users for r in found} == expected
    assert audience.movies_liked_together(spark.createDataFrame([], schemas.RATINGS)).count() == 0


def walk_shares(moves, movies, follow=0.85):
    """The long-run shares by solving the linear equations of the walk."""
    place = {m: i for i, m in enumerate(sorted(movies))}
    chances = np.zeros((len(place), len(place)))
    for (movie, following), n in moves.items():
        chances[place[movie], place[following]] = n
    going = chances.sum(axis=1, keepdims=True)
    steps = np.where(going > 0, follow * chances / np.maximum(going, 1) + (1 - follow) / len(place), 1 / len(place))
    shares = np.linalg.solve(np.vstack([(steps.T - np.eye(len(place)))[:-1], np.ones(len(place))]), np.eye(len(place))[-1])
    return {m: shares[i] for m, i in place.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_central_movies_solve_the_equations_of_the_walk(spark, data_dir, name):
    folder, first = tables_folder(data_dir, name), defaultdict(dict)
    for row in spark.read.parquet(f"{folder}/ratings.parquet").where("user_id IS NOT NULL AND ts <> 0").collect():
        first[row.user_id][row.movie_id] = min(row.ts, first[row.user_id].get(row.movie_id, row.ts))
    moves, movies = Counter(), {m for rated in first.values() for m in rated}
    for rated in first.values():
        moves.update(pairwise(sorted(rated, key=lambda m: (rated[m], m))))
    found = {r.movie_id: r.score for r in q.central_movies(spark, folder).collect()}
    assert found == pytest.approx(walk_shares(moves, movies), rel=1e-6) and sum(found.values()) == pytest.approx(1)


def test_central_movies_without_moves_are_equal(spark):
    ratings = spark.createDataFrame([(1, 5, 3.0, 9), (2, 6, 3.0, 9), (None, 7, 3.0, 9), (3, 8, 3.0, 0)], schemas.RATINGS)
    assert sorted(map(tuple, audience.central_movies(ratings).collect())) == [(5, 0.5), (6, 0.5)]
    assert audience.central_movies(ratings.limit(0)).count() == 0


def test_a_walk_that_settles_slowly_goes_over_many_small_blocks(spark):
    # Made-up moves: most users go to and fro between movies 1 and 2.
    moves = {(1, 2): 9, (2, 1): 8, (2, 4): 1, (3, 1): 2, (4, 3): 1}
    rows = [(a, b, n) for (a, b), n in moves.items()] + [(1, None, 3), (5, None, 1)]
    table = spark.createDataFrame(rows, "movie_id bigint, next_movie_id bigint, n_users bigint")
    found = {r.movie_id: r.score for r in walks.long_run_shares(table, 0.85, 1e-3, block_movies=1).collect()}
    assert found == pytest.approx(walk_shares(moves, range(1, 6)), rel=0.01)
