"""The bias rating model and taste clusters on made-up ratings with known structure."""

from __future__ import annotations

import contextlib
import io
import random

import numpy as np
import pytest

from reelstats.plans import prediction, taste

GENRES = ["Comedy", "Drama", "Horror", "Romance"]


@pytest.fixture(scope="module")
def structured(spark):
    """Made-up ratings: each movie and each user has a true bias, plus noise.

    Users 0-29 love Horror and dislike Romance; users 30-59 the reverse.
    """
    rnd = random.Random(5)
    movies = [(m, f"Movie {m} (2000)", GENRES[m % 4]) for m in range(80)]
    movie_bias = {m: rnd.uniform(-1.0, 1.0) for m in range(80)}
    user_bias = {u: rnd.uniform(-0.7, 0.7) for u in range(60)}
    rows = []
    for u in range(60):
        for m in rnd.sample(range(80), 40):
            taste_shift = 0.0
            if GENRES[m % 4] == "Horror":
                taste_shift = 1.0 if u < 30 else -1.0
            elif GENRES[m % 4] == "Romance":
                taste_shift = -1.0 if u < 30 else 1.0
            r = 3.0 + movie_bias[m] + user_bias[u] + taste_shift + rnd.gauss(0, 0.3)
            ts = 1_000_000_000 + rnd.randint(0, 100_000_000)
            rows.append((u, m, float(min(5.0, max(0.5, round(r * 2) / 2))), ts))
    r = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    m = spark.createDataFrame(movies, "movie_id bigint, title string, genres string")
    return r, m


def test_bias_model_beats_the_mean_on_held_out_ratings(structured):
    ratings, movies = structured
    row = prediction.evaluate(ratings, movies, cutoff_ts=1_080_000_000).first()
    assert row["n_train"] + row["n_test"] == ratings.count()
    assert row["rmse"] < 0.85 * row["rmse_mean_only"]


def test_movie_biases_match_brute_force(structured):
    ratings, movies = structured
    rows = ratings.collect()
    model = prediction.fit_biases(ratings, movies, movie_shrink=10.0)
    mean = model.mean
    assert mean == pytest.approx(np.mean([r["rating"] for r in rows]))
    assert model.n_train == len(rows)
    got = {r["movie_id"]: r["movie_bias"] for r in model.movie_bias.collect()}
    for m in (0, 7, 33):
        rs = [r["rating"] for r in rows if r["movie_id"] == m]
        assert got[m] == pytest.approx(sum(x - mean for x in rs) / (len(rs) + 10.0))


def test_taste_clusters_separate_opposite_tastes(structured):
    ratings, movies = structured
    clusters = {r["user_id"]: r["cluster"] for r in taste.taste_clusters(ratings, movies, k=2).collect()}
    assert set(clusters) == set(range(60))
    first = {clusters[u] for u in range(30)}
    second = {clusters[u] for u in range(30, 60)}
    assert len(first) == 1 and len(second) == 1 and first != second


def test_clusters_that_have_not_settled_are_refused(structured):
    ratings, movies = structured
    with pytest.raises(RuntimeError, match="not settled"):
        taste.taste_clusters(ratings, movies, k=8, max_iter=1)


def test_models_of_no_ratings(structured):
    ratings, movies = structured
    row = prediction.evaluate(ratings.limit(0), movies).first()
    assert (row.n_train, row.n_test, row.rmse) == (0, 0, None)
    assert taste.taste_clusters(ratings.limit(0), movies).count() == 0


def test_each_genre_has_its_own_feature(spark):
    # Made-up ratings: the one user prefers Adventure to children.
    names = ["Adventure", "children", "Drama"]
    movies = spark.createDataFrame([(m, f"Movie {m}", name) for m, name in enumerate(names)], "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame([(1, 0, 5.0, 9), (1, 1, 1.0, 9), (2, 2, 3.0, 9)], "user_id bigint, movie_id bigint, rating double, ts bigint")
    found = {r.user_id: r.features.toArray().tolist() for r in taste.user_genre_features(ratings, movies).collect()}
    assert found == {1: [2.0, 0.0, -2.0], 2: [0.0, 0.0, 0.0]}


def test_features_are_gathered_without_a_join(structured):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        taste.user_genre_features(*structured).explain()
    assert "Aggregate" in plan.getvalue() and "Join" not in plan.getvalue()
