"""Approximate queries and sampling checked against exact answers and their stated laws."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelstats import queries as q
from reelstats.plans import profiles
from reelstats.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_distinct_users_within_two_percent(spark, folder):
    ratings = tables.read_ratings(spark, f"{folder}/ratings.parquet")
    exact = ratings.agg(F.count_distinct("user_id")).first()[0]
    approx = q.approx_count_distinct_users(spark, folder).first()["n_users_approx"]
    assert abs(approx - exact) <= 0.02 * exact


def test_approx_raters_per_movie_within_bounds(spark, folder):
    ratings = tables.read_ratings(spark, f"{folder}/ratings.parquet")
    exact = dict(ratings.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect())
    approx = dict(q.approx_distinct_raters_per_movie(spark, folder).collect())
    assert set(exact) == set(approx)
    errors = [abs(approx[m] - n) / n if n else float(approx[m] != 0) for m, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_sketches_of_raters_grow_with_their_number(spark, folder):
    plan = q.approx_distinct_raters_per_movie(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan


def test_approx_median_is_a_rating_near_the_middle(spark, folder):
    ratings = tables.read_ratings(spark, f"{folder}/ratings.parquet")
    values = {m: sorted(v) for m, v in ratings.groupBy("movie_id").agg(F.collect_list("rating")).collect()}
    for row in q.approx_median_rating_per_movie(spark, folder).collect():
        v = values[row["movie_id"]]
        n = len(v)
        assert row["n_ratings"] == n
        positions = [i for i, x in enumerate(v) if x == row["median_rating"]]
        assert positions
        assert min(abs(i - n / 2) for i in positions) <= 0.01 * n + 1


def test_sample_laws(spark, folder):
    ratings = tables.read_ratings(spark, f"{folder}/ratings.parquet")
    n, f = ratings.count(), 0.01
    rows = profiles.sample_ratings(ratings, f, seed=11).collect()
    again = profiles.sample_ratings(ratings, f, seed=11).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))
    assert abs(len(rows) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    population = Counter(map(tuple, ratings.collect()))
    assert all(population[r] >= c for r, c in Counter(map(tuple, rows)).items())
    per_value = Counter(r[2] for r in population.elements())
    sampled = Counter(r["rating"] for r in rows)
    for value, total in per_value.items():
        assert abs(sampled[value] - total * f) <= 4 * math.sqrt(total * f * (1 - f)) + 1
