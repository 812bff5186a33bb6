"""Operators checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelstats.operators import aggregates, joins, ranking
from reelstats.plans import history
from tests.helpers import multiset


def test_global_rank_matches_sorting(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "movie_id bigint, n_ratings bigint").repartition(6)
    got = ranking.global_rank(df, [F.desc("n_ratings"), F.asc("movie_id")]).collect()
    expected = {mid: pos + 1 for pos, (mid, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert {r["movie_id"]: r["rank"] for r in got} == expected


def test_global_rank_over_many_partitions_with_ties(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.randint(0, 3)) for i in range(20000)]
    df = spark.createDataFrame(rows, "movie_id bigint, n_ratings bigint").repartition(13)
    got = ranking.global_rank(df, [F.desc("n_ratings"), F.asc("movie_id")]).select("movie_id", "rank")
    expected = {mid: pos + 1 for pos, (mid, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert dict(map(tuple, got.collect())) == expected


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), i, rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "genre string, movie_id bigint, n_ratings bigint")
    got = ranking.top_k_per_group(df, ["genre"], [F.desc("n_ratings"), F.asc("movie_id")], 4).collect()
    expected = []
    for g in "abc":
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:4]
        expected += [(g, m[1], m[2], k + 1) for k, m in enumerate(members)]
    assert multiset([(r["genre"], r["movie_id"], r["n_ratings"], r["rank"]) for r in got]) == multiset(expected)


def test_skew_safe_join_salts_hot_keys(spark):
    # One key holds most of the facts; the dimension repeats a key and lacks one.
    # Key 1 also carries 500 identical rows, as repeated submissions would.
    facts = [(1, i) for i in range(2000)] + [(1, -1)] * 500 + [(k, k) for k in range(2, 60)] + [(999, 1)]
    dims = [(k, f"t{k}") for k in range(1, 60)] + [(1, "again")]
    f = spark.createDataFrame(facts, "movie_id bigint, v bigint")
    d = spark.createDataFrame(dims, "movie_id bigint, title string")
    salted = joins.skew_safe_join(f, d, "movie_id", broadcast_limit_bytes=0, salt_buckets=8, salt=True)
    plain = f.join(d, "movie_id")
    assert multiset(salted.select("movie_id", "v", "title").collect()) == multiset(
        plain.select("movie_id", "v", "title").collect()
    )
    assert joins.hot_keys(f, "movie_id") == [1]
    left = joins.skew_safe_join(f, d, "movie_id", how="left", broadcast_limit_bytes=0, salt_buckets=8, salt=True)
    assert multiset(left.select("movie_id", "v", "title").collect()) == multiset(
        f.join(d, "movie_id", "left").select("movie_id", "v", "title").collect()
    )
    adaptive = joins.skew_safe_join(f, d, "movie_id", broadcast_limit_bytes=0)
    assert adaptive.count() == plain.count()


def test_collect_by_movie_keeps_every_rating(spark):
    rows = [(1, 3.0), (1, 0.5), (1, 3.0), (2, 5.0), (1, 4.5)]
    df = spark.createDataFrame(rows, "movie_id bigint, rating double")
    got = {r["movie_id"]: r["ratings"] for r in aggregates.collect_by_movie(df).collect()}
    assert got == {1: [0.5, 3.0, 3.0, 4.5], 2: [5.0]}


def test_current_ratings_rule_and_merge(spark):
    # A later time wins, unknown time (0) loses to any known one, ties go to the higher rating.
    rows = [
        (1, 10, 2.0, 100),
        (1, 10, 4.0, 200),
        (1, 10, 5.0, 0),
        (1, 11, 3.0, 50),
        (1, 11, 4.5, 50),
        (2, 10, 1.0, -1),
        (2, 10, 2.0, 0),
        (None, 10, 5.0, 999),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["ts"], r["n_versions"]) for r in history.current_ratings(df).collect()}
    assert got == {(1, 10): (4.0, 200, 3), (1, 11): (4.5, 50, 2), (2, 10): (1.0, -1, 2)}
    merged = history.merge_current_ratings(history.current_ratings(df.where("ts <= 100")), df.where("ts > 100"))
    assert multiset(merged.collect()) == multiset(history.current_ratings(df).collect())
