"""Physical plans: pruning and pushdown reach the scan, top-k never sorts everything,
per-group limits cut rows before the shuffle, and no Python runs in any query."""

from __future__ import annotations

import contextlib
import io

import pytest

from reelstats import queries as q
from reelstats.operators.joins import skew_safe_join
from reelstats.plans import rankings, storage
from reelstats.sources import tables
from tests.conftest import scratch_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_QUERIES = [
    "most_rated",
    "most_rated_all",
    "genre_count_rated",
    "top_rated_in_month",
    "most_rated_in_month",
    "genre_month_cube",
    "user_genre_preferences",
    "movie_rating_summary",
    "most_rated_per_genre",
    "catalog_quality_report",
    "quarantine_rating_lines",
    "agg_collect_by_movie",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, folder, name):
    plan = plan_of(getattr(q, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_most_rated_reads_one_column_and_takes_top_k(spark, folder):
    plan = plan_of(q.most_rated(spark, folder))
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["top_rated_in_month", "most_rated_in_month", "top_raters", "top_rated_min_count"])
def test_top_k_without_full_sort(spark, folder, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(q, name)(spark, folder))


def test_filters_reach_the_scan(spark, folder):
    plan = plan_of(q.genre_count_rated(spark, folder))
    assert "StringContains(genres,Comedy)" in plan
    assert "GreaterThanOrEqual(rating,3.0)" in plan


@pytest.mark.parametrize("name", ["most_rated_per_genre", "most_rated_per_month", "top_rated_per_genre_in_month"])
def test_group_limit_before_shuffle(spark, folder, name):
    plan = plan_of(getattr(q, name)(spark, folder))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_aggregates_combine_map_side(spark, folder):
    plan = plan_of(q.agg_count_by_movie(spark, folder))
    assert "partial_count" in plan


def test_one_month_reads_one_partition(spark, folder):
    out = f"{scratch_dir()}/by_month"
    storage.write_ratings_by_month(tables.read_ratings(spark, f"{folder}/ratings.parquet"), out)
    one = storage.read_ratings_by_month(spark, out, 2010, 12)
    plan = plan_of(one)
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "(month" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert one.where("year <> 2010 OR month <> 12").count() == 0
    # A rerun is refused unless asked to overwrite, and then replaces the table rather than adding to it.
    with pytest.raises(Exception):
        storage.write_ratings_by_month(tables.read_ratings(spark, f"{folder}/ratings.parquet"), out)
    storage.write_ratings_by_month(tables.read_ratings(spark, f"{folder}/ratings.parquet"), out, mode="overwrite")
    assert storage.read_ratings_by_month(spark, out).count() == tables.read_ratings(spark, f"{folder}/ratings.parquet").count()


@pytest.mark.parametrize(
    "name",
    ["genre_month_cube", "user_genre_preferences", "most_rated", "top_rated_in_month", "genre_count_rated",
     "orphan_ratings", "rating_by_release_decade", "genre_average_rating", "most_rated_per_genre"],
)
def test_ratings_are_scanned_once(spark, folder, name):
    assert plan_of(getattr(q, name)(spark, folder)).count("ratings.parquet") == 1


def test_december_analysis_over_pruned_partitions(spark, folder):
    ratings = tables.read_ratings(spark, f"{folder}/ratings.parquet")
    movies = tables.read_movies(spark, f"{folder}/movies.parquet")
    out = f"{scratch_dir()}/by_month"
    storage.write_ratings_by_month(ratings, out)
    december = storage.read_ratings_by_month(spark, out, month=12)
    assert "PartitionFilters: [isnotnull(month" in plan_of(december)
    pruned = rankings.top_rated_in_month(december, movies, k=None).collect()
    full = rankings.top_rated_in_month(ratings, movies, k=None).collect()
    assert pruned == full


def test_a_large_dimension_is_joined_without_sorting_the_facts(spark, folder):
    ratings, movies = tables.read_ratings(spark, f"{folder}/ratings.parquet"), tables.read_movies(spark, f"{folder}/movies.parquet")
    for how in ("inner", "left"):
        joined = skew_safe_join(ratings, movies, "movie_id", how, broadcast_limit_bytes=0)
        assert "ShuffledHashJoin" in plan_of(joined) and "Sort" not in plan_of(joined)
        assert sorted(map(str, joined.collect())) == sorted(map(str, ratings.join(movies, "movie_id", how).collect()))


def test_ratings_of_listed_movies_are_not_sorted_to_find_orphans(spark, folder):
    # Stands for a catalog that Spark would not broadcast by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan_of(q.orphan_ratings(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
