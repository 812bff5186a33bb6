"""Tables that several deliveries keep current: drops, streams over folders, replays and restarts."""

from __future__ import annotations

import pytest
from reelstats import schemas
from reelstats.operators import filters
from reelstats.plans import catalog, history, jobs, profiles, storage, totals
from reelstats.sources import tables, text
from reelstats.streaming.results import latest_path
from tests.conftest import scratch_dir, tables_folder


def lines(spark, *content: str):
    return spark.createDataFrame(list(enumerate(content)), "line_id bigint, line string")


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def folders(spark, data_dir):
    """The same tables stored as one file each and as folders of several files."""
    single, several = tables_folder(data_dir, "sf0.001"), scratch_dir()
    for name in ("ratings", "rating_lines"):
        spark.read.parquet(f"{single}/{name}.parquet").repartition(5).write.parquet(f"{several}/{name}.parquet")
    return single, several


def test_catalog_takes_each_drop_once_and_the_later_one_wins(spark):
    root = scratch_dir()
    first = text.movies_from_lines(lines(spark, "1::A (1990)::Drama", "2::B (1991)::Comedy", "1::A2 (1990)::Drama|War", "x"))
    second = text.movies_from_lines(lines(spark, "2::B, renamed (1991)::Comedy", "3::C (1992)::War"))
    table = rows(catalog.apply_catalog_lines(spark, root, first, "first"))
    assert table == [(1, "A2 (1990)", "Drama|War", 2, 2), (2, "B (1991)", "Comedy", 1, 1)]
    assert rows(catalog.apply_catalog_lines(spark, root, first, "first")) == table
    table = [(1, "A2 (1990)", "Drama|War", 2, 2), (2, "B, renamed (1991)", "Comedy", 0, 2), (3, "C (1992)", "War", 1, 1)]
    assert rows(catalog.apply_catalog_lines(spark, root, second, "second")) == table
    assert rows(catalog.apply_catalog_lines(spark, root, first, "first")) == table


def test_catalog_history_over_three_drops(spark):
    root = scratch_dir()
    drops = [
        ["1::A::Drama", "2::B::War", "3::C::", "4::D::War", "4::D::Drama"],
        ["4::D::Drama", "1::A ::Drama", "3::C::\r", "5::E::War", "bad"],
        ["2::B::War", "1::A ::Drama"],
    ]
    for number, content in enumerate(drops, 1):
        for _ in range(2):
            found = catalog.apply_catalog_drop(spark, root, text.movies_from_lines(lines(spark, *content)), number)
    assert rows(found) == sorted(
        [
            (1, "A", "Drama", 1, 1, False),
            (1, "A ", "Drama", 2, 3, True),
            (2, "B", "War", 1, 1, False),
            (2, "B", "War", 3, 3, True),
            (3, "C", "", 1, 2, False),
            (4, "D", "Drama", 1, 2, False),
            (5, "E", "War", 2, 2, False),
        ],
        key=str,
    )


def test_rating_totals_grow_with_each_drop_once(spark):
    root = scratch_dir()
    december, june = 1_291_200_000, 1_276_000_000
    first = text.ratings_from_lines(lines(spark, f"1::7::4::{december}", f"1::7::4::{december}", f"2::7::1::{june}", "3::8::5::0", "x"))
    second = text.ratings_from_lines(lines(spark, f"9::7::5::{december}", f"9::9::2::{june}"))
    for drop, ratings in (("first", first), ("second", second), ("first", first)):
        found = totals.december_summary(totals.apply_rating_drop(spark, root, ratings, drop))
    assert rows(found) == [(7, 4, 5.0, 3.5, 3, 13 / 3), (8, 1, 5.0, 5.0, 0, None), (9, 1, 2.0, 2.0, 0, None)]


def test_current_ratings_merge_further_deliveries(spark):
    root = scratch_dir()
    first = spark.createDataFrame([(1, 7, 4.0, 100), (1, 7, 2.0, 0), (None, 7, 1.0, 5)], schemas.RATINGS)
    second = spark.createDataFrame([(1, 7, 3.0, 200), (2, 7, 5.0, 50)], schemas.RATINGS)
    assert rows(history.apply_ratings(spark, root, first, "first")) == [(1, 7, 4.0, 100, 2)]
    for _ in range(2):
        assert rows(history.apply_ratings(spark, root, second, "second")) == [(1, 7, 3.0, 200, 3), (2, 7, 5.0, 50, 1)]


def test_ratings_by_month_are_replaced(spark):
    root = scratch_dir()
    for n in (3, 2):
        storage.replace_ratings_by_month(spark, root, spark.createDataFrame([(1, 7, 4.0, 100)] * n, schemas.RATINGS))
        assert storage.read_ratings_by_month(spark, latest_path(spark, root), 1970, 1).count() == n


def test_sample_does_not_depend_on_file_splits(spark, folders):
    samples, setting = [], "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    for size in ("128m", "20k"):
        spark.conf.set(setting, size)
        samples.append(rows(profiles.sample_ratings(tables.read_ratings(spark, f"{folders[1]}/ratings.parquet"), 0.05)))
    spark.conf.set(setting, before)
    assert samples[0] == samples[1] and len(samples[0]) > 300


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("tz", ["UTC", "Europe/Athens"])
def test_month_filters_skip_files_of_other_months(spark, tz):
    path, start = scratch_dir(), 915_148_800 - 31 * 86_400  # December 1998
    for month in range(-1, 12):
        times = [(start + 86_400 * (30 * month + day) + 43_200,) for day in range(3, 20)]
        spark.createDataFrame(times, "ts long").coalesce(1).write.mode("append").parquet(path)
    december = filters.filter_month(spark.read.parquet(path), 12, tz)
    plan = december._jdf.queryExecution().executedPlan()
    n_found = plan.executeCollectPublic().__len__()
    n_read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert n_found == 17 and n_read == 17


def test_reports_share_one_scan_of_the_ratings(spark, folders):
    ratings = tables.read_ratings(spark, f"{folders[0]}/ratings.parquet")
    movies = tables.read_movies(spark, f"{folders[0]}/movies.parquet")
    for reports in (jobs.title_reports(ratings, movies), jobs.tuple_reports(ratings, movies)):
        assert all("ratings.parquet" not in plan_of(report) for report in reports.values())
