"""The four questions on a small hand-built fixture that separates every rule.

Movie 99 is the most rated id but is not in the catalog; 3 and 4 carry a genre
word only in the title; 5 and 7 have ratings on a month boundary that moves with
the time zone; 8 has a leading quote and a non-ASCII letter and tops the December
romances on a single rating; 10 has no rating. All rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.plans import genres, jobs, rankings
from reelstats.sinks import reports
from reelstats.sources import text
from tests.conftest import scratch_dir
from tests.helpers import as_pairs

MOVIE_LINES = [
    "1::Alpha (1995)::Comedy|Romance",
    "2::Bravo (1996)::Comedy",
    "3::Tears of Comedy, The (1983)::Drama",
    "4::Deadly Romance (1993)::Action|Crime",
    "5::Echo: Part II (2001)::Drama|Romance",
    "6::Foxtrot (2002)::Comedy",
    "7::Golf (2003)::Comedy|Romance",
    '8::"Hôtel" Huit (2004)::Romance',
    "9::India (2005)::(no genres listed)",
    "10::Juliet (2006)::Comedy",
]

RATING_LINES = [
    "1::1::5::976881600",
    "2::1::4::1008417600",
    "3::1::1::992606400",
    "4::1::3::992606400",
    "1::2::3::992606400",
    "2::2::0.5::992606400",
    "1::3::4::992606400",
    "1::4::5::976881600",
    "1::5::4.5::976881600",
    "2::5::4.5::1008417600",
    "3::5::1.5::975627000",
    "1::6::2.5::976881600",
    "2::6::2::976881600",
    "1::7::2::978305400",
    "1::8::5::1008417600",
    "1::9::3.5::992606400",
    "1::99::5::976881600",
    "2::99::5::976881600",
    "3::99::5::976881600",
    "4::99::5::976881600",
    "5::99::5::976881600",
]


def lines_frame(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_id bigint, line string")


@pytest.fixture(scope="module")
def fixture_tables(spark):
    ratings = text.ratings_from_lines(lines_frame(spark, RATING_LINES))
    movies = text.movies_from_lines(lines_frame(spark, MOVIE_LINES))
    return ratings, movies


def test_most_rated(fixture_tables):
    ratings, movies = fixture_tables
    assert as_pairs(rankings.most_rated(ratings, movies), "movie_id", "n_ratings") == "1:4 5:3 2:2 6:2 3:1 4:1 7:1 8:1 9:1"


def test_uncatalogued_id_takes_a_slot(fixture_tables):
    ratings, movies = fixture_tables
    assert as_pairs(rankings.most_rated(ratings, movies, k=3), "movie_id", "n_ratings") == "1:4 5:3"


def test_comedies_rated_three_or_more(fixture_tables):
    ratings, movies = fixture_tables
    assert genres.genre_count_rated(ratings, movies).first()["n_movies"] == 2
    assert genres.genre_count_rated(ratings, movies, match="record").first()["n_movies"] == 3


def test_count_forms_agree(fixture_tables):
    ratings, movies = fixture_tables
    by_max = genres.genre_count_rated_by_max(ratings, movies).first()["n_movies"]
    assert by_max == genres.genre_count_rated(ratings, movies).first()["n_movies"]


def test_december_romances(fixture_tables):
    ratings, movies = fixture_tables
    got = rankings.top_rated_in_month(ratings, movies)
    assert as_pairs(got, "movie_id", "avg_rating") == "8:5.0 1:4.5 5:4.5 7:2.0"
    record = rankings.top_rated_in_month(ratings, movies, match="record")
    assert as_pairs(record, "movie_id", "avg_rating") == "4:5.0 8:5.0 1:4.5 5:4.5 7:2.0"
    athens = rankings.top_rated_in_month(ratings, movies, tz="Europe/Athens")
    assert as_pairs(athens, "movie_id", "avg_rating") == "8:5.0 1:4.5 5:3.5"


def test_most_rated_in_december(fixture_tables):
    ratings, movies = fixture_tables
    assert as_pairs(rankings.most_rated_in_month(ratings, movies), "movie_id", "n_ratings") == "1:2 5:2 6:2 4:1 7:1 8:1"
    athens = rankings.most_rated_in_month(ratings, movies, tz="Europe/Athens")
    assert as_pairs(athens, "movie_id", "n_ratings") == "5:3 1:2 6:2 4:1 8:1"


def test_results_ignore_session_time_zone(spark, fixture_tables):
    ratings, movies = fixture_tables
    before = as_pairs(rankings.most_rated_in_month(ratings, movies, tz="Europe/Athens"), "movie_id", "n_ratings")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = as_pairs(rankings.most_rated_in_month(ratings, movies, tz="Europe/Athens"), "movie_id", "n_ratings")
        utc = as_pairs(rankings.top_rated_in_month(ratings, movies), "movie_id", "avg_rating")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert utc == "8:5.0 1:4.5 5:4.5 7:2.0"


def test_results_ignore_partitioning(fixture_tables):
    ratings, movies = fixture_tables
    spread = ratings.repartition(7, "ts")
    assert as_pairs(rankings.most_rated(spread, movies.repartition(3)), "movie_id", "n_ratings") == (
        "1:4 5:3 2:2 6:2 3:1 4:1 7:1 8:1 9:1"
    )


def test_first_report_lines(spark, fixture_tables):
    ratings, movies = fixture_tables
    out = scratch_dir()
    result = jobs.reports_from_tables(spark, ratings, movies, f"{out}/title")
    lines = {(r["report"], r["line_no"]): r["text"] for r in result.collect()}
    assert lines[("most_rated", 1)] == "Alpha (1995)"
    assert lines[("comedies", 1)] == "2 comedies were rated with 3 or more points."
    assert lines[("romances", 1)] == '"Hôtel" Huit (2004)'
    assert len([k for k in lines if k[0] == "most_rated"]) == 9

    tuples = dict(
        ((r["report"], r["line_no"]), r["text"])
        for r in jobs.write_reports(spark, jobs.tuple_reports(ratings, movies), f"{out}/tuple").collect()
    )
    assert tuples[("most_rated", 1)] == "(1,(4,Alpha (1995)))"
    # Whole-record matching lets the title "Deadly Romance" in, ahead of 8 on the id tie-break.
    assert tuples[("romances", 1)] == "(Deadly Romance (1993),5.0)"
    assert tuples[("romances", 2)] == '("Hôtel" Huit (2004),5.0)'
    assert tuples[("comedies", 1)] == "3 comedies were rated with 3 or more points."


def test_report_refuses_existing_folder(spark, fixture_tables):
    ratings, movies = fixture_tables
    out = f"{scratch_dir()}/titles"
    lines = reports.title_lines(rankings.most_rated(ratings, movies), rankings.by_count_then_title())
    reports.write_report(lines, out)
    with pytest.raises(Exception):
        reports.write_report(lines, out)
    reports.write_report(lines, out, mode="overwrite")
    assert [r["text"] for r in reports.read_report(spark, out).orderBy("line_no").collect()][:2] == [
        "Alpha (1995)",
        "Echo: Part II (2001)",
    ]


def test_float_text_of_average(spark):
    ranked = spark.createDataFrame([("T", 13 / 3), (None, 5.0)], "title string, avg_rating double")
    lines = reports.title_average_lines(ranked, [F.desc("avg_rating")]).orderBy("line_no").collect()
    assert [r["text"] for r in lines] == ["(,5.0)", "(T,4.3333335)"]


def test_title_job_refuses_then_rewrites_the_same_reports(spark):
    out = f"{scratch_dir()}/job"
    ratings_lines, movie_lines = lines_frame(spark, RATING_LINES), lines_frame(spark, MOVIE_LINES)
    first = sorted(map(tuple, jobs.title_report_job(spark, ratings_lines, movie_lines, out).collect()))
    with pytest.raises(Exception):
        jobs.title_report_job(spark, ratings_lines, movie_lines, out)
    again = sorted(map(tuple, jobs.title_report_job(spark, ratings_lines, movie_lines, out, mode="overwrite").collect()))
    assert first == again
    assert ("comedies", 1, "2 comedies were rated with 3 or more points.") in first
    assert ("most_rated_december", 1, "Alpha (1995)") in first


def test_empty_inputs(spark):
    ratings = text.ratings_from_lines(lines_frame(spark, []))
    movies = text.movies_from_lines(lines_frame(spark, []))
    assert rankings.most_rated(ratings, movies).count() == 0
    assert rankings.top_rated_in_month(ratings, movies).count() == 0
    assert rankings.most_rated_in_month(ratings, movies).count() == 0
    assert genres.genre_count_rated(ratings, movies).collect()[0]["n_movies"] == 0
    result = jobs.reports_from_tables(spark, ratings, movies, f"{scratch_dir()}/empty")
    assert [tuple(r) for r in result.collect()] == [("comedies", 1, "0 comedies were rated with 3 or more points.")]
