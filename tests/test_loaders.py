"""Loaders of ``::`` text drops: valid odd lines, malformed lines, strict mode and round trips.

Every line here is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.plans import storage
from reelstats.sources import text
from tests.conftest import scratch_dir, tables_folder


def lines_frame(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_id bigint, line string")


def load_one(spark, line):
    rows = text.ratings_from_lines(lines_frame(spark, [line])).collect()
    return rows[0] if rows else None


@pytest.mark.parametrize(
    "line, expected",
    [
        ("1::1::4::0", (1, 1, 4.0, 0, None)),
        ("1::1::4::-1", (1, 1, 4.0, -1, 12)),
        ("abc::1::4::976881600", (None, 1, 4.0, 976881600, 12)),
        ("1::1::4::976881600::extra", (1, 1, 4.0, 976881600, 12)),
        ("1::3000000000::4::976881600", (1, 3000000000, 4.0, 976881600, 12)),
        (" 7 ::\t12 ::4.0::976881600\r", (7, 12, 4.0, 976881600, 12)),
        ("1::1::6::976881600", (1, 1, 6.0, 976881600, 12)),
        ("1::1::4e0::976881600", (1, 1, 4.0, 976881600, 12)),
        ("::1::.5::976881600", (None, 1, 0.5, 976881600, 12)),
    ],
)
def test_valid_rating_lines(spark, line, expected):
    row = load_one(spark, line)
    assert row is not None
    assert (row["user_id"], row["movie_id"], row["rating"], row["ts"], row["month"]) == expected


@pytest.mark.parametrize(
    "line",
    [
        "1::1::x::976881600",
        "1::1::4",
        "",
        "1::1::NaN::976881600",
        "1::1::Infinity::976881600",
        "1::1::4,5::976881600",
        "1::1::5d::976881600",
        "1::1::4::1008417600000",
        "1::1::4::100000000000",
        "1::99999999999999999999::4::976881600",
        "M1::T::4::976881600",
    ],
)
def test_malformed_rating_lines(spark, line):
    frame = lines_frame(spark, [line])
    assert text.ratings_from_lines(frame).count() == 0
    bad = text.quarantined_rating_lines(frame).collect()
    assert [(r["line_id"], r["line"]) for r in bad] == [(1, line)]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("1::T::", (1, "T", "")),
        ("1::A::B::Drama", (1, "A", "B")),
        ("1::T:::Drama", (1, "T", ":Drama")),
        (" 12 ::Title (1990)::Comedy\r", (12, "Title (1990)", "Comedy")),
        ("5::Echo: Part II (2001)::Drama", (5, "Echo: Part II (2001)", "Drama")),
        ("8::HÃ´tel (2004)::Romance", (8, "HÃ´tel (2004)", "Romance")),
    ],
)
def test_valid_movie_lines(spark, line, expected):
    rows = text.movies_from_lines(lines_frame(spark, [line])).collect()
    assert [(r["movie_id"], r["title"], r["genres"]) for r in rows] == [expected]


@pytest.mark.parametrize("line", ["1::T", "M12::T::Drama", ""])
def test_malformed_movie_lines(spark, line):
    frame = lines_frame(spark, [line])
    assert text.movies_from_lines(frame).count() == 0
    assert text.quarantined_movie_lines(frame).count() == 1


def test_quarantine_and_rows_cover_every_line(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/rating_lines.parquet")
    good = text.ratings_from_lines(lines).select("line_id")
    bad = text.quarantined_rating_lines(lines).select("line_id")
    assert good.count() + bad.count() == lines.count()
    assert good.union(bad).distinct().count() == lines.count()


def test_strict_load_fails_quoting_a_line(spark):
    frame = lines_frame(spark, ["1::1::4::976881600", "1::1::x::976881600"])
    with pytest.raises(text.MalformedLineError, match="1::1::x::976881600"):
        text.ratings_from_lines_strict(frame)
    with pytest.raises(text.MalformedLineError, match="'1::T'"):
        text.movies_from_lines_strict(lines_frame(spark, ["1::T::Drama", "1::T"]))


def test_strict_load_checks_unused_fields(spark):
    # The bad rating field is never read by a count of movie ids, yet the load fails.
    frame = lines_frame(spark, ["1::1::x::976881600"])
    with pytest.raises(text.MalformedLineError):
        text.ratings_from_lines_strict(frame).select("movie_id").count()


def test_strict_load_passes_clean_drop(spark):
    frame = lines_frame(spark, ["1::1::4::976881600", "2::1::3.5::0"])
    assert text.ratings_from_lines_strict(frame).count() == 2


def test_crlf_and_lf_give_the_same_rows(spark):
    lf = ["1::1::4::976881600", "2::5::3::976881600"]
    crlf = [s + "\r" for s in lf]
    a = text.ratings_from_lines(lines_frame(spark, lf)).drop("line_id").collect()
    b = text.ratings_from_lines(lines_frame(spark, crlf)).drop("line_id").collect()
    assert a == b


def test_empty_drop(spark):
    empty = spark.createDataFrame([], "line_id bigint, line string")
    assert text.ratings_from_lines(empty).count() == 0
    assert text.ratings_from_lines_strict(empty).count() == 0


def test_text_export_round_trip(spark):
    ratings = spark.createDataFrame(
        [(1, 2, 4.5, 976881600), (None, 2, 3.0, 0), (None, 2, 3.0, 0), (7, 9999999999, 0.5, -1)],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    out = f"{scratch_dir()}/export"
    storage.export_ratings_text(ratings, out)
    lines = sorted(r["value"] for r in spark.read.text(out).collect())
    assert lines == sorted(["1::2::4.5::976881600", "::2::3.0::0", "::2::3.0::0", "7::9999999999::0.5::-1"])
    back = storage.read_ratings_text(spark, out).select("user_id", "movie_id", "rating", "ts")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, ratings.collect()), key=str)


def test_text_folder_round_trip(spark):
    lines = lines_frame(spark, ["a::b", "", "x\r", "tab\there", "Hôtel", "a::b"])
    got = storage.text_round_trip(spark, lines, f"{scratch_dir()}/lines")
    assert sorted(r["line"] for r in got.collect()) == sorted(["a::b", "", "x", "tab\there", "Hôtel", "a::b"])


def test_read_text_lines_numbers_in_order(spark):
    out = f"{scratch_dir()}/drop"
    text.write_text_lines(lines_frame(spark, ["3::1::4::1", "1::2::5::2", "2::3::1::3"]), out)
    loaded = text.ratings_from_lines(text.read_text_lines(spark, out)).orderBy("line_id")
    assert [r["user_id"] for r in loaded.collect()] == [3, 1, 2]
    assert loaded.where(F.col("line_id").isNull()).count() == 0


def test_load_drop_writes_rows_and_quarantine(spark, data_dir):
    lines = spark.read.parquet(f"{tables_folder(data_dir, 'odd')}/rating_lines.parquet")
    out = f"{scratch_dir()}/loaded"
    text.load_drop(text.parse_rating_lines(lines), text.RATING_COLUMNS, out)
    typed = text.read_loaded(spark, out, schemas.LOADED_RATINGS)
    bad = text.read_quarantine(spark, out, schemas.LOADED_RATINGS)
    assert sorted(map(tuple, typed.collect()), key=str) == sorted(
        map(tuple, text.ratings_from_lines(lines).collect()), key=str
    )
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, text.quarantined_rating_lines(lines).collect()))
    with pytest.raises(Exception):
        text.load_drop(text.parse_rating_lines(lines), text.RATING_COLUMNS, out)


def test_load_text_files_directly(spark):
    root = scratch_dir()
    with open(f"{root}/ratings.dat", "w", encoding="utf-8") as f:
        f.write("1::5::4.5::976881600\r\n2::5::x::976881600\r\n3::7::2::0\r\n")
    with open(f"{root}/movies.dat", "w", encoding="utf-8") as f:
        f.write("5::Echo: Part II (2001)::Drama|Romance\n7::Golf (2003)::\n")
    ratings = text.load_ratings_text(spark, f"{root}/ratings.dat")
    assert sorted((r["user_id"], r["movie_id"], r["rating"], r["month"]) for r in ratings.collect()) == [
        (1, 5, 4.5, 12),
        (3, 7, 2.0, None),
    ]
    movies = text.load_movies_text(spark, f"{root}/movies.dat")
    assert sorted((r["movie_id"], r["title"], r["genres"]) for r in movies.collect()) == [
        (5, "Echo: Part II (2001)", "Drama|Romance"),
        (7, "Golf (2003)", ""),
    ]
