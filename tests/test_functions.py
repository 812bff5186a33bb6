"""Column expressions checked against plain Python on the same values."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from reelstats.functions import text as T
from reelstats.functions.format import count_sentence, id_count_title_tuple, title_average_tuple
from reelstats.functions.time import epoch_to_local_date, epoch_to_local_time, epoch_to_month, epoch_to_year

ZONES = ["UTC", "Europe/Athens", "America/New_York", "Australia/Sydney", "Asia/Kolkata"]


def local(ts: int, zone: str) -> dt.datetime:
    return dt.datetime.fromtimestamp(ts, ZoneInfo(zone)).replace(tzinfo=None)


@pytest.fixture(scope="module")
def times(spark):
    rnd = random.Random(3)
    values = [-1, 1, 86399, 86400, 975627000, 978305400, 954032399, 954032400, 972781199, 972781200]
    values += [rnd.randint(-2_000_000_000, 2_000_000_000) for _ in range(300)]
    return values, spark.createDataFrame([(v,) for v in values], "ts bigint")


@pytest.mark.parametrize("zone", ZONES)
def test_epoch_conversions_match_python(spark, times, zone):
    values, df = times
    rows = df.select(
        "ts",
        epoch_to_local_time("ts", zone).alias("t"),
        epoch_to_local_date("ts", zone).alias("d"),
        epoch_to_month("ts", zone).alias("m"),
        epoch_to_year("ts", zone).alias("y"),
    ).collect()
    for r in rows:
        want = local(r["ts"], zone)
        assert (r["t"], r["d"], r["m"], r["y"]) == (want, want.date(), want.month, want.year), r


def test_unknown_time_has_no_month(spark):
    row = spark.createDataFrame([(0,)], "ts bigint").select(
        epoch_to_local_time("ts", "Europe/Athens").alias("t"), epoch_to_month("ts").alias("m")
    ).first()
    assert row["t"] is None and row["m"] is None


def test_conversions_ignore_session_zone(spark, times):
    _, df = times
    before = df.select(epoch_to_month("ts", "Europe/Athens").alias("m")).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = df.select(epoch_to_month("ts", "Europe/Athens").alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


@pytest.mark.parametrize(
    "title, year",
    [
        ("Silent Harbor (1987)", 1987),
        ("Silent Harbor (1987)  ", 1987),
        ("Ledger, The (2001)", 2001),
        ("No Year", None),
        ("Odd (87)", None),
        ("Two (1990) (1991)", 1991),
        ("(1990) Opening", None),
        (None, None),
    ],
)
def test_release_year(spark, title, year):
    got = spark.createDataFrame([(title,)], "title string").select(T.release_year("title").alias("y")).first()["y"]
    assert got == year


@pytest.mark.parametrize(
    "genres, names",
    [
        ("Comedy|Romance", ["Comedy", "Romance"]),
        ("Comedy | Drama", ["Comedy", "Drama"]),
        ("comedy|drama", ["comedy", "drama"]),
        ("(no genres listed)", []),
        ("", []),
        (None, []),
        ("Drama||War|", ["Drama", "War"]),
    ],
)
def test_genre_names(spark, genres, names):
    got = spark.createDataFrame([(genres,)], "genres string").select(T.genre_names("genres").alias("g")).first()["g"]
    assert got == names


def test_record_text_reads_nulls_as_empty(spark):
    df = spark.createDataFrame([(7, None, "Drama"), (8, "T", None)], "movie_id bigint, title string, genres string")
    assert [r["r"] for r in df.select(T.record_text().alias("r")).collect()] == ["7::::Drama", "8::T::"]


@pytest.mark.parametrize(
    "text, value",
    [("42", 42), (" 42\t", 42), ("+7", 7), ("-1", -1), ("9223372036854775807", 9223372036854775807),
     ("9223372036854775808", None), ("4.0", None), ("x", None), ("", None), ("1 2", None)],
)
def test_parse_integer(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(T.parse_integer(F.col("s")).alias("v")).first()["v"]
    assert got == value


@pytest.mark.parametrize(
    "text, value",
    [("4.5", 4.5), ("4", 4.0), ("4.", 4.0), (".5", 0.5), ("-1", -1.0), ("4e0", 4.0), (" 3 ", 3.0),
     ("NaN", None), ("Infinity", None), ("1e999", None), ("4,5", None), ("5d", None), ("n/a", None)],
)
def test_parse_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(T.parse_number(F.col("s")).alias("v")).first()["v"]
    assert got == value


@pytest.mark.parametrize(
    "n, noun, threshold, text",
    [
        (2, "comedies", 3.0, "2 comedies were rated with 3 or more points."),
        (0, "comedies", 3, "0 comedies were rated with 3 or more points."),
        (7, "romances", 4.5, "7 romances were rated with 4.5 or more points."),
    ],
)
def test_count_sentence(spark, n, noun, threshold, text):
    df = spark.createDataFrame([(n,)], "n_movies bigint")
    assert df.select(count_sentence("n_movies", noun, threshold).alias("t")).first()["t"] == text


def test_tuple_lines(spark):
    df = spark.createDataFrame([(1, 4, "Ledger, The (1990)", 13 / 3), (2, 1, None, 0.5)],
                               "movie_id bigint, n_ratings bigint, title string, avg_rating double")
    rows = df.select(id_count_title_tuple().alias("a"), title_average_tuple().alias("b")).collect()
    assert [(r["a"], r["b"]) for r in rows] == [
        ("(1,(4,Ledger, The (1990)))", "(Ledger, The (1990),4.3333335)"),
        ("(2,(1,))", "(,0.5)"),
    ]
