"""Row filters on ratings and catalog entries.

All tests are literal and case-sensitive; a null field never matches.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import record_text
from reelstats.functions.time import epoch_to_month

MATCH_MODES = ("genres", "record")


def filter_genre(movies: DataFrame, genre: str = "Comedy") -> DataFrame:
    """Catalog rows whose genres text contains ``genre`` as a substring (not a token test)."""
    return movies.where(F.col("genres").contains(genre))


def filter_record_text(movies: DataFrame, word: str = "Comedy") -> DataFrame:
    """Catalog rows whose whole ``id::title::genres`` record contains ``word``."""
    return movies.where(record_text().contains(word))


def filter_catalog(movies: DataFrame, word: str, match: str = "genres") -> DataFrame:
    """Catalog rows mentioning ``word`` in their genres (``match="genres"``) or anywhere
    in their record (``match="record"``), so a title such as "The Comedy of X" counts."""
    if match == "genres":
        return filter_genre(movies, word)
    if match == "record":
        return filter_record_text(movies, word)
    raise ValueError(f"match must be one of {MATCH_MODES}, not {match!r}")


def filter_min_rating(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Single ratings at or above ``threshold``, repeated rows included."""
    return ratings.where(F.col("rating") >= F.lit(float(threshold)))


def filter_having_max(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Movies whose highest rating reaches ``threshold``: movie_id, max_rating.

    The maximum is aggregated per movie with map-side partial aggregation, so a
    movie holding a large share of the rows costs no more than any other.
    """
    return (
        ratings.groupBy("movie_id")
        .agg(F.max("rating").alias("max_rating"))
        .where(F.col("max_rating") >= F.lit(float(threshold)))
    )


def filter_month(ratings: DataFrame, month: int = 12, tz: str = "UTC") -> DataFrame:
    """Ratings whose time falls in calendar ``month`` (any year) in zone ``tz``.

    A time of 0 has no month and never matches. The month of each year from
    1990 to 2039 is also stated as a range of seconds, a day wider at both ends
    than in UTC, which lets Parquet readers skip files and row groups of other months.
    """
    return ratings.where((epoch_to_month("ts", tz) == month) & F.expr(near_month(month)))


def near_month(month: int) -> str:
    """SQL condition that ``ts`` lies within a day of calendar ``month`` of a year from 1990 to 2039, or outside these years."""
    day = 86_400
    bounds = [tuple(int(datetime(year + k // 12, k % 12 + 1, 1, tzinfo=UTC).timestamp()) for k in (month - 1, month)) for year in range(1990, 2040)]
    ranges = [f"(ts >= {start - day} AND ts < {end + day})" for start, end in bounds]
    return " OR ".join([f"ts < {bounds[0][0]}", f"ts >= {bounds[-1][1]}", *ranges])


# DuckDB SQL stating the same results with the default parameters.
FILTER_GENRE_SQL = "SELECT movie_id, title, genres FROM movies WHERE contains(genres, 'Comedy')"
FILTER_RECORD_TEXT_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE contains(CAST(movie_id AS VARCHAR) || '::' || coalesce(title, '') || '::' || coalesce(genres, ''), 'Comedy')
"""
FILTER_MIN_RATING_SQL = "SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating >= 3.0"
FILTER_HAVING_MAX_SQL = "SELECT movie_id, max(rating) AS max_rating FROM ratings GROUP BY movie_id HAVING max(rating) >= 3.0"
FILTER_MONTH_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings
WHERE ts <> 0 AND month(timezone('UTC', to_timestamp(ts))) = 12
"""
