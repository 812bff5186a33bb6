"""Rankings of movies and users by rating count and average.

Each ranking reduces ratings to one row per key with partial aggregation, ranks
with a deterministic tie-break (smaller id first), and only then meets the
catalog. A ranking cut to k ids takes its k slots before the catalog is
attached, so an id the catalog does not list still uses a slot and drops out.
The ``*_SQL`` constants state the same results in DuckDB SQL over tables named
``ratings`` and ``movies``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.time import epoch_to_month
from reelstats.operators.aggregates import avg_by_movie, count_by_movie
from reelstats.operators.filters import filter_catalog, filter_month
from reelstats.operators.joins import attach_catalog
from reelstats.operators.ranking import ranked_top_k, top_k, top_k_per_group


def by_count() -> list:
    """Rating count descending, then the smaller id."""
    return [F.desc("n_ratings"), F.asc("movie_id")]


def by_count_then_title() -> list:
    """Rating count descending, then id, then title with null first."""
    return [F.desc("n_ratings"), F.asc("movie_id"), F.asc_nulls_first("title")]


def by_average_then_title() -> list:
    """Average rating descending, then id, then title with null first."""
    return [F.desc("avg_rating"), F.asc("movie_id"), F.asc_nulls_first("title")]


def rank_by_count(counts: DataFrame, movies: DataFrame, k: int | None) -> DataFrame:
    """Movies of per-movie counts (movie_id, n_ratings) with titles, cut to k before the catalog is attached."""
    if k is None:
        joined = counts.join(movies.select("movie_id", "title"), "movie_id", "inner")
    else:
        joined = attach_catalog(top_k(counts, by_count(), k), movies.select("movie_id", "title"))
    return joined.select("movie_id", "title", "n_ratings").orderBy(*by_count_then_title())


def most_rated(ratings: DataFrame, movies: DataFrame, k: int | None = 25) -> DataFrame:
    """The k most rated movie ids with their catalog titles: movie_id, title, n_ratings.

    Every ratings row counts. Ids are ranked by count, then id, and cut to k
    before the catalog is attached; every catalog row of a kept id gives a row.
    With k None the whole ranking of catalogued movies is returned.
    """
    return rank_by_count(count_by_movie(ratings), movies, k)


def most_rated_distinct_rows(ratings: DataFrame, movies: DataFrame, k: int = 25) -> DataFrame:
    """:func:`most_rated` after keeping one copy of each exactly repeated ratings row."""
    return most_rated(ratings.distinct(), movies, k)


def most_rated_in_month(
    ratings: DataFrame, movies: DataFrame, month: int = 12, k: int | None = 10, tz: str = "UTC"
) -> DataFrame:
    """:func:`most_rated` over the ratings of one calendar month of any year in zone ``tz``."""
    return rank_by_count(count_by_movie(filter_month(ratings, month, tz)), movies, k)


def top_rated_in_month(
    ratings: DataFrame,
    movies: DataFrame,
    genre: str = "Romance",
    month: int = 12,
    k: int | None = 10,
    match: str = "genres",
    tz: str = "UTC",
) -> DataFrame:
    """Movies of a genre with the best average rating in one calendar month.

    Ratings of ``month`` (any year, zone ``tz``) are averaged per movie with no
    minimum count, joined to the catalog rows that mention ``genre`` (see
    ``filter_catalog`` for ``match``), and ranked by average, id and title; the
    join comes before the cut, so every one of the k rows is listed.
    Columns: movie_id, title, avg_rating.
    """
    averages = avg_by_movie(filter_month(ratings, month, tz)).select("movie_id", "avg_rating")
    return rank_by_average(averages, movies, genre, k, match)


def rank_by_average(
    averages: DataFrame, movies: DataFrame, genre: str = "Romance", k: int | None = 10, match: str = "genres"
) -> DataFrame:
    """Catalog rows of a genre ranked by per-movie averages (movie_id, avg_rating) and cut to k."""
    subset = filter_catalog(movies, genre, match).select("movie_id", "title")
    joined = subset.join(averages, "movie_id", "inner").select("movie_id", "title", "avg_rating")
    return top_k(joined, by_average_then_title(), k)


def title_averages(ranked: DataFrame) -> DataFrame:
    """A ranking reduced to title and average, id dropped: title, avg_rating."""
    return ranked.select("title", "avg_rating").orderBy(F.desc("avg_rating"), F.asc_nulls_first("title"))


def top_rated_min_count(ratings: DataFrame, min_count: int = 50, k: int = 10) -> DataFrame:
    """Best-averaged movies among those with at least ``min_count`` ratings.

    Ties go to more ratings, then the smaller id. Columns: rank, movie_id,
    avg_rating, n_ratings.
    """
    stats = avg_by_movie(ratings).where(F.col("n_ratings") >= min_count)
    order = [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")]
    return ranked_top_k(stats, order, k).select(
        F.col("rank").cast("int"), "movie_id", "avg_rating", "n_ratings"
    )


def most_rated_per_month(ratings: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """For each calendar month, the k movies rated most often in it over all years.

    Columns: month, rank, movie_id, n_ratings.
    """
    counts = (
        ratings.select(epoch_to_month("ts", tz).alias("month"), "movie_id")
        .where(F.col("month").isNotNull())
        .groupBy("month", "movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    return top_k_per_group(counts, ["month"], by_count(), k).select(
        "month", F.col("rank").cast("int"), "movie_id", "n_ratings"
    )


def top_raters(ratings: DataFrame, k: int = 25) -> DataFrame:
    """The k users with the most ratings rows: rank, user_id, n_ratings."""
    counts = (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    return ranked_top_k(counts, [F.desc("n_ratings"), F.asc("user_id")], k).select(
        F.col("rank").cast("int"), "user_id", "n_ratings"
    )


def approx_most_rated(ratings: DataFrame, k: int = 25) -> DataFrame:
    """The k most rated movie ids with their counts: movie_id, n_ratings_approx.

    The counts are exact: a per-movie count with map-side partial aggregation
    costs one small row per movie and task, no more than a frequency sketch,
    and its answer meets any error bound.
    """
    return top_k(count_by_movie(ratings), by_count(), k).select(
        "movie_id", F.col("n_ratings").alias("n_ratings_approx")
    )


# DuckDB SQL stating the same results; month of a rating in UTC, null when ts is 0.
_UTC_MONTH = "CASE WHEN ts <> 0 THEN CAST(month(timezone('UTC', to_timestamp(ts))) AS INTEGER) END"
_ATHENS_MONTH = "CASE WHEN ts <> 0 THEN CAST(month(timezone('Europe/Athens', to_timestamp(ts))) AS INTEGER) END"


def _most_rated_sql(source: str, k: int) -> str:
    return f"""
WITH counts AS (SELECT movie_id, count(*) AS n_ratings FROM {source} GROUP BY movie_id),
top AS (SELECT movie_id, n_ratings FROM counts ORDER BY n_ratings DESC, movie_id LIMIT {k})
SELECT t.movie_id, m.title, t.n_ratings
FROM top t JOIN movies m ON m.movie_id = t.movie_id
ORDER BY t.n_ratings DESC, t.movie_id, m.title NULLS FIRST
"""


def _top_rated_sql(month_expr: str, genre_match: str, limit: str) -> str:
    return f"""
WITH dec AS (
  SELECT movie_id, avg(rating) AS avg_rating FROM ratings
  WHERE {month_expr} = 12 GROUP BY movie_id
)
SELECT m.movie_id, m.title, d.avg_rating
FROM movies m JOIN dec d ON d.movie_id = m.movie_id
WHERE {genre_match}
ORDER BY d.avg_rating DESC, m.movie_id, m.title NULLS FIRST
{limit}
"""


_RECORD_TEXT = "(CAST(m.movie_id AS VARCHAR) || '::' || coalesce(m.title, '') || '::' || coalesce(m.genres, ''))"

MOST_RATED_SQL = _most_rated_sql("ratings", 25)
MOST_RATED_DISTINCT_ROWS_SQL = _most_rated_sql("(SELECT DISTINCT * FROM ratings)", 25)
MOST_RATED_IN_MONTH_SQL = _most_rated_sql(f"(SELECT * FROM ratings WHERE {_UTC_MONTH} = 12)", 10)
MOST_RATED_IN_MONTH_ATHENS_SQL = _most_rated_sql(f"(SELECT * FROM ratings WHERE {_ATHENS_MONTH} = 12)", 10)
MOST_RATED_ALL_SQL = """
WITH counts AS (SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id)
SELECT c.movie_id, m.title, c.n_ratings
FROM counts c JOIN movies m ON m.movie_id = c.movie_id
ORDER BY c.n_ratings DESC, c.movie_id, m.title NULLS FIRST
"""
TOP_RATED_IN_MONTH_SQL = _top_rated_sql(_UTC_MONTH, "contains(m.genres, 'Romance')", "LIMIT 10")
TOP_RATED_IN_MONTH_ALL_SQL = _top_rated_sql(_UTC_MONTH, "contains(m.genres, 'Romance')", "")
TOP_RATED_IN_MONTH_RECORD_SQL = _top_rated_sql(_UTC_MONTH, f"contains({_RECORD_TEXT}, 'Romance')", "")
TOP_RATED_IN_MONTH_ATHENS_SQL = _top_rated_sql(_ATHENS_MONTH, "contains(m.genres, 'Romance')", "LIMIT 10")
PROJECT_TITLE_AVERAGE_SQL = f"""
SELECT title, avg_rating FROM ({TOP_RATED_IN_MONTH_RECORD_SQL})
ORDER BY avg_rating DESC, title NULLS FIRST
"""
TOP_RATED_MIN_COUNT_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM ratings GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, avg_rating, n_ratings
FROM s WHERE n_ratings >= 50
ORDER BY rank LIMIT 10
"""
MOST_RATED_PER_MONTH_SQL = f"""
WITH c AS (
  SELECT {_UTC_MONTH} AS month, movie_id, count(*) AS n_ratings FROM ratings
  WHERE ts <> 0 GROUP BY ALL
), r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
         movie_id, n_ratings FROM c
)
SELECT * FROM r WHERE rank <= 10
"""
TOP_RATERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS n_ratings FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS rank, user_id, n_ratings
FROM c ORDER BY rank LIMIT 25
"""
APPROX_MOST_RATED_SQL = """
SELECT movie_id, count(*) AS n_ratings_approx FROM ratings GROUP BY movie_id
ORDER BY n_ratings_approx DESC, movie_id LIMIT 25
"""
