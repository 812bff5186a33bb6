"""Profiles and distributions of ratings: per movie, per user, per month and value.

Exact distinct counts per key (raters of a movie, movies of a user) are planned
by Spark as a two-level aggregation keyed first by (key, value), so a movie
rated by a large share of users is spread over many tasks before its final row.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.time import epoch_to_local_date, epoch_to_local_time, epoch_to_month, epoch_to_year
from reelstats.operators.joins import ids_with, skew_safe_join


def _known_ts():
    return F.when(F.col("ts") != 0, F.col("ts"))


def movie_rating_summary(ratings: DataFrame) -> DataFrame:
    """One row per rated movie id: counts, distinct raters, mean, extremes, first and last time.

    first_ts and last_ts ignore unknown times (0) and are null when all are unknown.
    """
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min(_known_ts()).alias("first_ts"),
        F.max(_known_ts()).alias("last_ts"),
    )


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """One row per known user: n_ratings, n_movies, avg_rating, first_ts, last_ts."""
    return (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg("rating").alias("avg_rating"),
            F.min(_known_ts()).alias("first_ts"),
            F.max(_known_ts()).alias("last_ts"),
        )
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """How often each rating value was given: rating, n_ratings, share of all rows.

    The share is computed over the histogram itself, one row per distinct value.
    """
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.withColumn("share", F.col("n_ratings") / F.sum("n_ratings").over(Window.partitionBy()))


def rating_count_by_month(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Ratings per calendar month of any year in zone ``tz``; month null for unknown times."""
    return (
        ratings.select(epoch_to_month("ts", tz).alias("month"), "rating")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )


def movie_ratings_by_year(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per movie and calendar year of the rating: n_ratings, avg_rating; unknown times left out."""
    return (
        ratings.where(F.col("ts") != 0)
        .select("movie_id", epoch_to_year("ts", tz).alias("year"), "rating")
        .groupBy("movie_id", "year")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids the catalog does not list: movie_id, n_ratings, n_users.

    Ratings of listed movies are left out before anything is counted, so a movie that holds much of the table
    is neither sorted nor grouped for it.
    """
    orphans = skew_safe_join(ratings.select("movie_id", "user_id"), ids_with(movies), "movie_id", "left_anti")
    per_movie = orphans.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"))
    return per_movie.orderBy(F.desc("n_ratings"), F.asc("movie_id"))


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog rows whose movie id has no rating; repeated rows stay repeated."""
    return movies.join(ids_with(ratings), "movie_id", "left_anti")


def rating_local_time(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each rating's time as wall-clock time, date and month in zone ``tz`` (null for 0)."""
    local = epoch_to_local_time("ts", tz)
    return ratings.select(
        "movie_id",
        "ts",
        local.alias("local_time"),
        epoch_to_local_date("ts", tz).alias("local_date"),
        epoch_to_month("ts", tz).alias("month"),
    )


def sample_ratings(ratings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row, each repeated copy separately, kept with probability ``fraction``.

    A row is kept by a hash of the seed, its file's name and its place in the
    file, so the same seed over the same files gives the same rows however the
    files are split into tasks. ``ratings`` must be read from files.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 32))
    return ratings.where(drawn < int(fraction * (1 << 32)))


def approx_count_distinct_users(ratings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct known users (HyperLogLog++, relative error ``rsd``)."""
    return ratings.agg(F.approx_count_distinct("user_id", rsd).alias("n_users_approx"))


def approx_distinct_raters_per_movie(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct known users per movie id, with a relative standard deviation of ``rsd`` at most.

    The sketches merged per movie start small and grow with its users, so millions of little rated movies take
    little memory.
    """
    size = min(21, max(4, ceil(2 * log2(1.04 / rsd))))
    return ratings.groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", size)).alias("n_users_approx"))


def approx_median_rating_per_movie(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median rating per movie (a value the movie received) and exact n_ratings."""
    return ratings.groupBy("movie_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


# DuckDB SQL stating the same results over tables named ratings and movies.
_KNOWN_TS = "CASE WHEN ts <> 0 THEN ts END"
MOVIE_RATING_SUMMARY_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min({_KNOWN_TS}) AS first_ts, max({_KNOWN_TS}) AS last_ts
FROM ratings GROUP BY movie_id
"""
USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min({_KNOWN_TS}) AS first_ts, max({_KNOWN_TS}) AS last_ts
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""
RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""
RATING_COUNT_BY_MONTH_SQL = """
SELECT CASE WHEN ts <> 0 THEN CAST(month(timezone('UTC', to_timestamp(ts))) AS INTEGER) END AS month,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings GROUP BY 1
"""
MOVIE_RATINGS_BY_YEAR_SQL = """
SELECT movie_id, CAST(year(timezone('UTC', to_timestamp(ts))) AS INTEGER) AS year,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings WHERE ts <> 0 GROUP BY ALL
"""
ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id ORDER BY n_ratings DESC, movie_id
"""
UNRATED_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
"""
RATING_LOCAL_TIME_SQL = """
SELECT movie_id, ts,
       CASE WHEN ts <> 0 THEN timezone('UTC', to_timestamp(ts)) END AS local_time,
       CASE WHEN ts <> 0 THEN CAST(timezone('UTC', to_timestamp(ts)) AS DATE) END AS local_date,
       CASE WHEN ts <> 0 THEN CAST(month(timezone('UTC', to_timestamp(ts))) AS INTEGER) END AS month
FROM ratings
"""
