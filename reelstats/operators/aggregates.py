"""Per-movie and whole-table aggregates.

Every aggregate here is decomposable (count, sum, max, min), so Spark computes a
partial result on the map side before the shuffle: a movie that holds a tenth of
all ratings sends one partial row per input partition, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_movie(ratings: DataFrame) -> DataFrame:
    """Ratings rows per movie id: movie_id, n_ratings."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def max_by_movie(ratings: DataFrame) -> DataFrame:
    """Highest rating per movie id: movie_id, max_rating."""
    return ratings.groupBy("movie_id").agg(F.max("rating").alias("max_rating"))


def avg_by_movie(ratings: DataFrame) -> DataFrame:
    """Plain mean rating per movie id: movie_id, avg_rating, n_ratings."""
    return ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Count and sum of ratings per ``keys``: keys, n_ratings, rating_sum.

    Used to reduce ratings to one row per key before a join, so that the join
    never sees a hot key's individual rows; means are then sum over count.
    """
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def mean_of_totals(n="n_ratings", total="rating_sum"):
    """Mean rating from summed totals."""
    return (F.col(total) / F.col(n)).alias("avg_rating")


def rating_runs_by_movie(ratings: DataFrame) -> DataFrame:
    """How many times each movie received each rating value: movie_id, rating, n.

    The run-length form of a movie's ratings. It holds the same information as
    the sorted list of every rating but its size is bounded by the number of
    distinct values, however many ratings a movie has.
    """
    return ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def collect_by_movie(ratings: DataFrame) -> DataFrame:
    """Every rating of each movie as one ascending list: movie_id, ratings.

    Ratings take few distinct values, so the rows are first counted per
    (movie, value) with partial aggregation; the list is then rebuilt from the
    sorted (value, count) runs. Only the runs are shuffled, never a hot movie's
    individual rows, and the list still holds every rating, repeats included.
    A single list is one row, which Spark bounds at 2 GiB (some 268 million
    ratings); beyond that, use :func:`rating_runs_by_movie`.
    """
    runs = rating_runs_by_movie(ratings)
    per_movie = runs.groupBy("movie_id").agg(
        F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("runs")
    )
    return per_movie.select(
        "movie_id",
        F.flatten(F.transform("runs", lambda r: F.array_repeat(r["rating"], r["n"].cast("int")))).alias(
            "ratings"
        ),
    )


def count_rows(df: DataFrame, alias: str = "n_rows") -> DataFrame:
    """One row holding the row count."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_distinct(df: DataFrame, column: str = "movie_id", alias: str = "n_movies") -> DataFrame:
    """One row holding the exact number of distinct non-null values of ``column``."""
    return df.agg(F.count_distinct(column).alias(alias))


# DuckDB SQL stating the same results over a table named ratings.
COUNT_BY_MOVIE_SQL = "SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id ORDER BY n_ratings DESC, movie_id"
MAX_BY_MOVIE_SQL = "SELECT movie_id, max(rating) AS max_rating FROM ratings GROUP BY movie_id"
AVG_BY_MOVIE_SQL = "SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM ratings GROUP BY movie_id"
COLLECT_BY_MOVIE_SQL = "SELECT movie_id, list(rating ORDER BY rating) AS ratings FROM ratings GROUP BY movie_id"
COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM ratings"
RATING_RUNS_BY_MOVIE_SQL = "SELECT movie_id, rating, count(*) AS n FROM ratings GROUP BY movie_id, rating"
COUNT_DISTINCT_MOVIES_SQL = "SELECT count(DISTINCT movie_id) AS n_movies FROM ratings"
