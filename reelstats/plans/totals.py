"""Rating totals per movie, overall and for one calendar month.

One row per movie answers every report question, so the ratings are scanned
once, and further deliveries are added to stored totals without rereading
earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.time import epoch_to_month
from reelstats.streaming.results import apply_input

TOTALS_TABLE = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("n_ratings", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
        T.StructField("max_rating", T.DoubleType()),
        T.StructField("n_month", T.LongType()),
        T.StructField("month_sum", T.DoubleType()),
    ]
)


def movie_totals(ratings: DataFrame, month: int = 12, tz: str = "UTC") -> DataFrame:
    """Count, sum and maximum of each movie's ratings, and count and sum of those given in ``month``.

    Loaded ratings already carry their month; otherwise it is taken from ``ts`` in zone ``tz``.
    """
    in_month = (F.col("month") if "month" in ratings.columns else epoch_to_month("ts", tz)) == month
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.max("rating").alias("max_rating"),
        F.count_if(in_month).alias("n_month"),
        F.sum(F.when(in_month, F.col("rating"))).alias("month_sum"),
    )


def add_totals(current: DataFrame, more: DataFrame) -> DataFrame:
    """Totals over the ratings of both tables of totals."""
    return current.unionByName(more).groupBy("movie_id").agg(
        *[F.sum(c).alias(c) for c in ("n_ratings", "rating_sum", "n_month", "month_sum")], F.max("max_rating").alias("max_rating")
    )


def apply_rating_drop(spark: SparkSession, table_root: str, ratings: DataFrame, drop: str) -> DataFrame:
    """Add the ratings of the drop named ``drop`` to the totals under ``table_root``; a drop given again changes nothing."""
    return apply_input(spark, table_root, TOTALS_TABLE, drop, lambda current: add_totals(current, movie_totals(ratings)))


def december_summary(totals: DataFrame) -> DataFrame:
    """Totals of December as counts and means: movie_id, n_ratings, max_rating, avg_rating, n_december, avg_december."""
    return totals.select(
        "movie_id",
        "n_ratings",
        "max_rating",
        (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"),
        F.col("n_month").alias("n_december"),
        F.when(F.col("n_month") > 0, F.col("month_sum") / F.col("n_month")).alias("avg_december"),
    )


# DuckDB SQL over tables named both_drops, which holds the loaded ratings of every drop.
MOVIE_TOTALS_SQL = """
SELECT movie_id, count(*) AS n_ratings, max(rating) AS max_rating, avg(rating) AS avg_rating,
       count(*) FILTER (month = 12) AS n_december, avg(rating) FILTER (month = 12) AS avg_december
FROM both_drops GROUP BY movie_id
"""
