"""Current ratings: a later rating by the same user of the same movie replaces an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats import schemas
from reelstats.streaming.results import apply_input

CURRENT_TABLE = T.StructType([*schemas.RATINGS.fields, T.StructField("n_versions", T.LongType())])


def _latest_key():
    # Known times beat the unknown time 0; then the later time; then the higher rating.
    return F.struct((F.col("ts") != 0).alias("known"), F.col("ts"), F.col("rating"))


def _reduce(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "movie_id").agg(
        F.max(F.col("_key")).alias("_best"), F.sum("n_versions").alias("n_versions")
    ).select("user_id", "movie_id", "_best.rating", "_best.ts", "n_versions")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each known user's current rating of each movie.

    The row with the largest time wins, an unknown time (0) counting as older
    than any other, and among equal times the highest rating. n_versions counts
    the pair's rows. The winner is a ``max`` over a struct. Spark runs it as a
    sort-based aggregate, slower per row than a hash aggregate of numbers, but
    it keeps the map-side partial step, so a pair rated a great many times is
    reduced before the shuffle instead of landing whole in one task.
    """
    rows = ratings.where(F.col("user_id").isNotNull()).select(
        "user_id", "movie_id", _latest_key().alias("_key"), F.lit(1).cast("long").alias("n_versions")
    )
    return _reduce(rows)


def merge_current_ratings(current: DataFrame, ratings: DataFrame) -> DataFrame:
    """Fold more ratings into a current-ratings table with the same rule."""
    old = current.select("user_id", "movie_id", _latest_key().alias("_key"), "n_versions")
    new = ratings.where(F.col("user_id").isNotNull()).select(
        "user_id", "movie_id", _latest_key().alias("_key"), F.lit(1).cast("long").alias("n_versions")
    )
    return _reduce(old.unionByName(new))


def apply_ratings(spark: SparkSession, table_root: str, ratings: DataFrame, delivery: str) -> DataFrame:
    """Merge the ratings of the delivery named ``delivery`` into the current-ratings table under ``table_root``.

    A delivery that was merged before changes nothing.
    """
    return apply_input(spark, table_root, CURRENT_TABLE, delivery, lambda current: merge_current_ratings(current, ratings))


CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id,
       arg_max(rating, (ts <> 0, ts, rating)) AS rating,
       arg_max(ts, (ts <> 0, ts, rating)) AS ts,
       count(*) AS n_versions
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id, movie_id
"""
