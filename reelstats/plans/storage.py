"""Materialized forms of the ratings: partitioned tables, text drops and a wide joined table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats import schemas
from reelstats.functions.text import FIELD_SEPARATOR
from reelstats.functions.time import epoch_to_month, epoch_to_year
from reelstats.operators.joins import skew_safe_join
from reelstats.sources.text import ratings_from_lines, read_text_lines
from reelstats.streaming.results import commit_version

PARTITIONED_RATINGS = T.StructType(
    schemas.RATINGS.fields
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)


def write_ratings_by_month(ratings: DataFrame, path: str, tz: str = "UTC", mode: str = "errorifexists") -> None:
    """Store ratings partitioned by the year and month of their time (null for 0).

    An existing table is refused unless ``mode="overwrite"`` asks to replace it
    whole (never appended to). Rows are range-partitioned on (year,
    month, ts, row position) before the write: each task then holds a
    contiguous stretch of time and writes one or two month folders, and a busy
    month, or a mass of rows with the same time, is split over as many tasks as
    its size needs instead of landing in one.
    """
    (
        ratings.withColumn("year", epoch_to_year("ts", tz))
        .withColumn("month", epoch_to_month("ts", tz))
        .repartitionByRange("year", "month", "ts", F.monotonically_increasing_id())
        .write.mode(mode)
        .partitionBy("year", "month")
        .parquet(path)
    )


def replace_ratings_by_month(spark: SparkSession, table_root: str, ratings: DataFrame, tz: str = "UTC") -> None:
    """Store ratings by month as the new current version of the table under ``table_root``.

    Readers of :func:`latest_path` see the new version in place of the former
    one, which stays on disk.
    """
    commit_version(spark, table_root, lambda path: write_ratings_by_month(ratings, path, tz))


def read_ratings_by_month(spark: SparkSession, path: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """The partitioned ratings table; a given (year, month) reads only its partition."""
    df = spark.read.schema(PARTITIONED_RATINGS).parquet(path)
    if year is not None:
        df = df.where(F.col("year") == year)
    if month is not None:
        df = df.where(F.col("month") == month)
    return df.select(*[f.name for f in PARTITIONED_RATINGS.fields])


def rating_line(ratings: DataFrame) -> DataFrame:
    """Ratings as ``user::movie::rating::ts`` lines.

    Integers print in plain decimal, a null user as empty text, and the rating
    in the shortest decimal that reads back as the same double (4.5, 3.0).
    """
    sep = F.lit(FIELD_SEPARATOR)
    return ratings.select(
        F.concat(
            F.coalesce(F.col("user_id").cast("string"), F.lit("")),
            sep,
            F.col("movie_id").cast("string"),
            sep,
            F.col("rating").cast("string"),
            sep,
            F.col("ts").cast("string"),
        ).alias("line")
    )


def export_ratings_text(ratings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ratings as a ``ratings.dat``-style text folder."""
    rating_line(ratings).write.mode(mode).text(path)


def read_ratings_text(spark: SparkSession, path: str, tz: str = "UTC") -> DataFrame:
    """Load a ratings text folder through the ratings loader."""
    return ratings_from_lines(read_text_lines(spark, path), tz)


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating joined to every catalog row of its movie (inner join).

    The join goes through ``skew_safe_join``: the catalog is broadcast when it
    measures small enough, otherwise the hot movies are salted across tasks.
    """
    return skew_safe_join(ratings, movies, "movie_id").select(
        "user_id", "movie_id", "rating", "ts", "title", "genres"
    )


def text_round_trip(spark: SparkSession, lines: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the ``line`` column in line_id order as a text folder and read it back as (line)."""
    lines.orderBy("line_id").select("line").write.mode(mode).text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))


RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
"""
RATINGS_PARTITIONED_WRITE_SQL = """
SELECT user_id, movie_id, rating, ts,
       CASE WHEN ts <> 0 THEN CAST(year(timezone('UTC', to_timestamp(ts))) AS INTEGER) END AS year,
       CASE WHEN ts <> 0 THEN CAST(month(timezone('UTC', to_timestamp(ts))) AS INTEGER) END AS month
FROM ratings
"""
RATINGS_TEXT_EXPORT_SQL = "SELECT user_id, movie_id, rating, ts FROM ratings"
SCAN_TEXT_LINES_SQL = "SELECT regexp_replace(line, '\\r$', '') AS line FROM rating_lines"
