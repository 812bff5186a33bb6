"""Typed Parquet tables: ratings, the catalog and raw text drops.

Readers apply the declared schema instead of inferring one, so a scan reads only
the columns a plan needs and filters on stored columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats import schemas


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with the given schema (columns selected by name)."""
    return spark.read.schema(schema).parquet(path)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Rating events: user_id, movie_id, rating, ts (epoch seconds, 0 unknown)."""
    return read_table(spark, path, schemas.RATINGS)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Catalog entries: movie_id, title, genres."""
    return read_table(spark, path, schemas.MOVIES)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text drop stored as a table: line_id (order of receipt), line."""
    return read_table(spark, path, schemas.TEXT_LINES)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table, stored as one file or as a folder of files, as a stream of its files.

    Each micro-batch takes all files that have arrived unless ``max_files_per_trigger`` bounds it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams read folders or patterns only; this pattern matches just the path itself.
    return reader.parquet(path if "*" in path else f"{path[:-1]}[{path[-1]}]")
