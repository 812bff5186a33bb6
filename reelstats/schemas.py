"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# Typed rating events as an upstream feed delivers them.
RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

# The movie catalog.
MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

# A raw text drop: one row per received line, numbered in order of receipt.
TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Ratings parsed from a text drop, with the calendar month of their time.
LOADED_RATINGS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("month", T.IntegerType()),
    ]
)

# Catalog rows parsed from a text drop.
LOADED_MOVIES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)
