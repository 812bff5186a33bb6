"""Loaders for ``::``-separated text drops of ratings and catalog entries.

A drop is a DataFrame of (line_id, line): either a table of received lines or a
text folder read with :func:`read_text_lines`. Parsing is a single projection of
built-in expressions; each line gets a validity flag, so one scan can feed both
the typed table and the quarantine of malformed lines.

Rating line ``user::movie::rating::epoch_seconds``: valid when it has at least
four fields, the movie is a 64-bit decimal integer, the rating a finite decimal
number and the time a decimal integer of absolute value below 10^11 seconds.
Blanks and tabs around fields are ignored, one trailing carriage return is
dropped and fields after the fourth are ignored. A user field that is not an
integer becomes null rather than making the line malformed.

Catalog line ``movie::title::genres``: valid when it has at least three fields
and the movie is a 64-bit decimal integer. Title and genres are kept exactly as
written, possibly empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.text import (
    MAX_EPOCH_SECONDS,
    field,
    parse_integer,
    parse_number,
    split_fields,
    strip_one_cr,
)
from reelstats.functions.time import epoch_to_month

RATING_COLUMNS = ["line_id", "user_id", "movie_id", "rating", "ts", "month"]
MOVIE_COLUMNS = ["line_id", "movie_id", "title", "genres"]
QUARANTINE_COLUMNS = ["line_id", "line"]


class MalformedLineError(ValueError):
    """A strict load met a line it cannot parse."""


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text folder as (line_id, line), one row per line.

    line_id is unique and increases with a line's position inside its file
    (Spark's monotonically increasing id: partition index, then position), so
    for a drop delivered as one file it is the order of receipt. A CRLF line
    end is read as a plain line end.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def write_text_lines(lines: DataFrame, path: str, mode: str = "errorifexists", order_by: str = "line_id") -> None:
    """Write the ``line`` column as a UTF-8 text folder, lines in ``order_by`` order."""
    lines.orderBy(order_by).select("line").write.mode(mode).text(path)


def spread_lines(lines: DataFrame, tasks: int) -> DataFrame:
    """Deal a drop that is stored in one unsplittable file to ``tasks`` tasks before it is parsed.

    This shuffles every line, so it only pays for drops of few, large splits.
    """
    return lines.repartition(tasks, "line_id")


def _with_fields(lines: DataFrame) -> DataFrame:
    """Each line with its ``::`` fields as ``_f``.

    The split is produced by a one-element generator so that it is computed
    once per line: Catalyst would otherwise substitute it into every field test
    of the validity filter and every typed column.
    """
    return lines.select(
        "line_id", "line", F.explode(F.array(split_fields(strip_one_cr("line")))).alias("_f")
    )


def parse_rating_lines(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every line with its parsed fields and an ``is_valid`` flag."""
    fields = F.col("_f")
    ts = parse_integer(field(fields, 3))
    parsed = _with_fields(lines).select(
        "line_id",
        "line",
        F.size(fields).alias("_n_fields"),
        parse_integer(field(fields, 0)).alias("user_id"),
        parse_integer(field(fields, 1)).alias("movie_id"),
        parse_number(field(fields, 2)).alias("rating"),
        F.when((ts < MAX_EPOCH_SECONDS) & (ts > -MAX_EPOCH_SECONDS), ts).alias("ts"),
    )
    is_valid = (
        (F.col("_n_fields") >= 4)
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("ts").isNotNull()
    )
    return parsed.select(
        "line_id",
        "line",
        "user_id",
        "movie_id",
        "rating",
        "ts",
        F.when(is_valid, epoch_to_month("ts", tz)).alias("month"),
        is_valid.alias("is_valid"),
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and an ``is_valid`` flag."""
    fields = F.col("_f")
    movie_id = parse_integer(field(fields, 0))
    is_valid = (F.size(fields) >= 3) & movie_id.isNotNull()
    return _with_fields(lines).select(
        "line_id",
        "line",
        movie_id.alias("movie_id"),
        field(fields, 1).alias("title"),
        field(fields, 2).alias("genres"),
        is_valid.alias("is_valid"),
    )


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where("is_valid").select(*columns)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """The lines that failed validation, exactly as stored: line_id, line."""
    return parsed.where(~F.col("is_valid")).select(*QUARANTINE_COLUMNS)


def ratings_from_lines(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed ratings of the valid lines; malformed lines give no row."""
    return valid_rows(parse_rating_lines(lines, tz), RATING_COLUMNS)


def movies_from_lines(lines: DataFrame) -> DataFrame:
    """Typed catalog rows of the valid lines; malformed lines give no row."""
    return valid_rows(parse_movie_lines(lines), MOVIE_COLUMNS)


def quarantined_rating_lines(lines: DataFrame) -> DataFrame:
    return malformed_lines(parse_rating_lines(lines))


def quarantined_movie_lines(lines: DataFrame) -> DataFrame:
    return malformed_lines(parse_movie_lines(lines))


def load_ratings_text(spark: SparkSession, path: str, tz: str = "UTC") -> DataFrame:
    """Typed ratings of a ``ratings.dat``-style text folder or file; malformed lines give no row."""
    return ratings_from_lines(read_text_lines(spark, path), tz)


def load_movies_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed catalog rows of a ``movies.dat``-style text folder or file; malformed lines give no row."""
    return movies_from_lines(read_text_lines(spark, path))


def _require_all_valid(parsed: DataFrame, kind: str) -> None:
    """Scan every line and raise, quoting one, if any is malformed."""
    bad = malformed_lines(parsed).limit(1).collect()
    if bad:
        raise MalformedLineError(f"malformed {kind} line {bad[0]['line_id']}: {bad[0]['line']!r}")


def ratings_from_lines_strict(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed ratings, refusing the whole drop when any line is malformed.

    Validation scans every line, all fields included, before any row is
    returned, so a plan that later reads only some columns cannot skip it.
    """
    parsed = parse_rating_lines(lines, tz)
    _require_all_valid(parsed, "rating")
    return valid_rows(parsed, RATING_COLUMNS)


def movies_from_lines_strict(lines: DataFrame) -> DataFrame:
    """Typed catalog rows, refusing the whole drop when any line is malformed."""
    parsed = parse_movie_lines(lines)
    _require_all_valid(parsed, "catalog")
    return valid_rows(parsed, MOVIE_COLUMNS)


def by_status(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Every parsed line once, with its ``status``: typed columns if it is valid, the line as stored if it is malformed."""
    ok = F.col("is_valid")
    typed = [F.col(c) if c == "line_id" else F.when(ok, F.col(c)).alias(c) for c in columns]
    status = F.when(ok, F.lit("valid")).otherwise(F.lit("malformed")).alias("status")
    return parsed.select(*typed, F.when(~ok, F.col("line")).alias("line"), status)


def load_drop(parsed: DataFrame, columns: list[str], path: str, mode: str = "errorifexists") -> None:
    """Write a parsed drop in one pass: typed rows and quarantined lines side by side.

    The typed rows land in ``path/status=valid`` and the malformed lines, as
    (line_id, line), in ``path/status=malformed``: one scan and one parse of the
    drop feed both, and each is read alone by partition pruning
    (:func:`read_loaded`, :func:`read_quarantine`).
    """
    by_status(parsed, columns).write.mode(mode).partitionBy("status").parquet(path)


def _loaded_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(
        schema.fields
        + [T.StructField("line", T.StringType()), T.StructField("status", T.StringType())]
    )
    return spark.read.schema(full).parquet(path)


def read_loaded(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The typed rows of a drop written by :func:`load_drop`."""
    return _loaded_table(spark, path, schema).where(F.col("status") == "valid").select(*schema.fieldNames())


def read_quarantine(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The quarantined lines (line_id, line) of a drop written by :func:`load_drop`."""
    return _loaded_table(spark, path, schema).where(F.col("status") == "malformed").select(*QUARANTINE_COLUMNS)


# DuckDB SQL stating the same loaders over tables named rating_lines and movie_lines.
_BLANKS = "' ' || chr(9)"
_INT = "'^[+-]?[0-9]+$'"
_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _int_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}, {_BLANKS}), {_INT}) THEN TRY_CAST(trim({x}, {_BLANKS}) AS BIGINT) END"


PARSED_RATING_LINES_SQL = f"""
WITH s AS (SELECT line_id, line, string_split(regexp_replace(line, '\\r$', ''), '::') AS f FROM rating_lines),
p AS (
  SELECT line_id, line, len(f) AS n,
         {_int_sql('f[1]')} AS user_id,
         {_int_sql('f[2]')} AS movie_id,
         CASE WHEN regexp_matches(trim(f[3], {_BLANKS}), {_NUM})
              AND isfinite(TRY_CAST(trim(f[3], {_BLANKS}) AS DOUBLE))
              THEN TRY_CAST(trim(f[3], {_BLANKS}) AS DOUBLE) END AS rating,
         {_int_sql('f[4]')} AS ts_raw
  FROM s
),
v AS (
  SELECT *, CASE WHEN ts_raw > -100000000000 AND ts_raw < 100000000000 THEN ts_raw END AS ts FROM p
)
"""
LOAD_RATINGS_SQL = PARSED_RATING_LINES_SQL + """
SELECT line_id, user_id, movie_id, rating, ts,
       CASE WHEN ts <> 0 THEN CAST(month(timezone('UTC', to_timestamp(ts))) AS INTEGER) END AS month
FROM v WHERE n >= 4 AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
"""
QUARANTINE_RATING_LINES_SQL = PARSED_RATING_LINES_SQL + """
SELECT line_id, line FROM v
WHERE NOT (n >= 4 AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL)
"""
_PARSED_MOVIE_LINES_SQL = f"""
WITH s AS (SELECT line_id, line, string_split(regexp_replace(line, '\\r$', ''), '::') AS f FROM movie_lines),
v AS (SELECT line_id, line, len(f) AS n, {_int_sql('f[1]')} AS movie_id, f[2] AS title, f[3] AS genres FROM s)
"""
LOAD_MOVIES_SQL = _PARSED_MOVIE_LINES_SQL + """
SELECT line_id, movie_id, title, genres FROM v WHERE n >= 3 AND movie_id IS NOT NULL
"""
QUARANTINE_MOVIE_LINES_SQL = _PARSED_MOVIE_LINES_SQL + """
SELECT line_id, line FROM v WHERE NOT (n >= 3 AND movie_id IS NOT NULL)
"""
