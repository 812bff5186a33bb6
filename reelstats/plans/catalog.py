"""Catalog maintenance: defect counts, release years and an upserted latest catalog."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.text import NO_GENRES, RELEASE_YEAR_PATTERN, release_year
from reelstats.operators.aggregates import rating_totals
from reelstats.sources.text import LOAD_MOVIES_SQL
from reelstats.streaming.results import apply_input

CATALOG_CHECKS = [
    "repeated_id",
    "exact_repeat",
    "null_title",
    "null_genres",
    "empty_genres",
    "no_genres_listed",
    "padded_title",
    "no_year",
]


def catalog_quality_report(movies: DataFrame) -> DataFrame:
    """Rows affected by each known catalog defect: check, n_rows (all eight checks listed).

    repeated_id: rows whose id occurs more than once; exact_repeat: rows beyond
    the first among rows equal in every column; then null, empty and
    placeholder genres, null titles, titles with a leading or trailing space and
    titles without a final "(dddd)" year.
    """
    def flag(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")

    title, genres = F.col("title"), F.col("genres")
    simple = movies.agg(
        flag(title.isNull()).alias("null_title"),
        flag(genres.isNull()).alias("null_genres"),
        flag(genres == "").alias("empty_genres"),
        flag(genres == NO_GENRES).alias("no_genres_listed"),
        flag(title.startswith(" ") | title.endswith(" ")).alias("padded_title"),
        flag(title.isNotNull() & ~F.rtrim(title).rlike(RELEASE_YEAR_PATTERN)).alias("no_year"),
    ).unpivot([], CATALOG_CHECKS[2:], "check", "n_rows")
    repeated_id = (
        movies.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).cast("long").alias("n_rows"))
        .select(F.lit("repeated_id").alias("check"), "n_rows")
    )
    exact_repeat = (
        movies.groupBy("movie_id", "title", "genres")
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("n_rows"))
        .select(F.lit("exact_repeat").alias("check"), "n_rows")
    )
    return repeated_id.unionByName(exact_repeat).unionByName(simple)


def movies_per_release_year(movies: DataFrame) -> DataFrame:
    """Distinct catalogued movie ids per release year taken from the title (null included)."""
    return (
        movies.select("movie_id", release_year("title").alias("release_year"))
        .groupBy("release_year")
        .agg(F.count_distinct("movie_id").alias("n_movies"))
    )


def rating_by_release_decade(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings count and mean by the release decade of the rated movie.

    A movie belongs to every distinct decade among its catalog rows (null when
    a row has no year). Ratings are reduced to per-movie totals before the join.
    """
    decades = movies.select(
        "movie_id", (F.floor(release_year("title") / 10) * 10).cast("int").alias("decade")
    ).distinct()
    return (
        decades.join(rating_totals(ratings, "movie_id"), "movie_id", "inner")
        .groupBy("decade")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
        )
    )


def latest_catalog(loaded: DataFrame) -> DataFrame:
    """One row per movie id from parsed catalog lines: the line with the largest line_id wins.

    Columns: movie_id, title, genres, line_id, n_lines (valid lines with that id).
    ``max_by`` is a partial aggregate, so an id listed many times is reduced
    map-side.
    """
    return loaded.groupBy("movie_id").agg(
        F.max_by(F.struct("title", "genres", "line_id"), "line_id").alias("_latest"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
    ).select("movie_id", "_latest.title", "_latest.genres", "_latest.line_id", "n_lines")


def upsert_catalog(current: DataFrame, loaded: DataFrame) -> DataFrame:
    """Merge the parsed lines of a later drop into a latest-catalog table.

    Any line of the new drop replaces what earlier drops said of its id, as
    line_id starts again in each drop; n_lines counts the lines of all drops.
    """
    listed = current.withColumn("_new", F.lit(0)).unionByName(latest_catalog(loaded).withColumn("_new", F.lit(1)))
    return listed.groupBy("movie_id").agg(
        F.max_by(F.struct("title", "genres", "line_id"), "_new").alias("_latest"),
        F.sum("n_lines").cast("int").alias("n_lines"),
    ).select("movie_id", "_latest.title", "_latest.genres", "_latest.line_id", "n_lines")


CATALOG_TABLE = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("n_lines", T.IntegerType()),
    ]
)


def apply_catalog_lines(spark: SparkSession, table_root: str, loaded: DataFrame, drop: str) -> DataFrame:
    """Upsert the parsed lines of the drop named ``drop`` into the catalog table kept under ``table_root``.

    Drops are applied in the order of their arrival; one that was applied before changes nothing.
    """
    return apply_input(spark, table_root, CATALOG_TABLE, drop, lambda current: upsert_catalog(current, loaded))


HISTORY_TABLE = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("first_drop", T.IntegerType()),
        T.StructField("last_drop", T.IntegerType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def extend_history(history: DataFrame, loaded: DataFrame, drop: int) -> DataFrame:
    """Catalog versions after a further drop that lists the whole catalog.

    A current version that the drop repeats lasts on, one that it changes or no
    longer lists ends with the drop before, and anything else listed begins.
    """
    listed = latest_catalog(loaded).select("movie_id", "title", "genres", F.lit(True).alias("_listed"))
    open_versions = history.where("is_current")
    same = [
        F.col("o.movie_id").eqNullSafe(F.col("n.movie_id")),
        F.col("o.title").eqNullSafe(F.col("n.title")),
        F.col("o.genres").eqNullSafe(F.col("n.genres")),
    ]
    joined = open_versions.alias("o").join(listed.alias("n"), same, "full_outer")
    still = F.coalesce(F.col("n._listed"), F.lit(False))
    return history.where("NOT is_current").unionByName(
        joined.select(
            *[F.when(F.col("o.first_drop").isNotNull(), F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in ("movie_id", "title", "genres")],
            F.coalesce("o.first_drop", F.lit(drop)).alias("first_drop"),
            F.when(still, F.lit(drop)).otherwise(F.col("o.last_drop")).alias("last_drop"),
            still.alias("is_current"),
        )
    )


def apply_catalog_drop(spark: SparkSession, table_root: str, loaded: DataFrame, drop: int) -> DataFrame:
    """Bring the catalog history under ``table_root`` up to date with drop number ``drop``; a drop given again changes nothing."""
    return apply_input(spark, table_root, HISTORY_TABLE, f"drop {drop}", lambda history: extend_history(history, loaded, drop))


def folded_title(title: str) -> Column:
    """A title as it is compared: composed (NFC), lower case, without outer white space and with inner runs of it as one blank."""

    # Defined here so that it is shipped to the executors by value.
    def folded(titles: pd.Series) -> pd.Series:
        return titles.map(lambda title: " ".join(unicodedata.normalize("NFC", title).lower().split()), na_action="ignore").astype(object)

    return F.pandas_udf(folded, "string")(title)


def titles_under_several_ids(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Titles that several movie ids carry, with the ratings those ids hold together.

    Titles agree when their forms by :func:`folded_title` do. Columns: title (the first
    spelling in code-point order), n_movies, first_movie_id, n_ratings, avg_rating.
    """
    listed = movies.select("movie_id", "title", folded_title("title").alias("_key")).where(F.col("_key") != "")
    ids = listed.groupBy("_key", "movie_id").agg(F.min("title").alias("title"))
    joined = ids.join(rating_totals(ratings, "movie_id"), "movie_id", "left")
    found = joined.groupBy("_key").agg(
        F.min("title").alias("title"),
        F.count(F.lit(1)).alias("n_movies"),
        F.min("movie_id").alias("first_movie_id"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
    )
    return found.where("n_movies >= 2").drop("_key")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts delivered more than once, compared byte for byte.

    Columns: line, n_copies, first_line_id, last_line_id.
    """
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .where(F.col("n_copies") >= 2)
    )


# DuckDB SQL stating the same results.
_YEAR = "CASE WHEN regexp_matches(rtrim(title), '\\(([0-9]{4})\\)$') THEN CAST(regexp_extract(rtrim(title), '\\(([0-9]{4})\\)$', 1) AS INTEGER) END"
CATALOG_QUALITY_REPORT_SQL = f"""
SELECT 'repeated_id' AS "check", coalesce(sum(c), 0) AS n_rows
FROM (SELECT count(*) AS c FROM movies GROUP BY movie_id HAVING count(*) > 1)
UNION ALL SELECT 'exact_repeat', coalesce(sum(c - 1), 0)
FROM (SELECT count(*) AS c FROM movies GROUP BY movie_id, title, genres)
UNION ALL SELECT 'null_title', count(*) FILTER (WHERE title IS NULL) FROM movies
UNION ALL SELECT 'null_genres', count(*) FILTER (WHERE genres IS NULL) FROM movies
UNION ALL SELECT 'empty_genres', count(*) FILTER (WHERE genres = '') FROM movies
UNION ALL SELECT 'no_genres_listed', count(*) FILTER (WHERE genres = '(no genres listed)') FROM movies
UNION ALL SELECT 'padded_title', count(*) FILTER (WHERE starts_with(title, ' ') OR ends_with(title, ' ')) FROM movies
UNION ALL SELECT 'no_year', count(*) FILTER (WHERE title IS NOT NULL AND NOT regexp_matches(rtrim(title), '\\([0-9]{{4}}\\)$')) FROM movies
"""
MOVIES_PER_RELEASE_YEAR_SQL = f"""
SELECT {_YEAR} AS release_year, count(DISTINCT movie_id) AS n_movies FROM movies GROUP BY 1
"""
RATING_BY_RELEASE_DECADE_SQL = f"""
WITH d AS (SELECT DISTINCT movie_id, CAST(floor(({_YEAR}) / 10) * 10 AS INTEGER) AS decade FROM movies)
SELECT decade, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM d JOIN ratings r ON r.movie_id = d.movie_id GROUP BY decade
"""
REPEATED_RATING_LINES_SQL = """
SELECT line, count(*) AS n_copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM rating_lines GROUP BY line HAVING count(*) >= 2
"""
CATALOG_LATEST_FROM_LINES_SQL = f"""
WITH loaded AS ({LOAD_MOVIES_SQL})
SELECT movie_id, arg_max(title, line_id) AS title, arg_max(genres, line_id) AS genres,
       max(line_id) AS line_id, CAST(count(*) AS INTEGER) AS n_lines
FROM loaded GROUP BY movie_id
"""
