"""End-to-end report jobs: text drops or typed tables in, text reports out.

The title job answers four questions (most rated movies, comedies rated 3 or
more, best-averaged December romances, most rated in December) and writes each
answer as its own text folder. The tuple job answers three of them with
whole-record genre matching and writes tuple-style lines.

Drops are parsed once and written as typed Parquet tables plus quarantines
before any analysis runs; the analyses read those tables back. That cuts the
lineage (a lost executor recomputes from the written tables, not the drop),
lets each analysis prune to the columns it needs, and lets a rerun after a stop
reproduce the same reports from the same inputs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.plans.genres import GENRE_COUNT_RATED_RECORD_SQL, GENRE_COUNT_RATED_SQL, count_reaching
from reelstats.plans.rankings import (
    MOST_RATED_IN_MONTH_SQL,
    MOST_RATED_SQL,
    TOP_RATED_IN_MONTH_RECORD_SQL,
    TOP_RATED_IN_MONTH_SQL,
    by_average_then_title,
    by_count_then_title,
    rank_by_average,
    rank_by_count,
)
from reelstats.plans.totals import movie_totals
from reelstats.sinks.reports import (
    id_count_title_lines,
    id_count_title_lines_sql,
    sentence_lines,
    sentence_lines_sql,
    title_average_lines,
    title_average_lines_sql,
    title_lines,
    title_lines_sql,
    write_reports,
)
from reelstats.sources.text import (
    LOAD_MOVIES_SQL,
    LOAD_RATINGS_SQL,
    MOVIE_COLUMNS,
    RATING_COLUMNS,
    load_drop,
    parse_movie_lines,
    parse_rating_lines,
    read_loaded,
)


def load_drops(
    spark: SparkSession,
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    out_dir: str,
    tz: str = "UTC",
    mode: str = "errorifexists",
) -> tuple[DataFrame, DataFrame]:
    """Parse both drops into typed tables with their quarantines under ``out_dir``; return the typed tables.

    The two loads are independent jobs and run side by side.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        loads = [
            pool.submit(load_drop, parse_rating_lines(rating_lines, tz), RATING_COLUMNS, f"{out_dir}/ratings", mode),
            pool.submit(load_drop, parse_movie_lines(movie_lines), MOVIE_COLUMNS, f"{out_dir}/movies", mode),
        ]
        for load in loads:
            load.result()
    ratings = read_loaded(spark, f"{out_dir}/ratings", schemas.LOADED_RATINGS)
    movies = read_loaded(spark, f"{out_dir}/movies", schemas.LOADED_MOVIES)
    return ratings, movies


def _answers(ratings: DataFrame, movies: DataFrame, match: str, tz: str) -> dict[str, DataFrame]:
    """The four answers, all from one table of totals per movie that is made in one scan and checkpointed."""
    totals = movie_totals(ratings, tz=tz).checkpoint()
    december = totals.where("n_month > 0")
    averages = december.select("movie_id", (F.col("month_sum") / F.col("n_month")).alias("avg_rating"))
    return {
        "most_rated": rank_by_count(totals, movies, 25),
        "comedies": count_reaching(totals, movies, match=match),
        "romances": rank_by_average(averages, movies, match=match),
        "most_rated_december": rank_by_count(december.select("movie_id", F.col("n_month").alias("n_ratings")), movies, 10),
    }


def title_reports(ratings: DataFrame, movies: DataFrame, tz: str = "UTC") -> dict[str, DataFrame]:
    """The four title and count reports as (line_no, text) DataFrames."""
    found = _answers(ratings, movies, "genres", tz)
    return {
        "most_rated": title_lines(found["most_rated"], by_count_then_title()),
        "comedies": sentence_lines(found["comedies"]),
        "romances": title_lines(found["romances"], by_average_then_title()),
        "most_rated_december": title_lines(found["most_rated_december"], by_count_then_title()),
    }


def tuple_reports(ratings: DataFrame, movies: DataFrame, tz: str = "UTC") -> dict[str, DataFrame]:
    """The three tuple-style reports, with genres matched anywhere in the catalog record."""
    found = _answers(ratings, movies, "record", tz)
    return {
        "most_rated": id_count_title_lines(found["most_rated"], by_count_then_title()),
        "comedies": sentence_lines(found["comedies"]),
        "romances": title_average_lines(found["romances"], by_average_then_title()),
    }


def reports_from_tables(
    spark: SparkSession, ratings: DataFrame, movies: DataFrame, out_dir: str, mode: str = "errorifexists", tz: str = "UTC"
) -> DataFrame:
    """Write the four title and count reports from typed tables; return their lines.

    Columns: report, line_no, text.
    """
    return write_reports(spark, title_reports(ratings, movies, tz), out_dir, mode)


def title_report_job(
    spark: SparkSession,
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    out_dir: str,
    mode: str = "errorifexists",
    tz: str = "UTC",
) -> DataFrame:
    """Text drops in, four analyses, four text reports out under ``out_dir/reports``.

    Malformed lines go to quarantine tables instead of stopping the job.
    """
    ratings, movies = load_drops(spark, rating_lines, movie_lines, f"{out_dir}/tables", tz, mode)
    return write_reports(spark, title_reports(ratings, movies, tz), f"{out_dir}/reports", mode)


def tuple_report_job(
    spark: SparkSession,
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    out_dir: str,
    mode: str = "errorifexists",
    tz: str = "UTC",
) -> DataFrame:
    """Text drops in, three analyses with whole-record matching, tuple reports out."""
    ratings, movies = load_drops(spark, rating_lines, movie_lines, f"{out_dir}/tables", tz, mode)
    return write_reports(spark, tuple_reports(ratings, movies, tz), f"{out_dir}/reports", mode)


# DuckDB SQL stating the same report lines. The typed tables are named ratings and
# movies; the job forms rebind those names to the loaded drops.
_REPORT_ORDER = "n_ratings DESC, movie_id, title NULLS FIRST"
_AVERAGE_ORDER = "avg_rating DESC, movie_id, title NULLS FIRST"


def _title_reports_sql() -> str:
    parts = [
        ("most_rated", title_lines_sql(MOST_RATED_SQL, _REPORT_ORDER)),
        ("comedies", sentence_lines_sql(GENRE_COUNT_RATED_SQL)),
        ("romances", title_lines_sql(TOP_RATED_IN_MONTH_SQL, _AVERAGE_ORDER)),
        ("most_rated_december", title_lines_sql(MOST_RATED_IN_MONTH_SQL, _REPORT_ORDER)),
    ]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS report, line_no, text FROM ({sql})" for name, sql in parts)


def _tuple_reports_sql() -> str:
    parts = [
        ("most_rated", id_count_title_lines_sql(MOST_RATED_SQL, _REPORT_ORDER)),
        ("comedies", sentence_lines_sql(GENRE_COUNT_RATED_RECORD_SQL)),
        ("romances", title_average_lines_sql(f"{TOP_RATED_IN_MONTH_RECORD_SQL} LIMIT 10", _AVERAGE_ORDER)),
    ]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS report, line_no, text FROM ({sql})" for name, sql in parts)


_LOADED_TABLES = f"""
WITH ratings AS ({LOAD_RATINGS_SQL}), movies AS ({LOAD_MOVIES_SQL})
"""
REPORTS_FROM_TABLES_SQL = _title_reports_sql()
TITLE_REPORT_JOB_SQL = _LOADED_TABLES + "SELECT * FROM (" + _title_reports_sql() + ")"
TUPLE_REPORT_JOB_SQL = _LOADED_TABLES + "SELECT * FROM (" + _tuple_reports_sql() + ")"
