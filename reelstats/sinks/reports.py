"""Text report sinks: titles, tuple lines and count sentences.

A report is a DataFrame of (line_no, text) with one row per line. Reports hold a
ranked list cut to k rows or a single sentence, so their size is bounded by the
cut; each is written as one ordered text file in its own folder. Writes use a
save mode (default ``errorifexists``), so existing output is refused unless the
caller asks to overwrite, and write errors fail the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.format import count_sentence, id_count_title_tuple, text_or_empty, title_average_tuple


def numbered_lines(ranked: DataFrame, order: Sequence[Column], text: Column) -> DataFrame:
    """Lines of a ranked, bounded result: line_no from 1 in ``order``, text."""
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("line_no"),
        text.alias("text"),
    )


def title_lines(ranked: DataFrame, order: Sequence[Column]) -> DataFrame:
    """One line per row holding only its title; a null title is an empty line."""
    return numbered_lines(ranked, order, text_or_empty("title"))


def id_count_title_lines(ranked: DataFrame, order: Sequence[Column]) -> DataFrame:
    """One ``(movie_id,(n_ratings,title))`` line per row."""
    return numbered_lines(ranked, order, id_count_title_tuple())


def title_average_lines(ranked: DataFrame, order: Sequence[Column]) -> DataFrame:
    """One ``(title,avg)`` line per row, the average printed as a 32-bit float."""
    return numbered_lines(ranked, order, title_average_tuple())


def sentence_lines(count: DataFrame, noun: str = "comedies", threshold: float = 3.0) -> DataFrame:
    """The one-line ``<n> <noun> were rated with <threshold> or more points.`` report."""
    return count.select(F.lit(1).alias("line_no"), count_sentence("n_movies", noun, threshold).alias("text"))


def write_report(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a bounded report as one text file of its lines in line_no order."""
    (
        lines.orderBy("line_no")
        .coalesce(1)
        .select(F.coalesce(F.col("text"), F.lit("")).alias("text"))
        .write.mode(mode)
        .text(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A report folder written by :func:`write_report`, read back as (line_no, text)."""
    raw = spark.read.text(path).select(F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("text"))
    return raw.select(F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"), "text")


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write each report to ``out_dir/<name>`` and read all back as (report, line_no, text).

    The reports are independent Spark jobs; they are submitted together from
    separate threads so the cluster runs them side by side. A failed write
    fails the call.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(reports))) as pool:
        futures = [pool.submit(write_report, lines, f"{out_dir}/{name}", mode) for name, lines in reports.items()]
        for future in futures:
            future.result()
    result = None
    for name in reports:
        back = read_report(spark, f"{out_dir}/{name}").select(F.lit(name).alias("report"), "line_no", "text")
        result = back if result is None else result.unionByName(back)
    return result


def title_lines_sql(ranked_sql: str, order: str) -> str:
    """DuckDB SQL of :func:`title_lines` over a ranked result given as SQL."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS line_no, coalesce(title, '') AS text
FROM ({ranked_sql})
"""


def id_count_title_lines_sql(ranked_sql: str, order: str) -> str:
    """DuckDB SQL of :func:`id_count_title_lines`."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS line_no,
       '(' || CAST(movie_id AS VARCHAR) || ',(' || CAST(n_ratings AS VARCHAR) || ',' || coalesce(title, '') || '))' AS text
FROM ({ranked_sql})
"""


def title_average_lines_sql(ranked_sql: str, order: str) -> str:
    """DuckDB SQL of :func:`title_average_lines`."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS line_no,
       '(' || coalesce(title, '') || ',' || CAST(CAST(avg_rating AS FLOAT) AS VARCHAR) || ')' AS text
FROM ({ranked_sql})
"""


def sentence_lines_sql(count_sql: str, noun: str = "comedies", threshold: str = "3") -> str:
    """DuckDB SQL of :func:`sentence_lines`."""
    return f"""
SELECT 1 AS line_no, CAST(n_movies AS VARCHAR) || ' {noun} were rated with {threshold} or more points.' AS text
FROM ({count_sql})
"""
