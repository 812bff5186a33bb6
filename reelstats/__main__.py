"""Command line for the report jobs, for use with spark-submit or python -m.

    spark-submit --py-files reelstats.zip reelstats/__main__.py title-report \
        --ratings /drops/ratings.dat --movies /drops/movies.dat --out /reports/run-42

Drops are text folders or files of ``::``-separated lines (``--format text``)
or tables of (line_id, line) (``--format parquet``). Existing output is
refused unless ``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans import jobs
from reelstats.sources import read_lines, read_text_lines

JOBS = {"title-report": jobs.title_report_job, "tuple-report": jobs.tuple_report_job}


def _drop(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return read_text_lines(spark, path) if fmt == "text" else read_lines(spark, path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelstats", description="Run a ratings report job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--ratings", required=True, help="ratings drop (user::movie::rating::epoch_seconds)")
    parser.add_argument("--movies", required=True, help="catalog drop (movie::title::genres)")
    parser.add_argument("--out", required=True, help="output folder for tables and reports")
    parser.add_argument("--format", choices=["text", "parquet"], default="text")
    parser.add_argument("--tz", default="UTC", help="IANA zone in which months are read")
    parser.add_argument("--overwrite", action="store_true", help="replace existing output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reelstats {args.job}").getOrCreate()
    result = JOBS[args.job](
        spark,
        _drop(spark, args.ratings, args.format),
        _drop(spark, args.movies, args.format),
        args.out,
        mode="overwrite" if args.overwrite else "errorifexists",
        tz=args.tz,
    )
    for row in result.orderBy("report", "line_no").collect():
        print(f"{row['report']}\t{row['line_no']}\t{row['text']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
