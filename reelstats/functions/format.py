"""Column expressions that render report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.columns import as_column


def text_or_empty(c) -> Column:
    """A string column with null written as empty text."""
    return F.coalesce(as_column(c).cast("string"), F.lit(""))


def id_count_title_tuple(movie_id="movie_id", n="n_ratings", title="title") -> Column:
    """``(movie_id,(n,title))``: integers in plain decimal, the title unquoted."""
    return F.concat(
        F.lit("("),
        as_column(movie_id).cast("string"),
        F.lit(",("),
        as_column(n).cast("string"),
        F.lit(","),
        text_or_empty(title),
        F.lit("))"),
    )


def float_text(x) -> Column:
    """A double rounded to the nearest 32-bit float, in the shortest text that reads back as it."""
    return as_column(x).cast("float").cast("string")


def title_average_tuple(title="title", avg="avg_rating") -> Column:
    """``(title,avg)`` with the average printed as a 32-bit float (``5.0``, ``4.3333335``)."""
    return F.concat(F.lit("("), text_or_empty(title), F.lit(","), float_text(avg), F.lit(")"))


def threshold_text(threshold: float) -> str:
    """A threshold as printed in a sentence: whole numbers without a decimal part."""
    t = float(threshold)
    return str(int(t)) if t.is_integer() else repr(t)


def count_sentence(n="n_movies", noun: str = "comedies", threshold: float = 3.0) -> Column:
    """``<n> <noun> were rated with <threshold> or more points.``"""
    return F.concat(
        as_column(n).cast("string"),
        F.lit(f" {noun} were rated with {threshold_text(threshold)} or more points."),
    )
