"""Column expressions over delimited text lines and catalog text.

Lines are split at every ``::`` with no quoting or escaping, keeping empty trailing
fields, so ``7::T:::Drama`` yields ``7``, ``T`` and ``:Drama``. Numbers are checked
against an explicit pattern before ``try_cast``: Spark's own string casts also
accept forms such as ``5d`` or inner blanks that a text drop must reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.columns import as_column

FIELD_SEPARATOR = "::"

# A decimal integer with an optional sign, after surrounding blanks are removed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A finite decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Times of this magnitude or more are milliseconds, not seconds.
MAX_EPOCH_SECONDS = 10**11
# The genres value of a catalog entry that lists no genre.
NO_GENRES = "(no genres listed)"
# A release year: four digits in parentheses at the end of the title.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)\z"


def strip_one_cr(line) -> Column:
    """Drop a single trailing carriage return."""
    return F.regexp_replace(as_column(line), r"\r\z", "")


def split_fields(line) -> Column:
    """All ``::``-separated fields of a line, empty trailing fields kept."""
    return F.split(as_column(line), FIELD_SEPARATOR, -1)


def field(fields, i: int) -> Column:
    """Field ``i`` (zero-based) of a split line, null when the line is shorter."""
    return F.get(as_column(fields), i)


def trim_blanks(c) -> Column:
    """Remove spaces and tabs around a field."""
    return F.btrim(as_column(c), F.lit(" \t"))


def parse_integer(text) -> Column:
    """The decimal integer in ``text`` (blanks around ignored) if it fits in 64 bits, else null."""
    t = trim_blanks(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_number(text) -> Column:
    """The finite decimal number in ``text`` (blanks around ignored), else null."""
    t = trim_blanks(text)
    v = t.try_cast("double")
    finite = ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return F.when(t.rlike(NUMBER_PATTERN) & finite, v)


def record_text(movie_id="movie_id", title="title", genres="genres") -> Column:
    """A catalog row as one ``id::title::genres`` text, null parts as empty text."""
    return F.concat(
        as_column(movie_id).cast("string"),
        F.lit(FIELD_SEPARATOR),
        F.coalesce(as_column(title), F.lit("")),
        F.lit(FIELD_SEPARATOR),
        F.coalesce(as_column(genres), F.lit("")),
    )


def release_year(title="title") -> Column:
    """Year in a final ``(dddd)`` of the title after trailing blanks, else null."""
    t = F.rtrim(as_column(title))
    return F.when(t.rlike(RELEASE_YEAR_PATTERN), F.regexp_extract(t, RELEASE_YEAR_PATTERN, 1).cast("int"))


def genre_names(genres="genres") -> Column:
    """The genre names of a ``|``-joined genres text.

    Pieces are trimmed of spaces; empty pieces and the no-genres marker are
    dropped; names keep their case. Null genres give an empty array.
    """
    pieces = F.split(F.coalesce(as_column(genres), F.lit("")), r"\|", -1)
    trimmed = F.transform(pieces, lambda p: F.trim(p))
    return F.filter(trimmed, lambda p: (p != F.lit("")) & (p != F.lit(NO_GENRES)))
