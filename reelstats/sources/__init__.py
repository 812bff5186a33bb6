"""Sources: typed Parquet tables, table streams and ``::`` text drops."""

from reelstats.sources.tables import read_lines, read_movies, read_ratings, read_table, read_table_stream
from reelstats.sources.text import (
    MalformedLineError,
    load_drop,
    load_movies_text,
    load_ratings_text,
    malformed_lines,
    movies_from_lines,
    movies_from_lines_strict,
    parse_movie_lines,
    parse_rating_lines,
    quarantined_movie_lines,
    quarantined_rating_lines,
    ratings_from_lines,
    ratings_from_lines_strict,
    read_loaded,
    read_quarantine,
    read_text_lines,
    spread_lines,
    write_text_lines,
)

__all__ = [
    "MalformedLineError",
    "load_drop",
    "load_movies_text",
    "load_ratings_text",
    "malformed_lines",
    "movies_from_lines",
    "movies_from_lines_strict",
    "parse_movie_lines",
    "parse_rating_lines",
    "quarantined_movie_lines",
    "quarantined_rating_lines",
    "ratings_from_lines",
    "ratings_from_lines_strict",
    "read_lines",
    "read_loaded",
    "read_movies",
    "read_quarantine",
    "read_ratings",
    "read_table",
    "read_table_stream",
    "read_text_lines",
    "spread_lines",
    "write_text_lines",
]
