"""Genre membership derived from the catalog's ``|``-joined genres text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import genre_names


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) pairs: a movie has a genre when any of its rows lists it."""
    return movies.select("movie_id", F.explode(genre_names("genres")).alias("genre")).distinct()
