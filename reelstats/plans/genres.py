"""Genre analyses: counts, rankings and averages per genre.

Genre tests come in two kinds. The core questions use a substring test on
the genres text (``"Comedy"`` matches ``"Comedy|Drama"``), optionally over the
whole record. The per-genre analyses split genres at ``|`` into names (see
``genre_names``); a movie has a genre when any of its catalog rows lists it.

Ratings are always reduced to per-movie totals before they meet genre
membership, so the hot movie contributes one row to each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.text import genre_names
from reelstats.functions.time import epoch_to_month
from reelstats.operators.aggregates import avg_by_movie, count_by_movie, count_rows, max_by_movie, rating_totals
from reelstats.operators.filters import filter_catalog, filter_min_rating, filter_month
from reelstats.operators.genres import movie_genres
from reelstats.operators.joins import ids_with, skew_safe_join
from reelstats.operators.ranking import top_k_per_group


def genre_count_rated(
    ratings: DataFrame,
    movies: DataFrame,
    genre: str = "Comedy",
    threshold: float = 3.0,
    match: str = "genres",
) -> DataFrame:
    """How many distinct movies of a genre got at least one rating >= ``threshold``.

    The genre is a substring test on the genres text (``match="genres"``) or on
    the whole record (``match="record"``). Averages play no part and a movie
    listed twice counts once. One row: n_movies.
    """
    subset = ids_with(filter_catalog(movies, genre, match))
    good = ids_with(filter_min_rating(ratings, threshold))
    return count_rows(subset.join(good, "movie_id", "left_semi"), "n_movies")


def count_reaching(
    maxima: DataFrame, movies: DataFrame, genre: str = "Comedy", threshold: float = 3.0, match: str = "genres"
) -> DataFrame:
    """:func:`genre_count_rated` from per-movie maxima (movie_id, max_rating)."""
    subset = ids_with(filter_catalog(movies, genre, match))
    return count_rows(subset.join(maxima.where(F.col("max_rating") >= threshold), "movie_id", "left_semi"), "n_movies")


def genre_count_rated_by_max(
    ratings: DataFrame, movies: DataFrame, genre: str = "Comedy", threshold: float = 3.0
) -> DataFrame:
    """The same count through per-movie maxima: movies whose best rating reaches the threshold.

    Equal to :func:`genre_count_rated` (the existence form); kept as the
    aggregate-then-filter formulation of the question.
    """
    return count_reaching(max_by_movie(ratings), movies, genre, threshold)


def join_has_rating(
    ratings: DataFrame, movies: DataFrame, genre: str = "Comedy", threshold: float = 3.0
) -> DataFrame:
    """Catalog rows of a genre having at least one rating >= ``threshold``, each row once."""
    good = ids_with(filter_min_rating(ratings, threshold))
    return filter_catalog(movies, genre, "genres").join(good, "movie_id", "left_semi")


def genre_count_rated_all_genres(ratings: DataFrame, movies: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per genre name: n_movies reaching ``threshold`` at least once, and n_catalogued."""
    good = ids_with(filter_min_rating(ratings, threshold)).withColumn("_good", F.lit(1))
    return (
        movie_genres(movies)
        .join(good, "movie_id", "left")
        .groupBy("genre")
        .agg(F.count("_good").alias("n_movies"), F.count(F.lit(1)).alias("n_catalogued"))
    )


def most_rated_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per genre name, the k movies with the most ratings: genre, rank, movie_id, n_ratings."""
    ranked = movie_genres(movies).join(count_by_movie(ratings), "movie_id", "inner")
    return top_k_per_group(ranked, ["genre"], [F.desc("n_ratings"), F.asc("movie_id")], k).select(
        "genre", F.col("rank").cast("int"), "movie_id", "n_ratings"
    )


def top_rated_per_genre_in_month(
    ratings: DataFrame, movies: DataFrame, month: int = 12, k: int = 10, tz: str = "UTC"
) -> DataFrame:
    """Per genre name, the k movies with the best average rating in ``month``.

    Ties go to more ratings, then the smaller id. Columns: genre, rank,
    movie_id, avg_rating, n_ratings (ratings in that month).
    """
    averages = avg_by_movie(filter_month(ratings, month, tz))
    ranked = movie_genres(movies).join(averages, "movie_id", "inner")
    order = [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")]
    return top_k_per_group(ranked, ["genre"], order, k).select(
        "genre", F.col("rank").cast("int"), "movie_id", "avg_rating", "n_ratings"
    )


def genre_average_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre name: n_movies rated, n_ratings and the plain mean rating.

    Each rating counts once in every genre of its movie; uncatalogued movies
    count in none.
    """
    totals = rating_totals(ratings, "movie_id")
    return (
        movie_genres(movies)
        .join(totals, "movie_id", "inner")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.sum("n_ratings").alias("n_ratings"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
        )
    )


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Distinct movies carrying each unordered pair of genre names.

    Columns: genre_a, genre_b (genre_a first in code-point order), n_movies.
    Pairs are formed per movie from its own small set of names.
    """
    sets = movie_genres(movies).groupBy("movie_id").agg(F.array_sort(F.collect_list("genre")).alias("g"))
    pairs = F.flatten(
        F.transform(
            "g",
            lambda a, i: F.transform(
                F.slice("g", i + 2, F.greatest(F.size("g"), F.lit(1))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def genre_sets(movies: DataFrame) -> DataFrame:
    """One row per catalogued movie id with the set of its genre names (possibly empty)."""
    return (
        movies.select("movie_id", F.explode_outer(genre_names("genres")).alias("genre"))
        .groupBy("movie_id")
        .agg(F.collect_set("genre").alias("genres"))
    )


def _with_all_genres_marker(genres_col: str = "genres"):
    """The movie's genre names plus one null entry that stands for "all genres".

    Exploding this gives each row once per genre and once more under the
    marker, so one aggregation yields per-genre figures and, under the marker,
    figures in which every rating counts exactly once.
    """
    return F.explode(
        F.concat(F.coalesce(F.col(genres_col), F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    )


def genre_month_cube(ratings: DataFrame, movies: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rating counts and averages by genre and calendar month, with all totals.

    Rows per (genre, month); per genre over all months (all_months true); per
    month over every rating, catalogued or not (all_genres true); and one grand
    total. Ratings are read once and reduced to (movie, month) totals, which
    are left-joined to each movie's genre set and spread over its genres plus
    an all-genres marker; one rollup over (genre, month) then gives every row.
    """
    per = rating_totals(
        ratings.select("movie_id", epoch_to_month("ts", tz).alias("month"), "rating"), "movie_id", "month"
    )
    spread = per.join(genre_sets(movies), "movie_id", "left").select(
        _with_all_genres_marker().alias("genre"), "month", "n_ratings", "rating_sum"
    )
    return (
        spread.rollup("genre", "month")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
            F.grouping("genre").alias("_gg"),
            F.grouping("month").alias("_gm"),
        )
        .where(F.col("_gg") == 0)
        .select(
            "genre",
            "month",
            F.col("genre").isNull().alias("all_genres"),
            (F.col("_gm") == 1).alias("all_months"),
            "n_ratings",
            "avg_rating",
        )
    )


def user_genre_preferences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre name: n_ratings, avg_rating and share of the user's catalogued ratings.

    Ratings of known users are read once and reduced to (user, movie) totals,
    joined through ``skew_safe_join`` (the hot movie is rated by most users) to
    each catalogued movie's genre set, and spread over its genres plus an
    all-genres marker. One aggregation per (user, genre) then holds both the
    per-genre figures and, under the marker, the user's catalogued total; the
    share divides within each user's few rows.
    """
    per = rating_totals(ratings.where(F.col("user_id").isNotNull()), "user_id", "movie_id")
    spread = skew_safe_join(per, genre_sets(movies), "movie_id").select(
        "user_id", _with_all_genres_marker().alias("genre"), "n_ratings", "rating_sum"
    )
    by_genre = spread.groupBy("user_id", "genre").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum")
    )
    user_total = F.max(F.when(F.col("genre").isNull(), F.col("n_ratings"))).over(Window.partitionBy("user_id"))
    return (
        by_genre.withColumn("_user_total", user_total)
        .where(F.col("genre").isNotNull())
        .select(
            "user_id",
            "genre",
            "n_ratings",
            (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"),
            (F.col("n_ratings") / F.col("_user_total")).alias("share"),
        )
    )


# DuckDB SQL stating the same results over tables named ratings and movies.
_MOVIE_GENRES = """
pieces AS (SELECT movie_id, trim(unnest(string_split(coalesce(genres, ''), '|'))) AS genre FROM movies),
mg AS (SELECT DISTINCT movie_id, genre FROM pieces WHERE genre <> '' AND genre <> '(no genres listed)')
"""
_UTC_MONTH = "CASE WHEN ts <> 0 THEN CAST(month(timezone('UTC', to_timestamp(ts))) AS INTEGER) END"
_RECORD_TEXT = "(CAST(movie_id AS VARCHAR) || '::' || coalesce(title, '') || '::' || coalesce(genres, ''))"


def _count_rated_sql(match_expr: str, threshold: float) -> str:
    return f"""
SELECT count(DISTINCT movie_id) AS n_movies FROM movies
WHERE {match_expr} AND movie_id IN (SELECT movie_id FROM ratings WHERE rating >= {threshold})
"""


GENRE_COUNT_RATED_SQL = _count_rated_sql("contains(genres, 'Comedy')", 3.0)
GENRE_COUNT_RATED_FIVE_SQL = _count_rated_sql("contains(genres, 'Comedy')", 5.0)
GENRE_COUNT_RATED_RECORD_SQL = _count_rated_sql(f"contains({_RECORD_TEXT}, 'Comedy')", 3.0)
JOIN_HAS_RATING_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE contains(genres, 'Comedy') AND movie_id IN (SELECT movie_id FROM ratings WHERE rating >= 3.0)
"""
GENRE_COUNT_RATED_ALL_GENRES_SQL = f"""
WITH {_MOVIE_GENRES},
good AS (SELECT DISTINCT movie_id FROM ratings WHERE rating >= 3.0)
SELECT genre, count(good.movie_id) AS n_movies, count(*) AS n_catalogued
FROM mg LEFT JOIN good ON good.movie_id = mg.movie_id GROUP BY genre
"""
MOST_RATED_PER_GENRE_SQL = f"""
WITH {_MOVIE_GENRES},
c AS (SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id),
r AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, c.movie_id) AS INTEGER) AS rank,
             c.movie_id, n_ratings FROM mg JOIN c ON c.movie_id = mg.movie_id)
SELECT * FROM r WHERE rank <= 10
"""
TOP_RATED_PER_GENRE_IN_MONTH_SQL = f"""
WITH {_MOVIE_GENRES},
d AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM ratings
      WHERE {_UTC_MONTH} = 12 GROUP BY movie_id),
r AS (SELECT genre,
             CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, n_ratings DESC, d.movie_id) AS INTEGER) AS rank,
             d.movie_id, avg_rating, n_ratings FROM mg JOIN d ON d.movie_id = mg.movie_id)
SELECT * FROM r WHERE rank <= 10
"""
GENRE_AVERAGE_RATING_SQL = f"""
WITH {_MOVIE_GENRES}
SELECT genre, count(DISTINCT r.movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM mg JOIN ratings r ON r.movie_id = mg.movie_id GROUP BY genre
"""
GENRE_COOCCURRENCE_SQL = f"""
WITH {_MOVIE_GENRES}
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM mg a JOIN mg b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY ALL
"""


def _genre_month_cube_sql(zone: str) -> str:
    month = f"CASE WHEN ts <> 0 THEN CAST(month(timezone('{zone}', to_timestamp(ts))) AS INTEGER) END"
    return f"""
WITH {_MOVIE_GENRES},
r AS (SELECT movie_id, {month} AS month, rating FROM ratings),
g AS (SELECT mg.genre, r.month, r.rating FROM r JOIN mg ON mg.movie_id = r.movie_id)
SELECT genre, month, false AS all_genres, false AS all_months, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM g GROUP BY genre, month
UNION ALL
SELECT genre, NULL, false, true, count(*), avg(rating) FROM g GROUP BY genre
UNION ALL
SELECT NULL, month, true, false, count(*), avg(rating) FROM r GROUP BY month
UNION ALL
SELECT NULL, NULL, true, true, count(*), avg(rating) FROM r
"""


GENRE_MONTH_CUBE_SQL = _genre_month_cube_sql("UTC")
GENRE_MONTH_CUBE_ATHENS_SQL = _genre_month_cube_sql("Europe/Athens")
USER_GENRE_PREFERENCES_SQL = f"""
WITH {_MOVIE_GENRES},
r AS (SELECT * FROM ratings WHERE user_id IS NOT NULL),
totals AS (SELECT user_id, count(*) AS t FROM r WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY user_id),
ug AS (SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
       FROM r JOIN mg ON mg.movie_id = r.movie_id GROUP BY user_id, genre)
SELECT ug.user_id, genre, n_ratings, avg_rating, n_ratings / t AS share
FROM ug JOIN totals USING (user_id)
"""
