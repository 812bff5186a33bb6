"""Named queries over a folder of tables.

Each function takes a SparkSession and a folder holding the tables
``ratings.parquet``, ``movies.parquet``, ``rating_lines.parquet`` and
``movie_lines.parquet``, and returns a DataFrame. Queries that materialize
output (typed tables, reports, streaming results) write it to a fresh folder
below the session's ``spark.checkpoint.dir`` and return what they wrote, read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions.text import split_fields as split_line
from reelstats.functions.text import strip_one_cr
from reelstats.operators import aggregates, filters
from reelstats.operators.joins import attach_catalog
from reelstats.operators.ranking import top_k as take_top
from reelstats.plans import audience, catalog, genres, history, jobs, prediction, profiles, rankings, spelling, storage, taste, totals
from reelstats.session import fresh_dir
from reelstats.sinks import reports
from reelstats.sources import tables, text
from reelstats.streaming.results import latest_path


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_ratings(spark, f"{folder}/ratings.parquet")


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_movies(spark, f"{folder}/movies.parquet")


def _lines(spark: SparkSession, folder: str, drop: str) -> DataFrame:
    return tables.read_lines(spark, f"{folder}/{drop}.parquet")


def _rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder, "rating_lines")


def _movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder, "movie_lines")


def _ratings_stream(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table_stream(spark, f"{folder}/ratings.parquet", schemas.RATINGS)


# ---------------------------------------------------------------- the four questions


def most_rated(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 most rated movies with titles and counts."""
    return rankings.most_rated(_ratings(spark, folder), _movies(spark, folder), k=25)


def most_rated_all(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ranking of catalogued movies by rating count."""
    return rankings.most_rated(_ratings(spark, folder), _movies(spark, folder), k=None)


def most_rated_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 most rated movies after removing exactly repeated rating rows."""
    return rankings.most_rated_distinct_rows(_ratings(spark, folder), _movies(spark, folder))


def genre_count_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct comedies with at least one rating of 3 or more."""
    return genres.genre_count_rated(_ratings(spark, folder), _movies(spark, folder))


def genre_count_rated_five(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct comedies with at least one rating of 5."""
    return genres.genre_count_rated(_ratings(spark, folder), _movies(spark, folder), threshold=5.0)


def genre_count_rated_record(spark: SparkSession, folder: str) -> DataFrame:
    """Comedies rated 3 or more, a comedy being any record that mentions Comedy."""
    return genres.genre_count_rated(_ratings(spark, folder), _movies(spark, folder), match="record")


def top_rated_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 romances with the best average December rating (UTC)."""
    return rankings.top_rated_in_month(_ratings(spark, folder), _movies(spark, folder))


def top_rated_in_month_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every romance with December ratings, ranked by average."""
    return rankings.top_rated_in_month(_ratings(spark, folder), _movies(spark, folder), k=None)


def top_rated_in_month_record(spark: SparkSession, folder: str) -> DataFrame:
    """Every record mentioning Romance with December ratings, ranked by average."""
    return rankings.top_rated_in_month(_ratings(spark, folder), _movies(spark, folder), k=None, match="record")


def top_rated_in_month_athens(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best-averaged December romances, months read in Europe/Athens."""
    return rankings.top_rated_in_month(_ratings(spark, folder), _movies(spark, folder), tz="Europe/Athens")


def most_rated_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 movies most rated in December (UTC)."""
    return rankings.most_rated_in_month(_ratings(spark, folder), _movies(spark, folder))


def most_rated_in_month_athens(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 movies most rated in December, months read in Europe/Athens."""
    return rankings.most_rated_in_month(_ratings(spark, folder), _movies(spark, folder), tz="Europe/Athens")


def project_title_average(spark: SparkSession, folder: str) -> DataFrame:
    """Title and December average of every record mentioning Romance, id dropped."""
    ranked = rankings.top_rated_in_month(_ratings(spark, folder), _movies(spark, folder), k=None, match="record")
    return rankings.title_averages(ranked)


# ---------------------------------------------------------------- building blocks


def agg_count_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows per movie id, most rated first."""
    return aggregates.count_by_movie(_ratings(spark, folder)).orderBy(*rankings.by_count())


def agg_max_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Highest rating of each movie id."""
    return aggregates.max_by_movie(_ratings(spark, folder))


def agg_avg_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Plain mean rating and row count of each movie id."""
    return aggregates.avg_by_movie(_ratings(spark, folder))


def agg_collect_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating of each movie id as one ascending list."""
    return aggregates.collect_by_movie(_ratings(spark, folder))


def rating_runs_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """How many times each movie id received each rating value."""
    return aggregates.rating_runs_by_movie(_ratings(spark, folder))


def agg_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ratings rows."""
    return aggregates.count_rows(_ratings(spark, folder))


def agg_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct rated movie ids."""
    return aggregates.count_distinct(_ratings(spark, folder), "movie_id", "n_movies")


def filter_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose genres contain "Comedy"."""
    return filters.filter_genre(_movies(spark, folder), "Comedy")


def filter_record_text(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose whole record contains "Comedy"."""
    return filters.filter_record_text(_movies(spark, folder), "Comedy")


def filter_min_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of 3 or more."""
    return filters.filter_min_rating(_ratings(spark, folder), 3.0)


def filter_having_max(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids whose highest rating is 3 or more."""
    return filters.filter_having_max(_ratings(spark, folder), 3.0)


def filter_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings given in a December (UTC) of any year."""
    return filters.filter_month(_ratings(spark, folder), 12, "UTC")


def join_has_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Comedy catalog rows with at least one rating of 3 or more."""
    return genres.join_has_rating(_ratings(spark, folder), _movies(spark, folder))


def rating_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating's UTC wall-clock time, date and month."""
    return profiles.rating_local_time(_ratings(spark, folder), "UTC")


# ---------------------------------------------------------------- profiles and distributions


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per rated movie id."""
    return profiles.movie_rating_summary(_ratings(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per known user."""
    return profiles.user_activity_summary(_ratings(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each rating value."""
    return profiles.rating_histogram(_ratings(spark, folder))


def rating_count_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per UTC calendar month of any year, unknown times apart."""
    return profiles.rating_count_by_month(_ratings(spark, folder))


def movie_ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings count and mean per movie id and UTC year."""
    return profiles.movie_ratings_by_year(_ratings(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movie ids missing from the catalog, most rated first."""
    return profiles.orphan_ratings(_ratings(spark, folder), _movies(spark, folder))


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows of movies nobody rated."""
    return profiles.unrated_movies(_ratings(spark, folder), _movies(spark, folder))


def top_raters(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 users with the most ratings."""
    return rankings.top_raters(_ratings(spark, folder))


def top_rated_min_count(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best-averaged movies among those with at least 50 ratings."""
    return rankings.top_rated_min_count(_ratings(spark, folder))


def most_rated_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most rated movies of each UTC calendar month."""
    return rankings.most_rated_per_month(_ratings(spark, folder))


def sample_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of the ratings rows."""
    return profiles.sample_ratings(_ratings(spark, folder), 0.01, seed=42)


def approx_count_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct known users."""
    return profiles.approx_count_distinct_users(_ratings(spark, folder))


def approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct known users per movie id."""
    return profiles.approx_distinct_raters_per_movie(_ratings(spark, folder))


def approx_median_rating_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median rating and exact row count per movie id."""
    return profiles.approx_median_rating_per_movie(_ratings(spark, folder))


def approx_most_rated(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 most rated movie ids with their counts."""
    return rankings.approx_most_rated(_ratings(spark, folder))


# ---------------------------------------------------------------- genres


def genre_count_rated_all_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre name, movies rated 3 or more and movies catalogued."""
    return genres.genre_count_rated_all_genres(_ratings(spark, folder), _movies(spark, folder))


def most_rated_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most rated movies of each genre name."""
    return genres.most_rated_per_genre(_ratings(spark, folder), _movies(spark, folder))


def top_rated_per_genre_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best December averages of each genre name."""
    return genres.top_rated_per_genre_in_month(_ratings(spark, folder), _movies(spark, folder))


def genre_average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings count and mean per genre name."""
    return genres.genre_average_rating(_ratings(spark, folder), _movies(spark, folder))


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Movies carrying each pair of genre names."""
    return genres.genre_cooccurrence(_movies(spark, folder))


def genre_month_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings by genre name and UTC month with all totals."""
    return genres.genre_month_cube(_ratings(spark, folder), _movies(spark, folder))


def genre_month_cube_athens(spark: SparkSession, folder: str) -> DataFrame:
    """The genre-by-month cube with months read in Europe/Athens."""
    return genres.genre_month_cube(_ratings(spark, folder), _movies(spark, folder), tz="Europe/Athens")


def user_genre_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Per known user and genre name: count, mean and share."""
    return genres.user_genre_preferences(_ratings(spark, folder), _movies(spark, folder))


# ---------------------------------------------------------------- catalog


def catalog_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows affected by each known catalog defect."""
    return catalog.catalog_quality_report(_movies(spark, folder))


def movies_per_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalogued movies per release year in the title."""
    return catalog.movies_per_release_year(_movies(spark, folder))


def rating_by_release_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings count and mean per release decade of the rated movie."""
    return catalog.rating_by_release_decade(_ratings(spark, folder), _movies(spark, folder))


def catalog_latest_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the catalog drop into a latest-catalog table and read the table back."""
    loaded = text.movies_from_lines(_movie_lines(spark, folder))
    return catalog.apply_catalog_lines(spark, fresh_dir(spark, "catalog_latest"), loaded, "movie_lines")


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Write each user's current rating of each movie as a table and read it back."""
    return history.apply_ratings(spark, fresh_dir(spark, "current_ratings"), _ratings(spark, folder), "ratings")


def movie_totals_from_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Add both rating drops in turn to one table of totals per movie; what it holds in the end."""
    out = fresh_dir(spark, "movie_totals")
    for drop in ("rating_lines", "next_rating_lines"):
        text.load_drop(text.parse_rating_lines(_lines(spark, folder, drop)), text.RATING_COLUMNS, f"{out}/{drop}")
        ratings = text.read_loaded(spark, f"{out}/{drop}", schemas.LOADED_RATINGS)
        current = totals.apply_rating_drop(spark, f"{out}/totals", ratings, drop)
    return totals.december_summary(current)


def catalog_history_from_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Bring one table of catalog versions up to date with both catalog drops in turn; what it holds in the end."""
    out = fresh_dir(spark, "catalog_history")
    for number, drop in enumerate(("movie_lines", "next_movie_lines"), 1):
        text.load_drop(text.parse_movie_lines(_lines(spark, folder, drop)), text.MOVIE_COLUMNS, f"{out}/{drop}")
        movies = text.read_loaded(spark, f"{out}/{drop}", schemas.LOADED_MOVIES)
        history_table = catalog.apply_catalog_drop(spark, f"{out}/history", movies, number)
    return history_table


def next_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For each movie, the 10 movies that users most often rated next."""
    return audience.next_rated_movies(_ratings(spark, folder))


def user_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """How many users of each starting month still rate in each later month."""
    return audience.user_retention_by_cohort(_ratings(spark, folder))


def titles_under_several_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Films listed under several movie ids, with the ratings they hold together."""
    return catalog.titles_under_several_ids(_ratings(spark, folder), _movies(spark, folder))


# ---------------------------------------------------------------- loaders and text


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ratings drop into a typed table and a quarantine; return the typed table."""
    out = fresh_dir(spark, "load_ratings")
    text.load_drop(text.parse_rating_lines(_rating_lines(spark, folder)), text.RATING_COLUMNS, out)
    return text.read_loaded(spark, out, schemas.LOADED_RATINGS)


def load_ratings_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings of the checked drop; raises MalformedLineError when any line is malformed."""
    return text.ratings_from_lines_strict(_lines(spark, folder, "next_rating_lines"))


def quarantine_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed lines of the ratings drop, as stored."""
    return text.quarantined_rating_lines(_rating_lines(spark, folder))


def load_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the catalog drop into a typed table and a quarantine; return the typed table."""
    out = fresh_dir(spark, "load_movies")
    text.load_drop(text.parse_movie_lines(_movie_lines(spark, folder)), text.MOVIE_COLUMNS, out)
    return text.read_loaded(spark, out, schemas.LOADED_MOVIES)


def load_movies_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalog rows of the checked drop; raises MalformedLineError when any line is malformed."""
    return text.movies_from_lines_strict(_lines(spark, folder, "next_movie_lines"))


def quarantine_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed lines of the catalog drop, as stored."""
    return text.quarantined_movie_lines(_movie_lines(spark, folder))


def repeated_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the ratings drop delivered more than once."""
    return catalog.repeated_lines(_rating_lines(spark, folder))


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ratings drop as a text folder and read it back, one row per line."""
    return storage.text_round_trip(spark, _rating_lines(spark, folder), fresh_dir(spark, "rating_lines_text"))


def ratings_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export ratings as a text drop and load it back through the ratings loader."""
    out = fresh_dir(spark, "ratings_text")
    storage.export_ratings_text(_ratings(spark, folder), out)
    return storage.read_ratings_text(spark, out).select("user_id", "movie_id", "rating", "ts")


def ratings_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store ratings partitioned by UTC year and month and read the table back."""
    out = fresh_dir(spark, "ratings_by_month")
    storage.replace_ratings_by_month(spark, out, _ratings(spark, folder))
    return storage.read_ratings_by_month(spark, latest_path(spark, out))


def ratings_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rating joined to its catalog rows as a table and read it back."""
    out = fresh_dir(spark, "ratings_with_titles")
    storage.ratings_with_titles(_ratings(spark, folder), _movies(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reports


def sink_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Write the titles of the 25 most rated movies as a text report; read it back."""
    ranked = rankings.most_rated(_ratings(spark, folder), _movies(spark, folder))
    out = fresh_dir(spark, "most_rated_titles")
    reports.write_report(reports.title_lines(ranked, rankings.by_count_then_title()), out)
    return reports.read_report(spark, out)


def sink_tuple_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 25 most rated movies as (movie_id,(n_ratings,title)) lines; read them back."""
    ranked = rankings.most_rated(_ratings(spark, folder), _movies(spark, folder))
    out = fresh_dir(spark, "most_rated_tuples")
    reports.write_report(reports.id_count_title_lines(ranked, rankings.by_count_then_title()), out)
    return reports.read_report(spark, out)


def sink_count_sentence(spark: SparkSession, folder: str) -> DataFrame:
    """Write the comedy count sentence as a one-line report; read it back."""
    count = genres.genre_count_rated(_ratings(spark, folder), _movies(spark, folder))
    out = fresh_dir(spark, "comedies")
    reports.write_report(reports.sentence_lines(count), out)
    return reports.read_report(spark, out)


def reports_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four title and count reports from the typed tables; read them back."""
    return jobs.reports_from_tables(spark, _ratings(spark, folder), _movies(spark, folder), fresh_dir(spark, "reports"))


def title_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drops in, four analyses, four text reports out; the report lines read back."""
    return jobs.title_report_job(
        spark, _rating_lines(spark, folder), _movie_lines(spark, folder), fresh_dir(spark, "title_report_job")
    )


def tuple_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drops in, three record-matched analyses, tuple reports out; the lines read back."""
    return jobs.tuple_report_job(
        spark, _rating_lines(spark, folder), _movie_lines(spark, folder), fresh_dir(spark, "tuple_report_job")
    )


def rating_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the bias model on the ratings before the 80% time quantile; report its error after it."""
    return prediction.evaluate(_ratings(spark, folder), _movies(spark, folder))


def raters_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """About how many users rated each movie in every year and decade, from stored monthly summaries."""
    path = fresh_dir(spark, "monthly-raters")
    audience.monthly_raters(_ratings(spark, folder)).write.parquet(path)
    return audience.raters_in_periods(spark.read.parquet(path))


def movies_liked_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of movies that at least 2 % of all users, and 40, like."""
    return audience.movies_liked_together(_ratings(spark, folder))


def central_movies(spark: SparkSession, folder: str) -> DataFrame:
    """How often users end up at each movie when they go on from one rated movie to the next."""
    return audience.central_movies(_ratings(spark, folder))


def misspelt_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog titles that differ only by a typing error."""
    return spelling.misspelt_titles(_movies(spark, folder))


def user_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Known users grouped into 8 taste clusters by their genre preferences."""
    return taste.taste_clusters(_ratings(spark, folder), _movies(spark, folder))


# ---------------------------------------------------------------- streams


# DuckDB SQL stating the report queries over tables named ratings and movies.
SINK_TITLES_SQL = reports.title_lines_sql(rankings.MOST_RATED_SQL, "n_ratings DESC, movie_id, title NULLS FIRST")
SINK_TUPLE_REPORT_SQL = reports.id_count_title_lines_sql(
    rankings.MOST_RATED_SQL, "n_ratings DESC, movie_id, title NULLS FIRST"
)
SINK_COUNT_SENTENCE_SQL = reports.sentence_lines_sql(genres.GENRE_COUNT_RATED_SQL)


# ---------------------------------------------------------------- single operators
# Each building block on its own over the whole tables, for checking it in isolation.


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating line's ``::`` fields after one trailing carriage return is dropped."""
    return _rating_lines(spark, folder).select("line_id", split_line(strip_one_cr("line")).alias("fields"))


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating line's fields as numbers, null where a field does not parse."""
    return text.parse_rating_lines(_rating_lines(spark, folder)).select("line_id", "user_id", "movie_id", "rating", "ts")


def epoch_to_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating's UTC wall-clock time."""
    return profiles.rating_local_time(_ratings(spark, folder)).select("movie_id", "ts", "local_time")


def epoch_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating's UTC calendar date."""
    return profiles.rating_local_time(_ratings(spark, folder)).select("movie_id", "ts", "local_date")


def epoch_to_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating's UTC calendar month."""
    return profiles.rating_local_time(_ratings(spark, folder)).select("movie_id", "ts", "month")


def string_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose title contains "Comedy" (literal, case-sensitive)."""
    return _movies(spark, folder).where(F.col("title").contains("Comedy"))


def format_report_line(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 most rated movies rendered as ``(movie_id,(n_ratings,title))`` lines."""
    ranked = rankings.most_rated(_ratings(spark, folder), _movies(spark, folder))
    return reports.id_count_title_lines(ranked, rankings.by_count_then_title())


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The titles of the 25 most rated movies, every other column dropped."""
    return rankings.most_rated(_ratings(spark, folder), _movies(spark, folder)).select("title")


def join_topk_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 most rated ids joined to their catalog rows (a broadcast of the 25 rows)."""
    counts = aggregates.count_by_movie(_ratings(spark, folder))
    return attach_catalog(take_top(counts, rankings.by_count(), 25), _movies(spark, folder)).select(
        "movie_id", "n_ratings", "title"
    )


def join_genre_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Romance catalog rows joined one to one with their December averages."""
    ratings, movies = _ratings(spark, folder), _movies(spark, folder)
    averages = aggregates.avg_by_movie(filters.filter_month(ratings, 12)).select("movie_id", "avg_rating")
    return filters.filter_genre(movies, "Romance").join(averages, "movie_id").select("movie_id", "title", "avg_rating")


def sort_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie rating counts sorted by count descending, then id."""
    return aggregates.count_by_movie(_ratings(spark, folder)).orderBy(*rankings.by_count())


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 25 rows of the sorted per-movie counts."""
    return sort_desc(spark, folder).limit(25)


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 movies with the highest average rating over all ratings, ties to the smaller id."""
    stats = aggregates.avg_by_movie(_ratings(spark, folder))
    return take_top(stats, [F.desc("avg_rating"), F.asc("movie_id")], 10)


SPLIT_FIELDS_SQL = "SELECT line_id, string_split(regexp_replace(line, '\\r$', ''), '::') AS fields FROM rating_lines"
CAST_NUMERIC_SQL = text.PARSED_RATING_LINES_SQL + "SELECT line_id, user_id, movie_id, rating, ts FROM v"
EPOCH_TO_DATETIME_SQL = f"SELECT movie_id, ts, local_time FROM ({profiles.RATING_LOCAL_TIME_SQL})"
EPOCH_TO_DATE_SQL = f"SELECT movie_id, ts, local_date FROM ({profiles.RATING_LOCAL_TIME_SQL})"
EPOCH_TO_MONTH_SQL = f"SELECT movie_id, ts, month FROM ({profiles.RATING_LOCAL_TIME_SQL})"
STRING_CONTAINS_SQL = "SELECT movie_id, title, genres FROM movies WHERE contains(title, 'Comedy')"
FORMAT_REPORT_LINE_SQL = SINK_TUPLE_REPORT_SQL
PROJECT_COLUMNS_SQL = f"SELECT title FROM ({rankings.MOST_RATED_SQL})"
JOIN_TOPK_TITLES_SQL = f"SELECT movie_id, n_ratings, title FROM ({rankings.MOST_RATED_SQL})"
JOIN_GENRE_AGGREGATE_SQL = rankings.TOP_RATED_IN_MONTH_ALL_SQL
SORT_DESC_SQL = aggregates.COUNT_BY_MOVIE_SQL
LIMIT_ROWS_SQL = "SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id ORDER BY n_ratings DESC, movie_id LIMIT 25"
TOP_K_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM ratings GROUP BY movie_id
ORDER BY avg_rating DESC, movie_id LIMIT 10
"""
