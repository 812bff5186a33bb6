"""How users move through the catalog and how long they stay."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.time import epoch_to_local_date, epoch_to_month, epoch_to_year
from reelstats.operators.ranking import top_k_per_group
from reelstats.operators.walks import long_run_shares


def moves_between_movies(ratings: DataFrame) -> DataFrame:
    """How many users rated one movie right after another: movie_id, next_movie_id, n_users.

    A user rates a movie when they first do so; movies rated at the same time
    follow the smaller id first. Rows of unknown user or time are left out.
    next_movie_id is null for the users who rated nothing after movie_id, so
    every movie has a row. A user's rows are reduced to one per movie before they
    are put in order, so the heaviest user has no more than the number of movies.
    """
    known = ratings.where(F.col("user_id").isNotNull() & (F.col("ts") != 0))
    first = known.groupBy("user_id", "movie_id").agg(F.min("ts").alias("ts"))
    following = F.lead("movie_id").over(Window.partitionBy("user_id").orderBy("ts", "movie_id"))
    moves = first.select("movie_id", following.alias("next_movie_id"))
    return moves.groupBy("movie_id", "next_movie_id").agg(F.count(F.lit(1)).alias("n_users"))


def next_rated_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k movies that users most often rated right after each movie: movie_id, rank, next_movie_id, n_users."""
    counts = moves_between_movies(ratings).where(F.col("next_movie_id").isNotNull())
    ranked = top_k_per_group(counts, ["movie_id"], [F.desc("n_users"), F.asc("next_movie_id")], k)
    return ranked.select("movie_id", "rank", "next_movie_id", "n_users")


def central_movies(ratings: DataFrame, follow: float = 0.85, precision: float = 1e-9) -> DataFrame:
    """The share of steps that an endless walk from rated movie to next rated movie spends at each: movie_id, score.

    With probability ``follow`` the walk goes on to a movie that users rated next, in proportion to their number;
    otherwise, and always where nobody went on, to any movie. The scores add up to 1. They are improved step by step
    until no score changes by more than ``precision`` of itself; each step's scores are checkpointed.
    """
    return long_run_shares(moves_between_movies(ratings).checkpoint(), follow, precision)


def user_retention_by_cohort(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """How many users of each starting month rate in each later month.

    Columns: cohort_month, months_later, n_users, cohort_size, share. Rows of
    unknown user or time are left out.
    """
    month_number = epoch_to_year("ts", tz) * 12 + epoch_to_month("ts", tz) - 1
    known = ratings.where(F.col("user_id").isNotNull() & (F.col("ts") != 0))
    active = known.select("user_id", month_number.alias("month")).distinct()
    begun = active.withColumn("start", F.min("month").over(Window.partitionBy("user_id")))
    counts = begun.groupBy("start", (F.col("month") - F.col("start")).alias("months_later")).agg(F.count(F.lit(1)).alias("n_users"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_users"))).over(Window.partitionBy("start"))
    return counts.withColumn("cohort_size", size).select(
        F.make_date(F.floor(F.col("start") / 12).cast("int"), F.col("start") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_later",
        "n_users",
        "cohort_size",
        (F.col("n_users") / F.col("cohort_size")).alias("share"),
    )


def monthly_raters(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """A summary of who rated each movie in each month: movie_id, month (its first day), raters.

    ``raters`` is a sketch of some kilobytes at most, whatever the number of users, and sketches of several months can be
    merged. Rows of unknown user or time are left out.
    """
    known = ratings.where(F.col("user_id").isNotNull() & (F.col("ts") != 0))
    month = F.trunc(epoch_to_local_date("ts", tz), "month")
    return known.groupBy("movie_id", month.alias("month")).agg(F.hll_sketch_agg("user_id", 12).alias("raters"))


def years_and_decades(first: date, last: date) -> list[tuple[date, date]]:
    """First and last month of every calendar year and decade that has a month between the two given."""
    years = [(year, year) for year in range(first.year, last.year + 1)]
    decades = [(year, year + 9) for year in range(first.year // 10 * 10, last.year + 1, 10)]
    return [(date(a, 1, 1), date(b, 12, 1)) for a, b in years + decades]


def raters_in_periods(monthly: DataFrame, periods: Iterable[tuple[date, date]] | None = None) -> DataFrame:
    """About how many different users rated each movie in each period: movie_id, first_month, last_month, n_users_approx.

    Reads only the summaries of ``monthly_raters``. ``periods`` are pairs of first and last month; without any, all calendar
    years and decades. Errors are within 5 % as a rule. A movie has no row for a period without ratings.
    """
    if periods is None:
        first, last = monthly.agg(F.min("month"), F.max("month")).first()
        periods = years_and_decades(first, last) if first else []
    listed = [F.struct(F.lit(first).alias("first_month"), F.lit(last).alias("last_month")) for first, last in periods]
    if not listed:
        return monthly.select("movie_id", F.col("month").alias("first_month"), F.col("month").alias("last_month"), F.lit(0).cast("long").alias("n_users_approx")).limit(0)
    within = F.filter(F.array(*listed), lambda period: F.col("month").between(period.first_month, period.last_month))
    asked = monthly.select("movie_id", "raters", F.explode(within).alias("period"))
    merged = asked.groupBy("movie_id", "period").agg(F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("n_users_approx"))
    return merged.select("movie_id", "period.first_month", "period.last_month", "n_users_approx")


def movies_liked_together(ratings: DataFrame, least_rating: float = 4.0, least_share: float = 0.02, least_users: int = 40) -> DataFrame:
    """Sets of two or more movies that many users like: movie_ids (ascending), n_users.

    A user likes a movie that they rated ``least_rating`` or more at least once. A set is listed if both ``least_share`` of all
    users and ``least_users`` like all of it. Frequent sets are grown over prefix trees that are split by movie; movies that too few users
    like are dropped before users' movies are gathered.
    """
    known = ratings.where(F.col("user_id").isNotNull())
    n_users = known.select("user_id").distinct().count()
    least = max(least_users, -(-n_users * least_share // 1))
    likes = known.where(F.col("rating") >= least_rating).select("user_id", "movie_id").distinct().checkpoint()
    popular = likes.groupBy("movie_id").count().where(F.col("count") >= least).select("movie_id")
    baskets = likes.join(popular, "movie_id").groupBy("user_id").agg(F.collect_list("movie_id").alias("items")).checkpoint()
    n_baskets = baskets.count()
    if n_baskets < least:
        return baskets.select(F.col("items").alias("movie_ids"), F.lit(0).cast("long").alias("n_users")).limit(0)
    # Slightly below the exact share, as it is multiplied by the number of users again.
    sets = FPGrowth(minSupport=(least - 0.5) / n_baskets, minConfidence=1.0).fit(baskets).freqItemsets
    return sets.where(F.size("items") > 1).select(F.array_sort("items").alias("movie_ids"), F.col("freq").alias("n_users"))


# DuckDB SQL stating the same results over a table named ratings.
NEXT_RATED_MOVIES_SQL = """
WITH f AS (SELECT user_id, movie_id, min(ts) AS ts FROM ratings WHERE user_id IS NOT NULL AND ts <> 0 GROUP BY ALL),
p AS (SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY ts, movie_id) AS next_movie_id FROM f),
c AS (SELECT movie_id, next_movie_id, count(*) AS n_users FROM p WHERE next_movie_id IS NOT NULL GROUP BY ALL)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, next_movie_id) AS INTEGER) AS rank,
       next_movie_id, n_users
FROM c QUALIFY rank <= 10
"""
USER_RETENTION_BY_COHORT_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', to_timestamp(ts))) AS m
           FROM ratings WHERE user_id IS NOT NULL AND ts <> 0),
s AS (SELECT user_id, min(m) AS s FROM a GROUP BY user_id),
n AS (SELECT s, count(*) AS cohort_size FROM s GROUP BY s)
SELECT CAST(s AS DATE) AS cohort_month, CAST(date_diff('month', s, m) AS INTEGER) AS months_later,
       count(*) AS n_users, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS share
FROM a JOIN s USING (user_id) JOIN n USING (s) GROUP BY s, m
"""
