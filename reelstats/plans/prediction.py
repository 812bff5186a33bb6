"""Rating prediction with a baseline bias model, trained on ratings before a cut-off time.

The model predicts ``mean + movie bias + user bias``, each bias a regularized
mean residual: movies are fitted first, users on what the movie bias leaves.
A movie with no training rating falls back to the mean bias of its genres.
Fitting is three grouped aggregations and two joins against per-key tables, so
it scales with the ratings like any other aggregate; the hot movie and the hot
user meet the bias tables through ``skew_safe_join``. The fitted bias tables
are checkpointed to the session's checkpoint folder, which cuts their lineage.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.genres import movie_genres
from reelstats.operators.joins import skew_safe_join

LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0


def split_at(ratings: DataFrame, cutoff_ts: int) -> tuple[DataFrame, DataFrame]:
    """Ratings of known time before ``cutoff_ts`` (training) and from it on (evaluation)."""
    known = ratings.where(F.col("ts") != 0)
    return known.where(F.col("ts") < cutoff_ts), known.where(F.col("ts") >= cutoff_ts)


def quantile_cutoff(ratings: DataFrame, share: float = 0.8) -> int:
    """The time before which about ``share`` of the ratings of known time were given; 0 if there are none."""
    return int(ratings.where(F.col("ts") != 0).agg(F.percentile_approx("ts", share, 10000)).first()[0] or 0)


class BiasModel(NamedTuple):
    """A fitted model: the training mean and size, and the two bias tables."""

    mean: float
    n_train: int
    movie_bias: DataFrame
    user_bias: DataFrame


def fit_biases(
    train: DataFrame, movies: DataFrame, movie_shrink: float = 10.0, user_shrink: float = 10.0
) -> BiasModel:
    """Global mean, per-movie biases (movie_id, movie_bias) and per-user biases (user_id, user_bias).

    The training ratings are read once, into checkpointed (user, movie) totals;
    the movie totals, the mean and the user residuals all derive from those. The
    mean of no ratings is taken as 0. Movie biases
    also cover catalogued movies without training ratings, through the mean
    bias of the genres they carry.
    """
    pairs = train.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    ).checkpoint()
    per_movie = pairs.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    totals = per_movie.agg(F.sum("n"), F.sum("s")).first()
    mean = totals[1] / totals[0] if totals[0] else 0.0
    mu = F.lit(float(mean))
    rated = per_movie.select(
        "movie_id", ((F.col("s") - F.col("n") * mu) / (F.col("n") + movie_shrink)).alias("movie_bias")
    )
    genre_bias = (
        movie_genres(movies).join(rated, "movie_id", "inner").groupBy("genre").agg(F.avg("movie_bias").alias("gb"))
    )
    cold = (
        movie_genres(movies)
        .join(rated.select("movie_id"), "movie_id", "left_anti")
        .join(genre_bias, "genre", "inner")
        .groupBy("movie_id")
        .agg(F.avg("gb").alias("movie_bias"))
    )
    # The fitted biases are model parameters used by several later joins:
    # checkpoint them so each use reads them instead of refitting.
    movie_bias = rated.unionByName(cold).checkpoint()
    residual = skew_safe_join(pairs.where(F.col("user_id").isNotNull()), movie_bias, "movie_id", "left")
    user_bias = residual.groupBy("user_id").agg(
        (
            F.sum(F.col("s") - F.col("n") * (mu + F.coalesce(F.col("movie_bias"), F.lit(0.0))))
            / (F.sum("n") + user_shrink)
        ).alias("user_bias")
    ).checkpoint()
    return BiasModel(float(mean), int(totals[0] or 0), movie_bias, user_bias)


def predict(ratings: DataFrame, mean: float, movie_bias: DataFrame, user_bias: DataFrame) -> DataFrame:
    """Each rating with its prediction, clipped to the rating scale: adds ``prediction``."""
    with_movie = skew_safe_join(ratings, movie_bias, "movie_id", "left")
    with_user = skew_safe_join(with_movie, user_bias, "user_id", "left")
    raw = F.lit(mean) + F.coalesce(F.col("movie_bias"), F.lit(0.0)) + F.coalesce(F.col("user_bias"), F.lit(0.0))
    clipped = F.least(F.greatest(raw, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING))
    return with_user.withColumn("prediction", clipped).drop("movie_bias", "user_bias")


def evaluate(ratings: DataFrame, movies: DataFrame, cutoff_ts: int | None = None) -> DataFrame:
    """Train before the cut-off, predict after it, and report the error in one row.

    Columns: cutoff_ts, n_train, n_test, rmse, mae, rmse_mean_only (the error
    of predicting the training mean for everything, as a baseline).
    """
    cutoff = quantile_cutoff(ratings) if cutoff_ts is None else int(cutoff_ts)
    train, test = split_at(ratings, cutoff)
    model = fit_biases(train, movies)
    scored = predict(test.select("user_id", "movie_id", "rating"), model.mean, model.movie_bias, model.user_bias)
    err = F.col("prediction") - F.col("rating")
    mean = model.mean
    return scored.agg(
        F.lit(cutoff).cast("long").alias("cutoff_ts"),
        F.lit(model.n_train).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("rmse_mean_only"),
    )
