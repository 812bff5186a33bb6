"""Users grouped by taste: k-means over each user's average rating per genre.

A user's feature for a genre is the user's average rating in that genre minus
the user's overall average (0 for genres the user never rated), so clusters
reflect which genres a user prefers rather than how generously they rate.
Every genre name in use has a feature of its own.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.plans.genres import user_genre_preferences


def user_genre_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per user: user_id and ``features``, a vector with the user's leaning for each genre, in order of the names."""
    prefs = user_genre_preferences(ratings, movies).drop("share").checkpoint()
    genres = sorted(r.genre for r in prefs.select("genre").distinct().collect())
    by_user = prefs.groupBy("user_id").agg(
        (F.sum(F.col("avg_rating") * F.col("n_ratings")) / F.sum("n_ratings")).alias("_user_avg"),
        F.map_from_entries(F.collect_list(F.struct("genre", "avg_rating"))).alias("_by_genre"),
    )
    leanings = [F.coalesce(F.element_at("_by_genre", F.lit(genre)) - F.col("_user_avg"), F.lit(0.0)) for genre in genres]
    return by_user.select("user_id", array_to_vector(F.array(*leanings or [F.lit(0.0)])).alias("features"))


def taste_clusters(ratings: DataFrame, movies: DataFrame, k: int = 8, max_iter: int = 1000, seed: int = 7) -> DataFrame:
    """Each known user with a cluster number: user_id, cluster.

    K-means goes on until the centers no longer move; RuntimeError if they still do after ``max_iter`` rounds.
    """
    # k-means passes over the vectors once per round: checkpoint them so each
    # round reads the vectors rather than recomputing the preferences.
    vectors = user_genre_features(ratings, movies).checkpoint()
    if vectors.isEmpty():
        return vectors.select("user_id", F.lit(0).alias("cluster"))
    model = KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed, predictionCol="cluster").fit(vectors)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"user clusters have not settled after {max_iter} rounds")
    return model.transform(vectors).select("user_id", F.col("cluster").cast("int"))
