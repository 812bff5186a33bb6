"""Where an endless walk along counted ways spends its time.

Movies are dealt out to blocks and numbered there. The ways between two blocks are packed once into arrays, so that a
step of the walk shuffles a few long rows and adds up in place, instead of joining and grouping a row per way.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.joins import skew_safe_join

# Executors may not be able to import this package: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most movies of a block, about; a task holds the scores of one block and the ways that lead out of it.
BLOCK_MOVIES = 500_000
LEAST_BLOCKS = 24

WAYS = "block int, next_block int, places binary, next_places binary, n_users binary"
# Either what arrives in a block from another, or the block's own row before the step.
ARRIVED = "next_block int, next_places binary, arrived binary, movie_ids binary, n_going binary, scores binary"
# change is the largest relative change of a score in the last step, onward the sum of the scores from which ways lead on.
BLOCKS = "block int, movie_ids binary, n_going binary, scores binary, change double, onward double"


def pack_ways(ways: pd.DataFrame) -> pd.DataFrame:
    """The ways from one block to another as one row."""
    ordered = ways.sort_values(["place", "next_place"])
    packed = {name: [ordered[column].to_numpy(np.uint32).tobytes()] for name, column in (("places", "place"), ("next_places", "next_place"), ("n_users", "n_users"))}
    return pd.DataFrame({"block": ways["block"].iloc[:1].to_numpy(), "next_block": ways["next_block"].iloc[:1].to_numpy(), **packed})


def _block(block: int, movie_ids: bytes, n_going: bytes, scores: np.ndarray, change: float) -> pd.DataFrame:
    onward = scores[np.frombuffer(n_going, np.int64) > 0].sum()
    return pd.DataFrame([(block, movie_ids, n_going, scores.tobytes(), change, onward)], columns=["block", "movie_ids", "n_going", "scores", "change", "onward"])


def starter(score: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pandas function from the movies of a block to the block's row, with the same score for each."""

    def start(movies: pd.DataFrame) -> pd.DataFrame:
        ordered = movies.sort_values("place")
        ids, going = (ordered[name].to_numpy(np.int64).tobytes() for name in ("movie_id", "n_going"))
        return _block(ordered["block"].iloc[0], ids, going, np.full(len(ordered), score), 1.0)

    return start


def go_on(ways: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    """What arrives in each block from one block, all of whose ways are given; the block's row goes along."""
    rows = [(block.block, None, None, block.movie_ids, block.n_going, block.scores) for block in blocks.itertuples()]
    for block in blocks.itertuples():
        taken_along = np.frombuffer(block.scores) / np.maximum(np.frombuffer(block.n_going, np.int64), 1)
        for way in ways.itertuples():
            places, next_places, n_users = (np.frombuffer(part, np.uint32) for part in (way.places, way.next_places, way.n_users))
            arrived = np.bincount(next_places, taken_along[places] * n_users)
            reached = np.flatnonzero(arrived)
            rows.append((way.next_block, reached.astype(np.uint32).tobytes(), arrived[reached].tobytes(), None, None, None))
    return pd.DataFrame(rows, columns=["next_block", "next_places", "arrived", "movie_ids", "n_going", "scores"])


def settler(follow: float, anywhere: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pandas function from all that arrives in a block, and its row, to its row after the step."""

    def settle(arrivals: pd.DataFrame) -> pd.DataFrame:
        own = arrivals["scores"].notna()
        (block,) = arrivals[own].itertuples()
        before = np.frombuffer(block.scores)
        arrived = np.zeros(len(before))
        for part in arrivals[~own].itertuples():
            arrived[np.frombuffer(part.next_places, np.uint32)] += np.frombuffer(part.arrived)
        scores = follow * arrived + anywhere
        return _block(block.next_block, block.movie_ids, block.n_going, scores, float(np.max(np.abs(scores - before) / scores)))

    return settle


def unpack_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each movie of the blocks."""
    for batch in batches:
        for block in batch.itertuples():
            yield pd.DataFrame({"movie_id": np.frombuffer(block.movie_ids, np.int64), "score": np.frombuffer(block.scores)})


def long_run_shares(moves: DataFrame, follow: float, precision: float, block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """The share of steps that an endless walk spends at each movie: movie_id, score.

    ``moves`` holds movie_id, next_movie_id and n_users, each pair once, and every movie as a movie_id; next_movie_id is
    null where nobody went on. It is read several times. The scores are improved step by step until none changes by more
    than ``precision`` of itself; each step's are checkpointed.
    """
    n_going = F.sum(F.when(F.col("next_movie_id").isNotNull(), F.col("n_users")).otherwise(0))
    movies = moves.groupBy("movie_id").agg(n_going.alias("n_going")).checkpoint()
    n_movies = movies.count()
    n_blocks = max(LEAST_BLOCKS, -(-n_movies // block_movies))
    dealt = movies.withColumn("block", F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks)).cast("int"))
    numbered = dealt.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1).checkpoint()

    following = numbered.select(F.col("movie_id").alias("next_movie_id"), F.col("block").alias("next_block"), F.col("place").alias("next_place"))
    placed = skew_safe_join(moves.where(F.col("next_movie_id").isNotNull()), numbered.select("movie_id", "block", "place"), "movie_id")
    known = skew_safe_join(placed.select("next_movie_id", "block", "place", "n_users"), following, "next_movie_id")
    ways = known.select("block", "next_block", "place", "next_place", "n_users").groupBy("block", "next_block").applyInPandas(pack_ways, WAYS).checkpoint()

    blocks = numbered.groupBy("block").applyInPandas(starter(1.0 / max(n_movies, 1)), BLOCKS).checkpoint()
    change, onward = blocks.agg(F.max("change"), F.sum("onward")).first()
    while (change or 0.0) > precision:
        # blocks is used once in a step: Spark multiplies the estimated sizes of what is joined, also over checkpoints.
        arrived = ways.groupBy("block").cogroup(blocks.groupBy("block")).applyInPandas(go_on, ARRIVED)
        anywhere = (1 - follow * onward) / n_movies
        blocks = arrived.groupBy("next_block").applyInPandas(settler(follow, anywhere), BLOCKS).checkpoint()
        change, onward = blocks.agg(F.max("change"), F.sum("onward")).first()
    return blocks.select("movie_ids", "scores").mapInPandas(unpack_scores, "movie_id bigint, score double")
