"""Whitening of embeddings: components without correlation, each with a variance of 1.

Embeddings are vectors of whole numbers (see `fixed_point`), so sums are exact and equal vectors are found for
certain. The covariance is gathered from the distinct vectors in one pass; only matrices of the vectors' own size
reach the Spark driver, where their eigenvectors are refined to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.eigen import refined_eigenvectors
from reelstats.session import fresh_dir

LEAST_SHARE = 1e-12
"""Components with a smaller share of the variance are rounding errors and left out."""
LARGEST_DEVIATION = 9.2233720368e18
"""Deviations from here on don't fit a long and are null."""


def fixed_point(column: str, steps: int) -> Column:
    """An array of numbers as whole multiples of 1 / steps, rounded down; entries that are not finite become null."""
    return F.transform(column, lambda entry: F.when(F.abs(entry) < float("inf"), F.floor(steps * entry.cast("double"))))


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the vectors learned from, and for each component its direction (a column), variance and share of all variance.

    `identity_error` is the largest difference between the covariance of the whitened vectors and the identity matrix.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Differences from the mean, subtracted in whole numbers first."""
        return (vectors - self.sums // self.n) - (self.sums % self.n) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """For each vector the exact sum of (n * entry - sum)^2."""
        distances = self.n * (vectors - self.sums // self.n) - self.sums % self.n
        beyond = np.square(distances.astype(np.float64)).sum(axis=1) > LARGEST_DEVIATION
        return pa.array(np.square(distances).sum(axis=1), mask=beyond)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.append(_matrix(batch.column(0)).sum(axis=0), len(batch)) for batch in batches if len(batch)]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts[0]))), pa.array(np.sum(parts, axis=0))], ["place", "total"])

    found = vectors.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    totals = np.array([row.total for row in found], np.int64)
    return (int(totals[-1]), totals[:-1]) if len(totals) else (0, totals)


def _mean_products(vectors: DataFrame, n: int, changed: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean over all vectors of the products of each two of their changed entries."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = changed(_matrix(batch.column(0)))
                total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["place", "products"])

    parts = vectors.mapInArrow(multiply, "place long, products array<double>").select("place", array_to_vector("products").alias("products"))
    found = parts.groupBy("place").agg(Summarizer.sum(F.col("products")).alias("products")).orderBy("place").collect()
    return np.array([row.products.toArray() for row in found]) / n


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is complete and has the usual length: the most frequent one, of equally frequent ones the longest."""
    whole = vectors.where(F.col(column).isNotNull() & ~F.exists(column, F.isnull) & (F.size(column) > 0))
    usual = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(column) == (usual["size"] if usual else 0))


def fit_whitening(vectors: DataFrame, *, components: int = 16, column: str = "embedding") -> Whitening | None:
    """Learns from each distinct vector once; None if there is no vector.

    Vectors that are null, hold a null or have an unusual length are left out. There are fewer components
    than asked for if vectors are shorter or don't differ in as many directions.
    """
    path = fresh_dir(vectors.sparkSession, "distinct-vectors")
    usable(vectors, column).select(column).distinct().write.parquet(path)
    distinct = vectors.sparkSession.read.parquet(path)
    n, sums = _sums(distinct)
    if not n:
        return None
    none = np.zeros(0)
    model = Whitening(n, sums, np.zeros((len(sums), 0)), none, none, 0.0)
    covariance = _mean_products(distinct, n, model.centred)
    variances, directions = refined_eigenvectors((covariance + covariance.T) / 2)
    kept = min(components, int(np.count_nonzero(variances > LEAST_SHARE * np.trace(covariance))))
    model = Whitening(n, sums, directions[:, :kept], variances[:kept], variances[:kept] / np.trace(covariance), 0.0)
    error = np.abs(_mean_products(distinct, n, model.whitened) - np.eye(kept)).max() if kept else 0.0
    return Whitening(n, sums, model.directions, model.variances, model.shares, float(error))


def whiten(vectors: DataFrame, model: Whitening | None, *, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(id, deviation, whitened) for each row with a usable vector: its exact squared distance from the mean, times n squared, and its components.

    Rows without one are left out, repeated rows each return a row, and other columns are not read.
    """
    rows = usable(vectors, column).select(F.col(id_column).alias("id"), F.col(column).alias("vector"))

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model and len(batch):
                found = _matrix(batch.column(1))
                yield pa.RecordBatch.from_arrays([batch.column(0), model.deviations(found), pa.array(list(model.whitened(found)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    return rows.mapInArrow(change, f"id {rows.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>")
