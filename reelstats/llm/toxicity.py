"""Toxicity scores of whole texts, read as if nothing in them were disguised.

Disguised words are restored first. A logistic regression then weighs which telling words and word
beginnings a text holds. The telling ones are chosen, and their weights fitted, on a bounded sample
of labelled documents; the character model behind the restoring comes from all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm import texts
from reelstats.llm.deobfuscation import Restorer, character_model
from reelstats.llm.samples import labelled_sample
from reelstats.session import fresh_dir

SAMPLE_DOCUMENTS = 12_000
"""Most labelled documents that the classifier is fitted on."""
FEATURES = 1_500
"""Most features of the classifier."""
LEAST_DOCUMENTS = 3
"""A feature is considered if at least so many sampled documents have it."""
LEAST_SURPRISE = 12.0
"""Least squared deviation, in variances, of a feature's share of toxic documents from the sample's; others tell nothing."""
PREFIXES = (4, 5, 6)
"""Byte lengths of word beginnings that count as features beside whole words."""
RIDGE = 1e-5
STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of telling words and beginnings, ascending, their weights, and the weight of having none."""

    characters: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(data: np.ndarray, offsets: np.ndarray, hasher: texts.SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and word beginning; A-Z is lower-cased, words are letters and characters beyond ASCII."""
    data = texts.lower_case_table()[data]
    letters = texts.alphanumeric_bytes()
    letters[: ord("a")] = False
    starts, ends, first = texts.word_spans(data, offsets, letters)
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    spans = [(owners, starts, ends)]
    for size in PREFIXES:
        longer = ends - starts > size
        spans.append((owners[longer], starts[longer], starts[longer] + size))
    hashed = hasher(data, np.concatenate([s for _, s, _ in spans]), np.concatenate([e for _, _, e in spans]))
    is_prefix = np.arange(len(hashed)) >= len(starts)
    return np.concatenate([o for o, _, _ in spans]), hashed ^ is_prefix.astype(np.uint64)


def _distinct_features(characters: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from (label, text) to (document, label, feature), once for each feature a document has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, hasher = Restorer(characters), texts.SpanHasher()
        for batch in batches:
            for row, end, data, offsets in texts.text_blocks(restorer.column(batch.column(2))):
                owners, hashed = word_features(data, offsets, hasher)
                order = np.lexsort((hashed, owners))
                owners, hashed = owners[order], hashed[order]
                new = np.ones(len(owners), dtype=bool)
                new[1:] = (owners[1:] != owners[:-1]) | (hashed[1:] != hashed[:-1])
                taken = pa.array(owners[new])
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end].take(taken), batch.column(1)[row:end].take(taken), pa.array(hashed[new].view(np.int64))], ["document", "label", "feature"])

    return find


def _fitted(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """Ridge logistic regression of labels on which features (row, column) are present, by accelerated gradient steps."""
    rows, columns = np.append(rows, np.arange(len(labels))), np.append(columns, np.full(len(labels), n_features))

    def sums(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights[columns], len(labels))

    def spread(errors: np.ndarray) -> np.ndarray:
        return np.bincount(columns, errors[rows], n_features + 1) / len(labels)

    steepest = np.ones(n_features + 1)
    for _ in range(30):
        steepest = spread(sums(steepest / np.linalg.norm(steepest)))
    step = 3 / np.linalg.norm(steepest)
    weights = previous = np.zeros(n_features + 1)
    for k in range(STEPS):
        ahead = weights + (k / (k + 3)) * (weights - previous)
        gradient = spread(1 / (1 + np.exp(-sums(ahead))) - labels)
        gradient[:-1] += RIDGE * ahead[:-1]
        previous, weights = weights, ahead - step * gradient
    return weights[:-1], float(weights[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, label_column: str = "toxic", id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Learns from the texts of `documents` and from the labels 0 and 1 that `labels` has for their ids.

    Null labels are left out. Without any label, or with only one kind, the model has no features
    and gives every text the share of label 1 (or 0).
    """
    spark = documents.sparkSession
    characters = character_model(documents, text_column)
    known = labels.where(F.col(label_column).isNotNull()).select(id_column, F.col(label_column).cast("int").alias("label"))
    sample = labelled_sample(documents.select(id_column, text_column), known, SAMPLE_DOCUMENTS, id_column)
    rows = sample.select(F.monotonically_increasing_id().alias("document"), "label", text_column)
    stored = fresh_dir(spark, "toxicity-features")
    rows.mapInArrow(_distinct_features(characters), "document long, label int, feature long").write.parquet(stored)
    found = spark.read.parquet(stored)

    outcomes = found.select("document", "label").distinct().toPandas()
    n, n_toxic = len(outcomes), int(outcomes["label"].sum())
    if not 0 < n_toxic < n:
        share = min(max(n_toxic / n if n else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(characters, np.zeros(0, np.uint64), np.zeros(0, np.float32), float(np.log(share / (1 - share))))
    counted = found.groupBy("feature").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where(F.col("n") >= LEAST_DOCUMENTS)
    expected = F.col("n") * (n_toxic / n)
    surprise = (F.col("toxic") - expected) ** 2 / (expected * (1 - n_toxic / n) * (1 - F.col("n") / (n + 1)))
    chosen = counted.where(surprise >= LEAST_SURPRISE).orderBy(F.desc(surprise), "feature").limit(FEATURES).select("feature")
    features = np.sort(chosen.toPandas()["feature"].to_numpy(np.int64))
    having = found.where(F.col("feature").isin(features.tolist())).toPandas()
    row_of = {document: k for k, document in enumerate(outcomes["document"])}
    weights, bias = _fitted(having["document"].map(row_of).to_numpy(), np.searchsorted(features, having["feature"]), outcomes["label"].to_numpy(), len(features))
    order = np.argsort(features.view(np.uint64))
    return ToxicityModel(characters, features.view(np.uint64)[order], weights[order], bias)


def scorer(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that replaces the last column, a text, by its score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, hasher = Restorer(model.characters), texts.SpanHasher()
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[model.features & np.uint64(0xFFFF)] = True
        for batch in batches:
            sums = np.full(len(batch), model.bias)
            for row, _, data, offsets in texts.text_blocks(restorer.column(batch.column(batch.num_columns - 1))):
                owners, hashed = word_features(data, offsets, hasher)
                likely = np.flatnonzero(maybe[hashed & np.uint64(0xFFFF)])
                places = np.searchsorted(model.features, hashed[likely])
                known = model.features[np.minimum(places, len(model.features) - 1)] == hashed[likely] if len(likely) else likely > 0
                pairs = np.unique(owners[likely[known]] * len(model.features) + places[known])
                np.add.at(sums, row + pairs // max(1, len(model.features)), model.weights[pairs % max(1, len(model.features))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(1 / (1 + np.exp(-sums)))], names=[*batch.schema.names[:-1], "score"])

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) per row: how likely label 1 is for the whole text, from 0 to 1. Null texts score as empty ones."""
    rows = documents.select(id_column, text_column)
    return rows.mapInArrow(scorer(model), T.StructType([rows.schema[0], T.StructField("score", T.DoubleType())]))
