"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int, id_column: str = "doc_id") -> DataFrame:
    """At most `size` rows of `labels` (id and label columns), drawn by a hash of their id, with their documents' other columns.

    The draw is spread over all ids and does not depend on how tables are split into files. Only the
    drawn rows, whose number is bounded, are broadcast.
    """
    drawn = labels.where(F.col(id_column).isNotNull()).orderBy(F.xxhash64(F.col(id_column).cast("string")), id_column).limit(size)
    return documents.join(F.broadcast(drawn), id_column)
