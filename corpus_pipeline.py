"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes (spark, docs, folder) with the documents that its predecessor kept, and returns the
documents that it keeps, with the same columns; the last returns their token ids. `run` stores every
stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import pieces
from reelstats.llm.benchmark_overlap import benchmark_overlap
from reelstats.llm.language import UNDETERMINED, fit_languages, identify_languages
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.personal_data import fit_personal_data, redact_documents
from reelstats.session import fresh_dir

LEAST_LANGUAGE_SHARE = 0.3
"""A document stays if its main language holds at least this share of its words."""


PASSAGE_WORDS = 10
COPIED_SHARE = 0.5
"""A document goes if it repeats this many words of the benchmark, or this share of its own words."""


def _packed(docs: DataFrame) -> DataFrame:
    """The text of documents, and all else as one column `doc`: operators pass both through, so no join is needed afterwards."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")


def _unpacked(found: DataFrame, columns: list[str], doc: str) -> DataFrame:
    """Documents with their former columns again."""
    return found.select(*[F.col("text" if c == "text" else f"{doc}.`{c}`") for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those of which no language has even 30 % of the words.

    If no document is labelled with a language, all with letters stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(_packed(docs), model, id_column="doc", keep_text=True)
    return _unpacked(found.where((F.col("language") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE)), docs.columns, "doc")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group that shares 80 % of its five-word shingles; rows without a doc_id stay."""
    copies = near_duplicates(docs, shingle_words=5, similarity_percent=80).where("NOT kept").select("doc_id")
    # Only the ids are held in memory; the texts stream past them unsorted.
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a ten-word passage of the benchmark, or consist by half of a whole shorter item."""
    found = benchmark_overlap(_packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"), window_words=PASSAGE_WORDS, id_column="doc", keep_text=True)
    n_hits = F.size("hits")
    return _unpacked(found.where((n_hits < PASSAGE_WORDS) & (n_hits <= COPIED_SHARE * F.col("n_words"))), docs.columns, "id")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts placeholders in the place of addresses and numbers of persons and brings n_chars up to date."""
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return redact_documents(docs, fit_personal_data(docs)).withColumn("n_chars", n_chars)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, n_tokens, restorable): SentencePiece ids, and whether they decode to the very text."""
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    coded = pieces.encode_pieces(docs.withColumn("digest", digest), model, kept=("doc_id", "digest"), decoded=True)
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), (F.xxhash64("decoded") == F.col("digest")).alias("restorable"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("personal_data", redact_personal_data),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
