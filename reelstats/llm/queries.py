"""Named queries over a folder of tables: each applies one text operator to its whole table.

Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import pieces, token_shards
from reelstats.llm.benchmark_overlap import benchmark_overlap
from reelstats.llm.language import fit_languages, identify_languages
from reelstats.llm.licenses import NOTICES, stated_licenses
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.periodic_runs import periodic_runs
from reelstats.llm.personal_data import KINDS, fit_personal_data, personal_data_spans
from reelstats.llm.token_counts import count_tokens, zipf_vocabulary
from reelstats.llm.toxicity import fit_toxicity, score_toxicity
from reelstats.llm.whitening import fit_whitening, whiten


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten-word passages of the benchmark, and of how many items."""
    found = benchmark_overlap(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document: counts and a digest of the certain spans, and all spans."""
    documents = _documents(spark, folder)
    found = documents.select("doc_id", personal_data_spans(fit_personal_data(documents))("text").alias("found"))
    certain = F.filter("found", lambda span: span.certain)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(certain, lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's byte-level BPE ids lie in the written shards, with a checksum of the ids read back."""
    manifest = token_shards.write_token_shards(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_shards.summarize_shards(manifest).withColumnRenamed("key", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by a model that never saw one document in four."""
    documents = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(documents, fit_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score by a model that never saw the labels of one document in five."""
    documents, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(documents, labels.where(~held_out))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    model = pieces.load_model(_tokenizer("piece_bpe_32k.model"))
    coded = pieces.encode_pieces(_documents(spark, folder), model, decoded=True)
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has under a unigram model of the SentencePiece vocabulary."""
    return count_tokens(_documents(spark, folder), zipf_vocabulary(_tokenizer("piece_bpe_32k.model")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_documents(spark, folder), shingle_words=3, similarity_percent=85)


PLAIN_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states: places and licences of the three plainest notices, all licences, and how far they restrict reuse."""
    found = stated_licenses(_documents(spark, folder))
    names = F.create_map(*[F.lit(part) for notice in NOTICES.items() for part in notice])
    plain = F.filter("notices", lambda notice: notice.phrase.isin(*PLAIN_NOTICES))
    words = F.transform(plain, lambda notice: notice.word)

    def listed(notices: Column, *more: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(F.transform(notices, lambda notice: names[notice.phrase]), *more))), ",")

    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(plain).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        listed(plain).alias("base_labels"),
        listed(F.col("notices"), F.flatten("expressions.licenses")).alias("labels"),
        F.col("restriction").alias("score"),
    )


def periodic_run_summaries(documents: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the longest one (the first of equals), and digests of all runs and of the collapsed text."""
    found = periodic_runs(documents)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_components(vectors: DataFrame) -> DataFrame:
    """A row for every vector and component: its whitened value, with how much the component explains and how exact the whitening is."""
    model = fit_whitening(vectors)
    found = whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.lit([float(share) for share in model.shares] if model else []).cast("array<double>")
    return found.select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
