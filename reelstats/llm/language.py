"""Languages of the words of code-switched texts, by a linear-chain conditional random field.

Each word is described by its affixes, character n-grams and itself as a lexicon entry; learned
transitions say how readily the language changes from word to word. Forward-backward passes over
chains of neighbouring words give every word's language shares, and their mean is the text's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm import texts
from reelstats.llm.samples import labelled_sample

SAMPLE_DOCUMENTS = 4_000
"""Most labelled documents that the model is fitted on."""
TRAINING_CHAINS = 12_000
TRAINING_CHAIN = 16
"""Words per training chain; half of the chains change language once, at any word."""
CHAIN_WORDS = 64
"""Words per chain when texts are labelled; a text's last chain may be shorter."""
BUCKET_BITS = 17
AFFIXES = (1, 2, 3)
NGRAMS = (2, 3)
STEPS = 60
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, a weight of each per feature bucket, and the weight of each change from one to the next."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes (A-Z), and the spans of words made of letters and characters beyond ASCII."""
    letters = texts.alphanumeric_bytes()
    letters[: ord("a")] = False
    data = texts.lower_case_table()[data]
    return data, *texts.word_spans(data, offsets, letters)


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hasher: texts.SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all given words end to end, and how many each word has."""
    sizes = ends - starts
    spans = [(starts, ends), *[(starts, np.minimum(starts + n, ends)) for n in AFFIXES], *[(np.maximum(ends - n, starts), ends) for n in AFFIXES]]
    places = [np.arange(len(starts))] * len(spans)
    for n in NGRAMS:
        counts = np.maximum(sizes - n + 1, 0)
        at = np.repeat(starts, counts) + texts.runs(counts)
        spans.append((at, at + n))
        places.append(np.repeat(np.arange(len(starts)), counts))
    kinds = np.repeat(np.arange(len(spans), dtype=np.uint64), [len(s) for s, _ in spans])
    hashed = hasher(data, np.concatenate([s for s, _ in spans]), np.concatenate([e for _, e in spans]))
    buckets = (texts.mixed(hashed + kinds) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    owners = np.concatenate(places)
    order = np.argsort(owners, kind="stable")
    return buckets[order], np.bincount(owners, minlength=len(starts))


def word_scores(buckets: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the feature weights of each word, per language."""
    if not len(counts):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[buckets], np.concatenate([[0], np.cumsum(counts)[:-1]]), axis=0)


def chain_shares(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word's language shares by forward-backward over chains of words, and the expected number of each change."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[longest_first], lengths[longest_first]
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    change = np.exp(transitions)
    forward, backward = local.copy(), np.ones_like(local)
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(int(lengths.max(initial=0)))]
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        step = (forward[at - 1] @ change) * local[at]
        forward[at] = step / step.sum(axis=1, keepdims=True)
    changes = np.zeros_like(change)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        after = backward[at] * local[at]
        step = after @ change.T
        pairs = forward[at - 1] / (forward[at - 1] * step).sum(axis=1, keepdims=True)
        changes += (pairs.T @ after) * change
        backward[at - 1] = step / step.sum(axis=1, keepdims=True)
    shares = forward * backward
    return shares / shares.sum(axis=1, keepdims=True), changes


def _training_chains(sample: pd.DataFrame, languages: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
    """Chains of words cut from the sample, some spliced from two languages: the different words' features, each place's word and label.

    A word's feature buckets are kept once, however often it is drawn, as a text without blanks is one word with very many.
    """
    draw, hasher = np.random.default_rng(5), texts.SpanHasher()
    numbers: dict[int, int] = {}
    features = [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
    by_language: list[list[np.ndarray]] = [[] for _ in languages]
    for text, language in zip(sample["text"], sample["lang"], strict=True):
        for _, _, data, offsets in texts.text_blocks(pa.array([text])):
            data, starts, ends, _ = letter_words(data, offsets)
            if len(starts):
                first = draw.integers(0, max(1, len(starts) - 8 * TRAINING_CHAIN))
                starts, ends = (side[first : first + 8 * TRAINING_CHAIN] for side in (starts, ends))
                keys = hasher(data, starts, ends).tolist()
                new = {key: k for k, key in enumerate(keys) if key not in numbers}
                numbers |= {key: len(numbers) + k for k, key in enumerate(new)}
                places = list(new.values())
                features.append(word_features(data, starts[places], ends[places], hasher))
                by_language[languages.index(language)].append(np.array([numbers[key] for key in keys]))
    chains, labels = [np.zeros(0, np.int64)], []
    usable = [k for k, found in enumerate(by_language) if found]
    for k in range(TRAINING_CHAINS if usable else 0):
        change = draw.integers(1, TRAINING_CHAIN) if k % 2 else TRAINING_CHAIN
        for size in (change, TRAINING_CHAIN - change):
            language = int(draw.choice(usable))
            words = by_language[language][draw.integers(len(by_language[language]))]
            chains.append(words[(draw.integers(0, len(words)) + np.arange(size)) % len(words)])
            labels += [language] * int(size)
    buckets, counts = (np.concatenate(parts) for parts in zip(*features, strict=True))
    return (buckets, counts), np.concatenate(chains), np.array(labels, np.int64)


def fit_languages(documents: DataFrame, *, language_column: str = "lang", id_column: str = "doc_id", text_column: str = "text") -> LanguageModel:
    """Learns the languages of labelled documents from a bounded sample; rows without text or language are left out.

    Without any word to learn from, the model knows no language and every text is `und`.
    """
    rows = documents.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    labels = rows.select(id_column, F.col(language_column).alias("lang"))
    sample = labelled_sample(rows.select(id_column, F.col(text_column).alias("text")), labels, SAMPLE_DOCUMENTS, id_column).select("text", "lang").toPandas()
    languages = sorted(sample["lang"].unique())
    (buckets, counts), words, labels_of = _training_chains(sample, languages)
    if not len(words):
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros((0, 0)))
    n, size = len(words), len(languages)
    weights, transitions = np.zeros((1 << BUCKET_BITS, size)), np.zeros((size, size))
    starts = np.arange(0, n, TRAINING_CHAIN)
    lengths = np.full(len(starts), TRAINING_CHAIN)
    truth = np.eye(size)[labels_of]
    inner = np.arange(n) % TRAINING_CHAIN > 0
    seen_changes = truth[np.flatnonzero(inner) - 1].T @ truth[inner]
    squares, change_squares = np.full(weights.shape, 1e-8), np.full(transitions.shape, 1e-8)
    for _ in range(STEPS):
        shares, changes = chain_shares(word_scores(buckets, counts, weights)[words], starts, lengths, transitions)
        errors = [np.bincount(words, error, len(counts)) / n for error in (shares - truth).T]
        gradient = np.stack([np.bincount(buckets, np.repeat(error, counts), len(weights)) for error in errors], axis=1) + 1e-7 * weights
        change_gradient = (changes - seen_changes) / n
        squares += gradient**2
        change_squares += change_gradient**2
        weights -= 0.3 * gradient / np.sqrt(squares)
        transitions -= 0.3 * change_gradient / np.sqrt(change_squares)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def labeller(model: LanguageModel, keep_text: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that replaces the last column, a text, by its language, score and shares, or adds them behind it."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, size = texts.SpanHasher(), len(model.languages)
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        kept = None if keep_text else -1
        for batch in batches:
            column, means = pc.fill_null(batch.column(batch.num_columns - 1), ""), []
            for row, end, data, offsets in texts.text_blocks(column):
                data, starts, ends, first = letter_words(data, offsets)
                _, one, which = np.unique(hasher(data, starts, ends), return_index=True, return_inverse=True)
                scores = word_scores(*word_features(data, starts[one], ends[one], hasher), model.weights)[which]
                counts = np.diff(first)
                n_chains = -(-counts // CHAIN_WORDS)
                place = texts.runs(n_chains) * CHAIN_WORDS
                lengths = np.minimum(np.repeat(counts, n_chains) - place, CHAIN_WORDS)
                shares = chain_shares(scores, np.repeat(first[:-1], n_chains) + place, lengths, model.transitions)[0] if size and len(scores) else np.zeros((len(scores), size))
                sums = np.concatenate([np.zeros((1, size)), np.cumsum(shares, axis=0)])
                mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(counts, 1)[:, None]
                ascii_letters = np.concatenate([[0], np.cumsum((data >= ord("a")) & (data <= ord("z")))])
                for k in np.flatnonzero(ascii_letters[offsets[1:]] == ascii_letters[offsets[:-1]]):
                    if not any(map(str.isalpha, column[row + int(k)].as_py())):
                        mean[k] = 0
                means.append(mean)
            shares = np.concatenate([*means, np.zeros((0, size))])
            best = np.where(shares.any(axis=1), shares.argmax(axis=1), size) if size else np.zeros(len(batch), np.int64)
            found = [names[best], np.clip(shares.max(axis=1, initial=0), 0, 1), [dict(zip(model.languages, row, strict=True)) for row in shares.tolist()]]
            columns = [pa.array(found[0], pa.string()), pa.array(found[1]), pa.array([list(s.items()) for s in found[2]], pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *columns], names=[*batch.schema.names[:kept], "language", "score", "shares"])

    return label


def identify_languages(documents: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text", keep_text: bool = False) -> DataFrame:
    """(id, language, score, shares) per row: the language with most of the whole text's words, its share, and every language's.

    Texts that are null or have no letter are `und` with score 0. With `keep_text` the text follows the id.
    """
    rows = documents.select(id_column, text_column)
    added = [T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("shares", T.MapType(T.StringType(), T.DoubleType()))]
    return rows.mapInArrow(labeller(model, keep_text), T.StructType([*rows.schema[: 1 + keep_text], *added]))
