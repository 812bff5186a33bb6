"""Personal data in whole texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with checks find the certain spans. Wider patterns propose further, overlapping
ones, such as addresses written with "(at)" or phone numbers without a plus sign. Boosted trees decide
on these by their format and context, and each kind has a threshold calibrated on held-out examples.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm import texts

KINDS = ("email", "ip", "card", "phone")
MOST_HELD = 20_000
"""Most different examples that a task counts before it passes them on."""
TREES, DEPTH = 10, 4
PRECISION = 0.95
"""Least share of true ones among the held-out examples that a kind's threshold accepts."""
CONTEXT = 24

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WIDE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[\w-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}+)+", re.IGNORECASE),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}(?!\w)"),
    "card": re.compile(r"(?<!\w)[0-9](?:[ ./-]{0,2}[0-9]){11,18}(?!\w)"),
    "phone": re.compile(r"(?<!\w)[+(]?[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?!\w)"),
}
CUES = re.compile(r"mail|phone|tel|call|fax|mobile|card|visa|addr|host|server|contact", re.IGNORECASE)

PHONE_GROUPS = re.compile(r".*[0-9]{3}[^0-9]+[0-9]{4,}|[^0-9]*[0-9]{2}(?:[^0-9]+[0-9]{2}){4}")
"""Digits grouped as in phone numbers: three and then four or more at the end, or five pairs."""

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("certain", T.BooleanType())])
)


def _digits(written: str) -> str:
    return re.sub(r"[^0-9]", "", written)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards have."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def valid_ip(written: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in re.findall("[0-9]+", written))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: each has one @, so the search goes from one to the next."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all spans that match a strict pattern and pass its check, by kind and start."""
    found = [("email", start, end) for start, end in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if valid_ip(m[0])]
    found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() > 15 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def candidates(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything that a wide pattern proposes; spans of different kinds may overlap."""
    kinds = KINDS if "@" in text or re.search(r"[(\[]at[)\]]", text, re.IGNORECASE) else KINDS[1:]
    return [(kind, *m.span()) for kind in kinds for m in WIDE[kind].finditer(text)]


def described(kind: str, written: str, before: str, after: str) -> list[float]:
    """Features of a candidate's format and of the characters around it."""
    digits, marks = _digits(written), re.findall(r"[^\w]", written)
    groups = re.findall("[0-9]+", written)
    return [
        float(KINDS.index(kind)),
        float(len(digits)),
        float(sum(map(str.isalpha, written))),
        float(len(marks)),
        float(len(set(marks))),
        float(len(groups)),
        float(max(map(len, groups), default=0)),
        float(passes_luhn(digits)),
        float(valid_ip(written)),
        float(written[:1] == "+"),
        float(before[-1:].isspace() or not before),
        float(not after or after[0].isspace() or after[0] in ",;.)"),
        float(sum(map(str.isdigit, before + after))),
        float(sum(map(str.isalpha, before)) / CONTEXT),
        float(bool(CUES.search(before))),
    ]


def variants(kind: str, written: str) -> list[tuple[str, bool]]:
    """The same datum in disguise, and broken ones that are no such datum."""
    if kind == "email":
        return [(written.replace("@", " (at) ").replace(".", " (dot) "), True), (written.partition("@")[2], False), ("5 @ 3.50", False)]
    if kind == "phone":
        national, digits = re.sub(r"^[+][0-9]+[ .-]*(?=[(0-9])", "", written), _digits(written)[-9:]
        true = [written.lstrip("+"), *([national, "-".join(re.findall("[0-9]+", national))] if PHONE_GROUPS.fullmatch(national) else [])]
        false = [written[: len(written) // 2], "2021-03-14 15", "1998-2021", digits, f"{digits[:3]}-{digits[3:5]}-{digits[5:]}"]
        return [*((form, True) for form in true), *((form, False) for form in false)]
    if kind == "card":
        broken = written[:-1] + str((int(written[-1]) + 3) % 10)
        dotted, broken_dotted = (".".join(re.findall("[0-9]{1,4}", _digits(form))) for form in (written, broken))
        return [(dotted, True), (broken, False), (broken_dotted, False)]
    spaced = written.replace(".", " . ")
    return [(spaced, True), ("10 . 0 . 4 . 17", True), (re.sub("[0-9]+$", "999", spaced), False), (f"9{written.replace('.', '.9')}00", False)]


def looks_disguised(kind: str, written: str, before: str, after: str) -> bool:
    """Whether a candidate may well be such a datum in disguise, so that it can't serve as a false example."""
    if kind == "email":
        return written[-2:].isalpha()
    if kind == "ip":
        return valid_ip(written)
    if kind == "card":
        return passes_luhn(_digits(written))
    goes_on = re.search(r"[0-9][ ()./-]{0,3}$", before) or re.match(r"[ ()./-]{0,3}[0-9]", after)
    return not goes_on and bool(CUES.search(before) or (len(_digits(written)) > 8 and PHONE_GROUPS.fullmatch(written)))


def _labelled(text: str) -> Iterator[tuple[int, tuple[float, ...], float, bool]]:
    """(kind, features, label, certain) of a text's certain spans, their variants and the candidates that don't look disguised."""
    certain = certain_spans(text)
    taken = Covered((start, end) for _, start, end in certain)
    spans = [(*span, True) for span in certain] + [(*span, False) for span in candidates(text) if not taken.touches(*span[1:])]
    for kind, start, end, true in spans:
        written, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + 8]
        if true or not looks_disguised(kind, written, before, after):
            forms = [(written, true), *(variants(kind, written) if true else [])]
            for form, label in forms:
                yield KINDS.index(kind), tuple(described(kind, form, before, after)), float(label), true and form == written


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The examples of all texts, equal ones counted together as far as a task holds them."""

    def counted(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame([(*example, n) for example, n in counts.items()], columns=["kind", "features", "label", "certain", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"].dropna():
            for example in _labelled(text):
                counts[example] += 1
                if len(counts) >= MOST_HELD:
                    yield counted(counts)
                    counts.clear()
    yield counted(counts)


@dataclass(frozen=True)
class PersonalDataModel:
    """Boosted trees as nested (feature, threshold, left, right) with numbers as leaves, and the least score per kind."""

    trees: list[tuple | float]
    thresholds: dict[str, float]

    def score(self, features: list[float]) -> float:
        """Sum of the trees' votes, above 0 for a datum; to three decimals, so that equal scores can be counted."""
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if features[node[0]] <= node[1] else node[3]
            total += node
        return round(total, 3)


def _nested(node, weight: float) -> tuple | float:
    """A Spark tree node with all below it; leaves carry the tree's weight."""
    if node.subtreeDepth() == 0:
        return node.prediction() * weight
    return node.split().featureIndex(), node.split().threshold(), _nested(node.leftChild(), weight), _nested(node.rightChild(), weight)


def _trees(model: GBTClassificationModel) -> list[tuple | float]:
    return [_nested(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]


def fit_personal_data(documents: DataFrame, *, text_column: str = "text") -> PersonalDataModel:
    """Fits the trees on the certain spans of all documents, their variants and the other candidates there.

    Equal examples are one row that weighs as many. Candidates that look disguised are no examples, as nobody knows which
    of them are true. A quarter of the examples sets the thresholds; certain spans don't count there, as the trees never
    decide on them. A kind whose true and false examples can't be told apart, or documents with one sort of example only,
    get no spans beyond the certain ones.
    """
    none = PersonalDataModel([], dict.fromkeys(KINDS, float("inf")))
    found = documents.select(F.col(text_column).alias("text")).mapInPandas(_examples, "kind int, features array<double>, label double, certain boolean, n long")
    examples = found.groupBy("kind", "features", "label", "certain").agg(F.sum("n").alias("n"))
    examples = examples.withColumn("held_out", F.pmod(F.xxhash64("features", "kind"), F.lit(4)) == 0).checkpoint()
    learned = examples.where("NOT held_out").select("label", array_to_vector("features").alias("features"), F.col("n").cast("double").alias("weight"))
    if learned.select("label").distinct().count() < 2:
        return none
    model = PersonalDataModel(_trees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3, weightCol="weight").fit(learned)), {})
    score = F.pandas_udf(lambda column: column.map(model.score).astype(float), T.DoubleType())
    decided = examples.where("held_out AND NOT certain").select("kind", "label", "n", score("features").alias("score"))
    counts = decided.groupBy("kind", "score").agg(F.sum(F.col("n") * F.col("label")).alias("true"), F.sum("n").alias("n")).toPandas()
    return PersonalDataModel(model.trees, {kind: _threshold(counts[counts["kind"] == k]) for k, kind in enumerate(KINDS)})


def _threshold(counts: pd.DataFrame) -> float:
    """The lowest score above 0 from which on at least `PRECISION` of the examples are true; `counts` has `n` of them, `true` ones among them, per score."""
    highest_first = counts[counts["score"] > 0].sort_values("score", ascending=False)
    good = highest_first["score"][highest_first["true"].cumsum() >= PRECISION * highest_first["n"].cumsum()]
    if not len(good):
        return float("inf")
    refused = highest_first["score"][highest_first["score"] < good.min()]
    return round(float(refused.max() if len(refused) else 0.0) + 0.001, 3)


class Covered:
    """Parts of a text without overlaps, in order."""

    def __init__(self, spans: Iterable[tuple[int, int]]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        """Whether any part shares a character with the span."""
        k = bisect_right(self.ends, start)
        return k < len(self.ends) and self.starts[k] < end

    def add(self, start: int, end: int) -> None:
        """Adds a span that touches no part."""
        k = bisect_left(self.starts, start)
        self.starts.insert(k, start)
        self.ends.insert(k, end)


def all_spans(text: str, model: PersonalDataModel) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, certain) by kind and start: the certain spans, and the best of the others that touch none of them."""
    certain = certain_spans(text)
    taken, added = Covered((start, end) for _, start, end in certain), []
    scored = [(model.score(described(k, text[a:b], text[max(0, a - CONTEXT) : a], text[b : b + 8])), k, a, b) for k, a, b in candidates(text) if not taken.touches(a, b)]
    for score, kind, start, end in sorted(scored, key=lambda s: (-s[0], s[2], s[1])):
        if score >= model.thresholds[kind] and not taken.touches(start, end):
            taken.add(start, end)
            added.append((kind, start, end, False))
    return sorted([*[(*span, True) for span in certain], *added], key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data_spans(model: PersonalDataModel) -> Callable[[Column], Column]:
    """Column function from a text to its spans (kind, start, end, certain) in characters; a null text has none."""

    def spans(column: pd.Series) -> pd.Series:
        return pd.Series([all_spans(text, model) for text in column.fillna("")], dtype=object)

    return F.pandas_udf(spans, SPANS)


def redacted(text: str | None, model: PersonalDataModel) -> str | None:
    """The text with [EMAIL], [IP], [CARD] or [PHONE] in place of personal data; of overlapping spans, the first names the kind."""
    if text is None:
        return None
    parts, end = [], 0
    for kind, start, stop, _ in sorted(all_spans(text, model), key=lambda s: (s[1], -s[2])):
        if stop > end:
            parts += [text[end:start], f"[{kind.upper()}]"] if start >= end else []
            end = stop
    return "".join([*parts, text[end:]])


def redact_documents(documents: DataFrame, model: PersonalDataModel, *, text_column: str = "text") -> DataFrame:
    """The same rows and columns with placeholders in place of the text's personal data; null texts stay null."""
    place = documents.columns.index(text_column)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, _, _ in texts.text_blocks(batch.column(place)):
                part = batch.slice(row, end - row)
                clean = pa.array([redacted(text.as_py(), model) for text in part.column(place)], pa.string())
                yield pa.RecordBatch.from_arrays([clean if k == place else column for k, column in enumerate(part.columns)], names=part.schema.names)

    return documents.mapInArrow(redact, documents.schema)
