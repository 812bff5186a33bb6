"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, label string, band int"
"""The columns of documents and, after them, extra ones whose names operators might use themselves."""


def words(seed: int, n: int, syllables: str = "ka lo mi ter an do shu ble ri en") -> str:
    """Text of n invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 4))) for _ in range(n))


def frame(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple[int | None, str | None]], lang: str | None = None) -> DataFrame:
    """A documents table of (doc_id, text) rows."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, lang, "made up", len(t or ""), "x", None, 7) for i, t in pairs], SCHEMA)


ODD_TEXTS = {
    100: None,
    101: "",
    102: " \n\t ",
    103: "a",
    104: "A b c  d\x00e",
    105: "été 漢字 \U0001f44d\U0001f3fd ▁x",
    106: words(9, 30_000),
    107: "na " * 500,
    108: "z" * 20_000,
    109: "  lead and trail  ",
}

LONG_TEXTS = {
    120: "7" * 200_000,
    121: "4" * 50_000 + "x",
    122: "漢字仮名交じり文" * 8_000,
    123: " ".join(f"10.{i % 250}.{i // 250}.7" for i in range(10_000)),
}
"""Long texts of kinds that searches may stumble over: digits in a row, no blanks, many addresses."""
