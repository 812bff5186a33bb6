"""Licences that texts state: notices in plain words, and tags with licence expressions.

An Aho-Corasick automaton finds all notice phrases and tag names in one pass over a text's words. What
follows a tag is read as an expression such as `(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD`,
which a shunting-yard parser evaluates to the licences it names and to how far they restrict reuse.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import texts
from reelstats.llm.benchmark_overlap import BLANK, spaced_words

RESTRICTIONS = {
    "cc0": 0.05,
    "unlicense": 0.05,
    "mit": 0.1,
    "isc": 0.1,
    "zlib": 0.1,
    "bsl": 0.1,
    "bsd": 0.15,
    "apache-2": 0.2,
    "cc-by": 0.2,
    "mpl": 0.5,
    "epl": 0.5,
    "lgpl": 0.5,
    "cc-by-sa": 0.7,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.9,
    "cc-by-nc": 0.9,
    "cc-by-nc-sa": 0.9,
    "cc-by-nc-nd": 1.0,
}
"""How far each licence restricts reuse: 0 not at all, 0.5 changes must be shared, 0.7 so must the whole work, 0.9 and more some uses are barred."""

EXCEPTED = 0.5
"""An exception (`WITH`) lets other works use a licensed one freely: it restricts no more than this."""

NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "free and unencumbered software released into the public domain": "unlicense",
    "cc0 1 0": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
}
"""Phrases, as words, that put a text under a licence."""

TAGS = ("spdx license identifier", "license expression", "license")
"""Names, as words, before a colon or equals sign and a licence expression."""

ASSIGNED = re.compile(rb"[\"']?[ \t]*[:=][ \t]*[\"']?")
TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9.+:-]+)")
PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}

FOUND = "n_words long, notices array<struct<phrase: string, word: long>>, expressions array<struct<word: long, licenses: array<string>, restriction: double>>, restriction double"


def license_name(identifier: str) -> str | None:
    """The licence in RESTRICTIONS that an identifier names, whatever its version and variant; None if it names none."""
    name = identifier.lower().rstrip("+.").replace(".0", "")
    while name and name not in RESTRICTIONS:
        name = name.rpartition("-")[0]
    return name or None


def evaluate(tokens: Iterable[str]) -> tuple[set[str], float] | None:
    """(licences named, restriction) of a licence expression in lower case, or None if it doesn't start with a licence.

    Of licences joined by `or` the least restrictive counts, of those joined by `and` the most restrictive. The
    expression ends before the first token that can't continue it; an operator left without a right side is dropped.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator in ("and", "or"):
            (right, high), (left, low) = values.pop(), values.pop()
            values.append((left | right, min(low, high) if operator == "or" else max(low, high)))
        elif operator == "with":
            names, restriction = values.pop()
            values.append((names, min(restriction, EXCEPTED)))

    operand_next = True
    for token in tokens:
        if operand_next and waiting[-1:] == ["with"]:
            if token in PRECEDENCE or token == ")":
                break
            apply()
            operand_next = False
        elif operand_next:
            name = license_name(token) if token != "(" else None
            if token == "(":
                waiting.append(token)
            elif name:
                values.append(({name}, RESTRICTIONS[name]))
                operand_next = False
            else:
                break
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in ("and", "or", "with"):
            while waiting and PRECEDENCE[waiting[-1]] >= PRECEDENCE[token]:
                apply()
            waiting.append(token)
            operand_next = True
        else:
            break
    while operand_next and waiting:
        operand_next = waiting.pop() == "("
    while waiting:
        apply()
    return values[0] if values else None


def expression_tokens(content: bytes, at: int, end: int) -> Iterator[str]:
    """The tokens after a tag that ends at byte `at`, up to the end of their line; none unless a value is assigned there."""
    assigned = ASSIGNED.match(content, at, end)
    found = assigned and TOKEN.match(content, assigned.end(), end)
    while found:
        yield found[1].decode()
        found = TOKEN.match(content, found.end(), end)


def scanner(notices: Mapping[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from (id, text) to (id, n_words, notices, expressions, restriction)."""
    phrases = [*notices, *TAGS]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        written = [f" {phrase} ".encode().decode("latin-1") for phrase in phrases]
        for k, phrase in enumerate(written):
            automaton.add_word(phrase, k)
        automaton.make_automaton()
        lower, word_bytes = texts.lower_case_table(), texts.alphanumeric_bytes()
        for batch in batches:
            for row, end, data, offsets in texts.text_blocks(batch.column(1)):
                out, places = spaced_words(data, offsets)
                blanks = np.flatnonzero(out == BLANK)
                first_blank = np.searchsorted(blanks, places)
                stated, tagged, most = [[] for _ in range(end - row)], [[] for _ in range(end - row)], np.zeros(end - row)
                hits = [(last + 1 - len(written[k]), k) for last, k in automaton.iter(out.tobytes().decode("latin-1"))]
                at = np.array([a for a, _ in hits], np.int64)
                owners = np.searchsorted(places, at, side="right") - 1
                words = np.searchsorted(blanks, at) - first_blank[owners]
                content = ends = first = None
                for (_, k), owner, word in zip(hits, owners.tolist(), words.tolist(), strict=True):
                    if k < len(notices):
                        stated[owner].append({"phrase": phrases[k], "word": word})
                        most[owner] = max(most[owner], RESTRICTIONS[notices[phrases[k]]])
                        continue
                    if content is None:
                        lowered = lower[data]
                        content, (_, ends, first) = lowered.tobytes(), texts.word_spans(lowered, offsets, word_bytes)
                    last_word = first[owner] + word + phrases[k].count(" ")
                    value = evaluate(expression_tokens(content, int(ends[last_word]), int(offsets[owner + 1])))
                    if value:
                        tagged[owner].append({"word": word, "licenses": sorted(value[0]), "restriction": value[1]})
                        most[owner] = max(most[owner], value[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[row:end],
                        pa.array(np.diff(first_blank) - 1),
                        pa.array(stated, pa.list_(pa.struct([("phrase", pa.string()), ("word", pa.int64())]))),
                        pa.array(tagged, pa.list_(pa.struct([("word", pa.int64()), ("licenses", pa.list_(pa.string())), ("restriction", pa.float64())]))),
                        pa.array(most),
                    ],
                    ["id", "n_words", "notices", "expressions", "restriction"],
                )

    return scan


def stated_licenses(documents: DataFrame, *, notices: Mapping[str, str] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, notices, expressions, restriction) per document row: what licences its whole text states.

    Words are runs of digits, letters (A-Z lower-cased) and characters beyond ASCII, counted from 0. `notices` maps
    phrases of such words, with single blanks between them, to licences in RESTRICTIONS; the column lists every place
    where the words of a phrase stand consecutively, overlapping ones included, in no particular order. `expressions`
    has the licences of every tag followed by a known one. `restriction` is the highest of all, 0 where there is none.
    Null and empty texts state nothing; repeated rows each return a row; other columns are not read.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scanner(dict(notices)), f"id {id_type}, {FOUND}")
