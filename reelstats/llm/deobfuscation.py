"""Words written to dodge filters, restored as the plain words a character model finds likeliest.

Writing is taken as a noisy channel: letters may be replaced by look-alikes, set apart one by one,
or repeated. Every disguised stretch spans a lattice of letters, and the Viterbi path under a trigram
model of all texts' characters restores it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import texts

LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
"""Characters that stand for letters, and the letters each may stand for."""
REPEAT_COST = 1.0
"""Cost, in nats, of keeping two of a letter that is written three times or more."""
SYMBOLS = 28
"""Character classes of the model: 0 for anything between words, 1-26 for a-z, 27 for characters beyond ASCII."""
CACHED_WORDS = 200_000
CACHED_LENGTH = 64

_SIGN = r"A-Za-z0-9@$!|+"
_BETWEEN = r"[ ._*-]"
DISGUISED = re.compile(
    rf"(?<![{_SIGN}])(?:"
    rf"(?:(?:[{_SIGN}]{_BETWEEN}){{3,}}[{_SIGN}]|[{_SIGN}]({_BETWEEN}{{1,2}})[{_SIGN}](?:\1[{_SIGN}])+)(?![{_SIGN}])"
    rf"|(?=[{_SIGN}]*?(?:[0-9@$!|+][A-Za-z]|[A-Za-z][0-9@$]|([A-Za-z])\2\2))[{_SIGN}]*[A-Za-z0-9@$])",
    re.IGNORECASE,
)
"""Four or more single characters set apart, or three with the same separators between; or a word in which a look-alike
stands next to a letter or a letter three times in a row. Marks that end a sentence don't count at the end of a word.
A match starts where a run of letters and look-alikes does, so that long runs are read only once."""


def character_classes() -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    table[0x80:] = 27
    return table


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes, counts = character_classes(), np.zeros(SYMBOLS**3, dtype=np.int64)
    for batch in batches:
        for _, _, data, offsets in texts.text_blocks(batch.column(0)):
            coded = np.concatenate([[0, 0], np.insert(classes[data], offsets[1:], 0)])
            counts += np.bincount((coded[:-2] * SYMBOLS + coded[1:-1]) * SYMBOLS + coded[2:], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["trigram", "n"])


def character_model(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """Log probability of each character class after two others, from the characters of all texts: [before, last, next]."""
    counts = np.ones(SYMBOLS**3)
    found = documents.select(text_column).mapInArrow(_trigrams, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    for row in found.collect():
        counts[row.trigram] += row.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


class Restorer:
    """Restores disguised stretches of texts with a character model."""

    def __init__(self, model: np.ndarray) -> None:
        self._model = model.tolist()
        self._known: dict[str, str] = {}

    def word(self, written: str) -> str:
        """The likeliest letters behind one stretch of letters and look-alikes."""
        # Each path ends in (letters added last, the path before), so that long stretches are not copied at each step.
        paths = {(0, 0): (0.0, None)}
        for match in re.finditer(r"(.)\1*", written):
            letters = LOOK_ALIKES.get(match[1], match[1])
            length = len(match[0])
            options = [(letter * n, REPEAT_COST * (n > 1 and length > 2)) for letter in letters for n in range(1, min(length, 2) + 1) if n == length or length > 2]
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (before, last), (score, done) in paths.items():
                for added, cost in options:
                    a, b, total = before, last, score - cost
                    for letter in added:
                        code = ord(letter) - 96 if letter.isalpha() else 0
                        total += self._model[a][b][code]
                        a, b = b, code
                    if (a, b) not in reached or total > reached[a, b][0]:
                        reached[a, b] = total, (added, done)
            paths = reached
        _, done = max(((score + self._model[a][b][0], done) for (a, b), (score, done) in paths.items()), key=lambda path: path[0])
        restored = []
        while done:
            added, done = done
            restored.append(added)
        return "".join(reversed(restored))

    def _plain(self, match: re.Match[str]) -> str:
        if not re.search("[A-Za-z]", match[0]):
            return match[0]
        written = re.sub(_BETWEEN, "", match[0].lower())
        if len(written) > CACHED_LENGTH:
            return self.word(written)
        if written not in self._known:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            self._known[written] = self.word(written)
        return self._known[written]

    def text(self, text: str) -> str:
        """`text` with every disguised stretch replaced by its restored letters in lower case."""
        return DISGUISED.sub(self._plain, text)

    def column(self, column: pa.Array) -> pa.Array:
        """Restores the texts of a column; those without any sign of disguise are passed on as they are."""
        column = pc.fill_null(column, "")
        signs = [has_signs(data, offsets) for _, _, data, offsets in texts.text_blocks(column)]
        chosen = pa.array(np.concatenate(signs) if signs else np.zeros(0, bool))
        return pc.replace_with_mask(column, chosen, pa.array([self.text(text) for text in column.filter(chosen).to_pylist()], column.type))


def has_signs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text may hold a disguised stretch."""
    letters, alike, ending = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
    letters[ord("a") : ord("z") + 1] = True
    alike[[ord(c) for c in LOOK_ALIKES] + [ord("2")]] = True
    ending[[ord(c) for c in "0123456789@$"]] = True
    size = len(data)
    data = np.concatenate([texts.lower_case_table()[data], np.zeros(2, np.uint8)])
    letter, after = letters[data], data[1 : size + 1]
    found = alike[data[:size]] & letters[after] | letter[:size] & (ending[after] | (data[:size] == after) & (after == data[2 : size + 2]))
    # Single characters: nothing of the kind beside them in their own text.
    single = (letter | alike[data])[:size]
    beside_left, beside_right = np.append(False, single[:-1])[:size], np.append(single[1:], False)[:size]
    filled = np.flatnonzero(np.diff(offsets))
    beside_left[offsets[filled]] = False
    beside_right[offsets[filled + 1] - 1] = False
    alone = np.flatnonzero(single & ~beside_left & ~beside_right)
    near = np.diff(alone) <= 3
    found[alone[:-2][near[:-1] & near[1:]]] = True
    seen = np.concatenate([[0], np.cumsum(found)])
    return seen[offsets[1:]] > seen[offsets[:-1]]
