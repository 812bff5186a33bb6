"""Catalog titles that differ only by a typing error."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.plans.catalog import folded_title

MOST_EDITS = 2
PARTS = MOST_EDITS + 2
"""Parts that a title's letters are cut into: two edits leave at least two of the four as they were."""


def _part_pairs() -> list[tuple[int, int]]:
    return list(combinations(range(PARTS), 2))


def _shifts() -> list[tuple[int, int, int]]:
    """(letters more than the other title has, shift of the first kept part, shift of the second) within MOST_EDITS edits."""
    near = range(-MOST_EDITS, MOST_EDITS + 1)
    return [
        (longer, first, second)
        for longer, first, second in product(range(MOST_EDITS + 1), near, near)
        if abs(first) + abs(second - first) + abs(longer - second) <= MOST_EDITS
    ]


def _listed(names: list[str], rows: list[tuple[int, ...]]) -> Column:
    return F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row, strict=True)]) for row in rows])


def _odd_letters() -> Column:
    """64 bits that tell which letters occur an odd number of times; an edit changes two of them at most."""
    return F.expr("aggregate(split(letters, ''), 0L, (bits, letter) -> if(letter = '', bits, bits ^ shiftleft(1L, ascii(letter) & 63)))")


def _keyed(titles: DataFrame, tries: Column) -> DataFrame:
    """(key, id, n_letters, odd) for each try: two parts that a title of ``longer`` fewer letters may have in common with this one."""
    tried = titles.select("id", "letters", "digits", "odd", F.char_length("letters").alias("n_letters"), F.explode(tries).alias("t"))
    length = F.col("n_letters") - F.col("t.longer")

    def part(number: Column, shift: Column) -> tuple[Column, Column]:
        begin, end = F.floor(length * number / PARTS).cast("int"), F.floor(length * (number + 1) / PARTS).cast("int")
        return begin + shift, F.substring("letters", begin + shift + 1, end - begin)

    first_at, first = part(F.col("t.a"), F.col("t.shift_a"))
    second_at, second = part(F.col("t.b"), F.col("t.shift_b"))
    possible = (length >= 0) & (first_at >= 0) & (second_at >= 0)
    return tried.where(possible).select(F.xxhash64("digits", length, "t.a", "t.b", first, second).alias("key"), "id", "n_letters", "odd")


def misspelt_titles(movies: DataFrame) -> DataFrame:
    """Pairs of different titles that one or two edits turn into each other: title, other_title, n_edits, movie_id, other_movie_id.

    Titles are compared as :func:`folded_title` gives them; an edit inserts, removes or replaces one character. Titles
    whose digits differ are different films. ``title`` comes first in code-point order, and each title has the
    smallest movie_id that carries it. Null and blank titles are left out, and repeated catalog rows change nothing.

    No pair is missed: of four parts of a title's letters, two edits leave two unchanged and move them by two places
    at most. So only titles with two such parts and all digits in common are compared, whatever the catalog's size, and
    of these only titles with nearly the same letters. Each title is tried in many ways, so the joins shuffle both
    sides: Spark would take the tries for as small as the catalog, and broadcast them.
    """
    folded = movies.select("movie_id", folded_title("title").alias("title")).where(F.col("title") != "")
    titles = (
        folded.groupBy("title")
        .agg(F.min("movie_id").alias("movie_id"))
        .select(
            F.monotonically_increasing_id().alias("id"),
            "title",
            "movie_id",
            F.regexp_replace("title", "[^0-9]", "").alias("digits"),
            F.regexp_replace("title", "[0-9 ()]", "").alias("letters"),
        )
        .withColumn("odd", _odd_letters())
        .checkpoint()
    )
    names = ["a", "b", "longer", "shift_a", "shift_b"]
    own = _keyed(titles, _listed(names, [(*pair, 0, 0, 0) for pair in _part_pairs()]))
    tried = _keyed(titles, _listed(names, [(*pair, *shift) for pair in _part_pairs() for shift in _shifts()]))
    alike = own.alias("o").join(tried.alias("t").hint("merge"), "key").where("o.n_letters < t.n_letters OR (o.n_letters = t.n_letters AND o.id < t.id)")
    alike = alike.where(F.bit_count(F.col("o.odd").bitwiseXOR(F.col("t.odd"))) <= 2 * MOST_EDITS)
    pairs = alike.select(F.col("o.id").alias("id"), F.col("t.id").alias("other_id")).distinct()
    others = titles.select(*[F.col(name).alias(f"other_{name}") for name in ("id", "title", "movie_id", "digits")])
    compared = pairs.join(titles.hint("merge"), "id").join(others.hint("merge"), "other_id").where("digits = other_digits")
    found = compared.withColumn("n_edits", F.levenshtein("title", "other_title", MOST_EDITS)).where("n_edits > 0")
    in_order = F.col("title") < F.col("other_title")
    one, other = F.struct("title", "movie_id"), F.struct(F.col("other_title").alias("title"), F.col("other_movie_id").alias("movie_id"))
    placed = found.select("n_edits", F.when(in_order, one).otherwise(other).alias("x"), F.when(in_order, other).otherwise(one).alias("y"))
    return placed.select(
        F.col("x.title").alias("title"),
        F.col("y.title").alias("other_title"),
        "n_edits",
        F.col("x.movie_id").alias("movie_id"),
        F.col("y.movie_id").alias("other_movie_id"),
    )
