"""Chat records of many layouts as canonical turns, and the turns as training text.

Those fields of a record that a layout reads are hashed to a fingerprint. It selects the declarative
mapping that says where the record keeps its turns; further fields don't matter. Formatted text marks turns with
control strings; the same strings inside texts are broken up reversibly. Everything is made of
Spark's built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role string, text string>>"
ROLES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}
"""Role names of some layouts and what they are called here; others stay as they are."""

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROLS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]")
"""Strings that no formatted text may hold by accident: those that mark turns here and in other common templates."""


@dataclass(frozen=True)
class Layout:
    """Where records keep their turns; it fits records that have all fields it names.

    Either `each` is the path of an array with a `role` and a `text` field in every element, or
    `turns` lists the turns of a record as (role, paths of the texts it consists of); a role that
    starts with $ is itself a path. `order` is the path of a turn's position if records are single turns.
    """

    each: str = ""
    role: str = "role"
    text: str = "content"
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    order: str = ""

    def fields(self) -> list[str]:
        """Paths of all fields that the layout reads, those within an array's elements after [*]."""
        if self.each:
            return [f"{self.each}[*].{self.role}", f"{self.each}[*].{self.text}"]
        paths = [path for role, texts in self.turns for path in (role, *texts) if path.startswith("$")]
        return sorted({*paths, *([self.order] if self.order else [])})


LAYOUTS = (
    Layout(each="$.messages"),
    Layout(each="$.conversations", role="from", text="value"),
    Layout(turns=(("user", ("$.instruction",)), ("assistant", ("$.output",)))),
    Layout(turns=(("user", ("$.instruction", "$.input")), ("assistant", ("$.output",)))),
    Layout(turns=(("user", ("$.prompt",)), ("assistant", ("$.completion",)))),
    Layout(turns=(("user", ("$.prompt",)), ("assistant", ("$.response",)))),
    Layout(turns=(("$.role", ("$.text",)),), order="$.turn"),
)


def field_fingerprint(record: Column, fields: Sequence[str]) -> Column:
    """Hash of those of the given fields that a variant value has, be they null or not."""
    return F.xxhash64(F.array_compact(F.array(*[F.when(_has(record, field), F.lit(field)) for field in fields])))


def _has(record: Column, field: str) -> Column:
    array, within, name = field.partition("[*]")
    if not within:
        return F.try_variant_get(record, field, "variant").isNotNull()
    return F.exists(F.try_variant_get(record, array, "array<variant>"), lambda element: F.try_variant_get(element, f"${name}", "variant").isNotNull())


def _turns(record: Column, layout: Layout) -> Column:
    if layout.each:
        found = F.variant_get(record, layout.each, f"array<struct<`{layout.role}` string, `{layout.text}` string>>")
        return F.transform(found, lambda turn: F.struct(_role(turn[layout.role]).alias("role"), F.coalesce(turn[layout.text], F.lit("")).alias("text")))
    at = lambda path: F.variant_get(record, path, "string")
    return F.array(
        *[
            F.struct(_role(at(role) if role.startswith("$") else F.lit(role)).alias("role"), _joined([at(path) for path in paths]).alias("text"))
            for role, paths in layout.turns
        ]
    )


def _joined(texts: list[Column]) -> Column:
    return F.coalesce(texts[0], F.lit("")) if len(texts) == 1 else F.array_join(F.filter(F.array(*texts), lambda text: text != ""), "\n\n")


def _role(name: Column) -> Column:
    known = F.create_map(*[F.lit(word) for pair in ROLES.items() for word in pair])
    return F.coalesce(known[name], name, F.lit(""))


def canonical_turns(records: DataFrame, key_column: str, record_column: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """(key, turns, n_unknown): the turns of each key's variant records, as (role, text) in order.

    Records that are single turns are put in the order of their position, then role and text; of other
    records of one key, each follows the other whole. Null roles and texts become empty. Records of no
    known layout add no turns and are counted in n_unknown. A null key is a key of its own. If several
    layouts fit, the one with most fields is taken, and the first of these.
    """
    record = F.col(record_column)
    turns, order = F.lit(None).cast(TURNS), F.lit(None).cast("double")
    for layout in sorted(reversed(layouts), key=lambda layout: len(layout.fields())):
        fits = field_fingerprint(record, layout.fields()) == F.xxhash64(F.array(*map(F.lit, layout.fields())))
        turns = F.when(fits, _turns(record, layout)).otherwise(turns)
        if layout.order:
            order = F.when(fits, F.try_variant_get(record, layout.order, "double")).otherwise(order)
        else:
            order = F.when(fits, F.lit(None)).otherwise(order)
    found = records.select(F.col(key_column).alias("key"), order.alias("order"), turns.alias("turns"))
    parts = F.array_sort(F.collect_list(F.when(F.col("turns").isNotNull(), F.struct("order", "turns"))))
    gathered = found.groupBy("key").agg(parts.alias("parts"), F.count_if(F.col("turns").isNull()).alias("n_unknown"))
    return gathered.select("key", F.flatten("parts.turns").alias("turns"), "n_unknown")


def escape(text: Column, controls: Sequence[str] = CONTROLS) -> Column:
    r"""`text` with \0 for every backslash and \1 after the first character of every control string."""
    plain = F.replace(text, F.lit("\\"), F.lit("\\0"))
    return reduce(lambda done, control: F.replace(done, F.lit(control), F.lit(f"{control[0]}\\1{control[1:]}")), controls, plain)


def unescape(text: Column) -> Column:
    """What `escape` was given."""
    return F.replace(F.replace(text, F.lit("\\1"), F.lit("")), F.lit("\\0"), F.lit("\\"))


def format_turns(conversations: DataFrame, *, learned_role: str = "assistant") -> DataFrame:
    """Adds `formatted`, one text with all turns, and `loss_spans`, the (start, length) in characters of the
    texts of `learned_role` in it, to rows with canonical `turns`."""
    coded = F.transform("turns", lambda turn: F.struct(turn.role.alias("role"), escape(turn.role).alias("name"), escape(turn.text).alias("text")))
    pieces = F.transform("coded", lambda turn: F.concat(F.lit(TURN), turn["name"], F.lit(TEXT), turn.text, F.lit(END)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, length int>>").alias("spans"))

    def with_span(done: Column, turn: Column) -> Column:
        begin, length = done["at"] + len(TURN) + F.char_length(turn["name"]) + len(TEXT), F.char_length(turn.text)
        span = F.struct(begin.alias("start"), length.alias("length"))
        spans = F.when(turn.role == learned_role, F.array_append(done.spans, span)).otherwise(done.spans)
        return F.struct((begin + length + len(END)).alias("at"), spans.alias("spans"))

    spans = F.aggregate("coded", start, with_span, lambda done: done.spans)
    return conversations.withColumn("coded", coded).withColumns({"formatted": F.array_join(pieces, ""), "loss_spans": spans}).drop("coded")


def parse_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made of."""
    pieces = F.split(formatted, r"<\|end\|>")
    parts = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda piece: F.split(F.substring(piece, len(TURN) + 1, 2**31 - 1), r"<\|text\|>"))
    return F.transform(parts, lambda part: F.struct(unescape(part[0]).alias("role"), unescape(part[1]).alias("text")))


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_spans, lambda span: unescape(F.substring(formatted, span.start + 1, span.length)))


def chat_digests(turn_rows: DataFrame) -> DataFrame:
    """Formats a table with a row per turn (conv_id, turn, role, text) and sums up what the output reads back as.

    Per conversation: n_turns, a digest of its roles and texts, the length and digest of the texts
    under the loss mask, and the length of the formatted text.
    """
    records = turn_rows.select("conv_id", F.to_variant_object(F.struct("role", "text", "turn")).alias("record"))
    output = format_turns(canonical_turns(records, "conv_id", "record"))
    read = output.select("key", "formatted", parse_turns(F.col("formatted")).alias("turns"), F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return read.select(
        F.col("key").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
