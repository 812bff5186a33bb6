"""Column expressions: epoch-time conversion, text parsing and report formatting."""

from reelstats.functions.format import (
    count_sentence,
    float_text,
    id_count_title_tuple,
    text_or_empty,
    title_average_tuple,
)
from reelstats.functions.text import (
    genre_names,
    parse_integer,
    parse_number,
    record_text,
    release_year,
    split_fields,
    strip_one_cr,
)
from reelstats.functions.time import (
    epoch_to_instant,
    epoch_to_local_date,
    epoch_to_local_time,
    epoch_to_month,
    epoch_to_year,
    utc_wall_clock,
)

__all__ = [
    "count_sentence",
    "epoch_to_instant",
    "epoch_to_local_date",
    "epoch_to_local_time",
    "epoch_to_month",
    "epoch_to_year",
    "float_text",
    "genre_names",
    "id_count_title_tuple",
    "parse_integer",
    "parse_number",
    "record_text",
    "release_year",
    "split_fields",
    "strip_one_cr",
    "text_or_empty",
    "title_average_tuple",
    "utc_wall_clock",
]
