"""Column-level functions: text cleaning, number parsing, JSON messages, time."""

from flowlake.functions.numbers import (
    exact_line_total,
    filter_positive,
    flag,
    is_missing,
    is_positive,
    line_total,
    money,
    parse_digits,
    parse_number,
    percent,
    round_half_up,
)
from flowlake.functions.text import (
    clean_text,
    clean_text_col,
    iso_text,
    label_missing,
    message_key,
    number_text,
)
from flowlake.functions.messages import json_decode, json_encode, to_message
from flowlake.functions.time import is_recent, stamp, ts_lit

__all__ = [
    "clean_text", "clean_text_col", "exact_line_total", "filter_positive", "flag",
    "is_missing", "is_positive", "is_recent", "iso_text", "json_decode", "json_encode",
    "label_missing", "line_total", "message_key", "money", "number_text", "parse_digits",
    "parse_number", "percent", "round_half_up", "stamp", "to_message", "ts_lit",
]
