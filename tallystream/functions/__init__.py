"""Column expressions shared by every job; all are built-in Spark expressions."""

from tallystream.functions.cells import decode_count, encode_count
from tallystream.functions.periods import (
    epoch_ms,
    parse_row_key,
    period_end_ms,
    row_key,
    row_key_is_valid,
)
from tallystream.functions.text import split_like_java, utf8_text, words

__all__ = [
    "decode_count",
    "encode_count",
    "epoch_ms",
    "parse_row_key",
    "period_end_ms",
    "row_key",
    "row_key_is_valid",
    "split_like_java",
    "utf8_text",
    "words",
]
