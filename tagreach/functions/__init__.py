"""Column expressions shared by batch and streaming operators."""

from tagreach.functions.columns import (
    NUMBER_PATTERN,
    clean_line,
    decode_utf8,
    double_text,
    finite_number,
    is_finite,
    key_part,
    line_tokens,
    utc_day,
)

__all__ = [
    "NUMBER_PATTERN",
    "clean_line",
    "decode_utf8",
    "double_text",
    "finite_number",
    "is_finite",
    "key_part",
    "line_tokens",
    "utc_day",
]
