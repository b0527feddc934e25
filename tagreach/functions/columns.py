"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent; text such
# as "x", "", "NaN", "Infinity" or "5d" is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column | str) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    x = _col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_number(text: Column | str) -> Column:
    """Parse text, trimmed of spaces, as a finite double; null otherwise."""
    t = F.trim(_col(text))
    parsed = t.try_cast("double")
    # The pattern already rules out NaN and Infinity; only an overflow such as
    # "1e400" can still parse to an infinite value.
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(parsed) < F.lit(float("inf"))), parsed)


def key_part(row_key: Column | str, i: int, sep_regex: str = "[+]") -> Column:
    """The i-th (0-based) part of a separated key, null when missing."""
    return F.get(F.split(_col(row_key), sep_regex), i)


def clean_line(value: Column | str) -> Column:
    """Delete every tab, LF and CR, putting nothing in their place."""
    return F.regexp_replace(_col(value), "[\t\n\r]", "")


def line_tokens(value: Column | str) -> Column:
    """Words of a line with the exact rules of the word counts.

    The line is cleaned first.  An empty line gives one empty token; otherwise
    trailing spaces are dropped and a line left empty gives no token; the rest
    is split at every single space, so leading or repeated spaces give empty
    tokens.  Case, punctuation and Unicode are kept.
    """
    c = clean_line(value)
    trimmed = F.rtrim(c)
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def decode_utf8(value: Column | str) -> Column:
    """Binary to text; the bytes are taken as UTF-8."""
    return _col(value).cast("string")


def double_text(x: Column | str) -> Column:
    """A double as the shortest decimal that reads back as the same value.

    Whole numbers end in '.0' and an exponent is only used from 1e7 up.
    Spark's own text form also switches to an exponent below 1e-3, so such
    values are rewritten from ``d.dddE-n`` to ``0.000ddd``.
    """
    text = _col(x).cast("string")
    sci = r"^(-?)([0-9])[.]([0-9]+)E-([0-9]+)$"
    frac = F.regexp_extract(text, sci, 3)
    digits = F.when(frac == "0", F.lit("")).otherwise(frac)
    zeros = F.regexp_extract(text, sci, 4).cast("int") - 1
    plain = F.concat(F.regexp_extract(text, sci, 1), F.lit("0."),
                     F.repeat(F.lit("0"), zeros), F.regexp_extract(text, sci, 2), digits)
    # Only the rare text with a negative exponent takes the slower branch.
    return F.when(text.contains("E-"), plain).otherwise(text)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400 * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
