"""Cleaning and parsing of raw text lines, as built-in column expressions.

All of it runs inside Spark's generated code; no Python touches a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters trimmed from both ends of a field: U+0000 through U+0020,
# i.e. the ASCII control characters and the space.  Non-ASCII spaces such as
# U+00A0 are kept.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Whole-value patterns; ``\z`` anchors at the very end, where ``$`` would also
# accept a value ending in a line terminator.
HEADER_PATTERN = r"^[0-9]+:\z"
DIGITS_PATTERN = r"^[0-9]+\z"
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def drop_trailing_cr(col: Column) -> Column:
    """Remove one carriage return at the end, as left by CRLF line ends."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - F.lit(1))).otherwise(col)


def trim_controls(col: Column) -> Column:
    """Strip characters up to U+0020 from both ends."""
    return F.btrim(col, F.lit(TRIM_CHARS))


def header_movie_id(clean: Column) -> Column:
    """The movie id of a header line (``<digits>:``), else null.

    ``clean`` is the line without its trailing CR; it is trimmed here.
    """
    text = trim_controls(clean)
    digits = F.regexp_extract(text, r"^([0-9]+):\z", 1)
    return F.when(text.rlike(HEADER_PATTERN), digits.try_cast("int"))


def is_header(clean: Column) -> Column:
    return trim_controls(clean).rlike(HEADER_PATTERN)


def parse_bigint_digits(field: Column) -> Column:
    return F.when(field.rlike(DIGITS_PATTERN), field.try_cast("bigint"))


def parse_int_digits(field: Column) -> Column:
    return F.when(field.rlike(DIGITS_PATTERN), field.try_cast("int"))


def parse_signed_int(field: Column) -> Column:
    return F.when(field.rlike(SIGNED_INT_PATTERN), field.try_cast("int"))


def parse_iso_date(field: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else null."""
    return F.when(field.rlike(DATE_PATTERN), F.try_to_date(field, "yyyy-MM-dd"))
