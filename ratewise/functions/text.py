"""Column functions on text: line cleaning, field cutting and the release year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One carriage return at the very end of a line (files written on Windows).
_TRAILING_CR = r"\r\z"

# Unsigned and signed integer text, and plain decimal text such as 4, 4.0, 3.5.
DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^-?[0-9]+\z"
UNSIGNED_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
SIGNED_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def strip_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, _TRAILING_CR, "")


def trim_blanks(text: Column) -> Column:
    """Trim spaces and tabs from both ends."""
    return F.btrim(text, F.lit(" \t"))


def piece(parts: Column, index: int) -> Column:
    """The 1-based ``index``-th piece of a split line, null when missing."""
    return F.get(parts, index - 1)


def integer_or_null(text: Column, pattern: str = SIGNED_DIGITS) -> Column:
    """The 64-bit integer value of text matching ``pattern``, else null."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def decimal_or_null(text: Column, pattern: str = SIGNED_DECIMAL) -> Column:
    """The double value of plain decimal text, else null (NaN and '3,5' too)."""
    return F.when(text.rlike(pattern), text.try_cast("double"))


def release_year(title: Column) -> Column:
    """Release year read from the end of a film title.

    Takes the last five characters (null for a shorter title), then the first
    run of four ASCII digits in them. An earlier year in the title is ignored,
    and a space after the closing bracket gives null.
    """
    tail = F.when(F.length(title) >= 5, F.substring(title, -5, 5))
    digits = F.regexp_extract(tail, r"[0-9]{4}", 0)
    return F.when(digits != "", digits.try_cast("int"))
