"""Parsing and validation of raw rating lines ``user_id::item_id::rating::ts``.

Two readings are offered. :func:`read_ratings` is lenient: every line gives a
row, and a field that cannot be read is null. :func:`validate_rating_lines` is
strict: a line is valid only if all four fields pass their rule, and every
other line is kept aside with its raw text and the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import (
    DIGITS,
    UNSIGNED_DECIMAL,
    decimal_or_null,
    integer_or_null,
    piece,
    strip_trailing_cr,
    trim_blanks,
)

# Largest accepted rating time: 2099-12-31 23:59:59 UTC. Larger values are
# taken to be milliseconds or garbage.
MAX_TS = 4102444799

# Rules in the order they are checked; a rejected line reports the first one.
REASONS = ("fields", "user_id", "item_id", "rating", "ts")

RATING_COLUMNS = ("line_no", "user_id", "item_id", "rating", "ts")


def _fields(line: Column) -> Column:
    return F.split(strip_trailing_cr(line), "::", -1)


def read_ratings(lines: DataFrame) -> DataFrame:
    """One row per line with the four fields read leniently.

    Integer fields must be digits with an optional leading minus and fit 64
    bits; the rating must be plain decimal text. Anything else is null, no
    range is checked, and pieces past the fourth are ignored.
    """
    parts = _fields(F.col("line"))
    return lines.select(
        "line_no",
        parts.alias("_parts"),
    ).select(
        "line_no",
        integer_or_null(trim_blanks(piece(F.col("_parts"), 1))).alias("user_id"),
        integer_or_null(trim_blanks(piece(F.col("_parts"), 2))).alias("item_id"),
        decimal_or_null(trim_blanks(piece(F.col("_parts"), 3))).alias("rating"),
        integer_or_null(trim_blanks(piece(F.col("_parts"), 4))).alias("ts"),
        F.size("_parts").cast("int").alias("n_fields"),
    )


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason``, null when valid.

    A valid line has exactly four fields; ids are digits that fit a signed
    64-bit integer; the rating is plain decimal text whose value is a half
    star from 0.5 to 5; the time is digits from 0 to :data:`MAX_TS`.
    """
    # Fields as rows of a generator are read once a line; as plain columns they would be
    # read again wherever a rule or a later job names them.
    typed = F.transform(
        F.array(_fields(F.col("line"))),
        lambda parts: F.struct(
            F.size(parts).alias("_n"),
            integer_or_null(trim_blanks(piece(parts, 1)), DIGITS).alias("user_id"),
            integer_or_null(trim_blanks(piece(parts, 2)), DIGITS).alias("item_id"),
            decimal_or_null(trim_blanks(piece(parts, 3)), UNSIGNED_DECIMAL).alias("rating"),
            integer_or_null(trim_blanks(piece(parts, 4)), DIGITS).alias("ts"),
        ),
    )
    staged = lines.select("line_no", "line", F.inline(typed))
    user_id, item_id, rating, ts = (F.col(c) for c in ("user_id", "item_id", "rating", "ts"))
    half_stars = rating * 2
    rating_ok = (
        rating.isNotNull()
        & (half_stars == F.floor(half_stars))
        & half_stars.between(1, 10)
    )
    ts_ok = ts.isNotNull() & ts.between(0, MAX_TS)
    reason = (
        F.when(F.col("_n") != 4, F.lit("fields"))
        .when(user_id.isNull(), F.lit("user_id"))
        .when(item_id.isNull(), F.lit("item_id"))
        .when(~rating_ok, F.lit("rating"))
        .when(~ts_ok, F.lit("ts"))
    )
    return staged.select("line_no", "line", "user_id", "item_id", "rating", "ts", reason.alias("reason"))


def valid_ratings(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid lines: line_no, user_id, item_id, rating, ts."""
    checked = validate_rating_lines(lines)
    return checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with line_no, the raw text and the first broken rule."""
    checked = validate_rating_lines(lines)
    return checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Rejected lines counted by first broken rule, with distinct raw lines."""
    return (
        quarantined_lines(lines)
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("line").alias("n_distinct"),
        )
    )


def write_ingested(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed ``ratings`` and the ``quarantine`` tables under ``out_dir``.

    Validation is a deterministic function of the line, so the two writes
    split the input exactly: every line lands in one of them, once.
    """
    checked = validate_rating_lines(lines)
    ratings_path = f"{out_dir}/ratings"
    quarantine_path = f"{out_dir}/quarantine"
    checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS).write.mode(
        "errorifexists"
    ).parquet(ratings_path)
    checked.where(F.col("reason").isNotNull()).select(
        "line_no", "line", "reason"
    ).write.mode("errorifexists").parquet(quarantine_path)
    return ratings_path, quarantine_path
