"""Parsing of the raw film catalogue ``item_id::title (year)::genres``.

A line is cut at its first two ``::``: the id, the title, and the genres,
which keep any further ``::``. Title and genres are kept byte for byte; the
genres string is one opaque category. A line whose id, trimmed of spaces, is
not a 64-bit integer of digits is quarantined. When an id is listed more than
once, its first valid line wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import DIGITS, integer_or_null, release_year, strip_trailing_cr

FILM_COLUMNS = ("item_id", "title", "genres", "release_year", "line_no")

# Genre text meaning that the catalogue names no genre for the film.
NO_GENRES = "(no genres listed)"


def read_items(catalog_lines: DataFrame) -> DataFrame:
    """One row per line: line_no, id_text, title, genres; missing fields are ''."""
    parts = F.split(strip_trailing_cr(F.col("line")), "::", 3)
    return catalog_lines.select(
        "line_no",
        F.coalesce(F.get(parts, 0), F.lit("")).alias("id_text"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )


def parse_catalog(catalog_lines: DataFrame) -> DataFrame:
    """Every line with its fields and ``item_id``, null when the id is unusable."""
    parts = F.split(strip_trailing_cr(F.col("line")), "::", 3)
    id_text = F.coalesce(F.get(parts, 0), F.lit(""))
    return catalog_lines.select(
        "line_no",
        "line",
        integer_or_null(F.btrim(id_text, F.lit(" ")), DIGITS).alias("item_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )


def film_table(catalog_lines: DataFrame) -> DataFrame:
    """One row per listed film: item_id, title, genres, release_year, line_no.

    The winner among an id's valid lines is the one with the lowest line_no,
    taken with a ``min`` over a struct so that the choice combines map-side
    and never sorts a whole group.
    """
    valid = parse_catalog(catalog_lines).where(F.col("item_id").isNotNull())
    first = valid.groupBy("item_id").agg(
        F.min(F.struct("line_no", "title", "genres")).alias("w")
    )
    return first.select(
        "item_id",
        F.col("w.title").alias("title"),
        F.col("w.genres").alias("genres"),
        release_year(F.col("w.title")).alias("release_year"),
        F.col("w.line_no").alias("line_no"),
    )


def catalog_quarantine(catalog_lines: DataFrame) -> DataFrame:
    """Lines without a usable id (empty lines included): line_no and raw text."""
    return parse_catalog(catalog_lines).where(F.col("item_id").isNull()).select("line_no", "line")


def validate_catalog(catalog_lines: DataFrame) -> DataFrame:
    """One-row quality report on the catalogue lines.

    Lines are first grouped by parsed id (unusable lines form the null group),
    which yields per film its line count, distinct lines, distinct titles and
    winning title; one global aggregate over those groups gives the report.
    Lines of different ids always differ, so distinct lines add up over ids.
    """
    parsed = parse_catalog(catalog_lines).withColumn(
        "clean", strip_trailing_cr(F.col("line"))
    )
    per_id = parsed.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("clean").alias("n_distinct"),
        F.count_distinct("title").alias("n_titles"),
        F.min(F.struct("line_no", "title", "genres")).alias("w"),
    )
    listed = F.col("item_id").isNotNull()
    report = per_id.agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(~listed, F.col("n")).otherwise(0)).alias("n_invalid"),
        F.sum(F.when(listed, F.col("n") - F.col("n_distinct")).otherwise(0)).alias(
            "n_repeat_lines"
        ),
        F.count_if(listed & (F.col("n_titles") >= 2)).alias("n_relisted_ids"),
        F.count_if(listed).alias("n_items"),
        F.count_if(listed & release_year(F.col("w.title")).isNull()).alias("n_no_year"),
        F.count_if(listed & F.col("w.genres").isin("", NO_GENRES)).alias("n_no_genres"),
    )
    return report.select(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in (
                "n_lines",
                "n_invalid",
                "n_repeat_lines",
                "n_relisted_ids",
                "n_items",
                "n_no_year",
                "n_no_genres",
            )
        ]
    )


def write_catalog(catalog_lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the film table and the quarantine of unusable lines."""
    films_path = f"{out_dir}/films"
    quarantine_path = f"{out_dir}/quarantine"
    film_table(catalog_lines).write.mode("errorifexists").parquet(films_path)
    catalog_quarantine(catalog_lines).write.mode("errorifexists").parquet(quarantine_path)
    return films_path, quarantine_path
