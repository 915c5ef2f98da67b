"""Readers for the four stored tables of the rating service.

Each reader fixes the schema, so a file with a missing or retyped column fails
at the scan instead of deep inside a job, and Parquet column pruning and
filter push-down apply to every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_LOG_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
LINES_SCHEMA = "line_no BIGINT, line STRING"
SCORE_REQUESTS_SCHEMA = "request_id BIGINT, user_id BIGINT, item_id BIGINT, ts BIGINT"


def _path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_rating_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed log of past ratings: user_id, item_id, rating, ts (epoch seconds)."""
    return spark.read.schema(RATING_LOG_SCHEMA).parquet(_path(base_dir, "rating_log"))


def read_catalog_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw film-catalogue lines ``item_id::title (year)::genres``."""
    return spark.read.schema(LINES_SCHEMA).parquet(_path(base_dir, "catalog_lines"))


def read_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw newer rating lines ``user_id::item_id::rating::ts``."""
    return spark.read.schema(LINES_SCHEMA).parquet(_path(base_dir, "rating_lines"))


def read_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of user and film to predict a rating for."""
    return spark.read.schema(SCORE_REQUESTS_SCHEMA).parquet(
        _path(base_dir, "score_requests")
    )


def table_path(base_dir: str, name: str) -> str:
    """Path of a stored table, for streaming readers that need the location."""
    return _path(base_dir, name)
