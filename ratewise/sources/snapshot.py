"""Parquet snapshots of the modelling set, partitioned by split.

Writing partitioned by ``split`` lets a reader of one split skip the files of
the others (partition pruning), and the fixed schema restores every column
with the type it was written with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT, title STRING, "
    "genres STRING, release_year INT, review_year INT, review_month INT, split STRING"
)
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
SNAPSHOT_COLUMNS = [f.split()[0] for f in SNAPSHOT_SCHEMA.split(", ")]


def write_snapshot(rows: DataFrame, path: str) -> None:
    """Write the snapshot rows under ``path``, one folder per split value.

    There are few splits, so a task keeps a file open for each. Otherwise Spark would
    sort all rows by split first, with their titles.
    """
    conf = rows.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "8")
    try:
        rows.select(*SNAPSHOT_COLUMNS).write.mode("errorifexists").partitionBy("split").parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def read_snapshot(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Read a snapshot back with its schema, optionally one split only."""
    df = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select(*SNAPSHOT_COLUMNS)
