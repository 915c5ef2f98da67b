"""Readers of the corpus tables that the jobs of this package use.

Only the named columns are read, so a table may carry any others.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Ids that share the 64 bits of one row of an id filter, and the most rows it has.
IDS_PER_ROW, MOST_FILTER_ROWS = 4, 1 << 20


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one stored table; all of them if none is named."""
    table = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


def read_documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "documents", *(columns or ("doc_id", "text")))


def text_or_empty(column: str = "text"):
    """A null text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def _filter_slot(rows: int) -> tuple[Column, Column]:
    """The row of an id filter that a doc_id belongs to, and the bits it sets there."""
    hashed = F.xxhash64(F.lit(rows), "doc_id")
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(hashed, at).bitwiseAND(F.lit(63)).cast("int")) for at in (40, 46, 52)]
    return F.pmod(hashed, F.lit(rows)), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def split_by_ids(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``documents`` whose doc_id may be among ``ids``, and those whose is not.

    A join with a long list of ids moves every text. The ids' bits (a Bloom filter) are
    a small table that goes to the texts instead, so that only the first part, with a few
    rows too many, needs that join. ``ids`` has been written, so that counting it is cheap.
    """
    rows = min(MOST_FILTER_ROWS, ids.count() // IDS_PER_ROW + 1)
    place, bits = _filter_slot(rows)
    held = ids.select(place.alias("place"), bits.alias("bits")).groupBy("place").agg(F.bit_or("bits").alias("held"))
    found = (place == F.col("place")) & (F.col("held").bitwiseAND(bits) == bits)
    return documents.join(F.broadcast(held), found, "left_semi"), documents.join(F.broadcast(held), found, "left_anti")


def returns_memory(
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task``, a function for ``mapInArrow``, giving free memory back when it ends.

    Python workers live on between tasks. What each keeps of large arrays it no longer
    needs would add up over the stages of a job.
    """

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        # Also clears Python's lists of spare objects, each of which can hold a whole megabyte.
        gc.collect()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run
