"""Positions and running sums in a global order, without one task holding all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import materialize


def in_order(rows: DataFrame, order: Sequence[Column], weight: Column) -> DataFrame:
    """``rows`` with ``position`` (from 1) in ``order``, the ``running`` sum of
    ``weight`` up to each row, and its ``total``. The order must leave no ties.

    A distributed prefix sum: the rows are range-partitioned in order and written
    once (so every consumer sees the same partitions); the counts and sums of the
    partitions, one row each, give each partition its offset; positions and running
    sums are then taken inside each partition.
    """
    ranged = materialize(
        rows.withColumn("_w", weight).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "in-order"
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_c"), F.sum("_w").alias("_s"))
        .select(
            "_part",
            F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_c0"),
            F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s0"),
            F.sum("_s").over(Window.partitionBy()).alias("total"),
        )
    )
    within = Window.partitionBy("_part").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition: a size bound set by the partition count.
    return ranged.join(F.broadcast(offsets), "_part").select(
        *rows.columns,
        (F.col("_c0") + F.row_number().over(within)).alias("position"),
        (F.col("_s0") + F.sum("_w").over(running)).alias("running"),
        "total",
    )
