"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import JobTables

LINKS_AT_ONCE = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its component) that connect what a and b connect."""
    nodes, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    one, other = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while (apart := root[one] != root[other]).any():
        one, other = one[apart], other[apart]
        ends = root[one], root[other]
        np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
        while (further := root[root]).tolist() != root.tolist():
            root = further
    leaf = root != np.arange(len(nodes))
    return nodes[leaf], nodes[root[leaf]]


def fewer_links(links: DataFrame) -> DataFrame:
    """Links (a, b) with the same components as ``links``, without most needless ones.

    Each task reduces its own links, a million at a time, to one per node.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def finish() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            found = stars(table["a"].to_numpy(), table["b"].to_numpy())
            return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in found], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= LINKS_AT_ONCE:
                yield finish()
                held, size = [], 0
        if held:
            yield finish()

    return links.where("a != b").select(F.col("a").cast("long"), F.col("b").cast("long")).mapInArrow(reduce, "a LONG, b LONG")


def connected_components(links: DataFrame, tables: JobTables, name: str) -> DataFrame:
    """node and component (its smallest reachable node) of all linked nodes.

    ``links`` has the columns a and b. In each round a node takes the smallest
    label among its neighbours and then that label's own label, so distances
    halve and few rounds are needed. Rounds are written tables: a lost executor
    costs a re-read. Nodes without links are not in the result.
    """
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = tables.write(fewer_links(links).select(ends.alias("link")).select("link.*").distinct(), f"{name}-links")
    size = both.count()
    labels = tables.write(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), f"{name}-0", size
    )
    step = 0
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hooked = tables.write(
            labels.join(near, "node").select(
                "node", F.least("component", "near").alias("component"), F.col("component").alias("before")
            ),
            f"{name}-hooked-{step}",
            size,
        )
        further = hooked.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = tables.write(
            hooked.join(further, "component").select("node", F.col("next").alias("component"), "before"),
            f"{name}-{step + 1}",
            size,
        )
        tables.drop(f"{name}-{step}")
        tables.drop(f"{name}-hooked-{step}")
        moved = labels.where("component != before").limit(1).count()
        labels = labels.select("node", "component")
        if not moved:
            return labels
        step += 1
