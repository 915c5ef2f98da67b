"""Exact quantiles with linear interpolation between order statistics.

Quantile ``q`` of ``n`` sorted values is the interpolation between the values
at 0-based ranks ``floor(h)`` and ``ceil(h)`` with ``h = q (n - 1)``.

The work starts from the table of distinct values and their multiplicities,
which Spark builds with a partial (map-side) aggregation. When that table is
small enough, Spark's ``percentile`` with a frequency argument finishes the
job in one aggregate. Otherwise the distinct values are cut into ranges at
quantiles of a few of them, the multiplicities are summed per range, and only the
ranges holding the wanted ranks are examined again, until each is small. No
step sorts the whole input or holds more than a bounded slice in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct values that one aggregate buffer, or the driver, may hold.
MAX_DISTINCT_IN_ONE_PLACE = 200_000
# Ranges per refinement step: at least this many, and enough that a range
# is expected to hold a quarter of MAX_DISTINCT_IN_ONE_PLACE values, so one
# step normally suffices; at most MAX_RANGES_PER_STEP (the driver gets
# DRAWN_PER_RANGE values for each).
RANGES_PER_STEP = 1024
MAX_RANGES_PER_STEP = 16384
DRAWN_PER_RANGE = 20


def ranges_for(n_distinct: int) -> int:
    """Number of ranges to cut ``n_distinct`` values into in one step."""
    wanted = math.ceil(4 * n_distinct / MAX_DISTINCT_IN_ONE_PLACE)
    return min(max(RANGES_PER_STEP, wanted), MAX_RANGES_PER_STEP)


def value_counts(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Distinct non-null values of ``column`` with their multiplicity ``w``."""
    w = F.sum(weight) if weight else F.count(F.lit(1))
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("v"))
        .agg(w.cast("bigint").alias("w"))
    )


def _ranks_needed(n: int, probs: Sequence[float]) -> list[int]:
    ranks: set[int] = set()
    for q in probs:
        h = q * (n - 1)
        ranks.add(int(math.floor(h)))
        ranks.add(int(math.ceil(h)))
    return sorted(ranks)


def _local_lookup(rows: list[tuple[float, int]], ranks: list[int], offset: int) -> dict[int, float]:
    """Values at global ``ranks`` from a sorted slice starting at rank ``offset``."""
    out: dict[int, float] = {}
    pos = offset
    it = iter(sorted(rows))
    ranks_left = sorted(ranks)
    for value, count in it:
        end = pos + count
        while ranks_left and ranks_left[0] < end:
            out[ranks_left.pop(0)] = float(value)
        pos = end
        if not ranks_left:
            break
    return out


def range_cuts(vc: DataFrame, ranges: int, n_distinct: int) -> list[float]:
    """Values that cut the distinct values of ``vc`` into about ``ranges`` similar ranges.

    They come from a few drawn values, as in Spark's range partitioning. Every value is
    counted in its range afterwards, so the draw affects the time taken, never a quantile.
    """
    drawn = vc.select(F.col("v").cast("double")).sample(min(1.0, DRAWN_PER_RANGE * ranges / n_distinct), seed=1)
    values = sorted(r[0] for r in drawn.collect())
    return sorted({values[i * len(values) // ranges] for i in range(1, ranges)})


def _values_at_ranks(vc: DataFrame, ranks: list[int], offset: int, n_distinct: int) -> dict[int, float]:
    if n_distinct <= MAX_DISTINCT_IN_ONE_PLACE:
        rows = [(r["v"], r["w"]) for r in vc.collect()]
        return _local_lookup(rows, ranks, offset)
    ranges = ranges_for(n_distinct)
    splits = [-math.inf] + range_cuts(vc, ranges, n_distinct) + [math.inf]
    bucketed = (
        Bucketizer(splits=splits, inputCol="_vd", outputCol="_b")
        .transform(vc.withColumn("_vd", F.col("v").cast("double")))
        .select("v", "w", F.col("_b").cast("int").alias("_b"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        per_range = (
            bucketed.groupBy("_b")
            .agg(F.sum("w").alias("w"), F.count(F.lit(1)).alias("d"))
            .orderBy("_b")
            .collect()
        )
        wanted = []
        pos = offset
        for row in per_range:
            lo, hi = pos, pos + row["w"]
            inside = [r for r in ranks if lo <= r < hi]
            if inside:
                wanted.append((row["_b"], lo, inside, row["d"]))
            pos = hi
        out: dict[int, float] = {}
        small = [w for w in wanted if w[3] <= MAX_DISTINCT_IN_ONE_PLACE]
        # Small ranges holding wanted ranks are fetched together, in batches
        # of at most MAX_DISTINCT_IN_ONE_PLACE values per pass.
        batches: list[list] = [[]]
        size = 0
        for w in small:
            if batches[-1] and size + w[3] > MAX_DISTINCT_IN_ONE_PLACE:
                batches.append([])
                size = 0
            batches[-1].append(w)
            size += w[3]
        for batch in batches:
            if not batch:
                continue
            got: dict[int, list] = {b: [] for b, _, _, _ in batch}
            for r in bucketed.where(F.col("_b").isin([b for b, _, _, _ in batch])).collect():
                got[r["_b"]].append((r["v"], r["w"]))
            for b, lo, inside, _ in batch:
                out.update(_local_lookup(got[b], inside, lo))
        for b, lo, inside, d in wanted:
            if d > MAX_DISTINCT_IN_ONE_PLACE:
                sub = bucketed.where(F.col("_b") == b).select("v", "w")
                out.update(_values_at_ranks(sub, inside, lo, d))
        return out
    finally:
        bucketed.unpersist()


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float],
    weight: str | None = None,
    distinct_values: bool = False,
) -> list[float | None]:
    """Exact interpolated quantiles of ``column`` (nulls ignored).

    ``weight`` names an optional integer multiplicity column; with
    ``distinct_values`` each distinct value counts once. Returns one value per
    probability, or ``None`` for each when there are no values.
    """
    if distinct_values:
        vc = (
            df.where(F.col(column).isNotNull())
            .select(F.col(column).alias("v"))
            .distinct()
            .withColumn("w", F.lit(1).cast("bigint"))
        )
    else:
        vc = value_counts(df, column, weight)
    vc = vc.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = vc.agg(F.sum("w").alias("n"), F.count(F.lit(1)).alias("d")).first()
        n, d = stats["n"], stats["d"]
        if not n:
            return [None for _ in probs]
        if d <= MAX_DISTINCT_IN_ONE_PLACE:
            got = vc.agg(
                F.percentile(F.col("v").cast("double"), F.array(*[F.lit(float(q)) for q in probs]), F.col("w"))
            ).first()[0]
            return [float(x) for x in got]
        ranks = _ranks_needed(n, probs)
        at = _values_at_ranks(vc, ranks, 0, d)
    finally:
        vc.unpersist()
    out: list[float | None] = []
    for q in probs:
        h = q * (n - 1)
        lo, hi = int(math.floor(h)), int(math.ceil(h))
        out.append(at[lo] + (h - lo) * (at[hi] - at[lo]))
    return out


def quantile_expr(column: str, probs: Sequence[float]) -> F.Column:
    """Aggregate expression for exact quantiles of a column with few distinct
    values (Spark's ``percentile`` keeps one counter per distinct value)."""
    return F.percentile(F.col(column).cast("double"), F.array(*[F.lit(float(q)) for q in probs]))
