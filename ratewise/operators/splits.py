"""Repeatable exact-size sampling and stratified, coverage-preserving splits.

Rows are ranked by a seeded 64-bit hash of their content, so a draw depends
only on the seed and the rows, never on partitioning or arrival order. A group's
exact quota comes down to one number, the hash up to which its rows are taken:

1. the high bits of the hash cut each group into ``2**PREFIX_BITS`` slices;
   rows are counted per (group, slice) with a map-side combining aggregate;
2. a running count per group finds the slice in which the quota is reached;
3. the same is done for the single hashes of that slice, about
   ``1 / 2**PREFIX_BITS`` of the group.

So a split is not stored as a copy of the rows: it is recomputed from each row's
hash and the cuts, wherever it is read. Exact repeated rows share a hash; they are
interchangeable, so which copy is drawn does not change the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.quantiles import exact_quantiles
from ratewise.session import lookup, materialize

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
PREFIX_BITS = 16


def seeded_hash(seed: int, columns: Sequence[str]) -> Column:
    """A 64-bit hash of the seed and the row's columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns])


class Cut(NamedTuple):
    """Rows of a group with a lower hash are taken, and ``take`` of the ``there``
    rows with this one."""

    hash: int
    take: int
    there: int


def _reached(counts: DataFrame, place: str, quota: Column) -> DataFrame:
    """The place of each group where the running count reaches its quota.

    ``counts`` has _grp, ``place`` and _c. ``quota`` may use ``m``, the group's
    total. Returns _grp, the place, its count, and how many of it the quota needs.
    """
    by_group = Window.partitionBy("_grp")
    running = by_group.orderBy(place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needed = F.col("_quota") - (F.col("_cum") - F.col("_c"))
    return (
        counts.withColumn("m", F.sum("_c").over(by_group))
        .withColumn("_cum", F.sum("_c").over(running))
        .withColumn("_quota", F.least(quota, F.col("m")))
        .where((F.col("_cum") >= F.col("_quota")) & (needed > 0))
        .select("_grp", place, F.col("_c").alias("_there"), needed.alias("_needed"))
    )


def quota_cuts(keyed: DataFrame, quota: Column) -> dict[int, Cut]:
    """The cut of every group of ``keyed`` (_grp, _h); none where the quota is 0."""
    sliced = keyed.select("_grp", "_h", F.shiftright("_h", 64 - PREFIX_BITS).alias("_slice"))
    slices = _reached(sliced.groupBy("_grp", "_slice").agg(F.count(F.lit(1)).alias("_c")), "_slice", quota)
    # One row per group: bands, or a single group.
    inside = sliced.join(F.broadcast(slices.select("_grp", "_slice", "_needed")), ["_grp", "_slice"])
    hashes = inside.groupBy("_grp", "_h").agg(F.count(F.lit(1)).alias("_c"), F.first("_needed").alias("_needed_here"))
    found = _reached(hashes, "_h", F.col("_needed_here")).collect()
    return {r["_grp"]: Cut(r["_h"], r["_needed"], r["_there"]) for r in found}


def quota_flags(
    df: DataFrame, group: Column, quota: Column, seed: int, content: Sequence[str], flag: str = "candidate"
) -> DataFrame:
    """Flag exactly ``quota`` rows of each group (all rows if fewer).

    ``group`` has few values. ``quota`` is an expression of ``m``, the group's row
    count (for example ``ceil(m * p)``). Rows with the lowest seeded hash are taken.
    """
    keyed = df.withColumn("_grp", group).withColumn("_h", seeded_hash(seed, content))
    cuts = quota_cuts(keyed, quota)
    taken, divided = F.lit(False), F.lit(False)
    for key, cut in cuts.items():
        own = F.col("_grp") == key
        taken = taken | (own & (F.col("_h") <= cut.hash))
        if cut.take < cut.there:
            divided = divided | (own & (F.col("_h") == cut.hash))
    if all(cut.take == cut.there for cut in cuts.values()):
        return keyed.withColumn(flag, taken).drop("_grp", "_h")
    # Of the copies of one row, only some are taken.
    needed = F.coalesce(*[F.when(F.col("_grp") == key, cut.take) for key, cut in cuts.items()])
    copies = keyed.where(divided).withColumn("_rn", F.row_number().over(Window.partitionBy("_grp").orderBy(*content)))
    return (
        keyed.where(~divided)
        .withColumn(flag, taken)
        .unionByName(copies.withColumn(flag, F.col("_rn") <= needed).drop("_rn"))
        .drop("_grp", "_h")
    )


def sample_exact(df: DataFrame, n: int, seed: int = 1, content: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for a seed."""
    flagged = quota_flags(df, F.lit(1), F.lit(int(n)), seed, content, "_take")
    return flagged.where(F.col("_take")).drop("_take")


def rating_breaks(df: DataFrame, target: str = "rating") -> list[float]:
    """Distinct values among the 0, 25, 50, 75 and 100% quantiles of ``target``."""
    qs = exact_quantiles(df, target, [0.0, 0.25, 0.5, 0.75, 1.0])
    if qs[0] is None:
        return []
    return sorted(set(qs))


def band_of(target: Column, breaks: Sequence[float]) -> Column:
    """Band index: band 1 is [b1, b2], band j > 1 is (b_j, b_j+1]."""
    if len(breaks) <= 2:
        return F.lit(1)
    expr = F.when(target <= F.lit(breaks[1]), F.lit(1))
    for j in range(2, len(breaks) - 1):
        expr = expr.when(target <= F.lit(breaks[j]), F.lit(j))
    return expr.otherwise(F.lit(len(breaks) - 1))


def stratified_split(
    df: DataFrame,
    p: float = 0.1,
    seed: int = 1,
    target: str = "rating",
    content: Sequence[str] = RATING_COLUMNS,
) -> DataFrame:
    """Rows with ``band`` and ``candidate``: exactly ``ceil(m * p)`` of the ``m``
    rows of each quantile band of ``target`` are candidates."""
    breaks = rating_breaks(df, target)
    banded = df.withColumn("band", band_of(F.col(target), breaks).cast("int"))
    return quota_flags(banded, F.col("band"), F.ceil(F.col("m") * F.lit(float(p))), seed, content)


def coverage_split(
    df: DataFrame,
    p: float = 0.1,
    seed: int = 1,
    keys: Sequence[str] = ("user_id", "item_id"),
    content: Sequence[str] = RATING_COLUMNS,
    holdout: str = "holdout",
    train: str = "train",
) -> DataFrame:
    """Rows with ``split``: a candidate is held out only when each of its keys
    occurs among the non-candidate rows; every other row is ``train``."""
    out = stratified_split(df, p, seed, content=content)
    held = F.col("candidate")
    for key in keys:
        # Keys of which every row is a candidate: few, unless keys have few rows.
        lost = out.groupBy(key).agg(F.bool_and("candidate").alias("_lost")).where("_lost")
        lost = lookup(materialize(lost.withColumnRenamed("_lost", f"_lost_{key}"), f"{key}-only-held-out"))
        out = out.join(lost, key, "left")
        held = held & F.col(f"_lost_{key}").isNull()
    split = F.when(held, F.lit(holdout)).otherwise(F.lit(train))
    return out.select(*df.columns, split.alias("split"))


def nested_split(df: DataFrame, p: float = 0.1, seed: int = 1, content: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Train, test and validation of about 81, 9 and 10 percent.

    The outer split (``seed``) holds out ``validation``; the inner one
    (``seed + 1``, a fresh draw) splits the outer training rows into ``test``
    and ``train``.
    """
    outer = coverage_split(df, p, seed, content=content, holdout="validation", train="_outer")
    validation = outer.where(F.col("split") == "validation")
    inner = coverage_split(
        outer.where(F.col("split") == "_outer").drop("split"), p, seed + 1, content=content, holdout="test"
    )
    return inner.unionByName(validation)
