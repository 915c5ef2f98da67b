"""Profiles of the rated history: counts, moments, quantiles, histograms,
support charts and concentration of rows in few genre combinations.

Every summary is a grouped or global aggregate that Spark combines map-side.
Histograms first take the value range in one small aggregate, then bin with a
column expression; empty bins come from a generated range of bin numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.quantiles import exact_quantiles, quantile_expr
from ratewise.operators.ranking import in_order

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
HALF_STARS = [x / 2 for x in range(1, 11)]


def row_count(rating_log: DataFrame) -> DataFrame:
    """All rows and rows with a rating."""
    return rating_log.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated")
    )


def distinct_count(column: str) -> Column:
    """Exact distinct count in which null counts as one value of its own."""
    has_null = F.coalesce(F.max(F.col(column).isNull().cast("int")), F.lit(0))
    return (F.count_distinct(F.col(column)) + has_null).cast("bigint")


def distinct_counts(enriched: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row of exact distinct counts, ``{output name: column}``."""
    return enriched.agg(*[distinct_count(c).alias(name) for name, c in columns.items()])


def rating_moments(rows: DataFrame) -> DataFrame:
    """n, mean and sample standard deviation (null for one row) of rating."""
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("sd_rating"),
    ).select(
        "n",
        "mean_rating",
        F.when(F.col("n") > 1, F.col("sd_rating")).alias("sd_rating"),
    )


def group_counts(rows: DataFrame, key: str) -> DataFrame:
    """Rows per key value."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def five_number_summary(rows: DataFrame, column: str = "rating") -> DataFrame:
    """min, q1, median, q3 and max with interpolated quartiles."""
    qs = exact_quantiles(rows, column, QUARTILES)
    spark = rows.sparkSession
    return spark.createDataFrame(
        [tuple(None if q is None else float(q) for q in qs)],
        "min double, q1 double, median double, q3 double, max double",
    )


def activity_summary(rows: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Five-number summary of rows per key, one labelled row per key.

    The per-key counts have few distinct values, so Spark's exact
    ``percentile`` (one counter per distinct value) finishes in one aggregate.
    """
    parts = []
    for what, key in keys.items():
        counts = group_counts(rows, key)
        parts.append(
            counts.agg(
                F.count(F.lit(1)).alias("n_groups"), quantile_expr("n", QUARTILES).alias("q")
            ).select(
                F.lit(what).alias("what"),
                "n_groups",
                *[F.col("q")[i].alias(name) for i, name in enumerate(("min", "q1", "median", "q3", "max"))],
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rating_distribution(rows: DataFrame) -> DataFrame:
    """Rows per distinct rating and their share of all rows."""
    total = Window.partitionBy()
    counts = rows.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(total))


def histogram_layout(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """Bin width and origin for ``bins`` equal bins whose centres span the data:
    ``width = (hi - lo) / (bins - 1)`` (0.1 for a constant column) and
    ``origin = width/2 + floor((lo - width/2) / width) * width``."""
    width = (hi - lo) / (bins - 1) if hi != lo else 0.1
    origin = width / 2 + math.floor((lo - width / 2) / width) * width
    return width, origin


def histogram(values: DataFrame, column: str, bins: int, what: str) -> DataFrame:
    """Equal-width bins closed on the right (bin 0 also takes its left edge).

    Returns what, bin, bin_left, bin_right, n_groups with empty bins kept.
    """
    spark = values.sparkSession
    stats = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    schema = "what string, bin int, bin_left double, bin_right double, n_groups bigint"
    if stats["lo"] is None:
        return spark.createDataFrame([], schema)
    width, origin = histogram_layout(float(stats["lo"]), float(stats["hi"]), bins)
    x = F.col(column).cast("double")
    # Rounding must not move a value on an edge into the bin to its right.
    raw = F.ceil((x - F.lit(origin)) / F.lit(width) - F.lit(1e-8)) - 1
    binned = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = values.where(F.col(column).isNotNull()).groupBy(binned.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_groups")
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.lit(what).alias("what"),
            "bin",
            (F.lit(origin) + F.col("bin") * F.lit(width)).alias("bin_left"),
            (F.lit(origin) + (F.col("bin") + 1) * F.lit(width)).alias("bin_right"),
            F.coalesce(F.col("n_groups"), F.lit(0)).cast("bigint").alias("n_groups"),
        )
    )


def mean_by_support(rows: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Mean rating and row count per group, for each labelled key column."""
    parts = [
        rows.groupBy(F.col(key).cast("string").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
        .select(F.lit(what).alias("what"), "key", "n", "mean_rating")
        for what, key in keys.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cumulative_share(rows: DataFrame, key: str = "genres", weight: Column | None = None) -> DataFrame:
    """Groups ranked by size ascending (ties by key, null last) with the
    running percentage of all rows held up to each one.

    ``weight`` is the number of rows that each row of ``rows`` stands for.
    """
    weight = F.lit(1) if weight is None else weight
    counts = rows.groupBy(key).agg(F.sum(weight).alias("n"))
    placed = in_order(counts, [F.col("n").asc(), F.col(key).asc_nulls_last()], F.col("n"))
    return placed.select(
        key,
        "n",
        F.col("position").cast("int").alias("group_rank"),
        (F.lit(100.0) * F.col("running") / F.col("total")).alias("cum_share"),
    )


def concentration_count(shares: DataFrame) -> DataFrame:
    """Groups whose running share is strictly above 50: the fewest large
    groups that together hold at least half of the rows."""
    return shares.agg(
        F.count_if(F.col("cum_share") > 50).cast("bigint").alias("n_half"),
        F.count(F.lit(1)).cast("bigint").alias("n_groups"),
    )


def film_totals(rows: DataFrame, films: DataFrame) -> DataFrame:
    """Per rated film its rows ``n``, the sums of rating and squared rating, genres
    and release year: what profiles of genres and years need, with no single
    rating joined to its film."""
    per_film = rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.sum(F.pow("rating", F.lit(2))).alias("squares")
    )
    return per_film.join(films.select("item_id", "genres", "release_year"), "item_id", "left")


def mean_of_totals(totals: DataFrame, key: str) -> DataFrame:
    """Row count, mean and sample sd of rating per value of ``key`` of film totals."""
    n, total = F.sum("n"), F.sum("total")
    # Sums of half stars and of their squares are exact.
    spread = F.greatest((F.sum("squares") - total * total / n) / (n - 1), F.lit(0.0))
    return totals.groupBy(key).agg(
        n.alias("n"), (total / n).alias("mean_rating"), F.when(n > 1, F.sqrt(spread)).alias("sd_rating")
    )


def mean_by(rows: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Row count and mean rating per group of ``keys``."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


def top_items(rows: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rated films, ties by item_id, with mean rating and title.

    A top-k: each partition keeps its best ``k`` groups before one small merge.
    """
    per_item = rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )
    best = per_item.orderBy(F.col("n").desc(), F.col("item_id").asc()).limit(int(k))
    order = Window.orderBy(F.col("n").desc(), F.col("item_id").asc())
    return (
        best.join(films.select("item_id", "title"), "item_id", "left")
        .select(
            F.row_number().over(order).cast("int").alias("position"),
            "item_id",
            "n",
            "mean_rating",
            "title",
        )
    )


def approx_distinct_counts(enriched: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column."""
    agg = enriched.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stack}) as (what, estimate)")


def approx_activity_quartiles(rows: DataFrame, keys: dict[str, str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of rows per key from a mergeable sketch; the rank
    error is at most 1/accuracy of the number of groups."""
    parts = []
    for what, key in keys.items():
        counts = group_counts(rows, key)
        q = F.percentile_approx("n", [0.25, 0.5, 0.75], accuracy)
        parts.append(
            counts.agg(q.alias("q")).select(
                F.lit(what).alias("what"),
                F.col("q")[0].cast("double").alias("q1"),
                F.col("q")[1].cast("double").alias("median"),
                F.col("q")[2].cast("double").alias("q3"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
