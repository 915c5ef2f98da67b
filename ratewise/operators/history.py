"""Maintenance of the rating history: repeats, re-ratings, merges of new
batches, joins against what is already known, and a quality report.

Per-pair choices ("latest rating wins", "first and last version") are
aggregates over structs ordered by (ts, rating), so they combine map-side and
a film or user holding a large share of all rows never lands whole in one
task, unlike a window sorted per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.profile import HALF_STARS
from ratewise.session import deal, materialize

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")


def dedupe(rating_log: DataFrame) -> DataFrame:
    """One row per distinct full row (null equals null) with ``n_copies``."""
    return rating_log.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): rating and ts of the latest row, the
    higher rating at equal ts, and ``n_rows``, all rows of the pair.

    Rows with a null rating or ts are ignored. The winner is a maximum over
    (ts, rating), so it does not depend on input order or partitioning, and
    merging the same batch twice changes only ``n_rows``.
    """
    usable = rows.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    # Few pairs repeat, so combining rows before they move would only hold a file's rows in memory.
    usable = deal(usable, rows.count(), "user_id", "item_id")
    best = usable.groupBy("user_id", "item_id").agg(
        F.max(F.struct("ts", "rating")).alias("w"), F.count(F.lit(1)).alias("n_rows")
    )
    return best.select(
        "user_id",
        "item_id",
        F.col("w.rating").alias("rating"),
        F.col("w.ts").alias("ts"),
        "n_rows",
    )


def upsert(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of typed ratings into the history by (user_id, item_id)."""
    cols = list(RATING_COLUMNS)
    return latest_per_pair(history.select(*cols).unionByName(batch.select(*cols)))


def rerating_changes(rating_log: DataFrame) -> DataFrame:
    """Pairs with two or more distinct (rating, ts) versions: the first and
    latest version (at equal ts the lower rating first) and the change."""
    versions = (
        rating_log.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
        .select(*RATING_COLUMNS)
        .distinct()
    )
    per_pair = versions.groupBy("user_id", "item_id").agg(
        F.min(F.struct("ts", "rating")).alias("first"),
        F.max(F.struct("ts", "rating")).alias("last"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_pair.where(F.col("n_versions") >= 2).select(
        "user_id",
        "item_id",
        F.col("first.ts").alias("first_ts"),
        F.col("first.rating").alias("first_rating"),
        F.col("last.ts").alias("last_ts"),
        F.col("last.rating").alias("last_rating"),
        (F.col("last.rating") - F.col("first.rating")).alias("change"),
        "n_versions",
    )


def known_pairs_only(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows whose user_id and whose item_id each occur in ``history``."""
    users = history.select("user_id").distinct()
    items = history.select("item_id").distinct()
    return rows.join(users, "user_id", "left_semi").join(items, "item_id", "left_semi")


def not_in_history(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows with no identical history row on all four columns (null equals
    only null). Repeated rows each stay, unlike a set difference.

    The history is first reduced to what occurs in ``rows``. These are written, so
    their size is known, and a small batch goes to where the history is read
    instead of the history being shuffled.
    """

    def same(left: str, right: str) -> Column:
        return F.expr(" and ".join(f"{left}.{c} <=> {right}.{c}" for c in RATING_COLUMNS))

    batch = materialize(rows, "batch")
    present = history.select(*RATING_COLUMNS).alias("log").join(batch.alias("new"), same("log", "new"), "left_semi")
    return batch.alias("new").join(present.alias("old"), same("new", "old"), "left_anti")


def first_rating_after(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """``requests`` with line_no, rating and rated_ts of the first rating that the
    same user gave the same film at or after the request's ``ts``.

    Of ratings at the same time the lowest line_no counts; all three are null where
    there is none, or where user_id, item_id or ts of the request is null. ``ratings``
    has line_no and the rating columns.

    Requests and ratings go through one window per (user, film) from the latest time
    back, which carries the rating seen last. So neither repeated requests nor
    repeated ratings multiply, and a hot film is spread over its users.
    """
    pair = ["user_id", "item_id", "ts"]
    known = F.lit(True)
    for column in pair:
        known = known & F.col(column).isNotNull()
    given = ratings.select(*pair, F.struct("line_no", "rating", F.col("ts").alias("rated_ts")).alias("_given"))
    asked = requests.where(known).select(*pair, F.struct(*requests.columns).alias("_asked"))
    both = given.unionByName(asked, allowMissingColumns=True)
    # At the same time ratings come before requests, and the lowest line last.
    latest_first = Window.partitionBy("user_id", "item_id").orderBy(
        F.col("ts").desc(), F.col("_asked").isNotNull(), F.col("_given.line_no").desc()
    )
    seen = F.last("_given", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = both.withColumn("_outcome", seen).where(F.col("_asked").isNotNull()).select("_asked.*", "_outcome.*")
    return matched.unionByName(requests.where(~known), allowMissingColumns=True)


def validate_rating_log(rating_log: DataFrame, films: DataFrame) -> DataFrame:
    """One-row quality report on the rating history.

    Built as per-pair aggregates (distinct rows, distinct ratings, listed
    film) joined once to the film table, then one global aggregate.
    """
    listed = films.select("item_id", F.lit(True).alias("_listed"))
    per_row = rating_log.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_pair = per_row.groupBy("user_id", "item_id").agg(
        F.sum("c").alias("c"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct("rating").alias("n_ratings"),
        F.sum(F.when(F.col("rating").isNull(), F.col("c")).otherwise(0)).alias("n_null_rating"),
        F.sum(F.when(F.col("ts").isNull(), F.col("c")).otherwise(0)).alias("n_null_ts"),
        F.sum(
            F.when(
                F.col("rating").isNotNull() & ~F.col("rating").isin(*HALF_STARS), F.col("c")
            ).otherwise(0)
        ).alias("n_bad_rating"),
    )
    per_pair = per_pair.join(listed, "item_id", "left")
    report = per_pair.agg(
        F.sum("c").alias("n_rows"),
        F.sum("n_null_rating").alias("n_null_rating"),
        F.sum("n_null_ts").alias("n_null_ts"),
        (F.sum("c") - F.sum("n_distinct_rows")).alias("n_repeat_rows"),
        F.count_if(F.col("n_ratings") >= 2).alias("n_rerated_pairs"),
        F.sum(F.when(F.col("_listed").isNull(), F.col("c")).otherwise(0)).alias("n_unlisted_rows"),
        F.sum("n_bad_rating").alias("n_bad_rating"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    return report.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in report.columns])
