"""The best films that each user has not rated yet, without pairing users and films.

The effects model is additive, so it ranks the films alike for every user; only the
films that a user has already rated leave gaps in that ranking. If a user's rated
films have the ranks ``r_1 < r_2 < ...``, then ``r_t - t`` unrated films come before
the t-th of them, and the user's j-th unrated film has the rank ``j`` plus the number
of rated films with ``r_t - t < j``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.effects import EffectFit
from ratewise.operators.ranking import in_order

# Predictions closer than this many decimals count as equal.
EQUAL_DECIMALS = 9


def rank_films(fit: EffectFit, films: DataFrame) -> DataFrame:
    """Rated and listed films with title, ``score`` (what the film adds to any
    user's prediction) and ``film_rank`` from the highest score; ties by item_id."""
    scored = fit.items.select("item_id", (F.col("b_item_0") + F.col("b_genres_0")).alias("score")).join(
        films.select("item_id", "title"), "item_id"
    )
    order = [F.round("score", EQUAL_DECIMALS).desc(), F.col("item_id").asc()]
    return in_order(scored, order, F.lit(1)).select("item_id", "title", "score", F.col("position").alias("film_rank"))


def unrated_ranks(users: DataFrame, ranked: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """user_id, position (1 to ``k``) and film_rank of each user's best unrated films.

    Ranks beyond the last film stand for users who have fewer left.
    """
    ranks = rated.select("user_id", "item_id").join(ranked.select("item_id", "film_rank"), "item_id")
    # Repeated ratings of a film share a rank, so they count once.
    nth = F.dense_rank().over(Window.partitionBy("user_id").orderBy("film_rank"))
    near = ranks.withColumn("nth", nth).withColumn("free_before", F.col("film_rank") - F.col("nth")).where(F.col("free_before") < k)
    passed = near.groupBy("user_id").agg(
        F.array(*[F.coalesce(F.max(F.when(F.col("free_before") < j, F.col("nth"))), F.lit(0)) for j in range(1, k + 1)]).alias("passed")
    )
    none = F.array_repeat(F.lit(0), k)
    return (
        users.select("user_id")
        .join(passed, "user_id", "left")
        .select("user_id", F.posexplode(F.coalesce("passed", none)).alias("before", "skipped"))
        .select("user_id", (F.col("before") + 1).alias("position"), (F.col("before") + 1 + F.col("skipped")).cast("bigint").alias("film_rank"))
    )


def recommend(fit: EffectFit, films: DataFrame, rated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films with the highest prediction for each user of ``fit`` among those
    without a row of the user in ``rated``."""
    ranked = rank_films(fit, films)
    best = unrated_ranks(fit.users, ranked, rated, k).join(ranked, "film_rank").join(fit.user_table(), "user_id")
    return best.select(
        "user_id", "position", "item_id", (F.lit(fit.mu) + F.col("b_user") + F.col("score")).alias("prediction"), "title"
    )
