"""The effects model refitted before each calendar year and tested on that year.

All refits share their sums. Ratings are counted once per (film, year) and read once
for the users; each fit's sums are then those of the years before its own, held as
one column per year. Their number is that of the calendar years, not of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.effects import DEFAULT_LAMBDA, rmse_scored_of, with_genres
from ratewise.session import deal, lookup, materialize

RESULT = "review_year int, n_train bigint, n_test bigint, n_scored bigint, rmse_mean double, rmse double"


def yearly_errors(ratings: DataFrame, films: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Error on each year but the first of the model fitted on all earlier years.

    ``ratings`` has user_id, item_id, rating and review_year, none of them null.
    Returns review_year, n_train, n_test, n_scored (rows whose user and film occur
    earlier), and over these the error of the mean alone and of the whole model.
    """
    ratings = ratings.select("user_id", "item_id", "rating", "review_year")
    per_film = materialize(
        ratings.groupBy("item_id", "review_year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")), "film-years"
    )
    # One row per calendar year.
    totals = per_film.groupBy("review_year").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("review_year").collect()
    years, n_train, means = [t.review_year for t in totals[1:]], {}, {}
    n = total = 0
    for before, year in zip(totals, years):
        n, total = n + before.n, total + before.total
        n_train[year], means[year] = n, total / n
    if not years:
        return ratings.sparkSession.createDataFrame([], RESULT)

    def earlier(year: int, value: Column) -> Column:
        """Sum of ``value`` over the rows before ``year``; null without any."""
        return F.sum(F.when(F.col("review_year") < year, value))

    def shrunken(total: Column, n: Column) -> Column:
        return F.when(n > 0, total / (n + F.lit(float(lam))))

    counted = per_film.groupBy("item_id").agg(
        *[earlier(y, F.col("n")).alias(f"n_{y}") for y in years],
        *[earlier(y, F.col("total") - F.lit(means[y]) * F.col("n")).alias(f"s_{y}") for y in years],
    )
    items = lookup(
        materialize(
            with_genres(counted, films).select("*", *[shrunken(F.col(f"s_{y}"), F.col(f"n_{y}")).alias(f"b_item_{y}") for y in years]),
            "film-effects-by-year",
        )
    )
    of_items = items.select("item_id", *[f"b_item_{y}" for y in years])
    # Ratings travel to their user before a column per year is attached.
    by_user = ratings.repartition("user_id")
    users = materialize(
        by_user.join(of_items, "item_id")
        .groupBy("user_id")
        .agg(
            *[
                shrunken(earlier(y, F.col("rating") - F.lit(means[y]) - F.col(f"b_item_{y}")), earlier(y, F.lit(1))).alias(f"b_user_{y}")
                for y in years
            ]
        ),
        "user-effects-by-year",
    )

    # What a genre combination's films leave, less its users' effects.
    of_films = items.select(
        "genres", *[F.col(f"n_{y}") for y in years], *[(F.col(f"s_{y}") - F.col(f"n_{y}") * F.col(f"b_item_{y}")).alias(f"s_{y}") for y in years]
    )
    dealt = deal(ratings, sum(t.n for t in totals), "user_id")
    # A task looks its few users up and holds no ratings, however many one user has.
    of_users = with_genres(dealt, items).join(users.hint("shuffle_hash"), "user_id").groupBy("genres").agg(
        *[F.lit(0).cast("bigint").alias(f"n_{y}") for y in years], *[earlier(y, -F.col(f"b_user_{y}")).alias(f"s_{y}") for y in years]
    )
    genres = of_films.unionByName(of_users).groupBy(F.col("genres").alias("_g")).agg(
        *[shrunken(F.sum(f"s_{y}"), F.sum(f"n_{y}")).alias(f"b_genres_{y}") for y in years]
    )
    of_items = items.join(genres, items["genres"].eqNullSafe(genres["_g"]), "left").select(
        "item_id", *[(F.col(f"b_item_{y}") + F.col(f"b_genres_{y}")).alias(f"film_{y}") for y in years]
    )
    of_items = lookup(materialize(of_items, "film-scores-by-year"))

    def of_year(value) -> Column:
        return F.coalesce(*[F.when(F.col("review_year") == y, value(y)) for y in years])

    # All ratings of a user in a year have the same user effect b, so their count, mean and
    # variance before it give the squared error: sum((x - b)^2) = n * (var(x) + (mean(x) - b)^2).
    tested = by_user.where(F.col("review_year") > totals[0].review_year).join(of_items, "item_id").select(
        "user_id",
        "review_year",
        (F.col("rating") - of_year(lambda y: F.lit(means[y]))).alias("off_mean"),
        of_year(lambda y: F.col(f"film_{y}")).alias("film"),
    )
    left = F.col("off_mean") - F.col("film")
    of_user_years = tested.groupBy("user_id", "review_year").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("film").alias("n"),
        F.sum(F.when(F.col("film").isNotNull(), F.pow("off_mean", F.lit(2)))).alias("sse_mean"),
        F.avg(left).alias("mean"),
        F.var_pop(left).alias("variance"),
    )
    scored = of_user_years.join(users, "user_id").withColumn("b_user", of_year(lambda y: F.col(f"b_user_{y}")))
    known = F.col("b_user").isNotNull()
    errors = scored.groupBy("review_year").agg(
        F.sum("n_test").alias("n_test"),
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("n_scored"),
        F.sum(F.when(known, F.col("sse_mean"))).alias("sse_mean"),
        F.sum(F.col("n") * (F.col("variance") + F.pow(F.col("mean") - F.col("b_user"), F.lit(2)))).alias("sse"),
    )
    return errors.select(
        F.col("review_year").cast("int").alias("review_year"),
        of_year(lambda y: F.lit(n_train[y]).cast("bigint")).alias("n_train"),
        "n_test",
        "n_scored",
        rmse_scored_of(F.col("n_scored"), F.col("sse_mean")).alias("rmse_mean"),
        rmse_scored_of(F.col("n_scored"), F.col("sse")).alias("rmse"),
    )
