"""Shrunken additive effects: ``rating ~ mu + b_item + b_user + b_genres``.

The effects are fitted in one pass, in a fixed order, each on what the
earlier ones leave::

    mu        = mean rating
    b_item    = sum(rating - mu)                            / (n_item   + lambda)
    b_user    = sum(rating - mu - b_item)                   / (n_user   + lambda)
    b_genres  = sum(rating - mu - b_item - b_user)          / (n_genres + lambda)

It is not a joint ridge regression and is not iterated. With lambda = 0 the
first two steps are plain means of the deviations.

Several lambdas are fitted at once, and the sums are factorised so that no table
of (user, genres) pairs holds a value per lambda:

* a film's effect follows from its row count and its sum of ``rating - mu`` for
  any lambda, so only these two travel with the fact rows;
* a user's residual sum applies each lambda to the narrow rows of that user;
* the residual sum of a genre combination is that of its films, in closed form,
  less the users' effects weighted with how many of their rows fall in it, which
  is one count per (user, genres).

Each table is written to the shared folder, which cuts the lineage and lets
Spark choose broadcast or sort-merge joins from the real sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import deal, lookup, materialize

DEFAULT_LAMBDA = 5.0
# Up to this many lambdas, one partial sum for each is less to shuffle than the rows.
FEW_LAMBDAS = 4


def training_rows(rating_log: DataFrame) -> DataFrame:
    """Rows of the rating history that carry a rating; repeats are kept."""
    return rating_log.where(F.col("rating").isNotNull())


def with_genres(rows: DataFrame, films: DataFrame) -> DataFrame:
    """Attach the genres of each row's film (null when the film is unlisted)."""
    return rows.join(films.select("item_id", "genres"), "item_id", "left")


def genre_names(genres: Column) -> Column:
    """The single names in ``genres``, each once; one null name for null genres."""
    return F.coalesce(F.array_distinct(F.split(genres, r"\|", -1)), F.array(F.lit(None).cast("string")))


def _b(name: str, k: int) -> str:
    return f"{name}_{k}"


@dataclass
class EffectFit:
    """Fitted effects for one or more lambdas.

    ``items`` holds per film ``n``, ``genres`` and, per lambda ``k``,
    ``b_item_k`` and ``b_genres_k`` (the effect of the film's genres);
    ``users`` holds ``n`` and ``b_user_k``; ``genres`` holds ``n`` and
    ``b_genres_k`` per genre combination (null is a group of its own).
    """

    lambdas: tuple[float, ...]
    mu: float
    n: int
    items: DataFrame
    users: DataFrame
    genres: DataFrame

    def effect_columns(self, k: int) -> list[str]:
        return [_b("b_item", k), _b("b_user", k), _b("b_genres", k)]

    def prediction(self, k: int, terms: Sequence[str] = ("item", "user", "genres")) -> Column:
        """``mu`` plus the chosen effects of lambda ``k``; null if any is missing."""
        total: Column = F.lit(self.mu)
        for term in terms:
            total = total + F.col(_b(f"b_{term}", k))
        return total

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left-join the effects of every lambda onto ``rows`` by film and user."""
        ks = range(len(self.lambdas))
        item_cols = [_b("b_item", k) for k in ks] + [_b("b_genres", k) for k in ks]
        user_cols = [_b("b_user", k) for k in ks]
        return rows.join(
            self.items.select("item_id", *item_cols), "item_id", "left"
        ).join(self.users.select("user_id", *user_cols), "user_id", "left")

    def predict(self, rows: DataFrame, k: int = 0, name: str = "prediction") -> DataFrame:
        """Rows with ``prediction`` for lambda ``k``, unclipped; null for an
        unseen user or film."""
        attached = self.attach(rows)
        return attached.withColumn(name, self.prediction(k)).drop(
            *[c for c in attached.columns if c.startswith("b_") and c not in rows.columns]
        )

    def item_table(self, k: int = 0) -> DataFrame:
        return self.items.select("item_id", "n", F.col(_b("b_item", k)).alias("b_item"))

    def user_table(self, k: int = 0) -> DataFrame:
        return self.users.select("user_id", "n", F.col(_b("b_user", k)).alias("b_user"))

    def genre_table(self, k: int = 0) -> DataFrame:
        return self.genres.select("genres", "n", F.col(_b("b_genres", k)).alias("b_genres"))

    def model_table(self, k: int = 0) -> DataFrame:
        """The stored form: one row per term and key with n, effect and lambda."""
        lam = F.lit(float(self.lambdas[k]))
        spark = self.items.sparkSession
        mu_row = spark.createDataFrame(
            [("mu", None, int(self.n), float(self.mu))],
            "term string, key string, n bigint, effect double",
        )
        parts = [
            mu_row,
            self.item_table(k).select(
                F.lit("item").alias("term"),
                F.col("item_id").cast("string").alias("key"),
                "n",
                F.col("b_item").alias("effect"),
            ),
            self.user_table(k).select(
                F.lit("user").alias("term"),
                F.col("user_id").cast("string").alias("key"),
                "n",
                F.col("b_user").alias("effect"),
            ),
            self.genre_table(k).select(
                F.lit("genres").alias("term"),
                F.col("genres").alias("key"),
                "n",
                F.col("b_genres").alias("effect"),
            ),
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.withColumn("lambda", lam)


def load_model(model: DataFrame, films: DataFrame) -> EffectFit:
    """Rebuild a fitted model from its stored form (term, key, n, effect,
    lambda), attaching to each film the effect of its genres."""
    term = F.col("term")
    head = model.where(term == "mu").select("n", "effect", "lambda").first()
    if head is None:
        raise ValueError("the stored model has no 'mu' row")
    items = model.where(term == "item").select(
        F.col("key").cast("bigint").alias("item_id"), "n", F.col("effect").alias("b_item_0")
    )
    users = model.where(term == "user").select(
        F.col("key").cast("bigint").alias("user_id"), "n", F.col("effect").alias("b_user_0")
    )
    genres = model.where(term == "genres").select(
        F.col("key").alias("genres"), "n", F.col("effect").alias("b_genres_0")
    )
    items = with_genres(items, films)
    g = genres.select(F.col("genres").alias("_g"), "b_genres_0")
    items = items.join(g, items["genres"].eqNullSafe(g["_g"]), "left").drop("_g")
    return EffectFit(
        (float(head["lambda"]),), float(head["effect"]), int(head["n"]),
        materialize(items, "item-scores"), users, genres,
    )


def global_mean(train: DataFrame) -> tuple[float | None, int]:
    """Mean rating and row count of the training rows (one aggregate)."""
    row = train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")).first()
    return row["mu"], int(row["n"])


def item_effect_table(train: DataFrame, lam: float = DEFAULT_LAMBDA, mu: float | None = None) -> DataFrame:
    """First step only: per film ``n`` and ``b_item = sum(rating - mu) / (n + lam)``.

    One aggregate over the training rows, for jobs that need no later step.
    """
    if mu is None:
        mu, _ = global_mean(train)
    return train.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.col("rating") - F.lit(float(mu))) / (F.count(F.lit(1)) + F.lit(float(lam)))).alias("b_item"),
    )


def item_sums(train: DataFrame, mu: float) -> DataFrame:
    """Per film the number of rows ``n`` and the sum ``s`` of ``rating - mu``."""
    return train.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(float(mu))).alias("s")
    )


def user_effect_table(train: DataFrame, items: DataFrame, mu: float, lambdas: Sequence[float]) -> DataFrame:
    """Second step only: per user ``n`` and ``b_user_k`` for every lambda ``k``,
    given the :func:`item_sums` of ``train``."""
    films = items.select("item_id", F.col("n").alias("n_item"), F.col("s").alias("s_item"))
    rows = train.join(films, "item_id").select(
        "user_id", (F.col("rating") - F.lit(float(mu))).alias("d"), "n_item", "s_item"
    )
    if len(lambdas) > FEW_LAMBDAS:
        # The rows travel, three numbers each, and the sums are taken where they arrive.
        rows = rows.repartition("user_id")
    n = F.count(F.lit(1))
    return rows.groupBy("user_id").agg(
        n.alias("n"),
        *[
            (F.sum(F.col("d") - F.col("s_item") / (F.col("n_item") + F.lit(lam))) / (n + F.lit(lam))).alias(_b("b_user", k))
            for k, lam in enumerate(lambdas)
        ],
    )


def genre_effect_table(items: DataFrame, users: DataFrame, rows_per_pair: DataFrame, lambdas: Sequence[float]) -> DataFrame:
    """Third step only: per genre combination ``n`` and ``b_genres_k``.

    ``items`` has the film sums with ``genres``, ``users`` the user effects, and
    ``rows_per_pair`` the number of rows ``n`` per (user_id, genres).
    """
    ks = range(len(lambdas))
    # sum(rating - mu - b_item) over a film's rows is s - n * s / (n + lambda).
    of_films = items.select(
        "genres", "n", *[(F.col("s") * F.lit(lam) / (F.col("n") + F.lit(lam))).alias(_b("s", k)) for k, lam in enumerate(lambdas)]
    )
    of_users = rows_per_pair.withColumnRenamed("n", "rows").join(users.drop("n"), "user_id").select(
        "genres", F.lit(0).cast("bigint").alias("n"), *[(-F.col("rows") * F.col(_b("b_user", k))).alias(_b("s", k)) for k in ks]
    )
    n = F.sum("n")
    return of_films.unionByName(of_users).groupBy("genres").agg(
        n.alias("n"), *[(F.sum(_b("s", k)) / (n + F.lit(lam))).alias(_b("b_genres", k)) for k, lam in enumerate(lambdas)]
    )


def checked_lambdas(lambdas: Sequence[float]) -> tuple[float, ...]:
    lambdas = tuple(float(x) for x in lambdas)
    if not lambdas or any(x < 0 for x in lambdas):
        raise ValueError("at least one lambda is needed, and none below 0")
    return lambdas


def training_mean(train: DataFrame) -> tuple[float, int]:
    """Mean rating and row count of training rows that must all carry a rating,
    since a null would silently drop out of the sums."""
    head = train.agg(
        F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating").isNull()).alias("n_null")
    ).first()
    if head["n"] == 0:
        raise ValueError("no training rows")
    if head["n_null"]:
        raise ValueError("training rows must not have a null rating")
    return float(head["mu"]), int(head["n"])


def fit_user_effects(train: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """First two steps only: per user ``n`` and ``b_user``. Needs no film table."""
    (lam,) = checked_lambdas((lam,))
    mu, _ = training_mean(train)
    items = lookup(materialize(item_sums(train, mu), "item-sums"))
    return user_effect_table(train, items, mu, (lam,)).withColumnRenamed(_b("b_user", 0), "b_user")


def fit_effects(train: DataFrame, films: DataFrame, lambdas: Sequence[float] = (DEFAULT_LAMBDA,)) -> EffectFit:
    """Fit item, user and genre effects for every lambda in one set of passes.

    ``train`` needs user_id, item_id and a non-null rating; ``films`` maps
    item_id to genres.
    """
    lambdas = checked_lambdas(lambdas)
    train = train.select("user_id", "item_id", "rating")
    mu, n = training_mean(train)
    items = lookup(materialize(with_genres(item_sums(train, mu), films), "item-sums"))
    users = materialize(user_effect_table(train, items, mu, lambdas), "user-effects")
    # Moved by user first, rows are counted where the users' effects are, and the memory of
    # a task doesn't depend on how many rows there are or a stored file holds.
    by_user = deal(train.select("user_id", "item_id"), n, "user_id")
    rows_per_pair = with_genres(by_user, items).groupBy("user_id", "genres").agg(F.count(F.lit(1)).alias("n"))
    genres = materialize(genre_effect_table(items, users, rows_per_pair, lambdas), "genre-effects")
    g = genres.drop("n").withColumnRenamed("genres", "_g")
    scores = lookup(materialize(items.join(g, items["genres"].eqNullSafe(g["_g"]), "left").drop("_g"), "item-scores"))
    b_item = [(F.col("s") / (F.col("n") + F.lit(lam))).alias(_b("b_item", k)) for k, lam in enumerate(lambdas)]
    return EffectFit(lambdas, mu, n, scores.select("*", *b_item).drop("s"), users, genres)


def rmse_aggregates(rating: Column, predictions: Sequence[Column], prefix: str = "") -> list[Column]:
    """Aggregates for :func:`rmse_result`: scored and unscored counts and the
    sum of squared errors of each prediction column."""
    out = [F.count(F.lit(1)).alias(f"{prefix}n_rows")]
    for i, p in enumerate(predictions):
        out += [
            F.count(p).alias(f"{prefix}n_scored_{i}"),
            F.sum(F.pow(rating - p, 2)).alias(f"{prefix}sse_{i}"),
        ]
    return out


def rmse_of(n_rows: Column, n_scored: Column, sse: Column) -> Column:
    """Root mean squared error over all rows: null if any row is unscored or
    there are no rows."""
    return F.when((n_scored == n_rows) & (n_rows > 0), F.sqrt(sse / n_scored))


def rmse_scored_of(n_scored: Column, sse: Column) -> Column:
    """Root mean squared error over the scored rows only (null if none)."""
    return F.when(n_scored > 0, F.sqrt(sse / n_scored))


def rmse_table(scored: DataFrame, rating: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rmse, rmse_scored, n_scored, n_unscored."""
    agg = scored.agg(*rmse_aggregates(F.col(rating), [F.col(prediction)]))
    return agg.select(
        rmse_of(F.col("n_rows"), F.col("n_scored_0"), F.col("sse_0")).alias("rmse"),
        rmse_scored_of(F.col("n_scored_0"), F.col("sse_0")).alias("rmse_scored"),
        F.col("n_scored_0").cast("bigint").alias("n_scored"),
        (F.col("n_rows") - F.col("n_scored_0")).cast("bigint").alias("n_unscored"),
    )


def lambda_grid(start: float = 0.0, stop: float = 10.0, step: float = 0.25) -> list[float]:
    """Evenly spaced lambdas from ``start`` to ``stop`` inclusive (41 by default)."""
    count = int(round((stop - start) / step)) + 1
    return [start + i * step for i in range(count)]


def lambda_sweep(train: DataFrame, test: DataFrame, films: DataFrame, lambdas: Sequence[float]) -> DataFrame:
    """Test RMSE of the full effects model for each lambda, from one fit of all of
    them and one aggregate over the test rows.

    Returns grid_pos (1-based), lambda, rmse and n_test.
    """
    fit = fit_effects(train, films, lambdas)
    attached = fit.attach(test.select("user_id", "item_id", "rating"))
    agg = attached.agg(
        *rmse_aggregates(F.col("rating"), [fit.prediction(k) for k in range(len(fit.lambdas))])
    ).first()
    rows = []
    for k, lam in enumerate(fit.lambdas):
        n_rows, n_scored, sse = agg["n_rows"], agg[f"n_scored_{k}"], agg[f"sse_{k}"]
        value = (sse / n_scored) ** 0.5 if n_rows and n_scored == n_rows else None
        rows.append((k + 1, lam, value, int(n_rows)))
    return train.sparkSession.createDataFrame(rows, "grid_pos int, lambda double, rmse double, n_test bigint")


def best_setting(errors: DataFrame, order: str = "grid_pos", metric: str = "rmse") -> DataFrame:
    """The row with the lowest non-null error; the first position wins ties."""
    return errors.where(F.col(metric).isNotNull()).orderBy(F.col(metric), F.col(order)).limit(1)
