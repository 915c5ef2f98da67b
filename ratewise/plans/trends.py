"""Residual spline jobs: smooth what the effects model leaves as functions of
release year and rating time, tune the knot counts, compare all five models
and score the final model once on validation rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.time import review_month
from ratewise.operators import effects, splines
from ratewise.operators.splines import TermSpec
from ratewise.operators.splits import coverage_split, nested_split
from ratewise.plans.common import films, new_ratings, rated
from ratewise.plans.modeling import LADDER, known_test_rows
from ratewise.session import leaves_no_tables, materialize

LAMBDA = effects.DEFAULT_LAMBDA
# Knot counts of the final model: release year, rating time.
FINAL_KNOTS = (15, 11)
# Coarse knot grid (release year, rating time); the first count varies fastest.
COARSE_YEAR_KNOTS = (12, 14, 16, 18)
COARSE_TIME_KNOTS = (8, 10, 12)
# Knots of a single smoothed trend curve and the points it is reported at.
TREND_KNOTS = 10
TREND_POINTS = 80

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def residual_rows(
    train: DataFrame, film_rows: DataFrame, lam: float = LAMBDA, fit: effects.EffectFit | None = None, k: int = 0
) -> tuple[effects.EffectFit, DataFrame]:
    """Fit the effects model (or take ``fit`` and its lambda ``k``) and return
    it with the training rows carrying release_year, prediction and residual
    (written out once)."""
    if fit is None:
        fit = effects.fit_effects(train, film_rows, (lam,))
    scored = fit.predict(train.select(*RATING_COLUMNS), k).join(
        film_rows.select("item_id", "release_year"), "item_id", "left"
    )
    rows = scored.select(
        *RATING_COLUMNS,
        "release_year",
        "prediction",
        (F.col("rating") - F.col("prediction")).alias("residual"),
    )
    return fit, materialize(rows, "residuals")


def time_terms(rows: DataFrame, k_year: int, k_time: int, basis: str) -> list[TermSpec]:
    """Spline terms of release year and rating time with quantile knots."""
    return [
        TermSpec("release_year", splines.knots_for(rows, "release_year", k_year), basis),
        TermSpec("ts", splines.knots_for(rows, "ts", k_time), basis),
    ]


def _fit_residual_splines(spark: SparkSession, base_dir: str, basis: str) -> splines.SplineFit:
    _, res = residual_rows(rated(spark, base_dir), films(spark, base_dir))
    terms = time_terms(res, *FINAL_KNOTS, basis)
    return splines.fit_splines(res, "residual", terms)


def spline_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalised cubic regression splines ("cr") of release year and rating
    time fitted jointly to the effects-model residuals: intercept and the
    value of each term at each knot, with smoothing weight and edf."""
    return _fit_residual_splines(spark, base_dir, "cr").table(spark)


def shrinkage_spline_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same joint fit with shrinkage penalties ("cs"), as used by the
    final models: a term with no signal is pulled towards zero."""
    return _fit_residual_splines(spark, base_dir, "cs").table(spark)


# Given splines evaluated by spline_predict: knots and values of the release
# year curve and of the rating-time curve, and the intercept.
GIVEN_INTERCEPT = 0.0
GIVEN_YEAR_KNOTS = (1930.0, 1960.0, 1980.0, 1995.0, 2005.0)
GIVEN_YEAR_VALUES = (0.3, 0.15, 0.05, -0.05, -0.1)
GIVEN_TIME_KNOTS = tuple(
    float(dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc).timestamp()) for y in (1996, 2000, 2004, 2009)
)
GIVEN_TIME_VALUES = (0.1, 0.0, -0.05, 0.0)


def evaluate_given_splines(
    rows: DataFrame,
    intercept: float,
    year_knots,
    year_values,
    time_knots,
    time_values,
) -> DataFrame:
    """f1 of release_year, f2 of ts and their sum with the intercept."""
    f1 = splines.CubicSplineBasis(year_knots).evaluate(F.col("release_year").cast("double"), year_values)
    f2 = splines.CubicSplineBasis(time_knots).evaluate(F.col("ts").cast("double"), time_values)
    return rows.select(
        "user_id",
        "item_id",
        "release_year",
        "ts",
        f1.alias("f1"),
        f2.alias("f2"),
        (F.lit(float(intercept)) + f1 + f2).alias("spline"),
    )


def spline_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Given natural cubic splines of release year and rating time evaluated
    on every rated row."""
    rows = rated(spark, base_dir).join(
        films(spark, base_dir).select("item_id", "release_year"), "item_id", "left"
    )
    return evaluate_given_splines(
        rows, GIVEN_INTERCEPT, GIVEN_YEAR_KNOTS, GIVEN_YEAR_VALUES, GIVEN_TIME_KNOTS, GIVEN_TIME_VALUES
    )


def _with_year(rows: DataFrame, film_rows: DataFrame) -> DataFrame:
    return rows.join(film_rows.select("item_id", "release_year"), "item_id", "left")


def predict_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 5 on the valid new ratings: effects prediction plus the shrunken
    residual splines. A row without a release year gets no year term; a row
    with an unseen user or film stays unscored."""
    film_rows = films(spark, base_dir)
    fit, res = residual_rows(rated(spark, base_dir), film_rows)
    sfit = splines.fit_splines(res, "residual", time_terms(res, *FINAL_KNOTS, "cs"))
    scored = _with_year(fit.predict(new_ratings(spark, base_dir), name="effects_prediction"), film_rows)
    spline = sfit.prediction(null_as_zero=True)
    return scored.select(
        "line_no",
        "rating",
        "effects_prediction",
        spline.alias("spline"),
        (F.col("effects_prediction") + spline).alias("prediction"),
    )


def _score_settings(test: DataFrame, fits: list[splines.SplineFit]) -> list[tuple[float | None, int]]:
    """RMSE of effects prediction plus each spline fit, in one aggregate."""
    scored = splines.with_predictions(test, fits)
    preds = [F.col("prediction") + F.col(f"spline_{i}") for i in range(len(fits))]
    agg = scored.agg(*effects.rmse_aggregates(F.col("rating"), preds)).first()
    out = []
    for i in range(len(fits)):
        n_rows, n_scored, sse = agg["n_rows"], agg[f"n_scored_{i}"], agg[f"sse_{i}"]
        out.append(((sse / n_scored) ** 0.5 if n_rows and n_scored == n_rows else None, int(n_rows)))
    return out


def search_knots(
    res: DataFrame,
    test: DataFrame,
    pairs: list[tuple[int, int]],
    basis: str = "cr",
    year_knots: dict[int, list[float]] | None = None,
    time_knots: dict[int, list[float]] | None = None,
) -> list[tuple[int, int, float | None]]:
    """Test RMSE of each (year knots, time knots) pair: one pass over the
    residuals for the sums of every pair, one pass over the test rows."""
    if year_knots is None:
        year_knots = splines.knots_for_counts(res, "release_year", sorted({a for a, _ in pairs}))
    if time_knots is None:
        time_knots = splines.knots_for_counts(res, "ts", sorted({b for _, b in pairs}))
    settings = [
        [TermSpec("release_year", year_knots[a], basis), TermSpec("ts", time_knots[b], basis)]
        for a, b in pairs
    ]
    stats = splines.power_sums(res, "residual", settings)
    fits = [
        splines.fit_from_sums([s for s in stats if s["setting"] == i], terms)
        for i, terms in enumerate(settings)
    ]
    scores = _score_settings(test, fits)
    return [(a, b, r) for (a, b), (r, _) in zip(pairs, scores)]


@leaves_no_tables
def knot_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Knot counts scored by error on the known new ratings: a coarse grid,
    then the fine grid of the coarse winner plus or minus one."""
    film_rows = films(spark, base_dir)
    fit, res = residual_rows(rated(spark, base_dir), film_rows)
    test = materialize(_with_year(fit.predict(known_test_rows(spark, base_dir)), film_rows), "knot-test")
    coarse = [(a, b) for b in COARSE_TIME_KNOTS for a in COARSE_YEAR_KNOTS]
    # Knots for every count the coarse and fine grids can use, from one exact
    # quantile computation per predictor.
    year_knots = splines.knots_for_counts(
        res, "release_year", range(min(COARSE_YEAR_KNOTS) - 1, max(COARSE_YEAR_KNOTS) + 2)
    )
    time_knots = splines.knots_for_counts(
        res, "ts", range(min(COARSE_TIME_KNOTS) - 1, max(COARSE_TIME_KNOTS) + 2)
    )
    found = search_knots(res, test, coarse, "cr", year_knots, time_knots)
    rows = [("coarse", i + 1, a, b, r) for i, (a, b, r) in enumerate(found)]
    scored = [r for r in rows if r[4] is not None]
    if scored:
        best = min(scored, key=lambda r: (r[4], r[1]))
        fine = [(best[2] + da, best[3] + db) for db in (-1, 0, 1) for da in (-1, 0, 1)]
        found = search_knots(res, test, fine, "cr", year_knots, time_knots)
        rows += [("fine", i + 1, a, b, r) for i, (a, b, r) in enumerate(found)]
    candidates = [r for r in rows if r[4] is not None]
    winner = min(candidates, key=lambda r: (r[4], r[0] != "coarse", r[1])) if candidates else None
    out = [(*r, r is winner) for r in rows]
    return spark.createDataFrame(
        out, "grid string, grid_pos int, k_year int, k_time int, rmse double, chosen boolean"
    )


def smooth_curve(rows: DataFrame, x: str, y: str, what: str, k: int = TREND_KNOTS, points: int = TREND_POINTS) -> DataFrame:
    """A shrinkage-spline smooth of ``y`` on ``x`` reported at evenly spaced
    points from the smallest to the largest ``x``, with a 95% band."""
    spark = rows.sparkSession
    data = rows.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    term = TermSpec("x", splines.knots_for(data, "x", k), "cs")
    fit = splines.fit_splines(data, "y", [term])
    lo, hi = term.knots[0], term.knots[-1]
    grid = spark.range(points).select(
        F.col("id").cast("int").alias("point"),
        (F.lit(lo) + F.col("id") * F.lit((hi - lo) / (points - 1))).alias("x"),
    )
    fitted, half = splines.band_columns(fit, F.col("x"))
    return grid.select(
        F.lit(what).alias("what"),
        "point",
        "x",
        fitted.alias("fit"),
        (fitted - half).alias("lower"),
        (fitted + half).alias("upper"),
    )


@leaves_no_tables
def smooth_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed rating by release year, by rating time and by calendar month
    of rating, and smoothed residual by release year, each with a 95% band."""
    film_rows = films(spark, base_dir)
    train = rated(spark, base_dir)
    _, res = residual_rows(train, film_rows)
    res = res.withColumn("review_month", review_month(F.col("ts")))
    curves = [
        smooth_curve(res, "release_year", "rating", "rating_by_release_year"),
        smooth_curve(res, "ts", "rating", "rating_by_time"),
        smooth_curve(res, "review_month", "rating", "rating_by_month"),
        smooth_curve(res, "release_year", "residual", "residual_by_release_year"),
    ]
    out = curves[0]
    for c in curves[1:]:
        out = out.unionByName(c)
    return out


def ladder_rmse(
    train: DataFrame, test: DataFrame, film_rows: DataFrame, knots=FINAL_KNOTS
) -> tuple[list[float | None], int]:
    """Test RMSE of the five models from one effects fit (lambda 0 and 5),
    one spline fit on the lambda-5 residuals and one scoring pass."""
    fit = effects.fit_effects(train, film_rows, (0.0, LAMBDA))
    _, res = residual_rows(train, film_rows, fit=fit, k=1)
    sfit = splines.fit_splines(res, "residual", time_terms(res, *knots, "cs"))
    attached = _with_year(fit.attach(test.select(*RATING_COLUMNS)), film_rows)
    scored = splines.with_predictions(attached, [sfit])
    preds = [fit.prediction(k, terms) for _, _, k, terms in LADDER]
    preds.append(fit.prediction(1) + F.col("spline_0"))
    agg = scored.agg(*effects.rmse_aggregates(F.col("rating"), preds)).first()
    n_rows = int(agg["n_rows"])
    out = []
    for i in range(len(preds)):
        n_scored, sse = agg[f"n_scored_{i}"], agg[f"sse_{i}"]
        out.append((sse / n_scored) ** 0.5 if n_rows and n_scored == n_rows else None)
    return out, n_rows


@leaves_no_tables
def model_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five models compared by RMSE on the test part of the nested split:
    mean, film, film and user, shrunken effects, and shrunken effects plus
    residual splines."""
    film_rows = films(spark, base_dir)
    parts = materialize(nested_split(rated(spark, base_dir).select(*RATING_COLUMNS)), "nested-split")
    train = parts.where(F.col("split") == "train").drop("split")
    test = parts.where(F.col("split") == "test").drop("split")
    errors, n = ladder_rmse(train, test, film_rows)
    names = [(m, name) for m, name, _, _ in LADDER] + [(5, "regularized_splines")]
    return spark.createDataFrame(
        [(m, name, r, n) for (m, name), r in zip(names, errors)],
        "model int, name string, rmse double, n_test bigint",
    )


@leaves_no_tables
def final_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit lambda-5 effects and the (15, 11) shrinkage splines on all
    training rows of the outer split and score the validation rows once."""
    film_rows = films(spark, base_dir)
    parts = materialize(
        coverage_split(rated(spark, base_dir).select(*RATING_COLUMNS), holdout="validation"), "outer-split"
    )
    train = parts.where(F.col("split") == "train").drop("split")
    validation = parts.where(F.col("split") == "validation").drop("split")
    errors, n = ladder_rmse(train, validation, film_rows)
    r4, r5 = errors[3], errors[4]
    rows = [
        (4, "regularized", r4, n, LAMBDA, None, None),
        (5, "regularized_splines", r5, n, LAMBDA, FINAL_KNOTS[0], FINAL_KNOTS[1]),
    ]
    return spark.createDataFrame(
        rows,
        "model int, name string, rmse double, n_validation bigint, lambda double, k_year int, k_time int",
    )
