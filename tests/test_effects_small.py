"""Effects model on a small hand-computed case (exact fractions)."""

import math
from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from ratewise.operators import effects

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 2.0), (3, 10, 4.5), (3, 30, 2.5), (3, 40, 3.0)]
TEST = [(2, 30, 3.0), (3, 20, 2.0), (1, 40, 4.0)]
FILMS = [(10, "Action|Comedy"), (40, "Action|Comedy"), (20, "Drama"), (30, "Drama")]

EXPECTED = {
    0.0: {
        "item": {10: Fr(1), 20: Fr(-1), 30: Fr(-1, 4), 40: Fr(-1, 2)},
        "user": {1: Fr(7, 12), 2: Fr(-1, 2), 3: Fr(-1, 4)},
        "genres": {"Action|Comedy": Fr(5, 48), "Drama": Fr(-5, 48)},
        "rmse": (0.661438, 0.315495, 0.285399),
    },
    5.0: {
        "item": {10: Fr(3, 8), 20: Fr(-2, 7), 30: Fr(-1, 14), 40: Fr(-1, 12)},
        "user": {1: Fr(83, 448), 2: Fr(-61, 392), 3: Fr(-121, 1344)},
        "genres": {"Action|Comedy": Fr(5045, 28224), "Drama": Fr(-17975, 84672)},
        "rmse": (0.816178, 0.706379, 0.542667),
    },
}


@pytest.fixture(scope="module")
def frames(spark):
    train = spark.createDataFrame(TRAIN, "user_id bigint, item_id bigint, rating double")
    test = spark.createDataFrame(TEST, "user_id bigint, item_id bigint, rating double")
    films = spark.createDataFrame(FILMS, "item_id bigint, genres string")
    return train, test, films


@pytest.mark.parametrize("lam", [0.0, 5.0])
def test_effects_match_exact_fractions(frames, lam):
    train, test, films = frames
    fit = effects.fit_effects(train, films, (lam,))
    assert fit.mu == pytest.approx(3.5)
    exp = EXPECTED[lam]
    got_items = {r["item_id"]: r["b_item"] for r in fit.item_table().collect()}
    got_users = {r["user_id"]: r["b_user"] for r in fit.user_table().collect()}
    got_genres = {r["genres"]: r["b_genres"] for r in fit.genre_table().collect()}
    for got, want in ((got_items, exp["item"]), (got_users, exp["user"]), (got_genres, exp["genres"])):
        assert set(got) == set(want)
        for key, value in want.items():
            assert got[key] == pytest.approx(float(value), abs=1e-12)


def test_several_lambdas_in_one_pass_equal_separate_fits(frames):
    train, test, films = frames
    both = effects.fit_effects(train, films, (0.0, 5.0))
    for k, lam in enumerate((0.0, 5.0)):
        single = effects.fit_effects(train, films, (lam,))
        a = {r["user_id"]: r["b_user"] for r in both.user_table(k).collect()}
        b = {r["user_id"]: r["b_user"] for r in single.user_table().collect()}
        assert a == pytest.approx(b)


@pytest.mark.parametrize("lam", [0.0, 5.0])
def test_test_rmse_by_terms(frames, lam):
    train, test, films = frames
    fit = effects.fit_effects(train, films, (lam,))
    attached = fit.attach(test)
    terms = [("item",), ("item", "user"), ("item", "user", "genres")]
    rows = attached.select(*[fit.prediction(0, t).alias(f"p{i}") for i, t in enumerate(terms)], "rating").collect()
    for i, want in enumerate(EXPECTED[lam]["rmse"]):
        got = math.sqrt(sum((r["rating"] - r[f"p{i}"]) ** 2 for r in rows) / len(rows))
        assert got == pytest.approx(want, abs=1e-6)
    mean_rmse = math.sqrt(sum((r["rating"] - 3.5) ** 2 for r in rows) / len(rows))
    assert mean_rmse == pytest.approx(0.957427, abs=1e-6)


def test_unseen_film_is_unscored_and_rmse_is_null(frames, spark):
    train, _, films = frames
    fit = effects.fit_effects(train, films, (5.0,))
    rows = spark.createDataFrame([(1, 10, 4.0), (1, 99, 3.0)], "user_id bigint, item_id bigint, rating double")
    scored = fit.predict(rows)
    preds = {r["item_id"]: r["prediction"] for r in scored.collect()}
    assert preds[99] is None and preds[10] is not None
    out = effects.rmse_table(scored).first()
    assert out["rmse"] is None
    assert out["n_unscored"] == 1 and out["n_scored"] == 1
    assert out["rmse_scored"] == pytest.approx(abs(4.0 - preds[10]))


def test_null_genres_is_its_own_group(spark):
    train = spark.createDataFrame(
        [(1, 1, 4.0), (2, 1, 5.0), (1, 2, 2.0), (2, 3, 3.0)], "user_id bigint, item_id bigint, rating double"
    )
    films = spark.createDataFrame([(1, "Drama"), (2, None)], "item_id bigint, genres string")
    fit = effects.fit_effects(train, films, (0.0,))
    groups = {r["genres"]: r["n"] for r in fit.genre_table().collect()}
    # film 2 lists no genres and film 3 is not listed: both are the null group
    assert groups == {"Drama": 2, None: 2}
    scored = fit.predict(train).where(F.col("prediction").isNull()).count()
    assert scored == 0


def test_stored_model_round_trip(frames, spark):
    train, test, films = frames
    fit = effects.fit_effects(train, films, (5.0,))
    stored = fit.model_table()
    assert stored.where("term = 'mu'").first()["n"] == len(TRAIN)
    loaded = effects.load_model(stored, films)
    a = {r["user_id"]: r["prediction"] for r in fit.predict(test).collect()}
    b = {r["user_id"]: r["prediction"] for r in loaded.predict(test).collect()}
    assert a == pytest.approx(b)


def test_best_setting_skips_nulls_and_keeps_first_tie(spark):
    errors = spark.createDataFrame([(1, None), (2, 0.8), (3, 0.8)], "grid_pos int, rmse double")
    assert effects.best_setting(errors).first()["grid_pos"] == 2


def test_lambda_grid_has_41_values():
    grid = effects.lambda_grid()
    assert len(grid) == 41 and grid[0] == 0.0 and grid[-1] == 10.0 and grid[1] == 0.25
