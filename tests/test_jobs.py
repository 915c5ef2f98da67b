"""Jobs without fixed rows, checked against brute-force pandas versions,
exact round trips and their own laws on the smallest data folder."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ratewise.operators import splits
from ratewise.plans import ingest, modeling, profiling, trends
from ratewise.plans.common import films, rated
from ratewise.sources import snapshot

BASE = "sf0.001"


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_snapshot_round_trip(spark):
    base = data_dir(BASE)
    path = ingest.build_snapshot_table(spark, base)
    every = snapshot.read_snapshot(spark, path)
    parts = {s: snapshot.read_snapshot(spark, path, s).count() for s in ("train", "validation", "nope")}
    assert parts["nope"] == 0
    assert parts["train"] + parts["validation"] == every.count() == rated(spark, base).count()
    assert [f.dataType.simpleString() for f in every.schema.fields] == [
        "bigint", "bigint", "double", "bigint", "string", "string", "int", "int", "int", "string",
    ]
    val = snapshot.read_snapshot(spark, path, "validation")
    train = snapshot.read_snapshot(spark, path, "train")
    for key in ("user_id", "item_id"):
        assert val.join(train.select(key).distinct(), key, "left_anti").count() == 0
    again = snapshot.read_snapshot(spark, path, "validation")
    assert sorted(map(tuple, val.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_approximate_profiles_are_close(spark):
    base = data_dir("sf0.01")
    exact = profiling.distinct_counts(spark, base).first()
    approx = {r.what: r.estimate for r in profiling.approx_distinct_counts(spark, base).collect()}
    genres_non_null = (
        profiling._film_totals(spark, base).where(F.col("genres").isNotNull()).select("genres").distinct().count()
    )
    assert approx["user_id"] == pytest.approx(exact.n_users, rel=0.05)
    assert approx["item_id"] == pytest.approx(exact.n_items, rel=0.05)
    assert approx["genres"] == pytest.approx(genres_non_null, rel=0.05)
    exact_q = {r.what: r for r in profiling.activity_summary(spark, base).collect()}
    for r in profiling.approx_activity_quartiles(spark, base).collect():
        e = exact_q[r.what]
        for name in ("q1", "median", "q3"):
            assert getattr(r, name) == pytest.approx(getattr(e, name), rel=0.05)


def _pandas_effects(train, test, genres_of, lam):
    mu = train.rating.mean()
    t = train.assign(genres=train.item_id.map(genres_of))
    gi = t.groupby("item_id").rating
    b_i = (gi.sum() - gi.count() * mu) / (gi.count() + lam)
    t["b_i"] = t.item_id.map(b_i)
    gu = t.groupby("user_id")
    b_u = (gu.rating.sum() - gu.size() * mu - gu.b_i.sum()) / (gu.size() + lam)
    t["b_u"] = t.user_id.map(b_u)
    t["r"] = t.rating - mu - t.b_i - t.b_u
    gg = t.groupby(t.genres.fillna("\0null"))
    b_g = gg.r.sum() / (gg.size() + lam)
    s = test.copy()
    s["b_i"] = s.item_id.map(b_i)
    s["b_u"] = s.user_id.map(b_u)
    s["b_g"] = s.item_id.map(genres_of).fillna("\0null").map(b_g)
    return mu, s


def test_model_ladder_matches_pandas(spark):
    base = data_dir(BASE)
    parts = _pdf(splits.nested_split(rated(spark, base).select("user_id", "item_id", "rating", "ts")))
    train = parts[parts.split == "train"]
    test = parts[parts.split == "test"]
    genres_of = {r.item_id: r.genres for r in films(spark, base).collect()}
    mu, s0 = _pandas_effects(train, test, genres_of, 0.0)
    _, s5 = _pandas_effects(train, test, genres_of, 5.0)
    want = [
        math.sqrt(((s0.rating - mu) ** 2).mean()),
        math.sqrt(((s0.rating - mu - s0.b_i) ** 2).mean()),
        math.sqrt(((s0.rating - mu - s0.b_i - s0.b_u) ** 2).mean()),
        math.sqrt(((s5.rating - mu - s5.b_i - s5.b_u - s5.b_g) ** 2).mean()),
    ]
    got = {r.model: r for r in trends.model_ladder(spark, base).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    for m, w in enumerate(want, start=1):
        assert got[m].rmse == pytest.approx(w, abs=1e-9)
        assert got[m].n_test == len(test)
    assert got[5].rmse is not None and got[5].rmse < got[1].rmse


def test_predict_full_adds_the_spline_to_the_effects_prediction(spark):
    base = data_dir(BASE)
    full = {r.line_no: r for r in trends.predict_full(spark, base).collect()}
    eff = {r.line_no: r.prediction for r in modeling.predict_effects(spark, base).collect()}
    assert set(full) == set(eff)
    for k, r in full.items():
        if eff[k] is None:
            assert r.prediction is None
        else:
            assert r.effects_prediction == pytest.approx(eff[k])
            assert r.prediction == pytest.approx(eff[k] + r.spline)


def test_knot_search_grids_and_choice(spark):
    rows = _pdf(trends.knot_search(spark, data_dir(BASE)))
    coarse = rows[rows.grid == "coarse"]
    fine = rows[rows.grid == "fine"]
    assert list(zip(coarse.k_year, coarse.k_time))[:5] == [(12, 8), (14, 8), (16, 8), (18, 8), (12, 10)]
    assert len(coarse) == 12 and len(fine) == 9
    best = coarse.sort_values(["rmse", "grid_pos"]).iloc[0]
    assert set(fine.k_year) == {best.k_year - 1, best.k_year, best.k_year + 1}
    assert rows.chosen.sum() == 1
    assert rows[rows.chosen].rmse.iloc[0] == pytest.approx(rows.rmse.min())


def test_smooth_trend_curves(spark):
    rows = _pdf(trends.smooth_trend(spark, data_dir(BASE)))
    assert sorted(rows.what.unique()) == [
        "rating_by_month", "rating_by_release_year", "rating_by_time", "residual_by_release_year",
    ]
    assert (rows.groupby("what").size() == trends.TREND_POINTS).all()
    assert (rows.lower <= rows.fit + 1e-12).all() and (rows.fit <= rows.upper + 1e-12).all()
    month = rows[rows.what == "rating_by_month"]
    assert month.x.min() == 1.0 and month.x.max() == 12.0


def test_spline_predict_job_matches_numpy(spark):
    base = data_dir(BASE)
    from ratewise.operators.splines import CubicSplineBasis

    rows = _pdf(trends.spline_predict(spark, base))
    f1 = CubicSplineBasis(trends.GIVEN_YEAR_KNOTS).evaluate_numpy(
        rows.release_year.fillna(0).astype(float).to_numpy(), trends.GIVEN_YEAR_VALUES
    )
    f2 = CubicSplineBasis(trends.GIVEN_TIME_KNOTS).evaluate_numpy(
        rows.ts.fillna(0).astype(float).to_numpy(), trends.GIVEN_TIME_VALUES
    )
    has_year = rows.release_year.notna().to_numpy()
    has_ts = rows.ts.notna().to_numpy()
    assert np.allclose(rows.f1.to_numpy(dtype=float)[has_year], f1[has_year])
    assert np.allclose(rows.f2.to_numpy(dtype=float)[has_ts], f2[has_ts])
    assert rows.f1[~has_year].isna().all() and rows.f2[~has_ts].isna().all()
    assert rows.spline[~(has_year & has_ts)].isna().all()


def test_final_evaluation_rows(spark):
    rows = {r.model: r for r in trends.final_evaluation(spark, data_dir(BASE)).collect()}
    assert sorted(rows) == [4, 5]
    assert rows[5].k_year == 15 and rows[5].k_time == 11 and rows[4].n_validation > 0
