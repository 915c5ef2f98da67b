"""Spline basis and fits checked against direct dense NumPy computations."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import splines
from ratewise.operators.splines import CubicSplineBasis, TermSpec
from ratewise.plans import trends


def test_penalty_for_unit_knots():
    basis = CubicSplineBasis([0.0, 1.0, 2.0])
    assert np.allclose(basis.penalty, 1.5 * np.array([[1, -2, 1], [-2, 4, -2], [1, -2, 1]]))


def test_values_and_linear_extrapolation(spark):
    basis = CubicSplineBasis([0.0, 1.0, 2.0])
    xs = [0.5, 1.0, 2.0, 3.0, -1.0]
    got = basis.evaluate_numpy(np.array(xs), [0.0, 1.0, 0.0])
    assert got[:4] == pytest.approx([0.6875, 1.0, 0.0, -1.5])
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "x double")
    col = [r[0] for r in df.select(basis.evaluate(F.col("x"), [0.0, 1.0, 0.0])).collect()]
    assert col[:5] == pytest.approx(list(got))
    assert col[5] is None


def test_rows_are_located_once(spark):
    """The JVM only ever interprets methods of more than 8,000 bytes, as the code of
    a row becomes when it repeats the search for the row's segment."""
    rows = spark.createDataFrame(
        [(1, 1, 1995, 946684800), (1, 2, None, 946684800), (2, 1, 1995, None), (2, 2, None, None)],
        "user_id bigint, item_id bigint, release_year int, ts bigint",
    )
    out = trends.evaluate_given_splines(
        rows,
        0.5,
        trends.GIVEN_YEAR_KNOTS,
        trends.GIVEN_YEAR_VALUES,
        trends.GIVEN_TIME_KNOTS,
        trends.GIVEN_TIME_VALUES,
    )
    codegen = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    code = out._jdf.queryExecution().explainString(codegen)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000
    got = {(r.user_id, r.item_id): (r.f1, r.f2, r.spline) for r in out.collect()}
    assert got[1, 1] == pytest.approx((-0.05, 0.0, 0.45))
    assert got[1, 2] == (None, pytest.approx(0.0), None)
    assert got[2, 1] == (pytest.approx(-0.05), None, None)
    assert got[2, 2] == (None, None, None)


def _natural_spline(knots, values, x):
    """Independent natural cubic spline: solve for second derivatives."""
    t = np.asarray(knots, float)
    y = np.asarray(values, float)
    k = len(t)
    h = np.diff(t)
    a = np.zeros((k, k))
    r = np.zeros(k)
    a[0, 0] = a[-1, -1] = 1.0
    for i in range(1, k - 1):
        a[i, i - 1] = h[i - 1]
        a[i, i] = 2 * (h[i - 1] + h[i])
        a[i, i + 1] = h[i]
        r[i] = 6 * ((y[i + 1] - y[i]) / h[i] - (y[i] - y[i - 1]) / h[i - 1])
    m = np.linalg.solve(a, r)
    out = []
    for xv in x:
        if xv < t[0]:
            slope = (y[1] - y[0]) / h[0] - h[0] * (2 * m[0] + m[1]) / 6
            out.append(y[0] + slope * (xv - t[0]))
        elif xv > t[-1]:
            slope = (y[-1] - y[-2]) / h[-1] + h[-1] * (m[-2] + 2 * m[-1]) / 6
            out.append(y[-1] + slope * (xv - t[-1]))
        else:
            j = min(max(np.searchsorted(t, xv) - 1, 0), k - 2)
            a1 = (t[j + 1] - xv) / h[j]
            b1 = (xv - t[j]) / h[j]
            out.append(a1 * y[j] + b1 * y[j + 1] + ((a1**3 - a1) * m[j] + (b1**3 - b1) * m[j + 1]) * h[j] ** 2 / 6)
    return np.array(out)


def test_matches_independent_natural_spline():
    rng = np.random.default_rng(3)
    knots = np.sort(rng.uniform(0, 100, 7))
    values = rng.normal(size=7)
    x = np.concatenate([rng.uniform(-20, 120, 200), knots])
    got = CubicSplineBasis(knots).evaluate_numpy(x, values)
    assert got == pytest.approx(_natural_spline(knots, values, x), abs=1e-9)


def _dense_design(terms, cols):
    n = len(cols[0])
    parts = [np.ones((n, 1))]
    for term, x in zip(terms, cols):
        k = term.spline.k
        parts.append(np.stack([term.spline.evaluate_numpy(x, np.eye(k)[j]) for j in range(k)], axis=1))
    return np.hstack(parts)


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(11)
    n = 3000
    year = rng.integers(1940, 2009, n).astype(float)
    ts = rng.uniform(8.2e8, 1.23e9, n)
    y = 0.3 * np.sin((year - 1940) / 12) + 0.2 * ((ts - 8.2e8) / 4e8) ** 2 + rng.normal(0, 0.3, n)
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(year, ts, y)]
    df = spark.createDataFrame(rows, "release_year double, ts double, residual double")
    return df, year, ts, y


@pytest.mark.parametrize("basis", ["cr", "cs"])
def test_fit_equals_dense_penalised_least_squares(sample, basis):
    df, year, ts, y = sample
    terms = [
        TermSpec("release_year", splines.knots_for(df, "release_year", 8), basis),
        TermSpec("ts", splines.knots_for(df, "ts", 6), basis),
    ]
    fit = splines.fit_splines(df, "residual", terms)
    x_full = _dense_design(terms, [year, ts])
    tmat = fit.transform
    x = x_full @ tmat
    g = x.T @ x
    assert fit.n == len(y)
    # rebuild the same penalties and solve densely with the chosen weights
    pens = []
    col = 1
    for i, term in enumerate(terms):
        k = term.spline.k
        s = term.spline.penalty if basis == "cr" else splines.shrinkage_penalty(term.spline.penalty)
        z = tmat[1 + sum(t.spline.k for t in terms[:i]) : 1 + sum(t.spline.k for t in terms[: i + 1]), col : col + k - 1]
        sz = z.T @ s @ z
        block = g[col : col + k - 1, col : col + k - 1]
        full = np.zeros_like(g)
        full[col : col + k - 1, col : col + k - 1] = sz * np.linalg.norm(block) / np.linalg.norm(sz)
        pens.append(full)
        col += k - 1
    a = g + sum(lam * p for lam, p in zip(fit.smoothing, pens))
    beta = np.linalg.solve(a, x.T @ y)
    dense_pred = x @ beta
    got = np.array(
        [r[0] for r in df.select(fit.prediction()).collect()]
    )
    assert got == pytest.approx(dense_pred, abs=1e-6)
    # each term sums to zero over the fitted rows
    for i, (term, xv) in enumerate(zip(terms, [year, ts])):
        assert abs(term.spline.evaluate_numpy(xv, fit.values[i]).sum()) < 1e-6 * len(y)


def test_cr_recovers_a_straight_line(spark):
    x = np.linspace(0, 50, 400)
    df = spark.createDataFrame([(float(a), float(2 * a + 1)) for a in x], "x double, y double")
    term = TermSpec("x", splines.knots_for(df, "x", 7), "cr")
    fit = splines.fit_splines(df, "y", [term])
    pred = np.array([r[0] for r in df.select(fit.prediction()).collect()])
    assert pred == pytest.approx(2 * x + 1, abs=1e-6)


def test_heavy_shrinkage_flattens_a_term(sample):
    df, *_ = sample
    terms = [TermSpec("release_year", splines.knots_for(df, "release_year", 8), "cs")]
    fit = splines.fit_splines(df, "residual", terms, lambdas=[1e12])
    assert np.max(np.abs(fit.values[0])) < 1e-6


def test_several_settings_in_one_pass_equal_single_fits(sample):
    df, *_ = sample
    settings = [
        [TermSpec("release_year", splines.knots_for(df, "release_year", k1), "cr"), TermSpec("ts", splines.knots_for(df, "ts", k2), "cr")]
        for k1, k2 in ((5, 4), (7, 6))
    ]
    stats = splines.power_sums(df, "residual", settings)
    for i, terms in enumerate(settings):
        joint = splines.fit_from_sums([s for s in stats if s["setting"] == i], terms, lambdas=[1.0, 1.0])
        single = splines.fit_splines(df, "residual", terms, lambdas=[1.0, 1.0])
        assert joint.intercept == pytest.approx(single.intercept)
        assert np.allclose(joint.values[0], single.values[0])


def test_band_matches_dense_covariance(sample, spark):
    df, year, _, y = sample
    term = TermSpec("release_year", splines.knots_for(df, "release_year", 6), "cs")
    fit = splines.fit_splines(df, "residual", [term])
    grid = spark.createDataFrame([(1950.5,), (1999.0,)], "x double")
    fitted, half = splines.band_columns(fit, F.col("x"))
    got = grid.select(fitted.alias("f"), half.alias("h")).collect()
    x_full = _dense_design([term], [np.array([1950.5, 1999.0])])
    rows = x_full @ fit.transform
    se = np.sqrt(np.einsum("ij,jk,ik->i", rows, fit.covariance, rows))
    assert [r.h for r in got] == pytest.approx(list(1.959963984540054 * se), rel=1e-6)
    assert [r.f for r in got] == pytest.approx(list(rows @ np.linalg.pinv(fit.transform) @ np.concatenate([[fit.intercept], fit.values[0]])), abs=1e-8)


def _gram_of(stats, terms):
    g, xy, yy, n = splines._gram(stats, terms)
    return g, xy, yy, n


@pytest.mark.parametrize("max_cells", [100_000, 10], ids=["union-grid", "per-setting"])
def test_shared_pass_sums_equal_separate_passes(spark, monkeypatch, max_cells):
    """Sums of several settings from one pass over union-knot segments equal
    those of a separate pass per setting, including rows outside the knots,
    rows on knots, null predictors and a one-term setting."""
    monkeypatch.setattr(splines, "MAX_UNION_CELLS", max_cells)
    rng = np.random.default_rng(11)
    x1 = rng.uniform(-5, 105, 600)
    x2 = rng.uniform(10, 90, 600)
    x1[:20] = 30.0
    x2[20:40] = 50.0
    y = np.sin(x1 / 15) + 0.01 * x2 + rng.normal(0, 0.1, 600)
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)]
    rows += [(None, 40.0, 1.0), (20.0, None, 2.0), (25.0, 35.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    settings = [
        [TermSpec("a", [0.0, 30.0, 60.0, 100.0]), TermSpec("b", [20.0, 50.0, 80.0])],
        [TermSpec("a", [10.0, 30.0, 45.0, 70.0, 90.0]), TermSpec("b", [15.0, 40.0, 50.0, 85.0])],
        [TermSpec("a", [5.0, 50.0, 95.0])],
    ]
    shared = splines.power_sums(df, "y", settings)
    for i, terms in enumerate(settings):
        alone = splines.power_sums(df, "y", [terms])
        g1, xy1, yy1, n1 = _gram_of([s for s in shared if s["setting"] == i], terms)
        g2, xy2, yy2, n2 = _gram_of(alone, terms)
        assert n1 == n2
        assert yy1 == pytest.approx(yy2)
        assert np.allclose(g1, g2, rtol=1e-9, atol=1e-7)
        assert np.allclose(xy1, xy2, rtol=1e-9, atol=1e-7)
