"""Penalised cubic regression splines fitted from aggregated sums.

A term ``f(x)`` is the natural cubic spline through its values ``beta`` at
``k`` knots ``t``: cubic between knots, with zero second derivative at the end
knots and straight beyond them. With ``h[j] = t[j+1] - t[j]`` and
``u = (x - t[j]) / h[j]`` on interval ``j``::

    f(x) = (1-u) beta[j] + u beta[j+1]
           + h[j]^2/6 * (((1-u)^3 - (1-u)) delta[j] + (u^3 - u) delta[j+1])

where the second derivatives are ``delta = F beta`` (zero at both ends,
``B^-1 D beta`` inside) and the wiggliness penalty is ``beta' D' B^-1 D beta``
(Wood 2017, section 5.3.1).

On every segment (left of the knots, each interval, right of the knots) a
term is a cubic polynomial in ``u`` whose four coefficients are linear in
``beta``. So ``X'X``, ``X'y`` and ``y'y`` of a model with an intercept and up
to two terms follow from 30 power sums per pair of segments; Spark computes
them in one grouped aggregate with at most (k1 + 1)(k2 + 1) groups, whatever
the number of rows. The driver then solves the small penalised least-squares
problem, choosing each term's smoothing weight by generalised cross
validation (Craven and Wahba 1979). Each term is constrained to sum to zero
over the fitted rows. The ``"cs"`` variant also penalises the straight-line
part of a term, so a whole term can shrink to zero (Marra and Wood 2011).

Predictions are plain column expressions with literal coefficients, so
scoring stays inside Spark's generated code.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.quantiles import exact_quantiles
from ratewise.session import ROWS_PER_TASK, deal

# Factors applied to the smallest positive penalty eigenvalue to penalise the
# two straight-line directions of a "cs" term.
SHRINK_FACTORS = (0.1, 0.01)
# Most segment pairs of the union of several settings' knots whose sums are
# fetched to the driver; beyond it each setting is summed on its own.
MAX_UNION_CELLS = 100_000
# Search range of log10 smoothing weights (after penalty normalisation).
LOG_LAMBDA_RANGE = (-9.0, 9.0)


def _sql_double(v: float) -> str:
    """Exact SQL text of a double (``repr`` round-trips)."""
    v = float(v)
    if math.isfinite(v):
        return f"{v!r}D"
    return f"CAST('{v}' AS DOUBLE)"


def _sql_array(values: Sequence[float]) -> str:
    return "array(" + ", ".join(_sql_double(v) for v in values) + ")"


def _sql_name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def double_array(values: Sequence[float]) -> Column:
    """A literal array of doubles, built as one expression rather than one
    literal column per element (each of which is a call into the JVM)."""
    return F.expr(_sql_array(values))


class CubicSplineBasis:
    """Segment polynomials and penalty of a cubic regression spline."""

    def __init__(self, knots: Sequence[float]):
        t = np.asarray([float(x) for x in knots])
        if t.size < 3 or np.any(np.diff(t) <= 0):
            raise ValueError("need at least 3 strictly increasing knots")
        k = t.size
        h = np.diff(t)
        d = np.zeros((k - 2, k))
        b = np.zeros((k - 2, k - 2))
        for i in range(k - 2):
            d[i, i] = 1.0 / h[i]
            d[i, i + 1] = -1.0 / h[i] - 1.0 / h[i + 1]
            d[i, i + 2] = 1.0 / h[i + 1]
            b[i, i] = (h[i] + h[i + 1]) / 3.0
            if i < k - 3:
                b[i, i + 1] = b[i + 1, i] = h[i + 1] / 6.0
        binv_d = np.linalg.solve(b, d)
        second = np.zeros((k, k))
        second[1 : k - 1] = binv_d
        self.knots = t
        self.h = h
        self.k = k
        self.penalty = d.T @ binv_d
        self.segments = self._segments(second)

    def _interval(self, j: int, second: np.ndarray) -> np.ndarray:
        k, hh = self.k, self.h[j] ** 2 / 6.0
        e = np.eye(k)
        a = np.zeros((4, k))
        a[0] = e[j]
        a[1] = -e[j] + e[j + 1] + hh * (-2.0 * second[j] - second[j + 1])
        a[2] = hh * 3.0 * second[j]
        a[3] = hh * (-second[j] + second[j + 1])
        return a

    def _segments(self, second: np.ndarray) -> np.ndarray:
        """(k + 1, 4, k): coefficient maps of u^0..u^3 for the left
        extrapolation, each interval, and the right extrapolation."""
        inner = [self._interval(j, second) for j in range(self.k - 1)]
        left = inner[0].copy()
        left[2:] = 0.0
        last = inner[-1]
        right = np.zeros_like(last)
        right[0] = last[0] - last[2] - 2.0 * last[3]
        right[1] = last[1] + 2.0 * last[2] + 3.0 * last[3]
        return np.stack([left, *inner, right])

    def segment_of(self, x: Column) -> Column:
        """Segment number: 0 left of the knots, j + 1 on [t_j, t_j+1], k right."""
        t = self.knots
        expr = F.when(x < F.lit(t[0]), F.lit(0))
        for j in range(self.k - 1):
            expr = expr.when(x <= F.lit(t[j + 1]), F.lit(j + 1))
        return expr.otherwise(F.lit(self.k))

    def _lookup(self, values: Sequence[float], index: Column) -> Column:
        """``values[index]`` (0-based) from a literal array."""
        return F.element_at(double_array(values), index + 1)

    def local_u(self, x: Column, seg: Column | None = None) -> Column:
        """Position within the segment's interval, (x - t_j) / h_j."""
        seg = self.segment_of(x) if seg is None else seg
        base = F.greatest(F.least(seg - 1, F.lit(self.k - 2)), F.lit(0))
        return (x - self._lookup(self.knots[:-1], base)) / self._lookup(self.h, base)

    def segment_sql(self, x: str) -> str:
        """:meth:`segment_of` as SQL text over the expression ``x``."""
        t = self.knots
        parts = [f"WHEN {x} < {_sql_double(t[0])} THEN 0"]
        parts += [f"WHEN {x} <= {_sql_double(t[j + 1])} THEN {j + 1}" for j in range(self.k - 1)]
        return "CASE " + " ".join(parts) + f" ELSE {self.k} END"

    def local_u_sql(self, x: str, seg: str) -> str:
        """:meth:`local_u` as SQL text, from the segment expression ``seg``."""
        index = f"greatest(least({seg} - 1, {self.k - 2}), 0) + 1"
        start = f"element_at({_sql_array(self.knots[:-1])}, {index})"
        width = f"element_at({_sql_array(self.h)}, {index})"
        return f"(({x} - {start}) / {width})"

    def evaluate_at_sql(self, seg: str, u: str, beta: Sequence[float]) -> str:
        """:meth:`evaluate_at` as SQL text."""
        coef = self.polynomials(np.asarray(beta, dtype=float))
        c = [f"element_at({_sql_array(coef[:, m])}, {seg} + 1)" for m in range(4)]
        return f"({c[0]} + {u} * ({c[1]} + {u} * ({c[2]} + {u} * {c[3]})))"

    def polynomials(self, beta: np.ndarray) -> np.ndarray:
        """(k + 1, 4) coefficients of u^0..u^3 per segment for values ``beta``."""
        return self.segments @ beta

    def evaluate_at(self, seg: Column, u: Column, beta: Sequence[float]) -> Column:
        """The spline from a precomputed segment and position."""
        coef = self.polynomials(np.asarray(beta, dtype=float))
        c = [self._lookup(coef[:, m], seg) for m in range(4)]
        return c[0] + u * (c[1] + u * (c[2] + u * c[3]))

    def evaluate(self, x: Column, beta: Sequence[float]) -> Column:
        """The spline with knot values ``beta`` as a column expression of ``x``
        (null where ``x`` is null).

        A null ``x`` has a null position, so no condition is needed around the
        polynomial. Inside one, Spark would locate ``x`` anew wherever the
        polynomial uses its segment or position, not once per row.
        """
        seg = self.segment_of(x)
        return self.evaluate_at(seg, self.local_u(x, seg), beta)

    def evaluate_numpy(self, x: np.ndarray, beta: Sequence[float]) -> np.ndarray:
        """The same spline evaluated with NumPy (for checks and small grids)."""
        x = np.asarray(x, dtype=float)
        coef = self.polynomials(np.asarray(beta, dtype=float))
        t, h = self.knots, self.h
        seg = np.searchsorted(t, x, side="left")
        seg = np.where(x < t[0], 0, np.where(x > t[-1], self.k, np.maximum(seg, 1)))
        base = np.clip(seg - 1, 0, self.k - 2)
        u = (x - t[base]) / h[base]
        c = coef[seg]
        return c[:, 0] + u * (c[:, 1] + u * (c[:, 2] + u * c[:, 3]))


def shrinkage_penalty(penalty: np.ndarray) -> np.ndarray:
    """Penalty whose two zero eigenvalues (straight lines) are replaced by
    small multiples of the smallest positive one."""
    vals, vecs = np.linalg.eigh(penalty)
    order = np.argsort(vals)
    vals = vals[order].copy()
    vecs = vecs[:, order]
    positive = vals[vals > vals.max() * 1e-10]
    smallest = positive.min()
    for i, factor in enumerate(SHRINK_FACTORS):
        vals[i] = smallest * factor
    return (vecs * vals) @ vecs.T


def knots_for(df: DataFrame, column: str, k: int) -> list[float]:
    """``k`` knots at evenly spaced quantiles of the distinct values of
    ``column`` (fewer if there are fewer distinct values)."""
    return knots_for_counts(df, column, [k])[k]


def knots_for_counts(df: DataFrame, column: str, counts: Sequence[int]) -> dict[int, list[float]]:
    """Knots for several knot counts from one exact quantile computation."""
    probs = sorted({i / (k - 1) for k in counts for i in range(k)})
    # Values that rarely repeat would fill the memory of the tasks that read them.
    values = df.select(column).where(F.col(column).isNotNull())
    size = values.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct(column).alias("different")).first()
    if size["different"] > ROWS_PER_TASK:
        values = deal(values, size["n"], column)
    qs = exact_quantiles(values, column, probs, distinct_values=True)
    if qs[0] is None:
        raise ValueError(f"no values of {column} to place knots on")
    at = dict(zip(probs, qs))
    return {k: sorted(set(float(at[i / (k - 1)]) for i in range(k))) for k in counts}


def _power_columns(two_terms: bool) -> list[Column]:
    """Powers and products of the positions u, v and the response y, built by
    repeated multiplication."""
    u = [F.lit(1.0), F.col("_u")]
    v = [F.lit(1.0), F.col("_v")]
    for a in range(2, 7):
        u.append(u[-1] * F.col("_u"))
        v.append(v[-1] * F.col("_v"))
    y = F.col("_y")
    cols = [u[a].alias(f"u{a}") for a in range(1, 7)]
    cols += [y.alias("y"), (y * y).alias("yy")]
    cols += [(y * u[a]).alias(f"yu{a}") for a in range(1, 4)]
    if two_terms:
        cols += [v[b].alias(f"v{b}") for b in range(1, 7)]
        cols += [(y * v[b]).alias(f"yv{b}") for b in range(1, 4)]
        cols += [(u[a] * v[b]).alias(f"u{a}v{b}") for a in range(1, 4) for b in range(1, 4)]
    return cols


@dataclass
class TermSpec:
    """One smooth term: the predictor column, its knots and its basis type."""

    column: str
    knots: list[float]
    basis: str = "cr"

    def __post_init__(self) -> None:
        if self.basis not in ("cr", "cs"):
            raise ValueError("basis must be 'cr' or 'cs'")
        self.spline = CubicSplineBasis(self.knots)


def with_positions(df: DataFrame, terms: Sequence[TermSpec]) -> tuple[DataFrame, dict]:
    """Add segment and position columns once per distinct (column, knots);
    returns the frame and a map from (column, knots) to the column names.

    The expressions are written as SQL text and added in two selections, so
    building the frame costs a few calls into the JVM however many knots
    and terms there are."""
    names: dict[tuple, tuple[str, str]] = {}
    segs, positions = [], []
    for term in terms:
        key = (term.column, tuple(term.knots))
        if key in names:
            continue
        i = len(names)
        x = f"CAST({_sql_name(term.column)} AS DOUBLE)"
        names[key] = (f"_seg{i}", f"_pos{i}")
        segs.append(f"{term.spline.segment_sql(x)} AS _seg{i}")
        positions.append(f"{term.spline.local_u_sql(x, f'_seg{i}')} AS _pos{i}")
    if not names:
        return df, names
    return df.selectExpr("*", *segs).selectExpr("*", *positions), names


def power_sums(
    df: DataFrame, response: str, settings: Sequence[Sequence[TermSpec]]
) -> list[dict]:
    """Power sums per setting and segment pair.

    Settings on the same predictor columns share one pass over ``df``: the
    rows are grouped by the segments of the union of all their knots, and
    every setting's sums follow from those on the driver (see
    :func:`_coarsen`). The grouped table has at most (union knots + 1) rows
    per term and pair of segments, whatever the number of rows or settings.
    Rows with a null response or predictor are left out of a setting.
    """
    settings = [list(terms) for terms in settings]
    if len(settings) == 1:
        return _direct_sums(df, response, settings)
    by_columns: dict[tuple[str, ...], list[int]] = {}
    for i, terms in enumerate(settings):
        by_columns.setdefault(tuple(t.column for t in terms), []).append(i)
    out: list[dict] = []
    for columns, members in by_columns.items():
        union = [
            TermSpec(column, sorted({float(x) for i in members for x in settings[i][j].knots}))
            for j, column in enumerate(columns)
        ]
        cells = math.prod(t.spline.k + 1 for t in union)
        if cells > MAX_UNION_CELLS:
            # Too many unrelated knots to fetch the union grid: one record
            # per row and setting instead, still a single pass.
            sums = _direct_sums(df, response, [settings[i] for i in members])
            for rec in sums:
                rec["setting"] = members[rec["setting"]]
            out += sums
            continue
        fine = _direct_sums(df, response, [union])
        for i in members:
            out += _coarsen(fine, union, settings[i], i)
    return out


def _direct_sums(df: DataFrame, response: str, settings: Sequence[Sequence[TermSpec]]) -> list[dict]:
    """Power sums from one pass over ``df``, one record per row and setting.

    Each row is expanded, inside its task, into one (setting, segments,
    positions) record per setting; the grouped aggregate combines them
    map-side, so only a few rows per setting and segment pair are shuffled.
    """
    two = max(len(s) for s in settings) == 2
    cols = sorted({t.column for s in settings for t in s} | {response})
    placed, names = with_positions(df.select(*cols), [t for s in settings for t in s])
    records = []
    for i, terms in enumerate(settings):
        ok = F.col(response).isNotNull()
        for term in terms:
            ok = ok & F.col(term.column).isNotNull()
        s1, u1 = names[(terms[0].column, tuple(terms[0].knots))]
        rec = [F.lit(i).alias("setting"), F.col(s1).alias("s1"), F.col(u1).alias("_u")]
        if len(terms) == 2:
            s2, u2 = names[(terms[1].column, tuple(terms[1].knots))]
            rec += [F.col(s2).alias("s2"), F.col(u2).alias("_v")]
        else:
            rec += [F.lit(0).alias("s2"), F.lit(0.0).alias("_v")]
        records.append(F.when(ok, F.struct(*rec)))
    exploded = (
        placed.select(F.col(response).cast("double").alias("_y"), F.explode(F.array(*records)).alias("r"))
        .where(F.col("r").isNotNull())
        .select("_y", "r.*")
    )
    powers = exploded.select("setting", "s1", "s2", *_power_columns(two))
    value_cols = [c for c in powers.columns if c not in ("setting", "s1", "s2")]
    sums = powers.groupBy("setting", "s1", "s2").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in value_cols]
    )
    return [r.asDict() for r in sums.collect()]


def _segment_numpy(t: np.ndarray, x: float) -> int:
    """Segment of ``x`` under the rule of :meth:`CubicSplineBasis.segment_of`."""
    if x < t[0]:
        return 0
    if x > t[-1]:
        return int(t.size)
    return max(int(np.searchsorted(t, x, side="left")), 1)


def _segment_maps(fine: CubicSplineBasis, coarse: CubicSplineBasis) -> tuple[np.ndarray, np.ndarray]:
    """For each segment of the ``fine`` knots (a superset of the ``coarse``
    ones): the coarse segment holding it and the (7, 7) matrix taking power
    sums of the fine position ``w`` to those of the coarse position
    ``u = alpha + beta w``, i.e. ``sum u^a = sum_i C(a, i) alpha^(a-i) beta^i sum w^i``."""
    t, k = fine.knots, fine.k
    segs, mats = [], []
    for b in range(k + 1):
        if b == 0:
            x = t[0] - 1.0
        elif b == k:
            x = t[-1] + 1.0
        else:
            x = 0.5 * (t[b - 1] + t[b])
        sc = _segment_numpy(coarse.knots, x)
        fb = min(max(b - 1, 0), k - 2)
        cb = min(max(sc - 1, 0), coarse.k - 2)
        alpha = (t[fb] - coarse.knots[cb]) / coarse.h[cb]
        beta = fine.h[fb] / coarse.h[cb]
        a = np.zeros((7, 7))
        for p in range(7):
            for i in range(p + 1):
                a[p, i] = math.comb(p, i) * alpha ** (p - i) * beta**i
        segs.append(sc)
        mats.append(a)
    return np.asarray(segs), np.stack(mats)


def _coarsen(fine: list[dict], union: list[TermSpec], terms: list[TermSpec], setting: int) -> list[dict]:
    """Sums of one setting from the sums grouped by segments of the union
    knots. Each union segment lies inside one segment of the setting (the
    setting's knots are among the union's), where the setting's position is
    an affine function of the union's; the spline basis is continuous, so a
    row on a shared knot gives the same sums from either side."""
    if not fine:
        return []
    two = len(terms) == 2
    g = len(fine)

    def get(name: str) -> np.ndarray:
        return np.array([float(r.get(name) or 0.0) for r in fine])

    n = get("n")
    m1 = np.stack([n] + [get(f"u{a}") for a in range(1, 7)], axis=1)
    y1 = np.stack([get("y")] + [get(f"yu{a}") for a in range(1, 4)], axis=1)
    seg1, map1 = _segment_maps(union[0].spline, terms[0].spline)
    f1 = np.array([int(r["s1"]) for r in fine])
    a1 = map1[f1]
    c1 = seg1[f1]
    p1 = np.einsum("gai,gi->ga", a1, m1)
    q1 = np.einsum("gai,gi->ga", a1[:, :4, :4], y1)
    if two:
        m2 = np.stack([n] + [get(f"v{b}") for b in range(1, 7)], axis=1)
        y2 = np.stack([get("y")] + [get(f"yv{b}") for b in range(1, 4)], axis=1)
        m12 = np.zeros((g, 4, 4))
        m12[:, :, 0] = m1[:, :4]
        m12[:, 0, :] = m2[:, :4]
        for a in range(1, 4):
            for b in range(1, 4):
                m12[:, a, b] = get(f"u{a}v{b}")
        seg2, map2 = _segment_maps(union[1].spline, terms[1].spline)
        f2 = np.array([int(r["s2"]) for r in fine])
        a2 = map2[f2]
        c2 = seg2[f2]
        p2 = np.einsum("gai,gi->ga", a2, m2)
        q2 = np.einsum("gai,gi->ga", a2[:, :4, :4], y2)
        p12 = np.einsum("gai,gij,gbj->gab", a1[:, :4, :4], m12, a2[:, :4, :4])
    else:
        c2 = np.zeros(g, dtype=int)
    pairs, inverse = np.unique(np.stack([c1, c2], axis=1), axis=0, return_inverse=True)
    inverse = inverse.reshape(-1)

    def total(values: np.ndarray) -> np.ndarray:
        acc = np.zeros((len(pairs),) + values.shape[1:])
        np.add.at(acc, inverse, values)
        return acc

    t_n, t_yy, t_p1, t_q1 = total(n), total(get("yy")), total(p1), total(q1)
    if two:
        t_p2, t_q2, t_p12 = total(p2), total(q2), total(p12)
    out = []
    for j, (s1, s2) in enumerate(pairs):
        rec = {"setting": setting, "s1": int(s1), "s2": int(s2), "n": int(round(t_n[j])), "yy": t_yy[j], "y": t_q1[j, 0]}
        rec.update({f"u{a}": t_p1[j, a] for a in range(1, 7)})
        rec.update({f"yu{a}": t_q1[j, a] for a in range(1, 4)})
        if two:
            rec.update({f"v{b}": t_p2[j, b] for b in range(1, 7)})
            rec.update({f"yv{b}": t_q2[j, b] for b in range(1, 4)})
            rec.update({f"u{a}v{b}": t_p12[j, a, b] for a in range(1, 4) for b in range(1, 4)})
        out.append(rec)
    return out


def with_predictions(df: DataFrame, fits: Sequence["SplineFit"], prefix: str = "spline_", null_as_zero: bool = True) -> DataFrame:
    """Add one column per fit with its prediction, locating each distinct
    set of knots once per row."""
    placed, names = with_positions(df, [t for f in fits for t in f.terms])
    out = []
    for i, fit in enumerate(fits):
        total = _sql_double(fit.intercept)
        for term, values in zip(fit.terms, fit.values):
            seg, pos = names[(term.column, tuple(term.knots))]
            f = f"CASE WHEN {_sql_name(term.column)} IS NOT NULL THEN {term.spline.evaluate_at_sql(seg, pos, values)} END"
            total += f" + coalesce({f}, 0.0D)" if null_as_zero else f" + {f}"
        out.append(f"{total} AS {_sql_name(prefix + str(i))}")
    helper = [c for pair in names.values() for c in pair]
    return placed.selectExpr("*", *out).drop(*helper)


@dataclass
class SplineFit:
    """A fitted additive spline model ``intercept + sum of terms``."""

    terms: list[TermSpec]
    intercept: float
    values: list[np.ndarray]
    smoothing: list[float]
    edf: list[float]
    gcv: float
    rss: float
    n: int
    covariance: np.ndarray = field(repr=False)
    transform: np.ndarray = field(repr=False)

    def term_column(self, i: int, null_as_zero: bool = False) -> Column:
        term = self.terms[i]
        f = term.spline.evaluate(F.col(term.column).cast("double"), self.values[i])
        return F.coalesce(f, F.lit(0.0)) if null_as_zero else f

    def prediction(self, null_as_zero: bool = False) -> Column:
        """Intercept plus every term; a null predictor gives a null prediction
        unless ``null_as_zero``, where its term then adds nothing (each term
        averages zero over the fitted rows)."""
        total: Column = F.lit(self.intercept)
        for i in range(len(self.terms)):
            total = total + self.term_column(i, null_as_zero)
        return total

    def table(self, spark) -> DataFrame:
        """Long form: one row per term and knot with the fitted value."""
        rows = [("intercept", 0, None, float(self.intercept), None, 1.0)]
        for term, vals, lam, edf in zip(self.terms, self.values, self.smoothing, self.edf):
            for pos, (knot, val) in enumerate(zip(term.knots, vals), start=1):
                rows.append((term.column, pos, float(knot), float(val), float(lam), float(edf)))
        df = spark.createDataFrame(
            rows,
            "term string, position int, knot double, value double, smoothing double, edf double",
        )
        return df.select(
            "*",
            F.lit(float(self.gcv)).alias("gcv"),
            F.lit(int(self.n)).cast("bigint").alias("n_rows"),
        )


def load_terms(stored: DataFrame) -> tuple[float, dict[str, Column]]:
    """Intercept and, per predictor column, the fitted term of a model stored as
    :meth:`SplineFit.table`. A term is null where its predictor is."""
    points: dict[str, list[tuple[float, float]]] = {}
    intercept = 0.0
    # One row per knot.
    for row in stored.orderBy("term", "position").select("term", "knot", "value").collect():
        if row["knot"] is None:
            intercept = row["value"]
        else:
            points.setdefault(row["term"], []).append((row["knot"], row["value"]))
    terms = {}
    for column, pairs in points.items():
        knots, values = zip(*pairs)
        terms[column] = CubicSplineBasis(knots).evaluate(F.col(column).cast("double"), values)
    return intercept, terms


def _pmat(s: dict, p: str, top: int) -> np.ndarray:
    """Matrix M[a, b] = sum of p^(a+b), a, b = 0..3 (top = 6)."""
    vals = [s["n"]] + [s.get(f"{p}{a}") or 0.0 for a in range(1, top + 1)]
    return np.array([[vals[a + b] for b in range(4)] for a in range(4)], dtype=float)


def _gram(stats: list[dict], terms: list[TermSpec]) -> tuple[np.ndarray, np.ndarray, float, int]:
    """X'X, X'y, y'y and n of [1, basis of term 1, basis of term 2]."""
    ks = [t.spline.k for t in terms]
    p = 1 + sum(ks)
    g = np.zeros((p, p))
    xy = np.zeros(p)
    yy = 0.0
    n = 0
    offs = [1, 1 + ks[0]]
    for s in stats:
        n += int(s["n"])
        yy += s["yy"] or 0.0
        a = terms[0].spline.segments[s["s1"]]
        pu = _pmat(s, "u", 6)
        su = pu[0]
        syu = np.array([s["y"]] + [s[f"yu{i}"] for i in range(1, 4)], dtype=float)
        g[0, 0] += s["n"]
        g[0, 1 : 1 + ks[0]] += a.T @ su
        g[1 : 1 + ks[0], 1 : 1 + ks[0]] += a.T @ pu @ a
        xy[0] += s["y"]
        xy[1 : 1 + ks[0]] += a.T @ syu
        if len(terms) == 2:
            b = terms[1].spline.segments[s["s2"]]
            pv = _pmat(s, "v", 6)
            sv = pv[0]
            syv = np.array([s["y"]] + [s[f"yv{i}"] for i in range(1, 4)], dtype=float)
            puv = np.zeros((4, 4))
            puv[:, 0] = su
            puv[0, :] = sv
            for i in range(1, 4):
                for j in range(1, 4):
                    puv[i, j] = s[f"u{i}v{j}"]
            o = offs[1]
            g[0, o:] += b.T @ sv
            g[o:, o:] += b.T @ pv @ b
            g[1:o, o:] += a.T @ puv @ b
            xy[o:] += b.T @ syv
    g = np.triu(g) + np.triu(g, 1).T
    return g, xy, yy, n


def _null_space(c: np.ndarray) -> np.ndarray:
    q, _ = np.linalg.qr(c.reshape(-1, 1), mode="complete")
    return q[:, 1:]


def _solve(g, xy, yy, n, penalties, lams):
    a = g.copy()
    for s, lam in zip(penalties, lams):
        a += lam * s
    try:
        ainv = np.linalg.inv(a)
    except np.linalg.LinAlgError:
        ainv = np.linalg.pinv(a)
    beta = ainv @ xy
    rss = max(yy - 2.0 * beta @ xy + beta @ g @ beta, 0.0)
    infl = ainv @ g
    edf = float(np.trace(infl))
    gcv = n * rss / max(n - edf, 1e-9) ** 2
    return beta, rss, edf, gcv, ainv, infl


def fit_from_sums(stats: list[dict], terms: list[TermSpec], lambdas: Sequence[float] | None = None) -> SplineFit:
    """Fit intercept and terms from power sums; smoothing weights by GCV
    unless ``lambdas`` are given."""
    g_full, xy_full, yy, n = _gram(stats, terms)
    if n == 0:
        raise ValueError("no rows to fit")
    ks = [t.spline.k for t in terms]
    blocks = [np.ones((1, 1))]
    offs = [1]
    for k in ks:
        offs.append(offs[-1] + k)
    zs = []
    for i, k in enumerate(ks):
        z = _null_space(g_full[0, offs[i] : offs[i] + k])
        zs.append(z)
        blocks.append(z)
    p_full = 1 + sum(ks)
    p = 1 + sum(k - 1 for k in ks)
    tmat = np.zeros((p_full, p))
    tmat[0, 0] = 1.0
    col = 1
    for i, z in enumerate(zs):
        tmat[offs[i] : offs[i] + ks[i], col : col + ks[i] - 1] = z
        col += ks[i] - 1
    g = tmat.T @ g_full @ tmat
    xy = tmat.T @ xy_full
    penalties = []
    col = 1
    for i, term in enumerate(terms):
        s = term.spline.penalty
        if term.basis == "cs":
            s = shrinkage_penalty(s)
        sz = zs[i].T @ s @ zs[i]
        block = g[col : col + ks[i] - 1, col : col + ks[i] - 1]
        scale = np.linalg.norm(block) / max(np.linalg.norm(sz), 1e-300)
        full = np.zeros((p, p))
        full[col : col + ks[i] - 1, col : col + ks[i] - 1] = sz * scale
        penalties.append(full)
        col += ks[i] - 1
    if lambdas is None:
        lams = _gcv_search(g, xy, yy, n, penalties)
    else:
        lams = [float(x) for x in lambdas]
    beta, rss, edf, gcv, ainv, infl = _solve(g, xy, yy, n, penalties, lams)
    sigma2 = rss / max(n - edf, 1.0)
    full_beta = tmat @ beta
    values = [full_beta[offs[i] : offs[i] + ks[i]] for i in range(len(terms))]
    term_edf = []
    col = 1
    for k in ks:
        term_edf.append(float(np.trace(infl[col : col + k - 1, col : col + k - 1])))
        col += k - 1
    return SplineFit(
        terms=list(terms),
        intercept=float(full_beta[0]),
        values=values,
        smoothing=lams,
        edf=term_edf,
        gcv=float(gcv),
        rss=float(rss),
        n=int(n),
        covariance=sigma2 * ainv,
        transform=tmat,
    )


def _gcv_search(g, xy, yy, n, penalties) -> list[float]:
    """Minimise GCV over log10 smoothing weights on refining grids."""
    lo, hi = LOG_LAMBDA_RANGE
    m = len(penalties)
    center = [0.0] * m
    step = 1.0
    grid_1d = np.arange(lo, hi + 1e-9, step)
    best = None
    candidates = list(itertools.product(grid_1d, repeat=m))
    for _ in range(4):
        for logs in candidates:
            lams = [10.0**x for x in logs]
            gcv = _solve(g, xy, yy, n, penalties, lams)[3]
            if best is None or gcv < best[0] - 1e-15:
                best = (gcv, list(logs))
        center = best[1]
        step /= 4.0
        offsets = np.arange(-4, 5) * step
        candidates = [
            tuple(min(max(c + o, lo), hi) for c, o in zip(center, combo))
            for combo in itertools.product(offsets, repeat=m)
        ]
    return [10.0**x for x in best[1]]


def fit_splines(df: DataFrame, response: str, terms: Sequence[TermSpec], lambdas=None) -> SplineFit:
    """Fit ``response ~ 1 + terms`` on the rows where all are non-null."""
    stats = power_sums(df, response, [list(terms)])
    return fit_from_sums(stats, list(terms), lambdas)


def band_columns(fit: SplineFit, x: Column, z: float = 1.959963984540054) -> tuple[Column, Column]:
    """Fitted value and half-width of the ``z`` band of ``intercept + term``
    for a one-term fit, as column expressions of ``x``; the variance is a
    polynomial of degree 6 in the segment position."""
    term = fit.terms[0]
    spline = term.spline
    zmat = fit.transform[1:, 1:]
    p = zmat.shape[1] + 1
    seg = spline.segment_of(x)
    u = spline.local_u(x, seg)
    coefs = []
    for s in range(spline.k + 1):
        w = np.zeros((4, p))
        w[0, 0] = 1.0
        w[:, 1:] = spline.segments[s] @ zmat
        q = w @ fit.covariance @ w.T
        coefs.append([sum(q[a, m - a] for a in range(4) if 0 <= m - a < 4) for m in range(7)])
    coefs = np.asarray(coefs)
    poly = spline._lookup(coefs[:, 6], seg)
    for m in range(5, -1, -1):
        poly = spline._lookup(coefs[:, m], seg) + u * poly
    fitted = F.lit(fit.intercept) + spline.evaluate(x, fit.values[0])
    return fitted, F.sqrt(F.greatest(poly, F.lit(0.0))) * F.lit(z)
