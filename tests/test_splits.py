"""Laws of the exact sampler and the stratified, coverage-preserving splits,
on the dirty data copy (repeated rows and keys) and on built rows."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ratewise.operators import splits
from ratewise.operators.quantiles import exact_quantiles
from ratewise.sources.tables import read_rating_log

COLS = ["user_id", "item_id", "rating", "ts"]


@pytest.fixture(scope="module")
def rows(spark):
    log = read_rating_log(spark, data_dir("odd"))
    return log.where(F.col("rating").isNotNull()).select(*COLS)


def _bag(df):
    return Counter(tuple(r) for r in df.select(*COLS).collect())


def test_stratified_counts_are_exact(rows):
    flagged = splits.stratified_split(rows, 0.1, seed=3)
    per_band = flagged.groupBy("band").agg(F.count(F.lit(1)).alias("m"), F.count_if("candidate").alias("c")).collect()
    assert 1 <= len(per_band) <= 4
    for r in per_band:
        assert r.c == math.ceil(r.m * 0.1)
    assert _bag(flagged) == _bag(rows)


def test_bands_follow_quantile_breaks(rows):
    breaks = sorted(set(exact_quantiles(rows, "rating", [0, 0.25, 0.5, 0.75, 1])))
    flagged = splits.stratified_split(rows, 0.1, seed=3)
    for r in flagged.groupBy("band").agg(F.min("rating").alias("lo"), F.max("rating").alias("hi")).collect():
        assert r.hi <= breaks[r.band]
        if r.band > 1:
            assert r.lo > breaks[r.band - 1]


def test_draw_does_not_depend_on_partitioning(rows):
    a = splits.stratified_split(rows, 0.1, seed=5).where("candidate")
    b = splits.stratified_split(rows.repartition(13, "ts").sortWithinPartitions("rating"), 0.1, seed=5).where("candidate")
    assert _bag(a) == _bag(b)
    c = splits.stratified_split(rows, 0.1, seed=6).where("candidate")
    assert _bag(a) != _bag(c)


def test_coverage_split_laws(rows):
    out = splits.coverage_split(rows, 0.1, seed=1)
    assert _bag(out) == _bag(rows)
    train = out.where("split = 'train'")
    hold = out.where("split = 'holdout'")
    for key in ("user_id", "item_id"):
        assert hold.join(train.select(key).distinct(), key, "left_anti").count() == 0
    assert 0 < hold.count() <= math.ceil(rows.count() * 0.1) + 4


def test_all_rows_of_a_film_as_candidates_go_back(spark):
    schema = "user_id bigint, item_id bigint, rating double, ts bigint"
    built = spark.createDataFrame([(u, 1, 4.0, u) for u in range(1, 3)] + [(u, 2, 4.0, 100 + u) for u in range(1, 3)], schema)
    out = splits.coverage_split(built, p=0.5, seed=1)
    hold = out.where("split = 'holdout'").collect()
    for r in hold:
        assert out.where(f"split = 'train' and item_id = {r.item_id}").count() > 0
    assert out.count() == 4


def test_nested_split_laws(rows):
    out = splits.nested_split(rows, 0.1, seed=1)
    assert _bag(out) == _bag(rows)
    counts = dict(Counter(r.split for r in out.select("split").collect()))
    assert set(counts) == {"train", "test", "validation"}
    train = out.where("split = 'train'")
    test = out.where("split = 'test'")
    val = out.where("split = 'validation'")
    rest = out.where("split != 'validation'")
    for key in ("user_id", "item_id"):
        assert test.join(train.select(key).distinct(), key, "left_anti").count() == 0
        assert val.join(rest.select(key).distinct(), key, "left_anti").count() == 0


def test_sample_exact_size_and_repeatability(rows):
    a = splits.sample_exact(rows, 5000, seed=1)
    assert a.count() == 5000
    assert _bag(a) == _bag(splits.sample_exact(rows.repartition(7), 5000, seed=1))
    big = splits.sample_exact(rows, 10**9, seed=1)
    assert big.count() == rows.count()
    sub = _bag(a)
    full = _bag(rows)
    assert all(full[k] >= v for k, v in sub.items())


def test_quota_with_hot_band(spark):
    schema = "user_id bigint, item_id bigint, rating double, ts bigint"
    built = spark.createDataFrame([(i % 50, 7, 4.0, i) for i in range(3000)] + [(i, i, 1.0, i) for i in range(30)], schema)
    flagged = splits.stratified_split(built, 0.1, seed=2)
    got = {r.band: r.c for r in flagged.groupBy("band").agg(F.count_if("candidate").alias("c")).collect()}
    assert sum(got.values()) == math.ceil(3000 * 0.1) + math.ceil(30 * 0.1)


@pytest.mark.parametrize("max_ranges", [8, 16384], ids=["nested-steps", "one-step"])
def test_exact_quantiles_large_distinct_path(spark, monkeypatch, max_ranges):
    from ratewise.operators import quantiles

    monkeypatch.setattr(quantiles, "MAX_DISTINCT_IN_ONE_PLACE", 50)
    monkeypatch.setattr(quantiles, "RANGES_PER_STEP", 8)
    monkeypatch.setattr(quantiles, "MAX_RANGES_PER_STEP", max_ranges)
    values = [float((i * 7919) % 1000) for i in range(1000)] + [5.0] * 300
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]
    got = quantiles.exact_quantiles(df, "x", probs)
    s = sorted(values)
    n = len(s)
    for q, g in zip(probs, got):
        h = q * (n - 1)
        lo, hi = math.floor(h), math.ceil(h)
        assert g == pytest.approx(s[lo] + (h - lo) * (s[hi] - s[lo]))


def test_range_cuts_make_similar_ranges(spark):
    from ratewise.operators import quantiles

    cuts = quantiles.range_cuts(spark.range(20_000).selectExpr("id as v", "1L as w"), 10, 20_000)
    edges = [0, *cuts, 20_000]
    assert len(cuts) == 9 and max(b - a for a, b in zip(edges, edges[1:])) < 6_000
