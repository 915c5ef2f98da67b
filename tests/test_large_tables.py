"""How jobs treat tables with many more ratings than films: films go to the ratings,
and ratings move before they are combined by keys that rarely repeat."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ratewise import session
from ratewise.operators import backtest, effects, history, splines, splits
from ratewise.plans import profiling
from ratewise.sources import rating_lines, snapshot

RATINGS = [(u, i, 1.0 + (u + i) % 4, 1_000_000_000 + 40_000_000 * (i % 3) + u) for u in range(6) for i in range(5)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _combined_where_read(df) -> bool:
    """Whether rows are aggregated before their first shuffle."""
    return "Aggregate" in _plan(df).rsplit("Exchange", 1)[1]


@pytest.fixture
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id long, item_id long, rating double, ts long")


@pytest.fixture
def films(spark):
    return spark.createDataFrame([(i, "Drama" if i % 2 else "Comedy") for i in range(5)], "item_id long, genres string")


@pytest.fixture
def no_small_tables(spark):
    """Joins as Spark chooses them when no table counts as small."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_snapshot_is_written_without_sorting_by_split(spark, tmp_path, monkeypatch):
    open_files, write = [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        open_files.append(int(spark.conf.get(snapshot.OPEN_FILES)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(snapshot.OPEN_FILES)
    rows = [(i, i, 3.0, i, "A film (1990)", "Drama", 1990, 2001, 2, ("train", "validation")[i % 2]) for i in range(10)]
    snapshot.write_snapshot(spark.createDataFrame(rows, snapshot.SNAPSHOT_SCHEMA), str(tmp_path / "s"))
    assert open_files[0] >= 2 and spark.conf.get(snapshot.OPEN_FILES) == before
    assert sorted(tuple(r) for r in snapshot.read_snapshot(spark, str(tmp_path / "s")).collect()) == rows


def test_films_go_to_the_ratings_unless_there_are_too_many(ratings, films, no_small_tables, monkeypatch):
    assert "BroadcastHashJoin" in _plan(ratings.join(session.lookup(films).select("item_id"), "item_id", "left"))
    monkeypatch.setattr(session, "LOOKUP_ROWS", 4)
    assert "BroadcastHashJoin" not in _plan(ratings.join(session.lookup(films), "item_id", "left"))


def test_backtest_moves_ratings_without_a_column_per_year(ratings, films, no_small_tables):
    dated = ratings.selectExpr("*", "year(timestamp_seconds(ts)) as review_year")
    errors = backtest.yearly_errors(dated, films)
    moved = [line for line in _plan(errors).splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert any("REPARTITION_BY_COL" in line for line in moved) and "BroadcastHashJoin" in _plan(errors)
    assert errors.count() == 2


def test_backtest_joins_users_with_one_row_a_year(ratings, films, no_small_tables):
    dated = ratings.selectExpr("*", "year(timestamp_seconds(ts)) as review_year")
    plan = re.sub(r"#\d+L?", "", _plan(backtest.yearly_errors(dated, films)))
    assert "keys=[user_id, review_year]" in plan.split("SortMergeJoin [user_id]")[1]


def _errors_by_hand(rows, genres, lam):
    """The yearly errors computed row by row."""

    def shrunken(rest, key):
        groups = {}
        for row, value in rest:
            groups.setdefault(key(row), []).append(value)
        return {k: sum(v) / (len(v) + lam) for k, v in groups.items()}

    keys = (lambda r: r[1], lambda r: r[0], lambda r: genres.get(r[1]))
    out = {}
    for year in sorted({r[3] for r in rows})[1:]:
        train, test = [r for r in rows if r[3] < year], [r for r in rows if r[3] == year]
        mean = sum(r[2] for r in train) / len(train)
        rest, effects_by_key = [(r, r[2] - mean) for r in train], []
        for key in keys:
            found = shrunken(rest, key)
            rest = [(r, value - found[key(r)]) for r, value in rest]
            effects_by_key.append(found)
        scored = [r for r in test if all(key(r) in found for key, found in zip(keys, effects_by_key))]
        off = [(r[2] - mean, sum(found[key(r)] for key, found in zip(keys, effects_by_key))) for r in scored]
        errors = [(sum(v) / len(off)) ** 0.5 if off else None for v in ([a * a for a, _ in off], [(a - b) ** 2 for a, b in off])]
        out[year] = (len(train), len(test), len(scored), *errors)
    return out


def test_backtest_counts_repeats_and_skips_unseen_keys(spark, films):
    rows = [(u, i, 0.5 + (3 * u + i) % 10 / 2, 2001 + (u * i) % 3) for u in range(1, 7) for i in range(6)]
    rows += rows[:9] + [(1, i % 5, 1.0 + i % 3, 2002) for i in range(40)]
    # A new user, a new film, and a year in which nothing can be scored.
    rows += [(99, 1, 4.0, 2003), (1, 77, 2.0, 2003), (100, 78, 3.0, 2005)]
    genres = {r.item_id: r.genres for r in films.collect()}
    found = backtest.yearly_errors(spark.createDataFrame(rows, "user_id long, item_id long, rating double, review_year int"), films)
    got = {r.review_year: tuple(r)[1:] for r in found.collect()}
    expected = _errors_by_hand(rows, genres, effects.DEFAULT_LAMBDA)
    assert got.keys() == expected.keys() and got[2005][2:] == (0, None, None)
    for year, values in expected.items():
        assert got[year] == pytest.approx(values)


def test_merge_moves_ratings_before_combining_pairs(ratings):
    assert not _combined_where_read(history.upsert(ratings, ratings))


def test_genre_counts_are_taken_where_the_users_are(ratings, films, monkeypatch, no_small_tables):
    counted, fit = [], effects.genre_effect_table
    monkeypatch.setattr(effects, "genre_effect_table", lambda i, u, pairs, lams: counted.append(pairs) or fit(i, u, pairs, lams))
    effects.fit_effects(ratings, films)
    text = _plan(counted[0])
    assert "BroadcastHashJoin" in text and text.count("Exchange hashpartitioning") == 1


def test_activity_trend_moves_ratings_before_combining_months(spark, ratings, tmp_path):
    ratings.write.parquet(str(tmp_path / "rating_log.parquet"))
    trend = profiling.user_activity_trend(spark, str(tmp_path))
    assert not _combined_where_read(trend)
    assert {r.n_user for r in trend.collect()} == {5}


def test_rating_lines_are_split_once(spark):
    lines = spark.createDataFrame([(1, "7::2::4.5::1000000000"), (2, "7::2::6::1000000000")], "line_no long, line string")
    valid = rating_lines.valid_ratings(lines)
    assert _plan(valid).count("split(") == 1
    assert [tuple(r) for r in valid.collect()] == [(1, 7, 2, 4.5, 1_000_000_000)]


def test_split_leaves_ratings_where_they_are(ratings, no_small_tables):
    split = splits.coverage_split(ratings, 0.3)
    assert "Exchange hashpartitioning" not in _plan(split)
    assert split.count() == len(RATINGS)


def test_merged_pairs_come_in_parts_of_bounded_size(ratings, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    assert f"item_id, {2 * len(RATINGS)})" in re.sub(r"#\d+L?", "", _plan(history.upsert(ratings, ratings)))


def test_genre_counts_come_in_parts_of_bounded_size(ratings, films, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    counted, fit = [], effects.genre_effect_table
    monkeypatch.setattr(effects, "genre_effect_table", lambda i, u, pairs, lams: counted.append(pairs) or fit(i, u, pairs, lams))
    effects.fit_effects(ratings, films)
    assert f"hashpartitioning(user_id, {len(RATINGS)})" in re.sub(r"#\d+L?", "", _plan(counted[0]))


def test_activity_trend_comes_in_parts_of_bounded_size(spark, ratings, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    ratings.write.parquet(str(tmp_path / "rating_log.parquet"))
    trend = profiling.user_activity_trend(spark, str(tmp_path))
    assert f"review_month, {len(RATINGS)})" in re.sub(r"#\d+L?", "", _plan(trend))


def test_knots_of_values_that_rarely_repeat(spark, monkeypatch):
    plans, find = [], splines.exact_quantiles

    def noted(df, *args, **kwargs):
        plans.append(_combined_where_read(df.distinct()))
        return find(df, *args, **kwargs)

    monkeypatch.setattr(splines, "exact_quantiles", noted)
    rows = spark.range(901).selectExpr("if(id % 9 = 1, null, id) as ts", "id % 5 as year")
    before = splines.knots_for(rows, "ts", 5)
    monkeypatch.setattr(splines, "ROWS_PER_TASK", 100)
    assert splines.knots_for(rows, "ts", 5) == before
    assert splines.knots_for(rows, "year", 3) == [0.0, 2.0, 4.0]
    # Only values that rarely repeat move before they are combined.
    assert plans == [True, False, True]
