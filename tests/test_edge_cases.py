"""Parsing, profiling and joining edge cases on rows built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratewise.functions.text import release_year
from ratewise.functions.time import review_month, review_year
from ratewise.operators import history, profile
from ratewise.sources import catalog, rating_lines


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")


def test_read_items_cuts_at_first_two_separators(spark):
    got = catalog.read_items(_lines(spark, ["1::a::b::c", "1::a", "", "5::t\r"])).orderBy("line_no").collect()
    assert [(r.id_text, r.title, r.genres) for r in got] == [
        ("1", "a", "b::c"),
        ("1", "a", ""),
        ("", "", ""),
        ("5", "t", ""),
    ]


def test_film_table_first_valid_line_wins_and_bad_ids_are_quarantined(spark):
    lines = _lines(
        spark,
        [
            " 7 ::Plain (1995)::Drama",
            "7::Other (1990)::Comedy",
            "x7::Bad (1990)::Comedy",
            "",
            "99999999999999999999::Too big (1990)::Drama",
            "8::Naïve , The (2001) ::crime|drama\r",
        ],
    )
    films = {r.item_id: r for r in catalog.film_table(lines).collect()}
    assert set(films) == {7, 8}
    assert films[7].title == "Plain (1995)" and films[7].line_no == 1 and films[7].release_year == 1995
    assert films[8].genres == "crime|drama" and films[8].release_year is None
    bad = sorted(r.line_no for r in catalog.catalog_quarantine(lines).collect())
    assert bad == [3, 4, 5]
    report = catalog.validate_catalog(lines).first().asDict()
    assert report == {
        "n_lines": 6,
        "n_invalid": 3,
        "n_repeat_lines": 0,
        "n_relisted_ids": 1,
        "n_items": 2,
        "n_no_year": 1,
        "n_no_genres": 0,
    }


@pytest.mark.parametrize(
    "title,year",
    [
        ("Plain (1995)", 1995),
        ("2050: A Voyage (1968)", 1968),
        ("Class of 1984", 1984),
        ("Route 12345", 1234),
        ("No year", None),
        ("1984", None),
        ("Trailing (1999) ", None),
        (None, None),
    ],
)
def test_release_year(spark, title, year):
    df = spark.createDataFrame([(title,)], "title string")
    assert df.select(release_year(F.col("title"))).first()[0] == year


@pytest.mark.parametrize(
    "ts,ym",
    [(0, (1970, 1)), (946684799, (1999, 12)), (946684800, (2000, 1)), (951782400, (2000, 2)), (2147483648, (2038, 1))],
)
def test_review_year_month_ignores_session_zone(spark, ts, ym):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(ts,)], "ts bigint")
        got = df.select(review_year(F.col("ts")), review_month(F.col("ts"))).first()
        assert tuple(got) == ym
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rating_line_rules_and_first_reason(spark):
    lines = _lines(
        spark,
        [
            "1::2::3.5::100",
            " 1 :: 2 ::4:: 100 \r",
            "1\t2\t3\t100",
            "u1::2::3::100",
            "1::x::3::100",
            "1::2::NaN::100",
            "1::2::3,5::100",
            "1::2::4.25::100",
            "1::2::6::100",
            "1::2::0::100",
            "1::2::3::1230000000000",
            "1::2::3",
            "1::2::3::100::5",
        ],
    )
    got = {r.line_no: r.reason for r in rating_lines.validate_rating_lines(lines).collect()}
    assert got == {
        1: None, 2: None, 3: "fields", 4: "user_id", 5: "item_id", 6: "rating", 7: "rating",
        8: "rating", 9: "rating", 10: "rating", 11: "ts", 12: "fields", 13: "fields",
    }
    lenient = {r.line_no: r for r in rating_lines.read_ratings(lines).collect()}
    assert lenient[9].rating == 6.0 and lenient[6].rating is None and lenient[13].n_fields == 5
    assert lenient[12].ts is None and lenient[3].user_id is None


def test_anti_join_is_null_safe_and_keeps_repeats(spark):
    schema = "user_id bigint, item_id bigint, rating double, ts bigint"
    rows = spark.createDataFrame([(1, 1, 1.0, 1), (1, 1, 1.0, 1), (1, 1, None, 1)], schema)
    hist = spark.createDataFrame([(1, 1, None, 1)], schema)
    got = history.not_in_history(rows, hist).collect()
    assert len(got) == 2 and all(r.rating == 1.0 for r in got)


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "x bigint")
    assert profile.distinct_counts(df, {"n": "x"}).first()["n"] == 2


def test_single_row_has_null_sd(spark):
    df = spark.createDataFrame([(4.0,)], "rating double")
    assert profile.rating_moments(df).first()["sd_rating"] is None


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "rating double")
    got = profile.five_number_summary(df).first()
    assert tuple(got) == (1.0, 1.75, 3.0, 5.5, 10.0)


def test_histogram_right_closed_bins(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "n bigint")
    rows = profile.histogram(df, "n", 4, "x").orderBy("bin").collect()
    assert [r.n_groups for r in rows] == [1, 2, 0, 1]
    assert rows[0].bin_left == pytest.approx(-1.5) and rows[0].bin_right == pytest.approx(1.5)


def test_constant_column_histogram_uses_width_point_one(spark):
    df = spark.createDataFrame([(3,), (3,)], "n bigint")
    rows = profile.histogram(df, "n", 5, "x").collect()
    assert sum(r.n_groups for r in rows) == 2 and len(rows) == 5


def test_cumulative_share_and_concentration(spark):
    df = spark.createDataFrame([("a",), ("b",)] + [("c",)] * 3 + [("d",)] * 5, "genres string")
    shares = profile.cumulative_share(df, "genres").orderBy("group_rank").collect()
    assert [r.cum_share for r in shares] == pytest.approx([10, 20, 50, 100])
    assert [r.genres for r in shares] == ["a", "b", "c", "d"]
    assert profile.concentration_count(profile.cumulative_share(df, "genres")).first()["n_half"] == 1


def test_cumulative_share_over_many_partitions_matches_brute_force(spark):
    """Many groups with tied sizes and a null key, ranked across several
    range partitions, against a plain sort and running sum."""
    rows = []
    for g in range(300):
        rows += [(f"k{g:03d}",)] * (1 + (g * 37) % 11)
    rows += [(None,)] * 4
    df = spark.createDataFrame(rows, "genres string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = profile.cumulative_share(df, "genres").orderBy("group_rank").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    counts = {}
    for (k,) in rows:
        counts[k] = counts.get(k, 0) + 1
    order = sorted(counts.items(), key=lambda kv: (kv[1], kv[0] is None, kv[0] or ""))
    total, running, want = len(rows), 0, []
    for rank, (k, n) in enumerate(order, start=1):
        running += n
        want.append((k, n, rank, 100.0 * running / total))
    assert [(r.genres, r.n, r.group_rank) for r in got] == [w[:3] for w in want]
    assert [r.cum_share for r in got] == pytest.approx([w[3] for w in want], rel=1e-12)


def test_upsert_latest_wins_and_is_idempotent(spark):
    schema = "user_id bigint, item_id bigint, rating double, ts bigint"
    hist = spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 2, None, 5)], schema)
    batch = spark.createDataFrame([(1, 1, 2.0, 20), (1, 1, 5.0, 15)], schema)
    once = {(r.user_id, r.item_id): r for r in history.upsert(hist, batch).collect()}
    assert set(once) == {(1, 1)}
    assert once[(1, 1)].rating == 4.0 and once[(1, 1)].ts == 20 and once[(1, 1)].n_rows == 4
    merged = history.upsert(hist, batch).select("user_id", "item_id", "rating", "ts")
    twice = history.upsert(merged, batch).first()
    assert (twice.rating, twice.ts) == (4.0, 20)


def test_rerating_changes_first_and_last(spark):
    schema = "user_id bigint, item_id bigint, rating double, ts bigint"
    rows = spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, 3.0, 10), (1, 1, 5.0, 10), (1, 1, 1.0, 30), (2, 2, 1.0, 1)], schema)
    got = history.rerating_changes(rows).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.first_rating, r.last_rating, r.change, r.n_versions) == (3.0, 1.0, -2.0, 3)


def test_review_time_is_the_utc_instant(spark):
    from ratewise.functions.time import review_time

    df = spark.createDataFrame([(946684800,)], "ts bigint")
    got = df.select(F.unix_timestamp(review_time(F.col("ts")))).first()[0]
    assert got == 946684800
    assert dt.datetime.fromtimestamp(946684800, dt.timezone.utc).year == 2000
