"""Exploration jobs over the rated history: the statistics, distributions
and trend tables an analyst reads before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions.time import review_month, review_year
from ratewise.operators import effects, profile
from ratewise.plans.common import RATED_CTE, RATED_ENRICHED_CTE
from ratewise.plans.common import films, rated, rating_log, with_review_time
from ratewise.session import deal, leaves_no_tables, materialize, new_folder

ACTIVITY_KEYS = {"item": "item_id", "user": "user_id"}


def _film_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.film_totals(rated(spark, base_dir), films(spark, base_dir))


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the history, all and with a rating."""
    return profile.row_count(rating_log(spark, base_dir)).select(
        F.col("n_rows").cast("bigint"), F.col("n_rated").cast("bigint")
    )


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users, films, genre combinations, years and times."""
    of_rows = profile.distinct_counts(rated(spark, base_dir), {"n_users": "user_id", "n_times": "ts"}).first()
    of_films = profile.distinct_counts(
        _film_totals(spark, base_dir), {"n_items": "item_id", "n_genres": "genres", "n_years": "release_year"}
    )
    return of_films.select(
        F.lit(of_rows["n_users"]).alias("n_users"),
        "n_items",
        "n_genres",
        "n_years",
        F.lit(of_rows["n_times"]).alias("n_times"),
    )


def rating_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample standard deviation of the rating."""
    return profile.rating_moments(rated(spark, base_dir))


def group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per film."""
    return profile.group_counts(rated(spark, base_dir), "item_id")


def five_number_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of the rating."""
    return profile.five_number_summary(rated(spark, base_dir), "rating")


def activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-number summaries of ratings per film and per user."""
    return profile.activity_summary(rated(spark, base_dir), ACTIVITY_KEYS)


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings and share of rows at each rating value."""
    return profile.rating_distribution(rated(spark, base_dir))


def activity_histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Fifty-bin histograms of ratings per film and per user."""
    rows = rated(spark, base_dir)
    parts = [
        profile.histogram(materialize(profile.group_counts(rows, key), f"{what}-counts"), "n", bins, what)
        for what, key in ACTIVITY_KEYS.items()
    ]
    return parts[0].unionByName(parts[1])


def marginal_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user mean of rating minus the overall mean, film effects kept."""
    rows = rated(spark, base_dir)
    mu, _ = effects.global_mean(rows)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("rating") - F.lit(mu)).alias("b_user_raw")
    )


def effect_histogram(spark: SparkSession, base_dir: str, bins: int = 15) -> DataFrame:
    """Fifteen-bin histograms of unshrunk film effects and raw user deviations."""
    rows = rated(spark, base_dir)
    items = materialize(effects.item_effect_table(rows, 0.0), "item-effects")
    users = materialize(marginal_deviation(spark, base_dir), "user-deviation")
    return profile.histogram(items, "b_item", bins, "item").unionByName(
        profile.histogram(users, "b_user_raw", bins, "user")
    )


def mean_by_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating against row count per film, user and genre combination."""
    of_genres = profile.mean_of_totals(_film_totals(spark, base_dir), "genres")
    return profile.mean_by_support(rated(spark, base_dir), {"item": "item_id", "user": "user_id"}).unionByName(
        of_genres.select(F.lit("genres").alias("what"), F.col("genres").alias("key"), "n", "mean_rating")
    )


def cumulative_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre combinations from smallest to largest with running share of rows."""
    return profile.cumulative_share(_film_totals(spark, base_dir), "genres", F.col("n"))


def concentration_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest large genre combinations holding at least half of the rows."""
    return profile.concentration_count(cumulative_share(spark, base_dir))


def rating_by_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sd and count of ratings per release year."""
    return profile.mean_of_totals(_film_totals(spark, base_dir), "release_year")


def rating_by_review_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count of ratings per UTC calendar month of rating."""
    ts = F.col("ts")
    return profile.mean_by(
        rated(spark, base_dir),
        [review_year(ts).alias("review_year"), review_month(ts).alias("review_month")],
    )


def user_activity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings and mean rating per user and calendar month, beside the user's totals.

    The totals are summed from the monthly rows. A user has few ratings in a month, so
    ratings move before they are combined: a task then holds one part of the months, of
    bounded size, not those of all rows of a file.
    """
    ratings = with_review_time(rated(spark, base_dir).select("user_id", "rating", "ts"))
    months = (
        deal(ratings, rating_log(spark, base_dir).count(), "user_id", "review_year", "review_month")
        .groupBy("user_id", "review_year", "review_month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )
    user = Window.partitionBy("user_id")
    n_user = F.sum("n").over(user)
    return months.select(
        "user_id",
        "review_year",
        "review_month",
        "n",
        (F.col("total") / F.col("n")).alias("mean_rating"),
        n_user.alias("n_user"),
        (F.sum("total").over(user) / n_user).alias("mean_user"),
    )


def top_items(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most rated films with title and mean rating."""
    return profile.top_items(rated(spark, base_dir), films(spark, base_dir), k)


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimates of distinct users, films and genre combinations."""
    return profile.approx_distinct_counts(rated(spark, base_dir), ["user_id", "item_id"]).unionByName(
        profile.approx_distinct_counts(_film_totals(spark, base_dir), ["genres"])
    )


def approx_activity_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quartiles of ratings per film and per user."""
    return profile.approx_activity_quartiles(rated(spark, base_dir), ACTIVITY_KEYS)


@leaves_no_tables
def rating_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline statistics of the rated history, written as a table."""
    rows = rated(spark, base_dir)
    totals = materialize(profile.film_totals(rows, films(spark, base_dir)), "film-totals")
    counts = profile.distinct_counts(totals, {"n_items": "item_id", "n_genres": "genres"}).first()
    moments = profile.rating_moments(rows).first()
    mode = (
        profile.rating_distribution(rows)
        .orderBy(F.col("n").desc(), F.col("rating").asc())
        .select("rating")
        .first()
    )
    activity = {r["what"]: r for r in profile.activity_summary(rows, ACTIVITY_KEYS).collect()}
    half = profile.concentration_count(profile.cumulative_share(totals, "genres", F.col("n"))).first()
    stats = [
        ("n_rows", moments["n"]),
        ("n_users", activity["user"]["n_groups"] if "user" in activity else None),
        ("n_items", counts["n_items"]),
        ("n_genres", counts["n_genres"]),
        ("mean_rating", moments["mean_rating"]),
        ("sd_rating", moments["sd_rating"]),
        ("mode_rating", mode["rating"] if mode else None),
        ("item_n_min", activity["item"]["min"] if "item" in activity else None),
        ("item_n_q1", activity["item"]["q1"] if "item" in activity else None),
        ("item_n_max", activity["item"]["max"] if "item" in activity else None),
        ("user_n_min", activity["user"]["min"] if "user" in activity else None),
        ("user_n_max", activity["user"]["max"] if "user" in activity else None),
        ("genres_half", half["n_half"]),
    ]
    report = spark.createDataFrame(
        [(k, None if v is None else float(v)) for k, v in stats], "stat string, value double"
    )
    path = new_folder(spark, "profile-report")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the jobs above, used by the tests as oracles.

ROW_COUNT_SQL = """select count(*) as n_rows, count(rating) as n_rated from rating_log"""

DISTINCT_COUNTS_SQL = f"""with {RATED_ENRICHED_CTE}
select
  count(distinct user_id) + max(case when user_id is null then 1 else 0 end) as n_users,
  count(distinct item_id) + max(case when item_id is null then 1 else 0 end) as n_items,
  count(distinct genres) + max(case when genres is null then 1 else 0 end) as n_genres,
  count(distinct release_year) + max(case when release_year is null then 1 else 0 end) as n_years,
  count(distinct ts) + max(case when ts is null then 1 else 0 end) as n_times
from rated_enriched"""

RATING_MOMENTS_SQL = f"""with {RATED_CTE}
select count(*) as n, avg(rating) as mean_rating,
  case when count(*) > 1 then stddev_samp(rating) end as sd_rating from rated"""

GROUP_COUNTS_SQL = f"""with {RATED_CTE}
select item_id, count(*) as n from rated group by item_id"""

FIVE_NUMBER_SUMMARY_SQL = f"""with {RATED_CTE}
select min(rating) as min, quantile_cont(rating, 0.25) as q1, quantile_cont(rating, 0.5) as median,
  quantile_cont(rating, 0.75) as q3, max(rating) as max from rated"""

ACTIVITY_SUMMARY_SQL = f"""with {RATED_CTE}, c as (
  select 'item' as what, count(*) as n from rated group by item_id
  union all select 'user' as what, count(*) as n from rated group by user_id
)
select what, count(*) as n_groups, cast(min(n) as double) as min,
  quantile_cont(n, 0.25) as q1, quantile_cont(n, 0.5) as median, quantile_cont(n, 0.75) as q3,
  cast(max(n) as double) as max
from c group by what"""

RATING_DISTRIBUTION_SQL = f"""with {RATED_CTE}
select rating, count(*) as n, count(*) / sum(count(*)) over () as share from rated group by rating"""


def _histogram_sql(values: str, bins: int) -> str:
    """Equal-width, right-closed bins of (what, v) rows; empty bins kept."""
    return f"""vals as ({values}
), rng as (
  select what, min(v) as lo, max(v) as hi from vals group by what
), lay as (
  select what, case when hi = lo then 0.1 else (hi - lo) / {bins - 1} end as width, lo from rng
), lay2 as (
  select what, width, width / 2 + floor((lo - width / 2) / width) * width as origin from lay
), binned as (
  select v.what, least(greatest(cast(ceil((v.v - l.origin) / l.width - 1e-8) as bigint) - 1, 0), {bins - 1}) as bin
  from vals v join lay2 l on v.what = l.what
), counts as (
  select what, bin, count(*) as n from binned group by what, bin
)
select l.what, cast(b.bin as integer) as bin, l.origin + b.bin * l.width as bin_left,
  l.origin + (b.bin + 1) * l.width as bin_right, coalesce(c.n, 0) as n_groups
from lay2 l cross join range({bins}) b(bin)
left join counts c on c.what = l.what and c.bin = b.bin"""


ACTIVITY_HISTOGRAM_SQL = f"""with {RATED_CTE}, {_histogram_sql(
    "select 'item' as what, cast(count(*) as double) as v from rated group by item_id "
    "union all select 'user' as what, cast(count(*) as double) as v from rated group by user_id", 50)}"""

MARGINAL_DEVIATION_SQL = f"""with {RATED_CTE}, mu as (select avg(rating) as mu from rated)
select user_id, count(*) as n, avg(rating - mu) as b_user_raw from rated, mu group by user_id"""

EFFECT_HISTOGRAM_SQL = f"""with {RATED_CTE}, mu as (select avg(rating) as mu from rated), {_histogram_sql(
    "select 'item' as what, avg(rating - mu) as v from rated, mu group by item_id "
    "union all select 'user' as what, avg(rating - mu) as v from rated, mu group by user_id", 15)}"""

MEAN_BY_SUPPORT_SQL = f"""with {RATED_ENRICHED_CTE}
select 'item' as what, cast(item_id as varchar) as key, count(*) as n, avg(rating) as mean_rating
from rated_enriched group by item_id
union all
select 'user', cast(user_id as varchar), count(*), avg(rating) from rated_enriched group by user_id
union all
select 'genres', genres, count(*), avg(rating) from rated_enriched group by genres"""

CUMULATIVE_SHARE_SQL = f"""with {RATED_ENRICHED_CTE}, g as (
  select genres, count(*) as n from rated_enriched group by genres
)
select genres, n,
  cast(row_number() over (order by n, genres asc nulls last) as integer) as group_rank,
  100.0 * sum(n) over (order by n, genres asc nulls last rows between unbounded preceding and current row)
    / sum(n) over () as cum_share
from g"""

CONCENTRATION_COUNT_SQL = f"""with s as ({CUMULATIVE_SHARE_SQL})
select count(*) filter (where cum_share > 50) as n_half, count(*) as n_groups from s"""

RATING_BY_RELEASE_YEAR_SQL = f"""with {RATED_ENRICHED_CTE}
select release_year, count(*) as n, avg(rating) as mean_rating,
  case when count(*) > 1 then stddev_samp(rating) end as sd_rating
from rated_enriched group by release_year"""

RATING_BY_REVIEW_MONTH_SQL = f"""with {RATED_CTE}, d as (
  select rating, cast(make_timestamp(ts * 1000000) as date) as day from rated
)
select cast(year(day) as integer) as review_year, cast(month(day) as integer) as review_month,
  count(*) as n, avg(rating) as mean_rating
from d group by 1, 2"""

USER_ACTIVITY_TREND_SQL = f"""with {RATED_CTE}, d as (
  select user_id, rating, cast(make_timestamp(ts * 1000000) as date) as day from rated
), per_user as (
  select user_id, count(*) as n_user, avg(rating) as mean_user from rated group by user_id
)
select user_id, cast(year(day) as integer) as review_year, cast(month(day) as integer) as review_month,
  count(*) as n, avg(rating) as mean_rating, any_value(n_user) as n_user, any_value(mean_user) as mean_user
from d join per_user using (user_id) group by 1, 2, 3"""

TOP_ITEMS_SQL = f"""with {RATED_ENRICHED_CTE}, per_item as (
  select item_id, count(*) as n, avg(rating) as mean_rating, any_value(title) as title
  from rated_enriched group by item_id
)
select cast(row_number() over (order by n desc, item_id) as integer) as position,
  item_id, n, mean_rating, title
from per_item order by n desc, item_id limit 10"""

RATING_PROFILE_REPORT_SQL = f"""with {RATED_ENRICHED_CTE},
ic as (select count(*) as n from rated_enriched group by item_id),
uc as (select count(*) as n from rated_enriched group by user_id),
g as (select genres, count(*) as n from rated_enriched group by genres),
share as (
  select 100.0 * sum(n) over (order by n, genres asc nulls last
    rows between unbounded preceding and current row) / sum(n) over () as cum_share from g
),
dist as (select rating, count(*) as n from rated_enriched group by rating)
select * from (values
  ('n_rows', (select cast(count(*) as double) from rated_enriched)),
  ('n_users', (select cast(count(distinct user_id) as double) from rated_enriched)),
  ('n_items', (select cast(count(distinct item_id) as double) from rated_enriched)),
  ('n_genres', (select cast(count(distinct genres) + max(case when genres is null then 1 else 0 end) as double) from rated_enriched)),
  ('mean_rating', (select avg(rating) from rated_enriched)),
  ('sd_rating', (select stddev_samp(rating) from rated_enriched)),
  ('mode_rating', (select rating from dist order by n desc, rating limit 1)),
  ('item_n_min', (select cast(min(n) as double) from ic)),
  ('item_n_q1', (select quantile_cont(n, 0.25) from ic)),
  ('item_n_max', (select cast(max(n) as double) from ic)),
  ('user_n_min', (select cast(min(n) as double) from uc)),
  ('user_n_max', (select cast(max(n) as double) from uc)),
  ('genres_half', (select cast(count(*) as double) from share where cum_share > 50))
) t(stat, value)"""
