"""Jobs that read, clean, merge and snapshot the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.text import release_year as release_year_of
from ratewise.functions.time import review_month, review_time, review_year
from ratewise.operators import history
from ratewise.operators.splits import coverage_split as coverage_split_op
from ratewise.plans.common import FILMS_CTE, NEW_RATINGS_CTE, RATED_CTE
from ratewise.plans.common import enrich, films, new_ratings, rated, rating_log
from ratewise.session import lookup, materialize, new_folder
from ratewise.sources import catalog, rating_lines, snapshot, tables

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def read_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw rating line read leniently into typed fields and n_fields."""
    return rating_lines.read_ratings(tables.read_rating_lines(spark, base_dir))


def read_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw catalogue line cut into id text, title and genres."""
    return catalog.read_items(tables.read_catalog_lines(spark, base_dir))


def ingest_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed valid ratings and the quarantine; return the ratings."""
    out = new_folder(spark, "ingest-rating-lines")
    ratings_path, _ = rating_lines.write_ingested(tables.read_rating_lines(spark, base_dir), out)
    return spark.read.parquet(ratings_path)


def ingest_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the film table and the quarantine; return the film table."""
    out = new_folder(spark, "ingest-catalog")
    films_path, _ = catalog.write_catalog(tables.read_catalog_lines(spark, base_dir), out)
    return spark.read.parquet(films_path).select(*catalog.FILM_COLUMNS)


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rating lines counted by the first rule they break."""
    return rating_lines.quarantine_summary(tables.read_rating_lines(spark, base_dir))


def validate_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality report on the catalogue lines."""
    return catalog.validate_catalog(tables.read_catalog_lines(spark, base_dir))


def release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release year of each listed film, read from the end of its title."""
    return films(spark, base_dir).select(
        "item_id", "title", release_year_of(F.col("title")).alias("release_year")
    )


def review_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating with its UTC time, calendar year and month."""
    ts = F.col("ts")
    return rating_log(spark, base_dir).select(
        *RATING_COLUMNS,
        review_time(ts).alias("review_time"),
        review_year(ts).alias("review_year"),
        review_month(ts).alias("review_month"),
    )


def enrich_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating with its film's title, genres and release year."""
    return enrich(rating_log(spark, base_dir), films(spark, base_dir)).select(
        *RATING_COLUMNS, "title", "genres", "release_year"
    )


def dedupe_rating_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct full rows of the history with their number of copies."""
    return history.dedupe(rating_log(spark, base_dir))


def upsert_rating_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the valid new batch into the history, latest rating per pair,
    and write the merged table."""
    merged = history.upsert(rating_log(spark, base_dir), new_ratings(spark, base_dir))
    out = new_folder(spark, "rating-table")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def rerating_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and latest rating of every pair rated more than once."""
    return history.rerating_changes(rating_log(spark, base_dir))


def validate_rating_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality report on the rating history."""
    return history.validate_rating_log(rating_log(spark, base_dir), films(spark, base_dir))


def semi_join_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid new ratings whose user and film already occur in the history."""
    return history.known_pairs_only(new_ratings(spark, base_dir), rated(spark, base_dir)).select(
        "line_no", *RATING_COLUMNS
    )


def anti_join_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid new ratings not already in the history as identical rows."""
    return history.not_in_history(new_ratings(spark, base_dir), rating_log(spark, base_dir)).select(
        "line_no", *RATING_COLUMNS
    )


def build_snapshot_table(spark: SparkSession, base_dir: str, p: float = 0.1, seed: int = 1) -> str:
    """Write the modelling snapshot (rated rows, film fields, time features,
    train/validation split) partitioned by split; returns its path."""
    split = coverage_split_op(rated(spark, base_dir), p, seed, holdout="validation")
    listed = lookup(materialize(films(spark, base_dir), "films"))
    rows = enrich(split, listed).withColumn(
        "review_year", review_year(F.col("ts"))
    ).withColumn("review_month", review_month(F.col("ts")))
    path = new_folder(spark, "snapshot")
    snapshot.write_snapshot(rows, path)
    return path


def build_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written modelling snapshot, all splits."""
    path = build_snapshot_table(spark, base_dir)
    return snapshot.read_snapshot(spark, path)


def read_snapshot(spark: SparkSession, base_dir: str, split: str = "validation") -> DataFrame:
    """One named split of a freshly written snapshot."""
    path = build_snapshot_table(spark, base_dir)
    return snapshot.read_snapshot(spark, path, split)


# Reference SQL (DuckDB) for the jobs above, used by the tests as oracles.

READ_RATINGS_SQL = r"""with rl_split as (
  select line_no, string_split(regexp_replace(line, '\r\z', ''), '::') as p from rating_lines
), f as (
  select line_no, len(p) as n_fields,
    trim(p[1], ' ' || chr(9)) as f1, trim(p[2], ' ' || chr(9)) as f2,
    trim(p[3], ' ' || chr(9)) as f3, trim(p[4], ' ' || chr(9)) as f4
  from rl_split
)
select line_no,
  case when regexp_full_match(f1, '-?[0-9]+') then try_cast(f1 as bigint) end as user_id,
  case when regexp_full_match(f2, '-?[0-9]+') then try_cast(f2 as bigint) end as item_id,
  case when regexp_full_match(f3, '-?[0-9]+(\.[0-9]+)?') then try_cast(f3 as double) end as rating,
  case when regexp_full_match(f4, '-?[0-9]+') then try_cast(f4 as bigint) end as ts,
  cast(n_fields as integer) as n_fields
from f"""

READ_ITEMS_SQL = f"""with {FILMS_CTE}
select line_no, id_text, title, genres from catalog_parsed"""

INGEST_CATALOG_SQL = f"""with {FILMS_CTE}
select item_id, title, genres, release_year, line_no from films"""

INGEST_RATING_LINES_SQL = f"""with {NEW_RATINGS_CTE}
select line_no, user_id, item_id, rating, ts from new_ratings"""

QUARANTINE_SUMMARY_SQL = f"""with {NEW_RATINGS_CTE}
select reason, count(*) as n_lines, count(distinct line) as n_distinct
from rl_checked where reason is not null group by reason"""

VALIDATE_CATALOG_SQL = f"""with {FILMS_CTE}
select
  (select count(*) from catalog_parsed) as n_lines,
  (select count(*) from catalog_parsed where item_id is null) as n_invalid,
  (select count(*) - count(distinct clean) from catalog_parsed where item_id is not null) as n_repeat_lines,
  (select count(*) from (select item_id from catalog_parsed where item_id is not null
     group by item_id having count(distinct title) >= 2)) as n_relisted_ids,
  (select count(*) from films) as n_items,
  (select count(*) from films where release_year is null) as n_no_year,
  (select count(*) from films where genres in ('', '(no genres listed)')) as n_no_genres"""

RELEASE_YEAR_SQL = f"""with {FILMS_CTE}
select item_id, title, release_year from films"""

REVIEW_YEAR_MONTH_SQL = """select user_id, item_id, rating, ts,
  make_timestamp(ts * 1000000) as review_time,
  cast(year(cast(make_timestamp(ts * 1000000) as date)) as integer) as review_year,
  cast(month(cast(make_timestamp(ts * 1000000) as date)) as integer) as review_month
from rating_log"""

ENRICH_RATINGS_SQL = f"""with {FILMS_CTE}
select r.user_id, r.item_id, r.rating, r.ts, f.title, f.genres, f.release_year
from rating_log r left join films f on r.item_id = f.item_id"""

DEDUPE_RATING_LOG_SQL = """select user_id, item_id, rating, ts, count(*) as n_copies
from rating_log group by user_id, item_id, rating, ts"""

UPSERT_RATING_LOG_SQL = f"""with {NEW_RATINGS_CTE}, allrows as (
  select user_id, item_id, rating, ts from rating_log
  union all select user_id, item_id, rating, ts from new_ratings
), usable as (
  select * from allrows where rating is not null and ts is not null
)
select user_id, item_id,
  arg_max(rating, (ts, rating)) as rating, max(ts) as ts, count(*) as n_rows
from usable group by user_id, item_id"""

RERATING_CHANGES_SQL = """with v as (
  select distinct user_id, item_id, rating, ts from rating_log
  where rating is not null and ts is not null
), p as (
  select user_id, item_id,
    arg_min(ts, (ts, rating)) as first_ts, arg_min(rating, (ts, rating)) as first_rating,
    arg_max(ts, (ts, rating)) as last_ts, arg_max(rating, (ts, rating)) as last_rating,
    count(*) as n_versions
  from v group by user_id, item_id
)
select user_id, item_id, first_ts, first_rating, last_ts, last_rating,
  last_rating - first_rating as change, n_versions
from p where n_versions >= 2"""

VALIDATE_RATING_LOG_SQL = f"""with {FILMS_CTE}
select
  (select count(*) from rating_log) as n_rows,
  (select count(*) from rating_log where rating is null) as n_null_rating,
  (select count(*) from rating_log where ts is null) as n_null_ts,
  (select count(*) from rating_log)
    - (select count(*) from (select distinct user_id, item_id, rating, ts from rating_log)) as n_repeat_rows,
  (select count(*) from (select user_id, item_id from rating_log where rating is not null
     group by user_id, item_id having count(distinct rating) >= 2)) as n_rerated_pairs,
  (select count(*) from rating_log r where not exists (select 1 from films f where f.item_id = r.item_id)) as n_unlisted_rows,
  (select count(*) from rating_log where rating is not null
     and rating not in (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) as n_bad_rating,
  (select count(distinct user_id) from rating_log) as n_users,
  (select count(distinct item_id) from rating_log) as n_items"""

SEMI_JOIN_KNOWN_SQL = f"""with {NEW_RATINGS_CTE}, {RATED_CTE}
select line_no, user_id, item_id, rating, ts from new_ratings n
where user_id in (select user_id from rated) and item_id in (select item_id from rated)"""

ANTI_JOIN_REMOVED_SQL = f"""with {NEW_RATINGS_CTE}
select line_no, user_id, item_id, rating, ts from new_ratings n
where not exists (
  select 1 from rating_log h
  where h.user_id is not distinct from n.user_id and h.item_id is not distinct from n.item_id
    and h.rating is not distinct from n.rating and h.ts is not distinct from n.ts
)"""
