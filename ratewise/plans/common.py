"""Inputs shared by the jobs: the stored tables of one data folder and the
film table derived from the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.time import review_month, review_year
from ratewise.operators.effects import training_rows
from ratewise.sources import tables
from ratewise.sources.catalog import film_table
from ratewise.sources.rating_lines import valid_ratings


def rating_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_rating_log(spark, base_dir)


def rated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the rating history that carry a rating, repeats kept."""
    return training_rows(rating_log(spark, base_dir))


def films(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed film (see :func:`ratewise.sources.catalog.film_table`)."""
    return film_table(tables.read_catalog_lines(spark, base_dir))


def new_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the valid lines of the newer rating batch."""
    return valid_ratings(tables.read_rating_lines(spark, base_dir))


def enrich(rows: DataFrame, film_rows: DataFrame) -> DataFrame:
    """Rows with title, genres and release_year of their film (left join)."""
    return rows.join(
        film_rows.select("item_id", "title", "genres", "release_year"), "item_id", "left"
    )


def with_review_time(rows: DataFrame) -> DataFrame:
    """Rows with UTC calendar year and month of ``ts``."""
    return rows.withColumn("review_year", review_year(F.col("ts"))).withColumn(
        "review_month", review_month(F.col("ts"))
    )


# Reference SQL (DuckDB dialect) over views named after the stored tables.
# These common table expressions restate, independently of the Spark code,
# how the film table, the valid new ratings and the training rows are built;
# the query-level statements beside each job use them as their inputs.

FILMS_CTE = r"""catalog_clean as (
  select line_no, line, regexp_replace(line, '\r\z', '') as clean from catalog_lines
), catalog_cut1 as (
  select line_no, line, clean, strpos(clean, '::') as p1 from catalog_clean
), catalog_cut2 as (
  select line_no, line, clean,
    case when p1 = 0 then clean else substr(clean, 1, p1 - 1) end as id_text,
    case when p1 = 0 then '' else substr(clean, p1 + 2) end as rest
  from catalog_cut1
), catalog_parsed as (
  select line_no, line, clean, id_text,
    case when strpos(rest, '::') = 0 then rest else substr(rest, 1, strpos(rest, '::') - 1) end as title,
    case when strpos(rest, '::') = 0 then '' else substr(rest, strpos(rest, '::') + 2) end as genres,
    case when regexp_full_match(trim(id_text, ' '), '[0-9]+') then try_cast(trim(id_text, ' ') as bigint) end as item_id
  from catalog_cut2
), films_first as (
  select item_id, arg_min(title, line_no) as title, arg_min(genres, line_no) as genres,
    min(line_no) as line_no
  from catalog_parsed where item_id is not null group by item_id
), films as (
  select item_id, title, genres,
    try_cast(nullif(case when length(title) >= 5 then regexp_extract(right(title, 5), '[0-9]{4}', 0) end, '') as integer) as release_year,
    line_no
  from films_first
)"""

NEW_RATINGS_CTE = r"""rl_split as (
  select line_no, line, string_split(regexp_replace(line, '\r\z', ''), '::') as p from rating_lines
), rl_fields as (
  select line_no, line, len(p) as n_fields,
    trim(p[1], ' ' || chr(9)) as f1, trim(p[2], ' ' || chr(9)) as f2,
    trim(p[3], ' ' || chr(9)) as f3, trim(p[4], ' ' || chr(9)) as f4
  from rl_split
), rl_typed as (
  select line_no, line, n_fields,
    case when regexp_full_match(f1, '[0-9]+') then try_cast(f1 as bigint) end as user_id,
    case when regexp_full_match(f2, '[0-9]+') then try_cast(f2 as bigint) end as item_id,
    case when regexp_full_match(f3, '[0-9]+(\.[0-9]+)?') then try_cast(f3 as double) end as rating,
    case when regexp_full_match(f4, '[0-9]+') then try_cast(f4 as bigint) end as ts
  from rl_fields
), rl_checked as (
  select *, case
    when n_fields <> 4 then 'fields'
    when user_id is null then 'user_id'
    when item_id is null then 'item_id'
    when rating is null or rating * 2 <> floor(rating * 2) or rating * 2 < 1 or rating * 2 > 10 then 'rating'
    when ts is null or ts < 0 or ts > 4102444799 then 'ts'
  end as reason
  from rl_typed
), new_ratings as (
  select line_no, user_id, item_id, rating, ts from rl_checked where reason is null
)"""

RATED_CTE = """rated as (
  select user_id, item_id, rating, ts from rating_log where rating is not null
)"""

RATED_ENRICHED_CTE = f"""{FILMS_CTE}, {RATED_CTE}, rated_enriched as (
  select r.user_id, r.item_id, r.rating, r.ts, f.title, f.genres, f.release_year
  from rated r left join films f on r.item_id = f.item_id
)"""


def effects_cte(lam: str) -> str:
    """Common table expressions of the shrunken effects fitted with ``lam``
    (a SQL expression), over the films and training rows above."""
    return f"""mu as (
  select avg(rating) as mu, count(*) as n from rated
), train_g as (
  select r.user_id, r.item_id, r.rating, f.genres
  from rated r left join films f on r.item_id = f.item_id
), eff_item as (
  select t.item_id, count(*) as n, sum(t.rating - m.mu) / (count(*) + {lam}) as b_item
  from train_g t, mu m group by t.item_id
), eff_user as (
  select t.user_id, count(*) as n, sum(t.rating - m.mu - i.b_item) / (count(*) + {lam}) as b_user
  from train_g t join eff_item i on t.item_id = i.item_id, mu m group by t.user_id
), eff_genres as (
  select t.genres, count(*) as n,
    sum(t.rating - m.mu - i.b_item - u.b_user) / (count(*) + {lam}) as b_genres
  from train_g t join eff_item i on t.item_id = i.item_id
    join eff_user u on t.user_id = u.user_id, mu m
  group by t.genres
), eff_item_scores as (
  select i.item_id, i.b_item, g.b_genres
  from eff_item i left join films f on i.item_id = f.item_id
    left join eff_genres g on f.genres is not distinct from g.genres
)"""
