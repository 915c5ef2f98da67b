"""Jobs that fit, store, apply and compare the shrunken effects models, and
the splits they are evaluated on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import effects, splits
from ratewise.operators.backtest import yearly_errors
from ratewise.operators.history import known_pairs_only, upsert
from ratewise.plans.common import FILMS_CTE, NEW_RATINGS_CTE, RATED_CTE, effects_cte
from ratewise.plans.common import films, new_ratings, rated, rating_log, with_review_time
from ratewise.session import leaves_no_tables, new_folder
from ratewise.sources import tables

LAMBDA = effects.DEFAULT_LAMBDA
RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def _fit(spark: SparkSession, base_dir: str, lambdas=(LAMBDA,)) -> effects.EffectFit:
    return effects.fit_effects(rated(spark, base_dir), films(spark, base_dir), lambdas)


def global_mean_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 1: the mean training rating and the number of training rows."""
    return rated(spark, base_dir).agg(
        F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")
    )


def item_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 2: unshrunk per-film mean deviation from the overall mean."""
    return effects.item_effect_table(rated(spark, base_dir), 0.0)


def user_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 3: unshrunk per-user mean of what the mean and film effect leave."""
    return effects.fit_user_effects(rated(spark, base_dir), 0.0)


def regularized_item_effects(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """Model 4, step 1: shrunken per-film effects."""
    return effects.item_effect_table(rated(spark, base_dir), lam)


def regularized_user_effects(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """Model 4, step 2: shrunken per-user effects."""
    return effects.fit_user_effects(rated(spark, base_dir), lam)


def regularized_genre_effects(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """Model 4, step 3: shrunken effects per genre combination."""
    return _fit(spark, base_dir, (lam,)).genre_table()


def genre_effects_by_name(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """Shrunken effect of each single genre name, beside the mean effect of the genre
    combinations that carry it.

    Both follow from the table of combinations: its effects times ``n + lambda`` are
    the residual sums.
    """
    combinations = _fit(spark, base_dir, (lam,)).genre_table()
    n = F.sum("n")
    return (
        combinations.select(F.explode(effects.genre_names(F.col("genres"))).alias("genre"), "n", "b_genres")
        .groupBy("genre")
        .agg(
            n.alias("n"),
            F.count(F.lit(1)).alias("n_combinations"),
            (F.sum(F.col("b_genres") * (F.col("n") + F.lit(float(lam)))) / (n + F.lit(float(lam)))).alias("b_genre"),
            (F.sum(F.col("b_genres") * F.col("n")) / n).alias("b_combinations"),
        )
    )


def yearly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the effects model on each calendar year when fitted on all earlier ones."""
    dated = with_review_time(rated(spark, base_dir).where(F.col("ts").isNotNull()))
    return yearly_errors(dated, films(spark, base_dir), LAMBDA)


def store_model(fit: effects.EffectFit, spark: SparkSession, name: str = "effect-model") -> str:
    """Write the stored form of a fitted model; returns its path."""
    path = new_folder(spark, name)
    fit.model_table().write.mode("errorifexists").parquet(path)
    return path


def effect_model_fit(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """Fit the three shrunken effect tables and write them as the stored model."""
    path = store_model(_fit(spark, base_dir, (lam,)), spark)
    return spark.read.parquet(path)


def predict_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid new ratings scored with the lambda-5 effects model."""
    fit = _fit(spark, base_dir)
    return fit.predict(new_ratings(spark, base_dir)).select("line_no", "rating", "prediction")


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every training row with its prediction and residual."""
    train = rated(spark, base_dir)
    fit = effects.fit_effects(train, films(spark, base_dir), (LAMBDA,))
    scored = fit.predict(train.select(*RATING_COLUMNS))
    return scored.select(
        *RATING_COLUMNS, "prediction", (F.col("rating") - F.col("prediction")).alias("residual")
    )


def rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the effects model on the valid new ratings."""
    return effects.rmse_table(predict_effects(spark, base_dir))


def known_test_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid new ratings whose user and film both occur among training rows."""
    return known_pairs_only(new_ratings(spark, base_dir), rated(spark, base_dir))


@leaves_no_tables
def lambda_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error of the full effects model for lambda = 0, 0.25, ..., 10."""
    return effects.lambda_sweep(
        rated(spark, base_dir),
        known_test_rows(spark, base_dir),
        films(spark, base_dir),
        effects.lambda_grid(),
    )


def best_lambda(spark: SparkSession, base_dir: str) -> DataFrame:
    """The swept lambda with the lowest test error."""
    return effects.best_setting(lambda_sweep(spark, base_dir)).select("grid_pos", "lambda", "rmse")


LADDER = (
    (1, "mean", 0, ()),
    (2, "item", 0, ("item",)),
    (3, "item_user", 0, ("item", "user")),
    (4, "regularized", 1, ("item", "user", "genres")),
)


def effect_ladder_of(train: DataFrame, test: DataFrame, film_rows: DataFrame, lam: float = LAMBDA) -> DataFrame:
    """RMSE on ``test`` of the mean, unshrunk film, unshrunk film and user,
    and shrunken film, user and genre models, from one fit of both lambdas."""
    fit = effects.fit_effects(train, film_rows, (0.0, lam))
    attached = fit.attach(test.select("user_id", "item_id", "rating"))
    preds = [fit.prediction(k, terms) for _, _, k, terms in LADDER]
    agg = attached.agg(*effects.rmse_aggregates(F.col("rating"), preds))
    rows = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(name).alias("name"),
            effects.rmse_of(F.col("n_rows"), F.col(f"n_scored_{i}"), F.col(f"sse_{i}")).alias("rmse"),
            F.col("n_rows").cast("bigint").alias("n_test"),
        )
        for i, (model, name, _, _) in enumerate(LADDER)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def effect_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models 1 to 4 compared by error on the known new ratings."""
    return effect_ladder_of(
        rated(spark, base_dir), known_test_rows(spark, base_dir), films(spark, base_dir)
    )


def refresh_effect_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the new batch, then refit and store the lambda-5 model on the
    latest rating of every pair."""
    merged = upsert(rating_log(spark, base_dir), new_ratings(spark, base_dir))
    table = new_folder(spark, "rating-table")
    merged.write.mode("errorifexists").parquet(table)
    current = spark.read.parquet(table).select(*RATING_COLUMNS)
    fit = effects.fit_effects(current, films(spark, base_dir), (LAMBDA,))
    return spark.read.parquet(store_model(fit, spark))


def score_requests_with(fit: effects.EffectFit, requests: DataFrame) -> DataFrame:
    """Prediction and scored flag for every request."""
    scored = fit.predict(requests.select("request_id", "user_id", "item_id"))
    return scored.select(
        "request_id",
        "user_id",
        "item_id",
        "prediction",
        F.col("prediction").isNotNull().alias("scored"),
    )


def score_request_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict a rating for every scoring request and write the predictions."""
    fit = _fit(spark, base_dir)
    out = new_folder(spark, "request-predictions")
    score_requests_with(fit, tables.read_score_requests(spark, base_dir)).write.mode(
        "errorifexists"
    ).parquet(out)
    return spark.read.parquet(out)


def request_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many requests have null keys, unseen users or unseen films."""
    train = rated(spark, base_dir)
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    items = train.select("item_id").distinct().withColumn("_i", F.lit(True))
    req = tables.read_score_requests(spark, base_dir)
    flagged = req.join(users, "user_id", "left").join(items, "item_id", "left")
    null_key = F.col("user_id").isNull() | F.col("item_id").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(null_key).alias("n_null_key"),
        F.count_if(F.col("user_id").isNotNull() & F.col("_u").isNull()).alias("n_unseen_user"),
        F.count_if(F.col("item_id").isNotNull() & F.col("_i").isNull()).alias("n_unseen_item"),
        F.count_if(F.col("_u") & F.col("_i")).alias("n_scorable"),
    ).select(*[F.col(c).cast("bigint") for c in ("n_requests", "n_null_key", "n_unseen_user", "n_unseen_item", "n_scorable")])


def sample_exact(spark: SparkSession, base_dir: str, n: int = 50_000, seed: int = 1) -> DataFrame:
    """Exactly min(n, rows) rated rows, repeatable for the seed."""
    return splits.sample_exact(rated(spark, base_dir).select(*RATING_COLUMNS), n, seed)


def stratified_split(spark: SparkSession, base_dir: str, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Rated rows with their rating band and holdout-candidate flag."""
    return splits.stratified_split(rated(spark, base_dir).select(*RATING_COLUMNS), p, seed).select(
        *RATING_COLUMNS, "band", "candidate"
    )


def coverage_split(spark: SparkSession, base_dir: str, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Rated rows split into train and a holdout covered by train."""
    return splits.coverage_split(rated(spark, base_dir).select(*RATING_COLUMNS), p, seed).select(
        *RATING_COLUMNS, "split"
    )


def nested_split(spark: SparkSession, base_dir: str, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Rated rows split into train, test and validation."""
    return splits.nested_split(rated(spark, base_dir).select(*RATING_COLUMNS), p, seed).select(
        *RATING_COLUMNS, "split"
    )


# Reference SQL (DuckDB) for the jobs above, used by the tests as oracles.

_MODEL5 = f"{FILMS_CTE}, {RATED_CTE}, {effects_cte('5.0')}"
_MODEL0 = f"{FILMS_CTE}, {RATED_CTE}, {effects_cte('0.0')}"

GLOBAL_MEAN_MODEL_SQL = f"""with {RATED_CTE}
select avg(rating) as mu, count(*) as n from rated"""

ITEM_EFFECTS_SQL = f"""with {_MODEL0}
select item_id, n, b_item from eff_item"""

USER_EFFECTS_SQL = f"""with {_MODEL0}
select user_id, n, b_user from eff_user"""

REGULARIZED_ITEM_EFFECTS_SQL = f"""with {_MODEL5}
select item_id, n, b_item from eff_item"""

REGULARIZED_USER_EFFECTS_SQL = f"""with {_MODEL5}
select user_id, n, b_user from eff_user"""

REGULARIZED_GENRE_EFFECTS_SQL = f"""with {_MODEL5}
select genres, n, b_genres from eff_genres"""

_MODEL_TABLE = """select 'mu' as term, cast(null as varchar) as key, n, mu as effect, 5.0 as lambda from mu
union all select 'item', cast(item_id as varchar), n, b_item, 5.0 from eff_item
union all select 'user', cast(user_id as varchar), n, b_user, 5.0 from eff_user
union all select 'genres', genres, n, b_genres, 5.0 from eff_genres"""

EFFECT_MODEL_FIT_SQL = f"""with {_MODEL5}
{_MODEL_TABLE}"""

_PREDICT = """select n.line_no, n.rating, m.mu + s.b_item + u.b_user + s.b_genres as prediction
from new_ratings n cross join mu m
left join eff_item_scores s on n.item_id = s.item_id
left join eff_user u on n.user_id = u.user_id"""

PREDICT_EFFECTS_SQL = f"""with {_MODEL5}, {NEW_RATINGS_CTE}
{_PREDICT}"""

RESIDUALS_SQL = f"""with {_MODEL5}, p as (
  select r.user_id, r.item_id, r.rating, r.ts, m.mu + s.b_item + u.b_user + s.b_genres as prediction
  from rated r cross join mu m
  join eff_item_scores s on r.item_id = s.item_id
  join eff_user u on r.user_id = u.user_id
)
select user_id, item_id, rating, ts, prediction, rating - prediction as residual from p"""

GENRE_EFFECTS_BY_NAME_SQL = f"""with {_MODEL5}, named as (
  select unnest(case when t.genres is null then [null] else list_distinct(string_split(t.genres, '|')) end) as genre,
    t.genres, t.rating - m.mu - i.b_item - u.b_user as left_over, i.b_genres
  from train_g t cross join mu m join eff_item_scores i on i.item_id = t.item_id join eff_user u on u.user_id = t.user_id
)
select genre, count(*) as n, count(distinct genres) + max(case when genres is null then 1 else 0 end) as n_combinations,
  sum(left_over) / (count(*) + 5.0) as b_genre, avg(b_genres) as b_combinations
from named group by genre"""

YEARLY_BACKTEST_SQL = f"""with {FILMS_CTE}, r as (
  select l.user_id, l.item_id, l.rating, f.genres, cast(year(make_timestamp(l.ts * 1000000)) as integer) as y
  from rating_log l left join films f on f.item_id = l.item_id where l.rating is not null and l.ts is not null
), years as (
  select distinct y as review_year from r where y > (select min(y) from r)
), t as (
  select * from years join r on r.y < review_year
), mu as (
  select review_year, avg(rating) as mu, count(*) as n_train from t group by review_year
), bi as (
  select review_year, item_id, sum(rating - mu) / (count(*) + 5.0) as b_item from t join mu using (review_year) group by all
), bu as (
  select review_year, user_id, sum(rating - mu - b_item) / (count(*) + 5.0) as b_user
  from t join mu using (review_year) join bi using (review_year, item_id) group by all
), bg as (
  select review_year, genres, sum(rating - mu - b_item - b_user) / (count(*) + 5.0) as b_genres
  from t join mu using (review_year) join bi using (review_year, item_id) join bu using (review_year, user_id) group by all
), scored as (
  select m.review_year, m.n_train, r.rating - m.mu as off_mean, b_item + b_user + b_genres as effect
  from r join mu m on m.review_year = r.y
  left join bi on bi.review_year = r.y and bi.item_id = r.item_id
  left join bu on bu.review_year = r.y and bu.user_id = r.user_id
  left join bg on bg.review_year = r.y and bg.genres is not distinct from r.genres
)
select review_year, n_train, count(*) as n_test, count(effect) as n_scored,
  sqrt(avg(off_mean * off_mean) filter (where effect is not null)) as rmse_mean,
  sqrt(avg(power(off_mean - effect, 2))) as rmse
from scored group by review_year, n_train"""

RMSE_SQL = f"""with {_MODEL5}, {NEW_RATINGS_CTE}, p as ({_PREDICT})
select
  case when count(*) > 0 and count(prediction) = count(*)
    then sqrt(avg(power(rating - prediction, 2))) end as rmse,
  sqrt(avg(power(rating - prediction, 2)) filter (where prediction is not null)) as rmse_scored,
  count(prediction) as n_scored, count(*) - count(prediction) as n_unscored
from p"""

_KNOWN_TEST = """known_test as (
  select n.* from new_ratings n
  where n.user_id in (select user_id from rated) and n.item_id in (select item_id from rated)
)"""

LAMBDA_SWEEP_SQL = f"""with {FILMS_CTE}, {RATED_CTE}, {NEW_RATINGS_CTE}, {_KNOWN_TEST},
grid as (select cast(i + 1 as integer) as grid_pos, i * 0.25 as lam from range(41) t(i)),
mu as (select avg(rating) as mu from rated),
train_g as (
  select r.user_id, r.item_id, r.rating, f.genres from rated r left join films f on r.item_id = f.item_id
), ei as (
  select g.grid_pos, g.lam, t.item_id, sum(t.rating - m.mu) / (count(*) + g.lam) as b_item
  from train_g t, mu m, grid g group by g.grid_pos, g.lam, t.item_id
), eu as (
  select i.grid_pos, i.lam, t.user_id, sum(t.rating - m.mu - i.b_item) / (count(*) + i.lam) as b_user
  from train_g t join ei i on t.item_id = i.item_id, mu m group by i.grid_pos, i.lam, t.user_id
), eg as (
  select i.grid_pos, i.lam, t.genres, sum(t.rating - m.mu - i.b_item - u.b_user) / (count(*) + i.lam) as b_genres
  from train_g t join ei i on t.item_id = i.item_id
  join eu u on t.user_id = u.user_id and u.grid_pos = i.grid_pos, mu m
  group by i.grid_pos, i.lam, t.genres
), scored as (
  select g.grid_pos, g.lam, k.rating, m.mu + i.b_item + u.b_user + e.b_genres as prediction
  from known_test k cross join grid g cross join mu m
  join ei i on i.item_id = k.item_id and i.grid_pos = g.grid_pos
  join eu u on u.user_id = k.user_id and u.grid_pos = g.grid_pos
  left join films f on f.item_id = k.item_id
  join eg e on e.grid_pos = g.grid_pos and e.genres is not distinct from f.genres
), n_test as (select count(*) as n from known_test)
select g.grid_pos, g.lam as lambda, sqrt(avg(power(s.rating - s.prediction, 2))) as rmse,
  (select n from n_test) as n_test
from grid g left join scored s on s.grid_pos = g.grid_pos
group by g.grid_pos, g.lam"""

BEST_LAMBDA_SQL = f"""with sweep as ({LAMBDA_SWEEP_SQL})
select grid_pos, "lambda", rmse from sweep where rmse is not null order by rmse, grid_pos limit 1"""

EFFECT_LADDER_SQL = f"""with {FILMS_CTE}, {RATED_CTE}, {NEW_RATINGS_CTE}, {_KNOWN_TEST},
{effects_cte('5.0')},
i0 as (
  select t.item_id, sum(t.rating - m.mu) / count(*) as b_item from train_g t, mu m group by t.item_id
), u0 as (
  select t.user_id, sum(t.rating - m.mu - i.b_item) / count(*) as b_user
  from train_g t join i0 i on t.item_id = i.item_id, mu m group by t.user_id
), p as (
  select k.rating, m.mu as p1, m.mu + i0.b_item as p2, m.mu + i0.b_item + u0.b_user as p3,
    m.mu + s.b_item + u.b_user + s.b_genres as p4
  from known_test k cross join mu m
  left join i0 on i0.item_id = k.item_id left join u0 on u0.user_id = k.user_id
  left join eff_item_scores s on s.item_id = k.item_id left join eff_user u on u.user_id = k.user_id
), agg as (
  select count(*) as n, sum(power(rating - p1, 2)) as s1, sum(power(rating - p2, 2)) as s2,
    sum(power(rating - p3, 2)) as s3, sum(power(rating - p4, 2)) as s4 from p
)
select * from (
  select 1 as model, 'mean' as name, case when n > 0 then sqrt(s1 / n) end as rmse, n as n_test from agg
  union all select 2, 'item', case when n > 0 then sqrt(s2 / n) end, n from agg
  union all select 3, 'item_user', case when n > 0 then sqrt(s3 / n) end, n from agg
  union all select 4, 'regularized', case when n > 0 then sqrt(s4 / n) end, n from agg
)"""

REFRESH_EFFECT_MODEL_SQL = f"""with {FILMS_CTE}, {NEW_RATINGS_CTE}, allrows as (
  select user_id, item_id, rating, ts from rating_log
  union all select user_id, item_id, rating, ts from new_ratings
), rated as (
  select user_id, item_id, arg_max(rating, (ts, rating)) as rating, max(ts) as ts
  from allrows where rating is not null and ts is not null group by user_id, item_id
), {effects_cte('5.0')}
{_MODEL_TABLE}"""

SCORE_REQUEST_BATCH_SQL = f"""with {_MODEL5}
select q.request_id, q.user_id, q.item_id,
  m.mu + s.b_item + u.b_user + s.b_genres as prediction,
  (m.mu + s.b_item + u.b_user + s.b_genres) is not null as scored
from score_requests q cross join mu m
left join eff_item_scores s on q.item_id = s.item_id
left join eff_user u on q.user_id = u.user_id"""

REQUEST_COVERAGE_SQL = f"""with {RATED_CTE}
select count(*) as n_requests,
  count(*) filter (where user_id is null or item_id is null) as n_null_key,
  count(*) filter (where user_id is not null and user_id not in (select user_id from rated)) as n_unseen_user,
  count(*) filter (where item_id is not null and item_id not in (select item_id from rated)) as n_unseen_item,
  count(*) filter (where user_id in (select user_id from rated) and item_id in (select item_id from rated)) as n_scorable
from score_requests"""
