"""Jobs that put the fitted models to use: recommendations, predictions for scoring
requests from the full stored model, and what came of those predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import effects, splines
from ratewise.operators.history import first_rating_after
from ratewise.operators.recommend import recommend
from ratewise.plans.common import FILMS_CTE, NEW_RATINGS_CTE, RATED_CTE, effects_cte
from ratewise.plans.common import films, new_ratings, rated, rating_log
from ratewise.plans.modeling import SCORE_REQUEST_BATCH_SQL
from ratewise.plans.trends import FINAL_KNOTS, residual_rows, time_terms
from ratewise.session import materialize, new_folder
from ratewise.sources import tables

LAMBDA = effects.DEFAULT_LAMBDA


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a lasting table of its own and read it back."""
    path = new_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def recommend_items(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k films with the highest prediction that each user has not rated yet,
    written as the recommendation table."""
    film_rows = materialize(films(spark, base_dir), "films")
    fit = effects.fit_effects(rated(spark, base_dir), film_rows, (LAMBDA,))
    return _stored(recommend(fit, film_rows, rating_log(spark, base_dir), k), "recommendations")


def request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating that followed each scoring request, beside the prediction made."""
    fit = effects.fit_effects(rated(spark, base_dir), films(spark, base_dir), (LAMBDA,))
    requests = tables.read_score_requests(spark, base_dir)
    scored = fit.predict(requests.select("request_id", "user_id", "item_id", "ts"))
    matched = first_rating_after(scored, new_ratings(spark, base_dir))
    return matched.select(
        "request_id", "prediction", "line_no", "rating", "rated_ts", (F.col("rating") - F.col("prediction")).alias("error")
    )


def user_genre_preferences(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """How much each user likes each single genre name beyond the effects model,
    written as the preference table.

    Residuals are summed per (user, genres) first, so that only these sums are
    multiplied by the names in ``genres``.
    """
    train = rated(spark, base_dir)
    fit = effects.fit_effects(train, films(spark, base_dir), (LAMBDA,))
    residual = F.col("rating") - fit.prediction(0)
    scored = fit.attach(train.select("user_id", "item_id", "rating"))
    by_genres = effects.with_genres(scored, fit.items).groupBy("user_id", "genres").agg(
        F.count(F.lit(1)).alias("n"), F.sum(residual).alias("s")
    )
    preferences = (
        by_genres.select("user_id", F.explode(effects.genre_names(F.col("genres"))).alias("genre"), "n", "s")
        .groupBy("user_id", "genre")
        .agg(F.sum("n").alias("n"), (F.sum("s") / (F.sum("n") + F.lit(float(lam)))).alias("preference"))
    )
    return _stored(preferences, "genre-preferences")


def predict_full_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and store the effects and residual splines, then predict a rating for every
    scoring request from the stored model, written as the prediction table."""
    film_rows = materialize(films(spark, base_dir), "films")
    fit, res = residual_rows(rated(spark, base_dir), film_rows)
    dated = res.where(F.col("release_year").isNotNull() & F.col("ts").isNotNull())
    terms = splines.fit_splines(dated, "residual", time_terms(dated, *FINAL_KNOTS, "cs"))
    stored_effects = _stored(fit.model_table(), "full-model-effects")
    stored_terms = _stored(terms.table(spark), "full-model-splines")
    requests = tables.read_score_requests(spark, base_dir)
    return _stored(score_full(stored_effects, stored_terms, film_rows, requests), "full-predictions")


def score_full(stored_effects: DataFrame, stored_terms: DataFrame, film_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Predictions for ``requests`` from the two tables of a stored full model."""
    fit = effects.load_model(stored_effects, film_rows)
    intercept, terms = splines.load_terms(stored_terms)
    scored = fit.predict(requests.select("request_id", "user_id", "item_id", "ts"), name="effects_prediction").join(
        film_rows.select("item_id", "release_year"), "item_id", "left"
    )
    parts = scored.select("request_id", "effects_prediction", terms["release_year"].alias("year_term"), terms["ts"].alias("time_term"))
    total = F.col("effects_prediction") + F.lit(intercept) + F.col("year_term") + F.col("time_term")
    return parts.withColumn("prediction", total).withColumn("scored", F.col("prediction").isNotNull())


# Reference SQL (DuckDB) for the jobs above, used by the tests as oracles.

_MODEL = f"{FILMS_CTE}, {RATED_CTE}, {effects_cte('5.0')}"

RECOMMEND_ITEMS_SQL = f"""with {_MODEL}, candidates as (
  select s.item_id, f.title, s.b_item + s.b_genres as score from eff_item_scores s join films f on f.item_id = s.item_id
), ranked as (
  select u.user_id, c.item_id, m.mu + u.b_user + c.score as prediction, c.title,
    cast(row_number() over (partition by u.user_id order by round(c.score, 9) desc, c.item_id) as integer) as position
  from eff_user u cross join candidates c cross join mu m
  where not exists (select 1 from rating_log l where l.user_id = u.user_id and l.item_id = c.item_id)
)
select user_id, position, item_id, prediction, title from ranked where position <= 10"""

REQUEST_OUTCOMES_SQL = f"""with scored as ({SCORE_REQUEST_BATCH_SQL}), {FILMS_CTE}, {NEW_RATINGS_CTE}, outcome as (
  select q.request_id, arg_min({{'l': n.line_no, 'r': n.rating, 't': n.ts}}, (n.ts, n.line_no)) as o
  from score_requests q join new_ratings n on n.user_id = q.user_id and n.item_id = q.item_id and n.ts >= q.ts
  group by q.request_id
)
select s.request_id, s.prediction, o.l as line_no, o.r as rating, o.t as rated_ts, o.r - s.prediction as error
from scored s left join outcome using (request_id)"""

USER_GENRE_PREFERENCES_SQL = f"""with {_MODEL}, residual as (
  select r.user_id, f.genres, r.rating - m.mu - s.b_item - u.b_user - s.b_genres as residual
  from rated r cross join mu m join eff_item_scores s on s.item_id = r.item_id
  join eff_user u on u.user_id = r.user_id left join films f on f.item_id = r.item_id
), named as (
  select user_id, residual, unnest(case when genres is null then [null] else list_distinct(string_split(genres, '|')) end) as genre
  from residual
)
select user_id, genre, count(*) as n, sum(residual) / (count(*) + 5.0) as preference from named group by user_id, genre"""
