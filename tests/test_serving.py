"""Recommendations, request outcomes and the stored full model on built rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ratewise.operators import effects
from ratewise.operators.history import first_rating_after
from ratewise.operators.recommend import unrated_ranks
from ratewise.plans import modeling, serving, trends
from ratewise.plans.common import films, rated
from ratewise.session import shared_dir


def test_unrated_ranks_against_a_plain_search(spark):
    draw = np.random.default_rng(4)
    rated_films = {u: set(draw.choice(30, size=size).tolist()) for u, size in enumerate([1, 3, 10, 25, 60, 200])}
    ranked = spark.range(30).select(F.col("id").alias("item_id"), (F.col("id") + 1).alias("film_rank"))
    # Film 99 is not ranked; every rating comes twice.
    rows = [(u, i) for u, items in rated_films.items() for i in items] * 2 + [(7, 99)]
    found = {}
    users = spark.createDataFrame([(u,) for u in [*rated_films, 7]], "user_id long")
    for r in unrated_ranks(users, ranked, spark.createDataFrame(rows, "user_id long, item_id long"), 4).collect():
        if r.film_rank <= 30:
            found.setdefault(r.user_id, {})[r.position] = r.film_rank - 1
    for user in [*rated_films, 7]:
        left = [i for i in range(30) if i not in rated_films.get(user, ())][:4]
        assert found.get(user, {}) == {p: i for p, i in enumerate(left, start=1)}


def test_first_rating_after_a_request(spark):
    ratings = [(1, 5, 7, 3.0, 100), (2, 5, 7, 4.0, 200), (3, 5, 7, 1.0, 200), (4, 5, 7, 1.0, 200), (5, 6, 7, 2.0, 50)]
    requests = [(1, 5, 7, 100), (2, 5, 7, 101), (3, 5, 7, 101), (4, 5, 7, 201), (5, None, 7, 1), (6, 6, 7, None), (7, 6, 7, 1), (8, 9, 9, 1)]
    out = first_rating_after(
        spark.createDataFrame(requests, "request_id long, user_id long, item_id long, ts long"),
        spark.createDataFrame(ratings, "line_no long, user_id long, item_id long, rating double, ts long"),
    )
    assert {r.request_id: r.line_no for r in out.collect()} == {1: 1, 2: 2, 3: 2, 4: None, 5: None, 6: None, 7: 5, 8: None}


def test_stored_full_model_predicts_as_fitted(spark):
    base = data_dir("sf0.001")
    found = {r.request_id: r for r in serving.predict_full_requests(spark, base).collect()}
    plain = {r.request_id: r for r in modeling.score_request_batch(spark, base).collect()}
    assert set(found) == set(plain)
    for key, row in found.items():
        assert row.effects_prediction == pytest.approx(plain[key].prediction)
        parts = (row.effects_prediction, row.year_term, row.time_term)
        assert row.scored == (row.prediction is not None) == (None not in parts)
    # The constant, the same for all, is the mean residual of the rows fitted.
    constants = [r.prediction - r.effects_prediction - r.year_term - r.time_term for r in found.values() if r.scored]
    _, res = trends.residual_rows(rated(spark, base), films(spark, base))
    mean = res.where("release_year is not null and ts is not null").agg(F.avg("residual")).first()[0]
    assert constants == pytest.approx([mean] * len(constants), abs=1e-9)


def test_hundred_lambdas_in_one_call_leave_no_tables(spark):
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(1, 9) for i in range(1, 7) if (u + i) % 3]
    train = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    listed = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(1, 6)], "item_id long, genres string")
    lambdas = [x / 10 for x in range(100)]
    many = effects.lambda_sweep(train, train, listed, lambdas).collect()
    few = effects.lambda_sweep(train, train, listed, lambdas[50:52]).collect()
    assert len(many) == 100 and [r.rmse for r in many[50:52]] == pytest.approx([r.rmse for r in few])

    folder = f"{shared_dir(spark)}/ratewise"
    before = set(os.listdir(folder))
    modeling.lambda_sweep(spark, data_dir("sf0.001"))
    trends.model_ladder(spark, data_dir("sf0.001"))
    assert set(os.listdir(folder)) == before
