"""Physical plans: no Python UDFs, filters and column pruning reach the
Parquet scan, and the fact table is never exchanged into a single partition."""

import pytest

from compare import data_dir
from ratewise.plans import ingest, modeling, profiling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    ingest.enrich_ratings,
    ingest.validate_rating_log,
    ingest.upsert_rating_log,
    ingest.anti_join_removed,
    profiling.distinct_counts,
    profiling.rating_by_release_year,
    profiling.cumulative_share,
    modeling.residuals,
    modeling.predict_effects,
    modeling.request_coverage,
    modeling.stratified_split,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_rated_rows_push_the_null_filter_and_prune_columns(spark):
    df = profiling.rating_moments(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(rating)]" in text
    assert "ReadSchema: struct<rating:double>" in text


def test_group_counts_aggregate_before_the_shuffle(spark):
    df = profiling.group_counts(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    # a partial aggregate runs before the exchange on the film key
    assert text.count("HashAggregate") >= 2
    assert "SinglePartition" not in text
