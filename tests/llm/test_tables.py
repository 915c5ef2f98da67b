"""Splitting of documents by a list of ids."""

import pytest

from ratewise.llm.tables import split_by_ids


@pytest.mark.parametrize("listed", [[], [None, 3], list(range(0, 30_000, 10))])
def test_split_loses_nothing_and_moves_few(spark, listed):
    documents = spark.range(30_000).selectExpr("nullif(id, 7) as doc_id", "'text' as text")
    concerned, others = split_by_ids(documents, spark.createDataFrame([(i,) for i in listed], "doc_id long"))
    some, rest = ([r.doc_id for r in part.collect()] for part in (concerned, others))
    assert len(some) + len(rest) == 30_000
    assert set(listed) <= set(some) and not set(listed) & set(rest)
    assert len(some) <= len(listed) + 1500


def test_texts_are_not_shuffled(spark):
    documents = spark.range(1000).selectExpr("id as doc_id", "repeat('text ', 100) as text")
    for part in split_by_ids(documents, spark.range(500).toDF("doc_id")):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
