"""Bins worked out by hand for values that lie exactly on an edge."""

import pytest

from ratewise.operators.profile import distinct_counts, histogram


@pytest.mark.parametrize(
    ("counts", "bins_of"),
    [
        # Width 74 / 49; 37 is the right edge of bin 23 of the counts 1 to 75.
        ((1, 37, 75), {1: 0, 37: 23, 75: 49}),
        # Width 78 / 49; 39 is no more than the right edge of bin 23.
        ((1, 39, 79), {1: 0, 39: 23, 79: 49}),
    ],
)
def test_value_on_an_edge_stays_left(spark, counts, bins_of):
    values = spark.createDataFrame([(c,) for c in counts], "n long")
    rows = histogram(values, "n", 50, "item").where("n_groups > 0").collect()
    assert sorted(r.bin for r in rows) == sorted(bins_of.values())


def test_distinct_counts_of_no_rows(spark):
    row = distinct_counts(spark.createDataFrame([], "user_id long"), {"n_users": "user_id"}).first()
    assert row.n_users == 0
