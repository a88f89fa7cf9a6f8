"""Which rows count as the most frequent."""

import pytest

from starmart.llm.sizes import most_frequent


@pytest.mark.parametrize("rows,expected", [(1, {900}), (2, {900, 40}), (4, {900, 40}), (5, {900, 40, 3}), (9, {900, 40, 3, 1}), (0, set())])
def test_equal_counts_are_taken_together_or_not_at_all(spark, rows, expected):
    df = spark.createDataFrame([(0,), (900,), (40,), (3,), (3,), (3,), (1,), (None,)], "n long")
    assert {r.n for r in most_frequent(df, rows).collect()} == expected


def test_nothing_counted(spark):
    assert most_frequent(spark.createDataFrame([(0,)], "n long"), 5).count() == 0
