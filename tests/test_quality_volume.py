"""Tests that uniqueness checks are exact while shuffling very few values."""

import pytest

from fraudloom.operators import quality
from tests.compare import records
from tests.shuffles import count_shuffled_rows, collect_shuffle_metrics


@pytest.mark.parametrize(
    ("check", "column", "expected"),
    [
        (quality.quality_report, "failures", [(2,)]),
        (quality.quality_failures, "bad_value", [("1",), ("2",)]),
    ],
)
def test_only_duplicate_values_are_shuffled(sifting_spark, check, column, expected):
    df = sifting_spark.range(503).selectExpr("string(nullif(id % 500, 0)) AS code")
    result_df = check({"codes": df}, {"codes": quality.Expectations(unique=["code"])})
    assert sorted(records(result_df, column)) == expected
    assert count_shuffled_rows("code", collect_shuffle_metrics(result_df)) < 10
