"""Tests that approximate aggregates stay within their error bounds on inputs large enough to saturate the sketches."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fraudloom.operators import sketches


@pytest.fixture(scope="module")
def scores(spark):
    """Generate synthetic scores with long-tailed user, merchant and amount distributions."""
    return spark.range(120_000, numPartitions=6).selectExpr(
        "IF(id < 700, '', string(floor(pow(rand(1), -3)))) AS user_id",
        "IF(id % 4 = 0, NULL, string(floor(pow(rand(2), -9) % 1e9))) AS merchant_name",
        "string(id % 199) AS city",
        "element_at(array('Food', 'food', NULL), int(id % 3) + 1) AS merchant_category",
        "timestamp_ntz'2025-01-30 00:00:00' + make_dt_interval(int(id div 20000)) AS transaction_timestamp",
        "round(pow(rand(3), -2), 2) AS amount",
        "IF(id % 3 = 1, NULL, floor(rand(4) * 10) * 1D) AS ground_speed_mph",
        "randn(5) AS z_score",
        "id = 0 OR id >= 40000 AND id % 2 = 0 AS detected_fraud",
    )


@pytest.fixture(scope="module")
def exact(scores) -> pd.DataFrame:
    return scores.toArrow().to_pandas()


def test_quantiles_are_within_rank_error(scores, exact):
    estimates = sketches.approx_signal_quantiles(scores).collect()
    assert len(estimates) == 4 * (3 * 3 - 1)
    for category, signal, permille, count, estimate in estimates:
        values = np.sort(
            exact[exact.merchant_category.isin([category])][signal].dropna()
        )
        min_rank = np.searchsorted(values, estimate, "left") + 1
        max_rank = np.searchsorted(values, estimate, "right")
        tolerance = 0.0005 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance


def test_distinct_user_counts_are_within_tolerance_and_zero_only_when_empty(
    scores, exact
):
    day = exact.transaction_timestamp.dt.date
    period_starts = {
        "DAY": day,
        "MONTH": day.map(lambda date: date.replace(day=1)),
        "ALL": pd.Series(day.min(), day.index),
    }
    periods = sketches.approx_distinct_users(scores).collect()
    assert len(periods) == 6 + 2 + 1
    for period in periods:
        rows = exact[period_starts[period.period_type] == period.period_start]
        assert period.transactions == len(rows) > 0
        assert period.active_users == pytest.approx(rows.user_id.nunique(), rel=0.03)
        assert period.alerted_users == pytest.approx(
            rows[rows.detected_fraud].user_id.nunique(), rel=0.03
        )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_ones(scores, exact):
    heavy_hitters = sketches.approx_heavy_hitters(scores).collect()
    total = len(exact)
    assert {row.total_alerts for row in heavy_hitters} == {total}
    for dimension in sketches.DIMENSIONS:
        counts = exact[dimension].value_counts()
        estimates = {
            row.value: row.estimated_alerts
            for row in heavy_hitters
            if row.dimension == dimension
        }
        assert (
            set(counts[counts >= 0.005 * total].index)
            <= set(estimates)
            <= set(counts[counts >= 0.004 * total].index)
        )
        assert estimates == pytest.approx(
            {value: counts[value] for value in estimates}, abs=0.001 * total
        )


def test_all_values_are_heavy_hitters_in_small_input(scores):
    heavy_hitters = sketches.approx_heavy_hitters(scores.limit(199)).where(
        F.col("dimension") == "city"
    )
    assert heavy_hitters.count() == 199
