"""Test inputs that a faulty terminal might send: extreme amounts and many payments with the same timestamp."""

import math
import statistics
from fractions import Fraction

import pytest

from fraudloom.operators import clipping, diagnostics, distributions
from fraudloom.queries import detection
from fraudloom.queries.registry import QUERIES
from tests.builders import (
    DAY,
    HOUR,
    make_payment_burst,
    append_input_file,
    payment,
    transactions,
)
from tests.compare import assert_matches_sql, records
from tests.sessions import compute_cases_concurrently

EXTREME_AMOUNT = 1e17
OTHER_REPORTS = [
    "risk_warehouse_run",
    "drift_stats",
    "velocity_stats",
    "velocity_bursts",
    "stream_alert_monitor",
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("absurd")
    payments = [
        *(
            payment(f"usual{day}", (day - 9) * DAY, amount=8.0 + day)
            for day in range(6)
        ),
        *make_payment_burst("tested", 9),
        payment("tenth", HOUR / 100, amount=10.0),
        payment("absurd", 2 * HOUR, amount=EXTREME_AMOUNT, is_fraud=True),
        *make_payment_burst("again", 10, 40 * DAY),
        payment("afterwards", 40 * DAY + HOUR, amount=0.07),
        *(
            payment(f"vast{day}", day * DAY, user_id="vast", amount=EXTREME_AMOUNT)
            for day in range(6)
        ),
        *(
            payment(
                f"small{day}",
                day * DAY,
                user_id="ordinary",
                amount=0.1,
                merchant_name="Kiosk",
                is_fraud=day == 0,
            )
            for day in range(6)
        ),
    ]
    append_input_file(data_dir, "raw_transactions", payments)
    append_input_file(data_dir, "user_profiles", [{"user_id": "ordinary"}])
    yield from compute_cases_concurrently(
        request, lambda name: QUERIES[name](spark.newSession(), str(data_dir)).toArrow()
    )


@pytest.mark.parametrize("name", OTHER_REPORTS)
def test_queries_succeed_with_extreme_amounts(results, name):
    assert results(name=name).num_rows > 0


def exact_clipped_baseline(amounts: list[float]) -> tuple:
    remaining, iterations = [Fraction(str(amount)) for amount in amounts], 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [
            amount for amount in remaining if (amount - mean) ** 2 <= 9 * variance
        ]
        if inliers == remaining:
            return (
                len(remaining),
                len(amounts) - len(remaining),
                iterations,
                float(mean),
                math.sqrt(variance),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize("amounts_in_one_row", [clipping.MAX_AMOUNTS_IN_ONE_ROW, 0])
def test_sigma_clipping_matches_exact_baseline_for_extreme_amounts(
    spark, monkeypatch, amounts_in_one_row
):
    monkeypatch.setattr(clipping, "MAX_AMOUNTS_IN_ONE_ROW", amounts_in_one_row)
    user_amounts = {
        "nested": [*[10.01, 10.02] * 10, 900.0, -EXTREME_AMOUNT, 1e40],
        "exactly on the limit": [*[0.0] * 9, EXTREME_AMOUNT],
        "always the same": [EXTREME_AMOUNT / 3] * 7,
        "sum beyond 64 bits": [*[1e13, 9e12] * 5000, 1.0],
    }
    payments = [
        payment("", user_id=user, amount=amount)
        for user, amounts in user_amounts.items()
        for amount in amounts
    ]
    baselines = records(
        clipping.clipped_spending_baselines(transactions(spark, payments))
    )
    assert {user: stats for user, *stats in baselines} == {
        user: pytest.approx(exact_clipped_baseline(amounts), rel=1e-9)
        for user, amounts in user_amounts.items()
    }


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0, 5.0, 3e40, 4e40], [(1, 0.0, 2e40, 2), (2, 2e40, 4e40, 2)]),
        ([-1.5e308, 1.0, 1.5e308], [(1, -1.5e308, 0.0, 1), (2, 0.0, 1.5e308, 2)]),
        ([1e40, 1e40], [(1, 1e40, 1e40, 2)]),
    ],
)
def test_histogram_handles_extreme_values(spark, values, expected):
    df = spark.createDataFrame([(value,) for value in values], "amount double")
    histogram_df = distributions.compute_histograms(
        distributions.to_histogram_input(df, "amount", digits=2, bins=2)
    )
    assert sorted(records(histogram_df.drop("measure"))) == expected


def test_many_simultaneous_payments_are_compared_in_slices(
    skewed_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(diagnostics, "POSITIONS_PER_SLICE", 16)
    # Use a rotated ellipse whose major axis just exceeds the distance limit, so the bounding box check is inconclusive.
    ellipse_points = [
        (0.73 * math.cos(step / 20), 0.68 * math.sin(step / 20)) for step in range(125)
    ] * 2
    payments = [
        payment(
            str(index),
            latitude=(x + y) / math.sqrt(2),
            longitude=(x - y) / math.sqrt(2),
        )
        for index, (x, y) in enumerate(ellipse_points)
    ]
    append_input_file(tmp_path, "raw_transactions", payments)
    distant_payments = detection.simultaneous_distant_payments(
        skewed_spark, str(tmp_path)
    ).toArrow()
    assert 0 < distant_payments.num_rows < len(payments)
    assert_matches_sql(distant_payments, "simultaneous_distant_payments", tmp_path)
