"""Test detectors and risk scoring on hand-computed cases. Each case is one user, and all are scored in one batch."""

import math

import pytest
from pyspark.sql import functions as F

from fraudloom.config import DriftRule, RiskConfig, Scoring, TravelRule, VelocityRule
from fraudloom.functions.geo import haversine_miles
from fraudloom.operators import detectors, scoring
from fraudloom.vocabulary import ARCHETYPES, FLAGS, TRAVEL
from tests.builders import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    make_payment_burst,
    payment,
    transactions,
)
from tests.compare import collect_by_key, records


def make_daily_payments(user: str, amounts: list[float | None]) -> list[dict]:
    """Build one payment per day, using the user ID as the last payment's transaction ID."""
    ids = [f"{user}{day}" for day in range(len(amounts) - 1)] + [user]
    return [
        payment(ids[day], day * DAY, user_id=user, amount=amount)
        for day, amount in enumerate(amounts)
    ]


def make_travel_pair(user: str, time_gap, longitude: float | None = 10.0) -> list[dict]:
    return [
        payment(f"a {user}", user_id=user),
        payment(user, time_gap, user_id=user, longitude=longitude),
    ]


CASES = [
    payment("only", user_id="only"),
    *make_travel_pair("fast", HOUR),
    *make_travel_pair("slow", 2 * HOUR),
    *make_travel_pair("instant", 0 * HOUR),
    *make_travel_pair("blind", MINUTE, longitude=None),
    payment("after blind", 2 * MINUTE, user_id="blind", longitude=50.0),
    *make_payment_burst("burst", 12, user_id="burst"),
    *(payment(f"peer{index}", user_id="peers", amount=None) for index in range(10)),
    payment("edge0", user_id="edge", amount=-0.02),
    payment("edge1", MINUTE, user_id="edge", amount=-0.03),
    payment("edge2", MINUTE + MICROSECOND, user_id="edge", amount=2.04),
    *make_daily_payments("spike", [10, 20, 30, 40, 50, 100]),
    *make_daily_payments("at limit", [8, 12] * 3 + [16]),
    *make_daily_payments("over limit", [8, 12] * 3 + [16.02]),
    *make_daily_payments("refund", [8, 12] * 3 + [2]),
    *make_daily_payments("thin", [1, 2, 3, 4, 1000]),
    *make_daily_payments("flat", [0.1] * 7 + [1000]),
    *make_daily_payments("gappy", [None, None, None, 8, 12, 20]),
    *make_daily_payments("rich", [9e12, 9e12 + 0.02] * 3 + [9e12 + 0.05]),
    *make_daily_payments("vast", [8, 12] * 3 + [1e17, 10]),
    *make_daily_payments("vast and flat", [3.3e19] * 7),
    *make_daily_payments("absurd", [8, 12] * 3 + [1e300, 10]),
    payment("long ago", -40 * DAY, user_id="recovered", amount=1e300),
    *make_daily_payments("recovered", [8, 12] * 3 + [16.02]),
    *(
        payment(f"old{index}", -age, user_id="baseline")
        for index, age in enumerate(
            [30 * DAY + MICROSECOND, 30 * DAY, SECOND, SECOND - MICROSECOND]
        )
    ),
    payment("baseline", user_id="baseline"),
]


@pytest.fixture(scope="module", params=["spark", "skewed_spark"])
def found(request):
    signals_df = detectors.detect_all(
        transactions(request.getfixturevalue(request.param), CASES)
    )
    return {
        row.transaction_id: row
        for row in scoring.add_verdict_columns(signals_df).collect()
    }


def test_extreme_amounts_are_scored_and_included_in_baseline(found):
    assert (
        found["vast6"].z_score == pytest.approx(5e16)
        and found["absurd6"].flag_behavioral_drift
    )
    assert found["vast"].rolling_avg_30d == pytest.approx(1e17 / 7) and found[
        "vast"
    ].z_score == round(-(6**-0.5), 4)
    assert (found["vast and flat"].rolling_std_30d, found["vast and flat"].z_score) == (
        0,
        None,
    )
    assert (found["absurd"].z_score, found["absurd"].flag_behavioral_drift) == (
        None,
        False,
    )
    assert (found["recovered"].rolling_avg_30d, found["recovered"].z_score) == (
        10,
        3.01,
    )


def test_running_totals_exceeding_int64_cents_do_not_fail_or_corrupt_later_windows(
    spark,
):
    payments = [
        *make_payment_burst("", 10_000, -40 * DAY, amount=1e13),
        *make_daily_payments("user", [8, 12] * 3 + [16.02]),
    ]
    signals_df = detectors.detect_behavioral_drift(transactions(spark, payments))
    assert collect_by_key(signals_df, "z_score")["user"] == 3.01
    assert records(
        signals_df.filter("txn_count_30d = 9999"), "rolling_avg_30d", "rolling_std_30d"
    ) == [(1e13, 0)]


def test_every_transaction_is_scored_once(found):
    assert sorted(found) == sorted(row["transaction_id"] for row in CASES)


def test_first_transaction_has_no_history_or_risk(found):
    row = found["only"]
    assert (
        row.prev_transaction_id,
        row.time_gap_hours,
        row.distance_miles,
        row.ground_speed_mph,
    ) == (None,) * 4
    assert (row.txn_count_60s, row.txn_count_30d, row.rolling_avg_30d, row.z_score) == (
        1,
        0,
        None,
        None,
    )
    assert (row.risk_score, row.risk_tier, row.detected_fraud) == (0, "LOW", False)


def test_impossible_travel_is_flagged_only_above_speed_threshold(found):
    assert found["fast"].ground_speed_mph == pytest.approx(690.9759, abs=1e-4)
    assert found["slow"].ground_speed_mph == pytest.approx(345.4879, abs=1e-4)
    assert [
        transaction_id
        for transaction_id, row in found.items()
        if row.flag_impossible_travel
    ] == ["fast"]


def test_zero_time_gap_has_distance_but_null_speed(found):
    assert (
        round(found["instant"].distance_miles),
        found["instant"].ground_speed_mph,
    ) == (691, None)


def test_transaction_without_coordinates_still_counts_as_previous(found):
    assert (
        found["after blind"].prev_transaction_id,
        found["after blind"].distance_miles,
    ) == ("blind", None)


def test_burst_is_flagged_from_tenth_transaction(found):
    assert [found[f"burst{index:02d}"].flag_velocity_spike for index in range(12)] == [
        False
    ] * 9 + [True] * 3


def test_simultaneous_transactions_share_velocity_window(found):
    peers = [row for row in found.values() if row.user_id == "peers"]
    assert {
        (row.txn_count_60s, row.amount_sum_60s, row.flag_velocity_spike)
        for row in peers
    } == {(10, None, True)}


def test_velocity_window_is_inclusive_and_rounds_half_away_from_zero(found):
    windows = [
        (found[f"edge{index}"].txn_count_60s, found[f"edge{index}"].amount_avg_60s)
        for index in range(3)
    ]
    assert windows == [(1, -0.02), (2, -0.03), (2, 1.01)]


def test_baseline_window_is_inclusive_at_microsecond_precision(found):
    assert found["baseline"].txn_count_30d == 2


def test_baseline_uses_population_stddev(found):
    assert (found["spike"].rolling_avg_30d, found["spike"].rolling_std_30d) == (
        30.0,
        14.14,
    )


@pytest.mark.parametrize(
    ("case", "z_score", "flagged"),
    [
        ("spike", 4.9497, True),
        ("at limit", 3.0, False),
        ("over limit", 3.01, True),
        ("refund", -4.0, True),
        ("thin", None, False),
        ("flat", None, False),
        ("gappy", 5.0, True),
        ("rich", 4.0, True),
    ],
)
def test_drift(found, case, z_score, flagged):
    assert (found[case].z_score, found[case].flag_behavioral_drift) == (
        z_score,
        flagged,
    )


def test_detector_rules_are_configurable(spark):
    config = RiskConfig(
        TravelRule(300),
        VelocityRule(2, 3),
        DriftRule(baseline_days=4, min_history=4, max_z=100),
    )
    signal_rows = detectors.detect_all(transactions(spark, CASES), config).collect()
    travel, velocity, drift = (
        {row.user_id for row in signal_rows if row[flag]} for flag in FLAGS
    )
    assert (travel, velocity, drift) == (
        {"fast", "slow"},
        {"burst", "peers", "baseline"},
        {"thin", "vast", "absurd"},
    )


def test_haversine_matches_known_distances(spark):
    expected_miles = {
        (0.0, 0.0, 0.0, 1.0): 69.0976,
        (0.0, 179.5, 0.0, -179.5): 69.0976,
        (12.0, -94.0, -12.0, 86.0): math.pi * 3959,
        (100.0, 0.0, 80.0, 180.0): 0.0,
        (5.0, 5.0, 5.0, 5.0): 0.0,
        (5.0, None, 5.0, 5.0): None,
    }
    coordinates_df = spark.createDataFrame(
        list(expected_miles), "a double, b double, c double, d double"
    )
    miles = [
        distance
        for (distance,) in records(
            coordinates_df.select(haversine_miles(*map(F.col, "abcd")))
        )
    ]
    assert miles == pytest.approx(list(expected_miles.values()), abs=1e-3)


def test_score_tier_and_attribution_for_each_flag_combination(spark):
    expected = {
        1: (40, "HIGH", "Impossible Travel"),
        2: (35, "HIGH", "Velocity Spike"),
        3: (75, "CRITICAL", "MULTI: Travel + Velocity"),
        4: (25, "MEDIUM", "Behavioral Drift"),
        5: (65, "CRITICAL", "MULTI: Travel + Drift"),
        6: (60, "CRITICAL", "MULTI: Velocity + Drift"),
        7: (100, "CRITICAL", "MULTI: Travel + Velocity"),
    }
    signals_df = detectors.detect_all(transactions(spark, make_payment_burst("", 8)))
    bitmask = F.col("transaction_id").cast("int")
    flagged_df = signals_df.withColumns(
        {flag: bitmask.bitwiseAND(2**index) > 0 for index, flag in enumerate(FLAGS)}
    )
    alerts_df = scoring.fraud_attribution(scoring.score_signals(flagged_df))
    attributions = records(
        alerts_df,
        "transaction_id",
        "risk_score",
        "risk_tier",
        "primary_fraud_attribution",
    )
    assert {int(row[0]): row[1:] for row in attributions} == expected


def test_score_is_capped_but_tier_uses_uncapped_score(spark):
    flags_df = spark.createDataFrame(
        [(True, True, True), (True, True, False), (False, False, True)], list(FLAGS)
    )
    verdicts_df = scoring.add_verdict_columns(flags_df, Scoring(70, 70, 0, 140, 120, 1))
    assert records(verdicts_df.drop(*FLAGS)) == [
        (100, "CRITICAL", True),
        (100, "CRITICAL", True),
        (0, "LOW", True),
    ]


def test_transaction_missing_from_detector_table_is_preserved(spark):
    valid_df = transactions(
        spark, [*make_travel_pair("fast", HOUR), *make_travel_pair("lost", HOUR)]
    )
    tables = dict.fromkeys(ARCHETYPES, detectors.detect_all(valid_df))
    tables[TRAVEL] = tables[TRAVEL].filter("transaction_id != 'lost'")
    scores = collect_by_key(scoring.combine_signals(valid_df, tables), "risk_score")
    assert scores == {"a fast": 0, "fast": 40, "a lost": 0, "lost": 0}
