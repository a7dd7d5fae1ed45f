"""Edge-case tests for each report, with manually calculated expected results."""

import json
import math
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.exact import Moments
from fraudloom.operators import (
    backlog,
    calibration,
    compromise,
    diagnostics,
    evaluation,
    incidents,
    monitoring,
    reports,
    scoring,
    triage,
)
from fraudloom.queries import streams
from fraudloom.schemas import SCORING_CONFIGS
from fraudloom.vocabulary import DRIFT, FLAGS, TRAVEL, VELOCITY
from tests.builders import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    START,
    decision,
    append_input_file,
    make_input_df,
    payment,
    report,
    transactions,
)
from tests.compare import collect_by_key, records

TRAVEL_ALERT = {
    TRAVEL.flag: True,
    "detected_fraud": True,
    "risk_score": 40,
    "risk_tier": "HIGH",
}
VELOCITY_ALERT = {
    VELOCITY.flag: True,
    "detected_fraud": True,
    "risk_score": 35,
    "risk_tier": "HIGH",
}
DRIFT_ALERT = {
    DRIFT.flag: True,
    "detected_fraud": True,
    "risk_score": 25,
    "risk_tier": "MEDIUM",
}
MARCH, APRIL, JUNE = (date(2025, month, 1) for month in (3, 4, 6))


def make_score_row(
    transaction_id: str, after: timedelta = timedelta(0), **overrides: object
) -> dict:
    """Build a score table row that defaults to unflagged and labeled as non-fraud."""
    defaults = {
        "transaction_timestamp": START + after,
        "labeled_fraud": False,
        "txn_count_60s": 1,
        "risk_score": 0,
    }
    detection_defaults = dict.fromkeys((*FLAGS, "detected_fraud"), False) | {
        "risk_tier": "LOW"
    }
    return payment(transaction_id) | defaults | detection_defaults | overrides


@pytest.fixture(scope="module")
def scores(spark):
    schema = scoring.risk_scores(transactions(spark, [])).schema.toNullable()

    def make_scores_df(*rows: dict) -> DataFrame:
        return spark.createDataFrame(
            [tuple(map(row.get, schema.names)) for row in rows], schema
        )

    return make_scores_df


def test_null_label_counts_in_archetype_metrics_but_not_overall(scores):
    scores_df = scores(
        make_score_row(
            "hit",
            labeled_fraud=True,
            labeled_fraud_type="impossible_travel",
            **TRAVEL_ALERT,
        ),
        make_score_row(
            "shouted",
            labeled_fraud=True,
            labeled_fraud_type="IMPOSSIBLE_TRAVEL",
            **TRAVEL_ALERT,
        ),
        make_score_row("unlabeled", labeled_fraud=None, **TRAVEL_ALERT),
        make_score_row(
            "missed", labeled_fraud=True, labeled_fraud_type="velocity_spike"
        ),
        make_score_row("honest"),
    )
    assert sorted(records(evaluation.model_evaluation(scores_df))) == [
        ("BEHAVIORAL_DRIFT", 0, 0, 0, 5, 5, 0.0, 0.0, 0.0, 1.0, 0.0),
        ("IMPOSSIBLE_TRAVEL", 1, 2, 0, 2, 5, 0.333333, 1.0, 0.5, 0.6, 0.5),
        ("OVERALL", 2, 0, 1, 1, 4, 1.0, 0.666667, 0.8, 0.75, 0.0),
        ("VELOCITY_SPIKE", 0, 0, 1, 4, 5, 0.0, 0.0, 0.0, 0.8, 0.0),
    ]


def test_alert_cases_split_only_on_gaps_over_thirty_minutes(scores):
    alerts_df = scores(
        make_score_row("a", **DRIFT_ALERT),
        make_score_row("c", 30 * MINUTE, amount=None, **TRAVEL_ALERT),
        make_score_row("b", 30 * MINUTE, **TRAVEL_ALERT),
        make_score_row("d", HOUR + MICROSECOND, amount=None, **DRIFT_ALERT),
    )
    second_case_time = START + HOUR + MICROSECOND
    assert sorted(records(incidents.alert_cases(alerts_df))) == [
        ("user", START, START + 30 * MINUTE, 3, 20.0, 40, "b"),
        ("user", second_case_time, second_case_time, 1, None, 25, "d"),
    ]


def test_follow_up_window_excludes_episode_end_and_includes_24_hour_boundary(scores):
    scores_df = scores(
        make_score_row("first", **VELOCITY_ALERT),
        make_score_row("last", MINUTE, **VELOCITY_ALERT),
        make_score_row("simultaneous", MINUTE),
        make_score_row("refund", HOUR, amount=-2.5),
        make_score_row("at the limit", MINUTE + DAY, amount=100.0, **DRIFT_ALERT),
        make_score_row("too late", MINUTE + DAY + MICROSECOND),
        make_score_row("somebody else's", HOUR, user_id="other"),
    )
    assert records(incidents.card_testing_follow_up(scores_df)) == [
        ("user", START, START + MINUTE, 2, 2, 1, 97.5)
    ]


def test_triage_median_averages_middle_values_for_even_closed_alert_count(
    spark, scores
):
    alerts_df = scoring.fraud_attribution(
        scores(
            *(make_score_row(txn_id, **TRAVEL_ALERT) for txn_id in "abcde"),
            make_score_row("f", **DRIFT_ALERT),
        )
    )
    decision_specs = zip(
        "abcde",
        ["CONFIRMED_FRAUD"] * 3 + ["FALSE_POSITIVE", "ESCALATED"],
        (-1, 2, 5, 40, 3),
    )
    decisions = [
        decision(decision_id, txn_id, state, hours * HOUR)
        for decision_id, (txn_id, state, hours) in enumerate(decision_specs)
    ]
    outcomes_df = triage.triage_outcomes(
        alerts_df,
        triage.get_latest_decisions(
            make_input_df(spark, "triage_decisions", decisions)
        ),
    )
    assert sorted(records(outcomes_df)) == [
        ("Behavioral Drift", 1, 0, 0, 1, None, None),
        ("Impossible Travel", 5, 3, 1, 1, 0.75, 3.5),
    ]


def test_recalibration_selects_smallest_tied_threshold_across_missing_quarter(scores):
    fraud_labels = {"labeled_fraud": True, "labeled_fraud_type": "impossible_travel"}
    scores_df = scores(
        make_score_row("fast", ground_speed_mph=650.0, **fraud_labels),
        make_score_row("brisk", ground_speed_mph=300.0),
        make_score_row("caught", 120 * DAY, ground_speed_mph=301.0, **fraud_labels),
        make_score_row("missed", 120 * DAY, ground_speed_mph=300.0, **fraud_labels),
    )
    travel_df = calibration.quarterly_recalibration(scores_df).filter(
        F.col("archetype") == TRAVEL.name
    )
    assert records(travel_df) == [
        (date(2025, 7, 1), TRAVEL.name, 300.0, 1.0, 1, 0, 1, 2 / 3)
    ]


def test_score_stability_compares_only_consecutive_months(scores):
    scores_df = scores(
        make_score_row("march"),
        make_score_row("april", 30 * DAY, **TRAVEL_ALERT),
        make_score_row("june", 90 * DAY),
    )
    expected_psi = pytest.approx(2 * math.log(2) / 9)
    assert sorted(records(monitoring.score_stability(scores_df))) == [
        (MARCH, 1, None),
        (APRIL, 1, expected_psi),
        (JUNE, 1, None),
    ]


def test_adaptive_threshold_uses_previous_month_percentile_or_defaults_to_three(scores):
    march_rows = (
        make_score_row(f"march {z}", z_score=-float(z)) for z in range(1, 102)
    )
    test_cases = {
        "at": (30, 100.0),
        "above": (30, -100.5),
        "unknown": (30, None),
        "after a gap": (90, 3.5),
    }
    scores_df = scores(
        *march_rows,
        *(
            make_score_row(txn_id, days * DAY, z_score=z)
            for txn_id, (days, z) in test_cases.items()
        ),
    )
    result_df = monitoring.adaptive_drift_threshold(scores_df).filter(
        F.col("transaction_id").isin(*test_cases)
    )
    assert collect_by_key(result_df, "z_threshold") == {
        "at": 100,
        "above": 100,
        "unknown": 100,
        "after a gap": 3,
    }
    assert collect_by_key(result_df, "flag_adaptive_drift") == {
        "at": False,
        "above": True,
        "unknown": False,
        "after a gap": True,
    }


def test_joint_search_breaks_ties_by_smallest_thresholds(scores):
    scores_df = scores(
        make_score_row("fraud", labeled_fraud=True, txn_count_60s=8),
        make_score_row("honest", ground_speed_mph=300.0, txn_count_60s=5, z_score=-2.0),
        make_score_row("unlabeled", labeled_fraud=None, ground_speed_mph=999.0),
    )
    search_df = calibration.joint_threshold_search(scores_df)
    assert (search_df.count(), search_df.filter("f1_score = 1").count()) == (
        392,
        6 * 2 * 6,
    )
    assert records(search_df.filter("is_best")) == [(300, 7, 2.0, 1, 0, 0, 1.0, True)]


def test_scoring_config_comparison_includes_all_four_tiers(spark, scores):
    scores_df = scores(
        make_score_row("up", labeled_fraud=True, **DRIFT_ALERT),
        make_score_row("down", **TRAVEL_ALERT),
        make_score_row("unlabeled", labeled_fraud=None, **VELOCITY_ALERT),
        make_score_row("missed", labeled_fraud=True),
    )
    config_df = make_input_df(
        spark,
        "scoring_configs",
        [dict(zip(SCORING_CONFIGS, ("drifty", 0, 50, 120, 110, 50, 10)))],
    )
    assert sorted(
        records(evaluation.scoring_config_comparison(scores_df, config_df))
    ) == [
        ("drifty", "CRITICAL", 1, 1, 1, 0, 1.0, 0.5),
        ("drifty", "HIGH", 1, 0, 0, 0, 1.0, 0.5),
        ("drifty", "LOW", 1, 1, 0, 1, 0.5, 0.5),
        ("drifty", "MEDIUM", 0, 0, 0, 0, 1.0, 0.5),
    ]


def test_rescore_applies_all_configs_across_multiple_chunks(spark, scores):
    configs = [
        dict(zip(SCORING_CONFIGS, (str(n), n % 101, 0, 0, 60, 35, 25)))
        for n in range(10_001)
    ]
    rescored_df = scoring.rescore(
        scores(make_score_row("a", **TRAVEL_ALERT)),
        make_input_df(spark, "scoring_configs", configs),
    )
    assert collect_by_key(rescored_df, "risk_score", "config_name") == {
        str(n): n % 101 for n in range(10_001)
    }


@pytest.mark.parametrize(("spread", "deviation"), [(0, 0.0), (2, 1.0)])
def test_standard_deviation_is_exact_for_many_large_amounts(spark, spread, deviation):
    cents = 999_999_999_999 + F.col("id") % 2 * spread
    sums_df = spark.range(9_000_000).agg(*Moments.of(cents).sums())
    assert records(sums_df.select(Moments.from_columns().deviation_cents())) == [
        (deviation,)
    ]


def test_merchant_risk_groups_by_trimmed_lowercase_name(scores):
    scores_df = scores(
        make_score_row("a", merchant_name=" CAFÉ Nord", amount=0.1, **VELOCITY_ALERT),
        make_score_row("b", merchant_name="café nord ", amount=0.2, **DRIFT_ALERT),
        make_score_row("c", merchant_name="Café Nord", user_id="other"),
        make_score_row("d", merchant_name="café  nord"),
        make_score_row("e", merchant_name="  ", **VELOCITY_ALERT),
    )
    assert sorted(records(reports.merchant_risk(scores_df))) == [
        ("café  nord", 1, 0, 0, 1, 0, 0.0, 0.0),
        ("café nord", 3, 2, 1, 2, 1, 0.3, 2 / 3),
    ]


def test_detects_simultaneous_distant_payments_despite_null_coordinates_in_group(
    scores,
):
    distant_locations = {
        "1 New York": (40.7, -74.0),
        "2 unknown": (None, None),
        "3 Tokyo": (35.7, 139.7),
    }
    # The first two points are 107 miles apart, but less than 100 along every axis. The third lies between them.
    borderline_locations = {
        "south-west": (0.0, 0.0),
        "north-east": (1.1, 1.1),
        "between": (0.1, 1.0),
    }
    locations_by_hour = {
        0: distant_locations,
        1: borderline_locations,
        2: {"alone": (35.7, 139.7)},
    }
    scores_df = scores(
        *(
            make_score_row(txn_id, hour * HOUR, latitude=latitude, longitude=longitude)
            for hour, locations in locations_by_hour.items()
            for txn_id, (latitude, longitude) in locations.items()
        )
    )
    flagged_payments = collect_by_key(
        diagnostics.simultaneous_distant_payments(scores_df), "city"
    )
    assert flagged_payments.keys() == {
        "1 New York",
        "3 Tokyo",
        "south-west",
        "north-east",
    }


def test_position_errors_match_on_normalized_city_name(spark, scores):
    reference_place = {
        "place_id": 1,
        "city": "São Paulo",
        "country": "XA",
        "latitude": -23.5,
        "longitude": -46.6,
    }
    scores_df = scores(
        make_score_row("zero", city=" SÃO  PAULO\t"),
        make_score_row(
            "swapped",
            city="Sa\N{COMBINING TILDE}o Paulo",
            latitude=-46.6,
            longitude=-23.5,
        ),
        make_score_row("elsewhere", city="são paulo", country="xa", latitude=5.0),
        make_score_row("right", city="São Paulo", latitude=-23.0, longitude=-46.0),
        make_score_row("namesake", city="São Paulo", country="XB"),
    )
    faults = collect_by_key(
        diagnostics.find_position_errors(
            scores_df, make_input_df(spark, "places", [reference_place])
        ),
        "fault",
    )
    assert faults == {"zero": "ZERO", "swapped": "SWAPPED", "elsewhere": "ELSEWHERE"}


def test_arrival_exactly_at_delay_threshold_is_not_late(spark):
    cutoff = START + HOUR
    rows = [
        payment("at", ingested_at=cutoff),
        payment("past", ingested_at=cutoff + MICROSECOND, is_fraud=True),
    ]
    assert records(
        diagnostics.summarise_arrival_delays(transactions(spark, rows), (1, 6))
    ) == [(1, 1, 1, 0.5), (6, 0, 0, 0.0)]


def test_delivery_conflicts_include_value_and_null_mismatches_but_ignore_ingestion_time(
    spark,
):
    redelivery = {"ingested_at": START + DAY}
    rows = [
        payment("same"),
        payment("same", **redelivery),
        payment("odd"),
        payment("odd", amount=1.0, city=None, **redelivery),
    ]
    conflicts_df = diagnostics.find_conflicting_deliveries(
        make_input_df(spark, "raw_transactions", rows)
    )
    assert records(conflicts_df) == [("odd", 2, START, START + DAY, "amount, city")]


def test_feed_health_aggregates_across_micro_batches(spark, tmp_path):
    def make_payload(age: timedelta) -> str:
        return json.dumps(
            {"transaction_id": "a", "user_id": "user", "timestamp": str(START - age)}
        )

    for payloads in ([make_payload(2 * DAY), "{"], [make_payload(DAY), None]):
        append_input_file(
            tmp_path,
            "feed_messages",
            [{"message_id": 1, "received_at": START, "payload": p} for p in payloads],
        )
        hourly_health_df = streams.stream_feed_health(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert records(hourly_health_df) == [(START.replace(minute=0), 4, 2, 1, 48.0)]


def test_victim_count_requires_fraud_strictly_after_visit_and_within_720_hours(spark):
    fraud_delays = {
        "at the limit": 720 * HOUR,
        "too early": 720 * HOUR + MICROSECOND,
        "simultaneous": timedelta(0),
    }
    rows = [
        payment(f"{user} visit", user_id=user, merchant_name=" Kiosk")
        for user in fraud_delays
    ]
    rows += [payment(user, delay, user_id=user) for user, delay in fraud_delays.items()]
    rows += [payment("own label", is_fraud=True), payment("rejected", HOUR)]
    fraud_reports = [
        *(report(n, user, True) for n, user in enumerate([*fraud_delays, "rejected"])),
        report(9, "rejected", False),
    ]
    common_points_df = compromise.common_points_of_purchase(
        transactions(spark, rows), make_input_df(spark, "fraud_reports", fraud_reports)
    )
    assert sorted(records(common_points_df)) == [
        ("corner shop", MARCH, 1, 0, 0.25, 0.0),
        ("kiosk", MARCH, 3, 1, 0.75, 4 / 3),
    ]


def test_backlog_handles_early_decisions_reopened_alerts_and_days_without_events(spark):
    alert_rows = [
        ("early", "HIGH", START),
        ("reopened", "HIGH", START),
        ("untouched", "MEDIUM", START + DAY),
    ]
    alerts_df = spark.createDataFrame(
        alert_rows, "transaction_id string, risk_tier string, ingested_at timestamp_ntz"
    )
    decisions = [
        decision(1, "early", "INVESTIGATING", -DAY),
        decision(2, "reopened", "ESCALATED", DAY),
        *[decision(3, "reopened", "FALSE_POSITIVE", DAY)] * 2,
        decision(4, "reopened", "ESCALATED", 3 * DAY),
        decision(5, "early", "closed", 8 * DAY),
        decision(6, "no alert", "NEW", 9 * DAY),
    ]
    backlog_df = backlog.triage_backlog(
        alerts_df, make_input_df(spark, "triage_decisions", decisions)
    ).orderBy("risk_tier", "day")
    assert records(backlog_df.withColumn("day", F.day("day"))) == [
        (9, "HIGH", 2, 1, 1, 0, 0, 0.0),
        (10, "HIGH", 0, 0, 1, 0, 1, 1.0),
        (11, "HIGH", 0, 0, 1, 0, 1, 2.0),
        (12, "HIGH", 0, 0, 1, 1, 0, 3.0),
        (9, "MEDIUM", 0, 0, 0, 0, 0, None),
        (10, "MEDIUM", 1, 1, 0, 0, 0, 0.0),
        (11, "MEDIUM", 0, 1, 0, 0, 0, 1.0),
        (12, "MEDIUM", 0, 1, 0, 0, 0, 2.0),
    ]


def test_incident_detection_sessionizes_labeled_fraud_and_sums_amount_before_first_alert(
    scores,
):
    fraud_label = {"labeled_fraud": True}
    session_gap = 30 * MINUTE
    rows = [
        make_score_row("opens", amount=0.1, **fraud_label),
        make_score_row("false alarm", MINUTE, **TRAVEL_ALERT),
        make_score_row("refund", session_gap, amount=-0.3, **fraud_label),
        make_score_row("beside the alert", 2 * session_gap, amount=5.0, **fraud_label),
        make_score_row(
            "alert", 2 * session_gap, amount=None, **fraud_label, **VELOCITY_ALERT
        ),
        make_score_row(
            "no bridge", 2 * session_gap + MINUTE, labeled_fraud=None, **VELOCITY_ALERT
        ),
        make_score_row(
            "missed", 3 * session_gap + MICROSECOND, amount=7.0, **fraud_label
        ),
        make_score_row(
            "caught at once", DAY, amount=None, **fraud_label, **DRIFT_ALERT
        ),
    ]
    incidents_df = incidents.fraud_incident_detection(scores(*rows)).orderBy(
        "incident_start"
    )
    assert records(
        incidents_df,
        "transactions",
        "alerts",
        "seconds_to_alert",
        "total_amount",
        "amount_before_alert",
    ) == [
        (4, 1, 3600.0, 4.8, -0.2),
        (1, 0, None, 7.0, 7.0),
        (1, 1, 0.0, 0.0, 0.0),
    ]
