"""Tests for ordering, parameters, formatting and failing checks, which unordered comparisons of default results miss."""

import pytest
from pyspark.sql import functions as F

from fraudloom.operators import (
    calibration,
    distributions,
    profiles,
    quality,
    reports,
    scoring,
    triage,
)
from fraudloom.queries import derived
from fraudloom.scratch import keep
from fraudloom.sources.inputs import read_input
from fraudloom.vocabulary import VELOCITY
from tests.compare import expected_table, records


@pytest.fixture(scope="module")
def scores(spark, awkward_dir):
    return keep(derived.scores(spark, awkward_dir))


@pytest.fixture(scope="module")
def alerts(scores):
    return scoring.fraud_attribution(scores)


@pytest.mark.parametrize(
    "build",
    [reports.alerts_by_archetype, reports.tier_distribution, reports.monthly_timeline],
)
def test_sorted_reports_match_expected_order(alerts, awkward_dir, build):
    assert (
        build(alerts).toArrow().to_pylist()
        == expected_table(build.__name__, awkward_dir).to_pylist()
    )


@pytest.mark.parametrize(
    ("tier", "fraud_type", "sort"),
    [("ALL", "ALL", "time"), ("HIGH", "travel", "amount"), ("ALL", "drift", "score")],
)
def test_triage_queue_applies_filters_and_sort(alerts, tier, fraud_type, sort):
    expected_rows = [
        row
        for row in alerts.orderBy("transaction_id").collect()
        if tier in ("ALL", row.risk_tier)
        and (fraud_type == "ALL" or row[triage.QUEUE_FRAUD_TYPES[fraud_type]])
    ]
    sort_column = triage.QUEUE_SORTS[sort]
    expected_rows.sort(
        key=lambda row: (row[sort_column] is not None, row[sort_column]), reverse=True
    )
    queue = triage.triage_queue(alerts, tier, fraud_type, sort)
    expected_ids = [row.transaction_id for row in expected_rows[:100]]
    assert records(queue, "queue_position", "transaction_id") == list(
        enumerate(expected_ids, start=1)
    )


@pytest.mark.parametrize(
    "options", [{"tier": "critical"}, {"fraud_type": "theft"}, {"sort": "amount; --"}]
)
def test_triage_queue_rejects_unknown_options(alerts, options):
    with pytest.raises(ValueError, match="must be one of"):
        triage.triage_queue(alerts, **options)


def test_top_users_and_flag_totals_filter_by_tier(spark, scores, awkward_dir):
    users = profiles.user_risk_profiles(
        scores, read_input(spark, awkward_dir, "user_profiles")
    )
    top_users = reports.top_users(users, tier="CRITICAL", limit=2).collect()
    assert [(row.list_position, row.user_risk_tier) for row in top_users] == [
        (1, "CRITICAL"),
        (2, "CRITICAL"),
    ]
    flags = reports.flag_totals(users, tier="CRITICAL", limit=2)
    assert flags.agg(F.sum("count")).first()[0] == sum(
        row.total_flags for row in top_users
    )
    assert records(reports.flag_totals(users, tier="LOW"), "count") == [(0,)] * 3


def test_alert_evidence_formatting(spark):
    alerts = spark.createDataFrame(
        [
            ("0123456789abcdefgh", 1234566.5, 1200, -1003.395),
            ("😀", 0.49, 1, -0.0049),
            ("c", None, 3, 3.005),
        ],
        "transaction_id string, ground_speed_mph double, txn_count_60s long, z_score double",
    )
    assert records(triage.alert_evidence(alerts), "short_id", "evidence") == [
        (
            "0123456789abcdef...",
            "Ground Speed: 1,234,567 mph · Burst: 1200 txns/60s · Z-Score: -1003.40σ",
        ),
        ("😀...", "Burst: 1 txns/60s"),
        ("c...", "Burst: 3 txns/60s · Z-Score: 3.01σ"),
    ]


def test_histogram_edges_are_exact(spark):
    df = spark.createDataFrame(
        [(value, 7.0) for value in (-0.1, 0.19, 0.2, 0.5, 0.8, None)],
        "x double, same double",
    )
    bins = distributions.compute_histograms(
        distributions.to_histogram_input(df, "x", 2, 3),
        distributions.to_histogram_input(df, "same", 0, 5),
    )
    assert sorted(records(bins)) == [
        ("same", 1, 7.0, 7.0, 6),
        ("x", 1, -0.1, 0.2, 2),
        ("x", 2, 0.2, 0.5, 1),
        ("x", 3, 0.5, 0.8, 2),
    ]


def test_calibration_with_custom_threshold_sweep(scores):
    sweep = calibration.Sweep(
        VELOCITY, "min_count", "payments", "txn_count_60s", (1, 10_000), inclusive=True
    )
    all_flagged, none_flagged = (
        calibration.threshold_calibration(scores, [sweep])
        .orderBy("threshold_value")
        .collect()
    )
    assert (all_flagged.fn, all_flagged.recall_score) == (0, 1.0)
    assert (
        none_flagged.tp,
        none_flagged.fp,
        none_flagged.fn,
        none_flagged.f1_score,
    ) == (0, 0, all_flagged.tp, 0.0)


def test_quality_report_counts_failures(spark):
    df = spark.createDataFrame(
        [("a", "LOW"), ("a", "BAD"), (None, "BAD"), (None, None)],
        "id string, tier string",
    )
    expectations = quality.Expectations(
        not_null=("id", "tier"), unique=("id",), accepted_values={"tier": ("LOW",)}
    )
    assert sorted(records(quality.quality_report({"t": df}, {"t": expectations}))) == [
        ("t", "id", "not_null", 2, False),
        ("t", "id", "unique", 1, False),
        ("t", "tier", "accepted_values", 1, False),
        ("t", "tier", "not_null", 1, False),
    ]
