"""Tests for performance-critical physical plans: shuffles, scans, pruning, and no Python UDFs in the hot path."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from fraudloom.operators import (
    calibration,
    detectors,
    evaluation,
    incidents,
    monitoring,
    reports,
    scoring,
    triage,
)
from fraudloom.queries import derived, detection, warehouse
from fraudloom.schemas import RAW_TRANSACTIONS
from fraudloom.scratch import keep
from fraudloom.sources.inputs import read_input
from fraudloom.vocabulary import DRIFT, TRAVEL, VELOCITY
from tests.builders import make_payment_burst, append_input_file
from tests.compare import assert_matches_sql, records
from tests.sessions import SKEW_SETTINGS, session_with

_FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "InPandas",
    "InArrow",
)


@pytest.fixture
def plan_of(capsys):
    def get_checked_plan(df) -> str:
        df.explain()
        plan = capsys.readouterr().out
        assert not [operator for operator in _FORBIDDEN_OPERATORS if operator in plan]
        return plan

    return get_checked_plan


@pytest.fixture(scope="module")
def scores(spark, awkward_dir):
    return keep(derived.scores(spark, awkward_dir))


def test_all_detectors_share_one_scan_one_shuffle_and_one_sort(
    spark, awkward_dir, plan_of
):
    plan = plan_of(scoring.risk_scores(keep(derived.valid(spark, awkward_dir))))
    assert [
        plan.count(operator) for operator in ("FileScan", "Exchange", "Sort ", "Join")
    ] == [1, 1, 1, 0]


def test_transaction_windows_are_partitioned_by_segment_under_skew(
    skewed_spark, awkward_dir, plan_of
):
    plan = plan_of(scoring.risk_scores(keep(derived.valid(skewed_spark, awkward_dir))))
    time_window_specs = [
        spec
        for spec in re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
        if "_time" in spec
    ]
    assert time_window_specs
    assert all("_segment" in spec for spec in time_window_specs)
    assert "SortMergeJoin" not in plan


def test_no_intermediate_results_are_written_under_skew(
    skewed_spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *_, **__: pytest.fail("rows were stored")
    )
    scores = derived.scores(skewed_spark, awkward_dir)
    assert_matches_sql(reports.overview_kpis(scores), "overview_kpis", awkward_dir)
    assert all(awkward_dir in file for file in scores.inputFiles())


@pytest.mark.parametrize(
    ("detect", "archetype", "unread", "summarised"),
    [
        (
            detectors.detect_behavioral_drift,
            DRIFT,
            {"merchant_name", "latitude", "longitude"},
            {"amount"},
        ),
        (
            detectors.detect_velocity_spikes,
            VELOCITY,
            {"merchant_name", "latitude", "longitude"},
            {"amount"},
        ),
        (
            detectors.detect_impossible_travel,
            TRAVEL,
            {"merchant_name"},
            {"city", "latitude", "longitude"},
        ),
    ],
)
def test_detector_scans_prune_unused_columns_under_skew(
    skewed_spark, awkward_dir, capsys, detect, archetype, unread, summarised
):
    detectors.select_detector_columns(
        detect(derived.valid(skewed_spark, awkward_dir)), archetype
    ).explain("formatted")
    scans = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    row_scan_columns, summary_scan_columns = (
        set(re.findall(r"(\w+):", scan)) for scan in scans
    )
    assert row_scan_columns == RAW_TRANSACTIONS.keys() - unread
    assert summary_scan_columns == {
        "transaction_id",
        "user_id",
        "txn_timestamp",
        "ingested_at",
        *summarised,
    }


@pytest.mark.parametrize(("user", "scans"), [("ordinary", 1), ("user", 2)])
def test_filter_on_non_hot_user_prunes_skew_handling(
    skewed_spark, tmp_path, plan_of, user, scans
):
    append_input_file(
        tmp_path,
        "raw_transactions",
        [
            *make_payment_burst("hot", 900),
            *make_payment_burst("cold", 2, user_id="ordinary"),
        ],
    )
    user_scores = derived.scores(skewed_spark, str(tmp_path)).where(
        f"user_id = '{user}'"
    )
    assert plan_of(user_scores).count("FileScan") == scans
    assert max(records(user_scores, "txn_count_60s")) == (
        (2,) if user == "ordinary" else (61,)
    )


def test_user_filter_is_pushed_down_below_detectors(any_spark, awkward_dir, plan_of):
    statement = "SELECT * FROM risk_scores WHERE user_id = 'ann' AND detected_fraud"
    plan = plan_of(warehouse.top_risk_transactions(any_spark, awkward_dir, statement))
    above_windows, _, below_windows = plan.partition("Exchange hashpartitioning(_hash")
    assert "= ann" in below_windows and "= ann" not in above_windows


def test_duplicates_are_dropped_before_shuffle_and_unused_columns_are_pruned(
    spark, awkward_dir, plan_of
):
    plan = plan_of(detection.trailing_activity(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "merchant_name" not in plan
    assert "IsNotNull(user_id)" in plan


@pytest.mark.parametrize(
    "build",
    [
        evaluation.model_evaluation,
        calibration.threshold_calibration,
        calibration.quarterly_recalibration,
        calibration.joint_threshold_search,
        monitoring.score_stability,
        reports.merchant_risk,
    ],
)
def test_aggregations_scan_scores_once(scores, plan_of, build):
    plan = plan_of(build(scores))
    assert (plan.count("FileScan"), plan.count("Join")) == (1, 0)


def test_triage_queue_avoids_shuffle_and_pushes_down_filters(scores, plan_of):
    plan = plan_of(triage.triage_queue(scoring.fraud_attribution(scores)))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull" in plan


def test_rescoring_does_not_shuffle_or_join_alerts(spark, scores, awkward_dir, plan_of):
    scoring_configs = read_input(spark, awkward_dir, "scoring_configs")
    plan = plan_of(scoring.rescore(scoring.fraud_attribution(scores), scoring_configs))
    assert "hashpartitioning" not in plan
    assert "Join" not in plan


def test_alert_cases_use_partial_aggregation_before_shuffle(scores, plan_of):
    plan = plan_of(incidents.alert_cases(scoring.fraud_attribution(scores)))
    assert "partial_min" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize("settings", [{}, SKEW_SETTINGS], ids=["ordinary", "hot"])
def test_codegen_methods_stay_below_jit_size_limit(
    spark, awkward_dir, capsys, settings
):
    session = session_with(spark, settings | {"spark.sql.adaptive.enabled": "false"})
    derived.alerts(session, awkward_dir).where("risk_tier = 'CRITICAL'").explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
