"""Reports over a built warehouse. Each is a lightweight scan of stored tables, with no rescoring."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from fraudloom.operators import (
    calibration,
    diagnostics,
    evaluation,
    incidents,
    monitoring,
    reports,
    rings,
    sketches,
    triage,
)
from fraudloom.plans.upserts import CaseTable
from fraudloom.plans.warehouse import Warehouse

# Current analyst dispositions, if any have been recorded in the warehouse directory.
_CASES = "cases"

_BUILDERS_BY_TABLES = {
    ("risk_scores",): (
        reports.overview_kpis,
        reports.merchant_risk,
        diagnostics.simultaneous_distant_payments,
        evaluation.monthly_model_evaluation,
        calibration.full_precision_recall_curves,
        calibration.quarterly_recalibration,
        calibration.joint_threshold_search,
        monitoring.adaptive_drift_threshold,
        monitoring.score_stability,
        monitoring.blind_review_sample,
        incidents.fraud_incident_detection,
        incidents.card_testing_follow_up,
        rings.card_testing_rings,
        sketches.approx_signal_quantiles,
        sketches.approx_distinct_users,
    ),
    ("fraud_attribution",): (
        reports.alerts_by_archetype,
        reports.tier_distribution,
        reports.monthly_timeline,
        reports.accuracy_breakdown,
        reports.top_cities,
        reports.travel_stats,
        reports.top_travel,
        reports.travel_hotspots,
        reports.velocity_stats,
        reports.velocity_bursts,
        reports.drift_stats,
        reports.top_drift,
        triage.triage_queue,
        triage.alert_evidence,
        incidents.alert_cases,
        sketches.approx_heavy_hitters,
    ),
    ("user_risk_profiles",): (
        reports.user_tier_counts,
        reports.top_users,
        reports.flag_totals,
    ),
    ("model_evaluation",): (
        evaluation.evaluation_report,
        evaluation.metrics_long,
        evaluation.confusion_grid,
    ),
    ("threshold_calibration",): (calibration.calibration_curves,),
    ("risk_scores", "user_risk_profiles"): (reports.run_summary,),
    ("fraud_attribution", "user_risk_profiles"): (reports.alert_histograms,),
    (_CASES,): (triage.disposition_counts,),
    ("fraud_attribution", _CASES): (
        triage.triage_status,
        triage.triage_counters,
        triage.triage_outcomes,
    ),
}


class Report(NamedTuple):
    """A report builder and the names of its input tables."""

    build: Callable[..., DataFrame]
    tables: tuple[str, ...]


REPORTS = {
    build.__name__: Report(build, tables)
    for tables, builders in _BUILDERS_BY_TABLES.items()
    for build in builders
}


def report(warehouse: Warehouse, name: str, **options: object) -> DataFrame:
    """Build the named report from ``REPORTS``, forwarding ``options`` to its builder."""
    build, tables = REPORTS[name]
    cases = CaseTable(warehouse.spark, warehouse.root).cases
    return build(
        *(
            cases.read() if table == _CASES else warehouse.gold(table)
            for table in tables
        ),
        **options
    )
