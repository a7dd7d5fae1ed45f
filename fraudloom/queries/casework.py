"""Queries for alert triage, case investigation and review outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fraudloom import filesystem, schemas
from fraudloom.operators import (
    backlog,
    compromise,
    detectors,
    incidents,
    monitoring,
    rings,
    scoring,
    triage,
)
from fraudloom.operators.case_history import (
    build_state_periods,
    get_states_as_of,
    summarise_transitions,
)
from fraudloom.queries import derived
from fraudloom.scratch import keep, resolve_output_dir
from fraudloom.sources import exports
from fraudloom.sources.inputs import read_input
from fraudloom.vocabulary import ALL, CRITICAL, VELOCITY


def triage_queue(
    spark: SparkSession,
    data_dir: str,
    tier: str = CRITICAL,
    fraud_type: str = ALL,
    sort: str = "score",
) -> DataFrame:
    """Return the top alerts to review for the given tier, fraud type and sort order."""
    return triage.triage_queue(derived.alerts(spark, data_dir), tier, fraud_type, sort)


def triage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its current review state."""
    return triage.triage_status(
        derived.alerts(spark, data_dir), derived.cases(spark, data_dir)
    )


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short ID and a one-line evidence summary for each alert."""
    return triage.alert_evidence(derived.alerts(spark, data_dir))


def triage_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default queue size and the counts of reviews, confirmations and false positives."""
    return triage.triage_counters(
        derived.alerts(spark, data_dir), derived.cases(spark, data_dir)
    )


def disposition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviewed transactions by current disposition."""
    return triage.disposition_counts(derived.cases(spark, data_dir))


def triage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize closed alerts, confirmed fraud and time to close by archetype."""
    return triage.triage_outcomes(
        derived.alerts(spark, data_dir), derived.cases(spark, data_dir)
    )


def triage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert counts by review state and the age of open alerts for each day and tier."""
    predictions = scoring.add_verdict_columns(
        detectors.detect_all(derived.valid(spark, data_dir))
    )
    return backlog.triage_backlog(
        predictions.filter("detected_fraud"),
        read_input(spark, data_dir, "triage_decisions"),
    )


def case_history(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each case's review state periods, optionally only those in effect at the start of the day ``as_of``."""
    periods = build_state_periods(read_input(spark, data_dir, "triage_decisions"))
    return get_states_as_of(periods, as_of) if as_of else periods


def disposition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and timing of review state transitions, marking those that reverse a decision."""
    return summarise_transitions(case_history(spark, data_dir))


def export_dispositions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the current dispositions as CSV and read them back."""
    path = filesystem.join(resolve_output_dir(spark, output_dir), "dispositions")
    return exports.export_dispositions(derived.cases(spark, data_dir), path)


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's alerts into cases based on the time between them."""
    return incidents.alert_cases(derived.alerts(spark, data_dir))


def fraud_incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection status, time to detection and loss before detection for each labeled fraud incident."""
    return incidents.fraud_incident_detection(derived.scores(spark, data_dir))


def card_testing_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card-testing episode with the user's spending over the following day."""
    scores = keep(
        derived.scores(spark, data_dir).select(
            *schemas.BASE_COLUMNS, VELOCITY.flag, "detected_fraud"
        )
    )
    return incidents.card_testing_follow_up(scores)


def card_testing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users whose cards were tested at the same merchants into fraud rings."""
    return rings.card_testing_rings(
        detectors.detect_velocity_spikes(derived.valid(spark, data_dir))
    )


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected counts of customers reporting fraud soon after a purchase, by merchant and month."""
    reports = read_input(spark, data_dir, "fraud_reports")
    return compromise.common_points_of_purchase(derived.valid(spark, data_dir), reports)


def blind_review_sample(
    spark: SparkSession, data_dir: str, per_tier: int = 200
) -> DataFrame:
    """Draw a reproducible sample, stratified by tier, for independent labeling."""
    scores = keep(
        derived.scores(spark, data_dir).select(*monitoring.BLIND_REVIEW_COLUMNS)
    )
    return monitoring.blind_review_sample(scores, per_tier)
