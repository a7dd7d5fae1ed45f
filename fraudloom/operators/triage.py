"""Alert triage for analysts: the review queue, evidence summaries, decisions and outcome metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.functions.clock import MICROS_PER_HOUR, micros_between
from fraudloom.operators.distributions import order_statistics
from fraudloom.operators.relational import combine_single_rows, top_n
from fraudloom.operators.reports import filter_by_tier
from fraudloom.operators.skew import get_first_per_key
from fraudloom.scratch import keep
from fraudloom.vocabulary import (
    ALL,
    ARCHETYPES,
    CONFIRMED_FRAUD,
    CRITICAL,
    DISPOSITIONS,
    FALSE_POSITIVE,
    NEW,
)

QUEUE_SIZE = 100
QUEUE_SORTS = {
    "score": "risk_score",
    "amount": "amount",
    "time": "transaction_timestamp",
}
QUEUE_FRAUD_TYPES = {archetype.short_name: archetype.flag for archetype in ARCHETYPES}
CASE_COLUMNS = ("transaction_id", "disposition", "decided_at", "decision_id")
SHORT_ID_LENGTH = 16

# When a transaction has several decisions, the one that sorts last by these columns is current.
DECISION_ORDER = ("decided_at", "decision_id")

_ATTRIBUTION_COLUMN = "primary_fraud_attribution"


def triage_queue(
    alerts: DataFrame,
    tier: str = CRITICAL,
    fraud_type: str = ALL,
    sort: str = "score",
    limit: int = QUEUE_SIZE,
) -> DataFrame:
    """Return the highest-priority alerts. ``fraud_type`` filters on its flag, so multi-signal alerts are included."""
    if sort not in QUEUE_SORTS:
        raise ValueError(f"sort must be one of {', '.join(QUEUE_SORTS)}, not {sort!r}")
    if fraud_type not in (*QUEUE_FRAUD_TYPES, ALL):
        raise ValueError(
            f"fraud_type must be one of {', '.join((*QUEUE_FRAUD_TYPES, ALL))}, not {fraud_type!r}"
        )
    filtered_alerts = filter_by_tier(alerts, "risk_tier", tier)
    if fraud_type != ALL:
        filtered_alerts = filtered_alerts.filter(QUEUE_FRAUD_TYPES[fraud_type])
    candidates = filtered_alerts.select(
        *schemas.BASE_COLUMNS,
        *schemas.MERCHANT_COLUMNS,
        *schemas.LOCATION_COLUMNS,
        "risk_score",
        "risk_tier",
        _ATTRIBUTION_COLUMN,
        *schemas.KEY_EVIDENCE_COLUMNS,
        "detection_accuracy",
    )
    queue = top_n(
        candidates,
        [F.desc_nulls_last(QUEUE_SORTS[sort]), "transaction_id"],
        limit,
        position="queue_position",
    )
    decimal_places = {"amount": 2, "ground_speed_mph": 0, "z_score": 2}
    return queue.withColumns(
        {name: F.round(name, scale) for name, scale in decimal_places.items()}
    )


def alert_evidence(alerts: DataFrame) -> DataFrame:
    """Return a short id and a one-line evidence summary per alert, omitting metrics that are null or round to zero."""
    speed = F.round("ground_speed_mph")
    burst_count = F.col("txn_count_60s")
    z_score = F.round("z_score", 2)
    evidence_parts = (
        F.when(speed != 0, F.format_string("Ground Speed: %,.0f mph", speed)),
        F.when(burst_count != 0, F.format_string("Burst: %d txns/60s", burst_count)),
        F.when(z_score != 0, F.format_string("Z-Score: %.2fσ", z_score)),
    )
    short_id = F.concat(F.left("transaction_id", F.lit(SHORT_ID_LENGTH)), F.lit("..."))
    return alerts.select(
        "transaction_id",
        short_id.alias("short_id"),
        F.concat_ws(" · ", *evidence_parts).alias("evidence"),
    )


def is_accepted() -> Column:
    """Return whether a decision's disposition exactly matches one of ``DISPOSITIONS``; never null."""
    return F.coalesce(F.col("disposition").isin(*DISPOSITIONS), F.lit(False))


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest accepted decision for each transaction id. All state transitions are allowed."""
    accepted_df = decisions.filter(is_accepted()).select(*CASE_COLUMNS)
    return get_first_per_key(
        accepted_df, ["transaction_id"], [F.desc(name) for name in DECISION_ORDER]
    )


def disposition_counts(cases: DataFrame) -> DataFrame:
    """Count current decisions by disposition, most frequent first."""
    return cases.groupBy("disposition").count().orderBy(F.desc("count"), "disposition")


def triage_status(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Return each alert with its current disposition, defaulting to NEW if it has no decision."""
    return _with_case(alerts, cases).select(
        "transaction_id",
        "user_id",
        "risk_score",
        "risk_tier",
        _ATTRIBUTION_COLUMN,
        "disposition",
        "decided_at",
    )


def triage_counters(
    alerts: DataFrame, cases: DataFrame, tier: str = CRITICAL, fraud_type: str = ALL
) -> DataFrame:
    """Return the queue size, plus reviewed, confirmed fraud and false positive counts across all current decisions."""
    queue = triage_queue(alerts, tier, fraud_type)
    reviewed_count = F.count_if(F.col("disposition") != NEW).alias("reviewed")
    return combine_single_rows(
        queue.agg(F.count("*").alias("alerts_in_queue")),
        cases.agg(reviewed_count, *_closed_counts()),
    )


def triage_outcomes(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute closed and open alert counts, analyst precision and exact median time to close per attribution."""
    is_closed = F.col("disposition").isin(CONFIRMED_FRAUD, FALSE_POSITIVE)
    micros_to_close = F.when(
        is_closed, micros_between(F.col("transaction_timestamp"), F.col("decided_at"))
    )
    reviews = keep(
        _with_case(alerts, cases).select(
            _ATTRIBUTION_COLUMN, "disposition", micros_to_close.alias("delay")
        )
    )
    median_ranks = {
        "lower": lambda count: F.ceil(count / 2),
        "upper": lambda count: F.floor(count / 2) + 1,
    }
    closed_count = F.col("confirmed_fraud") + F.col("false_positives")
    return (
        reviews.groupBy(_ATTRIBUTION_COLUMN)
        .agg(F.count("*").alias("alerts"), *_closed_counts())
        .join(
            order_statistics(reviews, _ATTRIBUTION_COLUMN, "delay", median_ranks),
            _ATTRIBUTION_COLUMN,
            "left",
        )
        .withColumns(
            {
                "open_alerts": F.col("alerts") - closed_count,
                "analyst_precision": F.try_divide("confirmed_fraud", closed_count),
                "median_hours_to_close": (F.col("lower") + F.col("upper"))
                / (2 * MICROS_PER_HOUR),
            }
        )
        .drop(*median_ranks)
    )


def _with_case(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    return alerts.join(cases, "transaction_id", "left").fillna({"disposition": NEW})


def _closed_counts() -> list[Column]:
    return [
        F.count_if(F.col("disposition") == CONFIRMED_FRAUD).alias("confirmed_fraud"),
        F.count_if(F.col("disposition") == FALSE_POSITIVE).alias("false_positives"),
    ]
