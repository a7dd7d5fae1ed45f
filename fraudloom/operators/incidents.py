"""Sessionisation of transactions into analyst cases, fraud incidents and card-testing episodes."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import (
    MICROS_PER_SECOND,
    floor_timestamp,
    micros_between,
    timedelta_to_micros,
    to_micros,
)
from fraudloom.functions.exact import (
    CENTS_PER_UNIT,
    split_cents,
    sum_cents,
    to_cents_double,
)
from fraudloom.operators.joins import join_lookup
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.skew import running_totals
from fraudloom.scratch import keep
from fraudloom.vocabulary import VELOCITY

CASE_GAP = timedelta(minutes=30)
INCIDENT_GAP = timedelta(minutes=30)
EPISODE_GAP = timedelta(seconds=60)
FOLLOW_UP_PERIOD = timedelta(hours=24)

# An (aggregate function, input column) pair. The function also merges partial results, so it must be a sum, min or max.
Measure = tuple[Callable[[Column], Column], Column]


def sessionise(
    df: DataFrame, max_gap: timedelta, measures: Mapping[str, Measure]
) -> DataFrame:
    """Group each user's rows into sessions, returning ``start``, ``end`` and the measures for each.

    A gap longer than ``max_gap`` starts a new session. Rows in the same time bucket of length ``max_gap`` always share
    a session, so they are pre-aggregated. The window then processes at most one row per user and bucket, regardless of
    transaction volume.
    """
    event_time = F.col("transaction_timestamp")
    measures = {"start": (F.min, event_time), "end": (F.max, event_time), **measures}
    buckets = df.groupBy("user_id", floor_timestamp(event_time, max_gap)).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items())
    )
    user_window = Window.partitionBy("user_id").orderBy("start")
    is_new_session = micros_between(
        F.lag("end").over(user_window), F.col("start")
    ) > timedelta_to_micros(max_gap)
    return (
        buckets.withColumn("after_pause", is_new_session)
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            *(agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in measures.items())
        )
        .drop("session")
    )


def alert_cases(alerts: DataFrame, max_gap: timedelta = CASE_GAP) -> DataFrame:
    """Sessionise each user's alerts into cases. The lead alert has the highest score, with ties going to the earliest."""
    priority = F.struct(
        (-F.col("risk_score")).alias("negated_score"),
        "transaction_timestamp",
        "transaction_id",
    )
    cents = to_cents_double(F.col("amount"))
    measures = {
        "alerts": (F.sum, F.lit(1)),
        "cents": (sum_cents, cents),
        "lead": (F.min, priority),
    }
    return sessionise(alerts, max_gap, measures).select(
        "user_id",
        F.col("start").alias("case_start"),
        F.col("end").alias("case_end"),
        F.col("alerts").alias("alert_count"),
        (F.col("cents") / CENTS_PER_UNIT).alias("total_amount"),
        (-F.col("lead.negated_score")).alias("max_risk_score"),
        F.col("lead.transaction_id").alias("lead_transaction_id"),
    )


def fraud_incident_detection(
    scores: DataFrame, max_gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Sessionise labeled fraud into incidents, with the alert count, time to first alert and amount lost before it.

    A user's time bucket of length ``max_gap`` belongs to at most one incident, so payments are joined on user and bucket
    rather than to all of the user's incidents. The lookup covers only the buckets leading up to a delayed first alert.
    """
    event_time = F.col("transaction_timestamp")
    cents = F.col("cents")
    first_alert = F.col("first_alert_at")
    with_cents = scores.withColumn(
        "cents", F.zeroifnull(to_cents_double(F.col("amount")))
    )
    fraud = keep(
        with_cents.filter("labeled_fraud").select(
            "user_id", "transaction_id", event_time, cents, "detected_fraud"
        )
    )
    measures = {
        "transactions": (F.sum, F.lit(1)),
        "alerts": (F.sum, F.col("detected_fraud").cast("int")),
        "first_alert_at": (F.min, F.when(F.col("detected_fraud"), event_time)),
        "cents": (sum_cents, cents),
    }
    incidents = keep(sessionise(fraud, max_gap, measures))

    def to_bucket(timestamp: Column) -> Column:
        return to_micros(floor_timestamp(timestamp, max_gap)).alias("slot")

    buckets = F.sequence(
        to_bucket(F.col("start")),
        to_bucket(first_alert),
        F.lit(timedelta_to_micros(max_gap)).cast("long"),
    )
    pre_alert_buckets = incidents.filter(first_alert > F.col("start")).withColumn(
        "slot", F.explode(buckets)
    )
    pre_alert_buckets = pre_alert_buckets.select(
        F.struct("user_id", "slot").alias("place"), "start", first_alert
    )
    keyed_fraud = fraud.withColumn("place", F.struct("user_id", to_bucket(event_time)))
    undetected = join_lookup(
        keyed_fraud, pre_alert_buckets, "place", ["transaction_id"], "inner"
    ).filter(event_time < first_alert)
    losses = undetected.groupBy("user_id", "start").agg(sum_cents(cents).alias("lost"))
    cents_before_alert = F.when(first_alert.isNull(), cents).otherwise(
        F.zeroifnull("lost")
    )
    return incidents.join(losses, ["user_id", "start"], "left").select(
        "user_id",
        F.col("start").alias("incident_start"),
        F.col("end").alias("incident_end"),
        "transactions",
        "alerts",
        first_alert,
        (micros_between(F.col("start"), first_alert) / MICROS_PER_SECOND).alias(
            "seconds_to_alert"
        ),
        (cents / CENTS_PER_UNIT).alias("total_amount"),
        (cents_before_alert / CENTS_PER_UNIT).alias("amount_before_alert"),
    )


def card_testing_follow_up(
    scores: DataFrame,
    max_gap: timedelta = EPISODE_GAP,
    period: timedelta = FOLLOW_UP_PERIOD,
) -> DataFrame:
    """Sessionise velocity alerts into episodes and total the user's other spending in the ``period`` after each.

    Many follow-up periods may overlap, so this avoids a range join. Each episode inserts two marker rows into the
    user's timeline, at its end and one period later, and the result is the difference of their running totals.
    ``scores`` is read more than once.
    """
    episodes = keep(
        sessionise(
            scores.filter(VELOCITY.flag), max_gap, {"flagged_count": (F.sum, F.lit(1))}
        )
    )
    episode = F.struct(
        F.col("start").alias("episode_start"),
        F.col("end").alias("episode_end"),
        "flagged_count",
    )
    start_marker, end_marker = 1, 2
    markers = episodes.withColumn(
        "marker", F.explode(F.lit([start_marker, end_marker]))
    ).select(
        "user_id",
        (
            to_micros(F.col("end"))
            + F.when(
                F.col("marker") == end_marker, timedelta_to_micros(period)
            ).otherwise(0)
        ).alias("moment"),
        "marker",
        episode.alias("episode"),
    )
    cents, overflow_cents = split_cents(F.col("amount"))
    # Transactions use marker 0 so that they sort before marker rows with the same timestamp.
    spending = scores.filter(~F.col(VELOCITY.flag)).select(
        "user_id",
        to_micros(F.col("transaction_timestamp")).alias("moment"),
        F.lit(0).alias("marker"),
        F.xxhash64("transaction_id").alias("tiebreak"),
        F.lit(1).alias("follow_up_count"),
        F.col("detected_fraud").cast("int").alias("follow_up_alerts"),
        cents.alias("cents"),
        overflow_cents.alias("vast"),
    )
    totals = {
        name: F.zeroifnull(name)
        for name in ("follow_up_count", "follow_up_alerts", "cents", "vast")
    }
    timeline = running_totals(
        union_by_name([spending, markers]),
        "user_id",
        ["moment", "marker", "tiebreak"],
        totals,
    )
    sign = F.when(F.col("marker") == end_marker, 1).otherwise(-1)
    return (
        timeline.filter(F.col("marker") > 0)
        .groupBy("user_id", "episode")
        .agg(*(F.sum(sign * F.col(name)).alias(name) for name in totals))
        .select("user_id", "episode.*", *totals)
        .withColumn(
            "follow_up_amount", (F.col("cents") + F.col("vast")) / CENTS_PER_UNIT
        )
        .drop("cents", "vast")
    )
