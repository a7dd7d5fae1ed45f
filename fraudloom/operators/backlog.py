"""Daily snapshots of the review backlog, reconstructed from the decision log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.operators.triage import DECISION_ORDER, is_accepted
from fraudloom.vocabulary import (
    CONFIRMED_FRAUD,
    ESCALATED,
    FALSE_POSITIVE,
    INVESTIGATING,
    NEW,
)

_STATE_GROUPS = {
    "unreviewed": (NEW,),
    "investigating": (INVESTIGATING,),
    "escalated": (ESCALATED,),
    "closed": (CONFIRMED_FRAUD, FALSE_POSITIVE),
}


def triage_backlog(alerts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return new arrivals, alert counts by state and the mean age of open alerts, per day and risk tier.

    ``alerts`` must have ``transaction_id``, ``risk_tier`` and ``ingested_at``. Each tier gets a row for every day from
    the first arrival to the last arrival or decision. State counts are running totals of state changes, so the cost
    does not grow with the number of days an alert stays open.
    """
    state = F.col("state")
    previous_state = F.col("former")

    def net_change(*states: str) -> Column:
        return state.isin(*states).cast("int") - F.zeroifnull(
            previous_state.isin(*states).cast("int")
        )

    changes = _states_by_day(alerts, decisions).groupBy("risk_tier", "day")
    changes = changes.agg(
        F.count_if(previous_state.isNull()).alias("arrived"),
        *(
            F.sum(net_change(*states)).alias(name)
            for name, states in _STATE_GROUPS.items()
        ),
        F.sum(net_change(NEW, INVESTIGATING, ESCALATED) * F.unix_date("arrival")).alias(
            "open_arrival_days"
        ),
    )
    cumulative_window = Window.partitionBy("risk_tier").orderBy("day")
    open_alerts = F.col("unreviewed") + F.col("investigating") + F.col("escalated")
    mean_open_days = F.try_divide(
        open_alerts * F.unix_date("day") - F.col("open_arrival_days"), open_alerts
    )
    return (
        _fill_missing_days(changes)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in (*_STATE_GROUPS, "open_arrival_days")
            }
        )
        .select(
            "day",
            "risk_tier",
            "arrived",
            *_STATE_GROUPS,
            mean_open_days.alias("mean_open_days"),
        )
    )


def _states_by_day(alerts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each alert's ``state`` and previous state (``former``) on its arrival day and each later decision day."""
    daily_decisions = (
        decisions.filter(is_accepted())
        .groupBy("transaction_id", F.to_date("decided_at").alias("decided_on"))
        .agg(F.max(F.struct(*DECISION_ORDER, "disposition")).alias("decision"))
    )
    arrivals = alerts.select(
        "transaction_id", "risk_tier", F.to_date("ingested_at").alias("arrival")
    )
    event_days = F.array_distinct(
        F.array("arrival", F.greatest("arrival", "decided_on"))
    )
    latest_decision = F.max(
        F.when(F.col("decided_on") <= F.col("day"), F.col("decision"))
    )
    return (
        arrivals.join(daily_decisions, "transaction_id", "left")
        .withColumn("day", F.explode(event_days))
        .groupBy(*arrivals.columns, "day")
        .agg(F.coalesce(latest_decision["disposition"], F.lit(NEW)).alias("state"))
        .withColumn(
            "former",
            F.lag("state").over(Window.partitionBy("transaction_id").orderBy("day")),
        )
    )


def _fill_missing_days(changes: DataFrame) -> DataFrame:
    """Zero-fill missing days for every tier. The date range bounds the row count, so the data fits in one task."""
    day = F.col("day")
    tier_window = Window.partitionBy("risk_tier").orderBy("day")
    global_window = Window.partitionBy()
    start_day = F.when(
        F.lag(day).over(tier_window).isNull(), F.min(day).over(global_window)
    ).otherwise(day)
    end_day = F.coalesce(
        F.date_sub(F.lead(day).over(tier_window), 1), F.max(day).over(global_window)
    )
    exploded = changes.withColumn("days", F.sequence(start_day, end_day)).withColumn(
        "date", F.explode("days")
    )
    counts = (
        F.when(day == F.col("date"), F.col(name)).otherwise(0).alias(name)
        for name in changes.columns[2:]
    )
    return exploded.select("risk_tier", F.col("date").alias("day"), *counts)
