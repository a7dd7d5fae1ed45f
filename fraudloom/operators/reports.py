"""Metrics and rankings for the fraud dashboard. Every ranking ends in a unique tiebreaker, so it is deterministic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_timestamp,
    period_start,
)
from fraudloom.functions.exact import (
    CENTS_PER_UNIT,
    WIDE_INTEGER,
    mean_money,
    rounded_ratio,
    sum_cents,
    sum_money,
    to_cents_double,
)
from fraudloom.functions.names import normalized_merchant_key
from fraudloom.functions.risk import tier_rank
from fraudloom.operators.distributions import compute_histograms, to_histogram_input
from fraudloom.operators.relational import combine_single_rows, top_n
from fraudloom.vocabulary import (
    ALL,
    ARCHETYPES,
    CRITICAL,
    DRIFT,
    HIGH,
    TIERS,
    TRAVEL,
    VELOCITY,
)


def dataset_summary(transactions: DataFrame) -> DataFrame:
    """Summarize a dataset's row count, label distribution, fraud rate among labeled rows, and time range."""
    is_fraud = F.col("is_fraud")
    return transactions.agg(
        F.count("*").alias("total_rows"),
        F.count_if(~is_fraud).alias("legitimate_rows"),
        F.count_if(is_fraud).alias("fraud_rows"),
        F.count_if(is_fraud.isNull()).alias("unlabeled_rows"),
        *(
            F.count_if(F.col("fraud_type") == archetype.label).alias(
                f"{archetype.label}_rows"
            )
            for archetype in ARCHETYPES
        ),
        F.try_divide(F.count_if(is_fraud), F.count(is_fraud)).alias("fraud_rate"),
        F.min("transaction_timestamp").alias("first_timestamp"),
        F.max("transaction_timestamp").alias("last_timestamp"),
    )


def overview_kpis(scores: DataFrame) -> DataFrame:
    """Return transaction, alert, critical-tier and high-tier counts, and the mean alert score."""
    alert_score = F.when(F.col("detected_fraud"), F.col("risk_score"))
    return scores.agg(
        *_summary_counts(), _rounded_mean(alert_score, 2).alias("avg_flagged_score")
    )


def run_summary(scores: DataFrame, user_risk_profiles: DataFrame) -> DataFrame:
    """Return a single-row summary of a warehouse run."""
    flag_counts = (
        F.count_if(archetype.flag).alias(f"{archetype.short_name}_flags")
        for archetype in ARCHETYPES
    )
    users_at_risk = F.count_if(F.col("user_risk_tier").isin(CRITICAL, HIGH)).alias(
        "users_at_risk"
    )
    summary = combine_single_rows(
        scores.agg(*_summary_counts(), *flag_counts),
        user_risk_profiles.agg(users_at_risk),
    )
    return summary.withColumn(
        "flagged_pct",
        rounded_ratio(100 * F.col("flagged"), F.col("total_transactions"), 2),
    )


def alerts_by_archetype(alerts: DataFrame) -> DataFrame:
    """Count alerts per attributed archetype, most frequent first."""
    return (
        alerts.groupBy("primary_fraud_attribution")
        .count()
        .orderBy(F.desc("count"), "primary_fraud_attribution")
    )


def tier_distribution(alerts: DataFrame) -> DataFrame:
    """Count alerts per tier, most severe first."""
    rank = tier_rank(F.col("risk_tier")).alias("tier_rank")
    return (
        alerts.groupBy("risk_tier")
        .count()
        .select("risk_tier", rank, "count")
        .orderBy("tier_rank")
    )


def monthly_timeline(alerts: DataFrame) -> DataFrame:
    """Count alerts per calendar month and attributed archetype."""
    month = period_start("transaction_timestamp", "month").alias("month")
    archetype = F.col("primary_fraud_attribution").alias("archetype")
    return alerts.groupBy(month, archetype).count().orderBy("month", "archetype")


def accuracy_breakdown(alerts: DataFrame) -> DataFrame:
    """Count alerts by whether the ground-truth label confirms them."""
    return alerts.groupBy("detection_accuracy").count()


def top_cities(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the cities with the most alerts, with their mean alert score."""
    city_stats = alerts.groupBy(*schemas.LOCATION_COLUMNS).agg(
        F.count("*").alias("fraud_count"),
        _rounded_mean(F.col("risk_score"), 1).alias("avg_risk"),
    )
    return top_n(
        city_stats,
        [F.desc("fraud_count"), *map(F.asc_nulls_last, schemas.LOCATION_COLUMNS)],
        limit,
    )


def merchant_risk(scores: DataFrame) -> DataFrame:
    """Aggregate transactions, alerts and affected users per merchant, ignoring case and surrounding spaces in names.

    Pre-aggregating by merchant and user gives exact user counts and spreads high-volume merchants over many tasks.
    """
    is_alert = F.col("detected_fraud")
    merchant_user_stats = (
        scores.withColumn("merchant", normalized_merchant_key())
        .dropna(subset="merchant")
        .groupBy("merchant", "user_id")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(is_alert).alias("alerts"),
            F.count_if(VELOCITY.flag).alias("velocity_alerts"),
            sum_cents(F.when(is_alert, to_cents_double(F.col("amount")))).alias(
                "alert_cents"
            ),
        )
    )
    return merchant_user_stats.groupBy("merchant").agg(
        *(
            F.sum(name).alias(name)
            for name in ("transactions", "alerts", "velocity_alerts")
        ),
        F.count("*").alias("users"),
        F.count_if(F.col("alerts") > 0).alias("alerted_users"),
        (F.zeroifnull(sum_cents(F.col("alert_cents"))) / CENTS_PER_UNIT).alias(
            "alert_amount"
        ),
        (F.sum("alerts") / F.sum("transactions")).alias("alert_rate"),
    )


def travel_stats(alerts: DataFrame) -> DataFrame:
    """Return the count, mean and maximum speed, and mean distance of travel alerts."""
    return alerts.filter(TRAVEL.flag).agg(
        F.count("*").alias("total_flags"),
        F.round(F.avg("ground_speed_mph")).alias("avg_speed"),
        F.round(F.max("ground_speed_mph")).alias("max_speed"),
        F.round(F.avg("distance_miles")).alias("avg_distance"),
    )


def top_travel(alerts: DataFrame, limit: int = 500) -> DataFrame:
    """Return the travel alerts with the highest ground speeds."""
    gap_micros = F.rint(F.col("time_gap_hours") * MICROS_PER_HOUR)
    travel_alerts = alerts.filter(TRAVEL.flag).select(
        *schemas.BASE_COLUMNS,
        "city",
        "prev_city",
        F.round("distance_miles", 1).alias("distance_miles"),
        F.round("ground_speed_mph").alias("ground_speed_mph"),
        rounded_ratio(gap_micros, F.lit(MICROS_PER_MINUTE), 1).alias(
            "time_gap_minutes"
        ),
        "risk_score",
    )
    return top_n(travel_alerts, [F.desc("ground_speed_mph"), "transaction_id"], limit)


def travel_hotspots(alerts: DataFrame) -> DataFrame:
    """Return a map point for the destination of each travel alert that has coordinates."""
    geolocated = alerts.filter(TRAVEL.flag).dropna(subset=schemas.COORDINATE_COLUMNS)
    return geolocated.select(
        "transaction_id", *schemas.COORDINATE_COLUMNS, "city", "risk_score", "amount"
    )


def velocity_stats(alerts: DataFrame) -> DataFrame:
    """Return the count, mean burst size and mean amount of velocity alerts."""
    return alerts.filter(VELOCITY.flag).agg(
        F.count("*").alias("total_flags"),
        _rounded_mean(F.col("txn_count_60s"), 1).alias("avg_burst_size"),
        mean_money(F.col("amount")).alias("avg_amount"),
    )


def velocity_bursts(alerts: DataFrame, limit: int = 200) -> DataFrame:
    """Return the largest bursts of velocity alerts, grouped by user, city and one-minute tumbling window."""
    return top_n(
        _aggregate_bursts(alerts),
        [F.desc("txn_count"), "user_id", "burst_start", F.asc_nulls_last("city")],
        limit,
    )


def drift_stats(alerts: DataFrame) -> DataFrame:
    """Return the count of drift alerts and the mean and maximum of their signed z-scores."""
    scaled_z_score = F.rint(F.col("z_score") * 10_000).cast(WIDE_INTEGER)
    return alerts.filter(DRIFT.flag).agg(
        F.count("*").alias("total_flags"),
        rounded_ratio(F.sum(scaled_z_score), F.count("z_score") * 10_000, 2).alias(
            "avg_z_score"
        ),
        F.round(F.max("z_score"), 2).alias("max_z_score"),
    )


def top_drift(alerts: DataFrame, limit: int = 500) -> DataFrame:
    """Return the drift alerts with the highest signed z-scores, with the user's rolling average amount."""
    outliers = (
        alerts.filter(DRIFT.flag)
        .withColumns({name: F.round(name, 2) for name in ("amount", "z_score")})
        .select(
            *schemas.BASE_COLUMNS,
            "rolling_avg_30d",
            "z_score",
            "merchant_category",
            "city",
            "risk_score",
        )
    )
    return top_n(outliers, [F.desc("z_score"), "transaction_id"], limit)


def user_tier_counts(user_risk_profiles: DataFrame) -> DataFrame:
    """Count users per tier, most severe first. Empty tiers have a count of 0."""
    counts = user_risk_profiles.agg(
        *(F.count_if(F.col("user_risk_tier") == tier).alias(tier) for tier in TIERS)
    )
    tier_counts = counts.unpivot([], list(TIERS), "user_risk_tier", "user_count")
    rank = tier_rank(F.col("user_risk_tier")).alias("tier_rank")
    return tier_counts.select("user_risk_tier", rank, "user_count").orderBy("tier_rank")


def top_users(
    user_risk_profiles: DataFrame, tier: str = ALL, limit: int = 500
) -> DataFrame:
    """Return the highest-risk users, optionally filtered to one tier."""
    users = filter_by_tier(user_risk_profiles, "user_risk_tier", tier)
    ranked_users = top_n(
        users, [F.desc("max_risk_score"), F.desc("total_flags"), "user_id"], limit
    )
    return ranked_users.withColumn("avg_risk_score", F.round("avg_risk_score", 1))


def flag_totals(
    user_risk_profiles: DataFrame, tier: str = ALL, limit: int = 500
) -> DataFrame:
    """Sum the flag counts of the ``top_users`` per archetype."""
    users = top_users(user_risk_profiles, tier, limit)
    totals = users.agg(
        *(
            F.zeroifnull(F.sum(archetype.count_column)).alias(archetype.title)
            for archetype in ARCHETYPES
        )
    )
    return totals.unpivot([], totals.columns, "archetype", "count")


def alert_histograms(alerts: DataFrame, user_risk_profiles: DataFrame) -> DataFrame:
    """Compute histograms of travel speed, burst size, drift z-score and mean user score. ``alerts`` is read three times."""
    return compute_histograms(
        to_histogram_input(
            alerts.filter(TRAVEL.flag), "ground_speed_mph", digits=0, bins=50
        ),
        to_histogram_input(_aggregate_bursts(alerts), "txn_count", digits=0, bins=30),
        to_histogram_input(alerts.filter(DRIFT.flag), "z_score", digits=2, bins=50),
        to_histogram_input(user_risk_profiles, "avg_risk_score", digits=1, bins=50),
    )


def filter_by_tier(df: DataFrame, column: str, tier: str) -> DataFrame:
    """Filter rows to one tier, or return all rows if ``tier`` is ``ALL``."""
    if tier not in (*TIERS, ALL):
        raise ValueError(
            f"tier must be one of {', '.join((*TIERS, ALL))}, not {tier!r}"
        )
    return df if tier == ALL else df.filter(F.col(column) == tier)


def _aggregate_bursts(alerts: DataFrame) -> DataFrame:
    minute = floor_timestamp(
        F.col("transaction_timestamp"), timedelta(minutes=1)
    ).alias("minute")
    return (
        alerts.filter(VELOCITY.flag)
        .groupBy("user_id", "city", minute)
        .agg(
            F.min("transaction_timestamp").alias("burst_start"),
            F.count("*").alias("txn_count"),
            sum_money(F.col("amount")).alias("total_amount"),
            mean_money(F.col("amount")).alias("avg_amount"),
            F.max("risk_score").alias("max_risk_score"),
        )
        .select(
            "user_id",
            "burst_start",
            "txn_count",
            "total_amount",
            "avg_amount",
            "city",
            "max_risk_score",
        )
    )


def _summary_counts() -> list[Column]:
    return [
        F.count("*").alias("total_transactions"),
        F.count_if("detected_fraud").alias("flagged"),
        F.count_if(F.col("risk_tier") == CRITICAL).alias("critical_alerts"),
        F.count_if(F.col("risk_tier") == HIGH).alias("high_alerts"),
    ]


def _rounded_mean(integer_column: Column, digits: int) -> Column:
    return rounded_ratio(F.sum(integer_column), F.count(integer_column), digits)
