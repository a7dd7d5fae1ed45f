"""Per-user views: risk aggregates, spending baselines, and deviation from self-reported profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.config import DEFAULTS, Scoring
from fraudloom.functions.exact import (
    CENTS_PER_UNIT,
    WideMoments,
    cents_to_amount,
    rounded_ratio,
    split_cents,
    sum_cents,
    to_cents_double,
)
from fraudloom.functions.geo import haversine_miles
from fraudloom.functions.risk import risk_tier
from fraudloom.operators.joins import join_lookup
from fraudloom.vocabulary import ARCHETYPES

MIN_PAYMENTS = 5

# Exact sums from which a risk profile's rounded metrics are derived.
RUNNING_TOTALS = ("spent_cents", "risk_points", "alerts")


def user_risk_profiles(
    scores: DataFrame, profiles: DataFrame, scoring: Scoring = DEFAULTS.scoring
) -> DataFrame:
    """Return one row per user with transactions: volume, spend, flags, scores, home location, and highest risk tier."""
    return running_risk_profiles(scores, profiles, scoring).drop(*RUNNING_TOTALS)


def running_risk_profiles(
    scores: DataFrame,
    profiles: DataFrame,
    scoring: Scoring = DEFAULTS.scoring,
    prev_totals: DataFrame | None = None,
) -> DataFrame:
    """``user_risk_profiles`` with their ``RUNNING_TOTALS``, so that the result can be the ``so_far`` of more scores."""
    flag_counts = {
        archetype.count_column: F.count_if(archetype.flag) for archetype in ARCHETYPES
    }
    running_aggs = (
        sum_cents(to_cents_double(F.col("amount"))),
        F.sum("risk_score"),
        F.count_if("detected_fraud"),
    )
    sum_aggs = {
        "total_transactions": F.count("*"),
        **flag_counts,
        **dict(zip(RUNNING_TOTALS, running_aggs, strict=True)),
    }
    max_score_column = "max_risk_score"
    totals = (
        scores.groupBy("user_id")
        .agg(F.max("risk_score"), *sum_aggs.values())
        .toDF("user_id", max_score_column, *sum_aggs)
    )
    if prev_totals is not None:
        combined = totals.union(prev_totals.select(*totals.columns))
        totals = (
            combined.groupBy("user_id")
            .agg(F.max(max_score_column), *map(F.sum, sum_aggs))
            .toDF(*totals.columns)
        )
    transaction_count, spent_cents, score_sum, alert_count = map(
        F.col, ("total_transactions", *RUNNING_TOTALS)
    )
    user_metrics = totals.select(
        "user_id",
        risk_tier(F.col(max_score_column), scoring.cutoffs).alias("user_risk_tier"),
        transaction_count,
        (spent_cents / CENTS_PER_UNIT).alias("total_spend"),
        *flag_counts,
        sum(map(F.col, flag_counts)).alias("total_flags"),
        (score_sum / transaction_count).alias("avg_risk_score"),
        max_score_column,
        rounded_ratio(100 * alert_count, transaction_count, 2).alias("fraud_rate_pct"),
        *RUNNING_TOTALS,
    )
    home_locations = profiles.select("user_id", "home_city", "home_country").distinct()
    return home_locations.join(user_metrics, "user_id", "right")


def profile_deviation(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each transaction's distance from home and amount z-score against the user's self-reported profile.

    Requires no history, so it provides a signal even for a user's first transactions.
    """
    baselines = profiles.select(
        "user_id", "home_lat", "home_lon", "avg_amount", "std_amount"
    ).distinct()
    joined = join_lookup(
        transactions,
        baselines.withColumn("found", F.lit(True)),
        "user_id",
        ["transaction_id"],
        "left",
    )
    stddev = F.col("std_amount")
    return joined.select(
        "transaction_id",
        "user_id",
        F.col("found").isNotNull().alias("has_profile"),
        haversine_miles(
            *map(F.col, ("home_lat", "home_lon", "latitude", "longitude"))
        ).alias("miles_from_home"),
        F.when(stddev > 0, (F.col("amount") - F.col("avg_amount")) / stddev).alias(
            "profile_z"
        ),
    )


def observed_spending(scores: DataFrame, min_payments: int = MIN_PAYMENTS) -> DataFrame:
    """Compute the mean and standard deviation of unflagged amounts for each user with at least ``min_payments`` of them."""
    unflagged = scores.filter(~F.col("detected_fraud"))
    amount_parts = dict(
        zip(("_cents", "_vast"), split_cents(F.col("amount")), strict=True)
    )
    moments = WideMoments.from_columns("")
    return (
        unflagged.withColumns(amount_parts)
        .groupBy("user_id")
        .agg(
            *(
                F.zeroifnull(F.expr(agg_sql)).alias(name)
                for name, agg_sql in WideMoments.measures(*amount_parts).items()
            )
        )
        .filter(moments.amounts >= min_payments)
        .select(
            "user_id",
            cents_to_amount(moments.mean_cents()).alias("avg_amount"),
            cents_to_amount(moments.deviation_cents()).alias("std_amount"),
        )
    )
