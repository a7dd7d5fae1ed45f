"""Approximate aggregations. Each partition builds fixed-size sketches, and only the sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.skew import partition_group

SIGNALS = ("amount", "ground_speed_mph", "z_score")
DIMENSIONS = ("user_id", "merchant_name", "city")

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_REGISTER_BITS = 14
# Tracking this many values keeps the top-k count error below 0.03% of all rows.
TRACKED_VALUES = 10_000


def approx_signal_quantiles(
    scores: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate amount, speed and z-score quantiles per merchant category, for threshold tuning."""
    estimates = F.percentile_approx(
        "value", [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    quantile_pairs = F.arrays_zip(
        F.lit(list(permilles)).alias("quantile_permille"), "estimate"
    )
    return (
        scores.unpivot("merchant_category", list(SIGNALS), "signal", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("merchant_category", "signal")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimate"))
        .select("merchant_category", "signal", "value_count", F.inline(quantile_pairs))
        .select(
            "merchant_category",
            "signal",
            "quantile_permille",
            "value_count",
            "estimate",
        )
    )


def approx_distinct_users(scores: DataFrame) -> DataFrame:
    """Estimate distinct active and alerted users per day, per month and overall by rolling up daily sketches."""
    # Hash the id because the sketch ignores empty strings.
    user_hash = F.xxhash64("user_id")
    user_metrics = {
        "active_users": user_hash,
        "alerted_users": F.when(F.col("detected_fraud"), user_hash),
    }
    daily_sketches = scores.groupBy(
        F.to_date("transaction_timestamp").alias("date")
    ).agg(
        F.count("*").alias("transactions"),
        *(
            F.hll_sketch_agg(value, DISTINCT_REGISTER_BITS).alias(name)
            for name, value in user_metrics.items()
        ),
    )
    rollup_df = (
        daily_sketches.withColumns(
            {"month": F.trunc("date", "month"), "day": F.col("date")}
        )
        .rollup("month", "day")
        .agg(
            F.min("date").alias("first_date"),
            F.sum("transactions").alias("transactions"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in user_metrics
            ),
        )
    )
    period_type = (
        F.when(F.col("day").isNotNull(), "DAY")
        .when(F.col("month").isNotNull(), "MONTH")
        .otherwise("ALL")
    )
    period_start = F.coalesce("day", "month", "first_date")
    return rollup_df.select(
        period_type.alias("period_type"),
        period_start.alias("period_start"),
        "transactions",
        *user_metrics,
    )


def approx_heavy_hitters(alerts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the users, merchants and cities that account for at least ``min_share`` of the alerts.

    The threshold is set 10% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    if not 0.003 <= min_share <= 1:
        raise ValueError("the sketch resolves shares from 0.003 to 1")
    threshold = 0.9 * min_share
    partial_sketches = alerts.groupBy(partition_group()).agg(
        F.count("*").alias("alerts"),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {TRACKED_VALUES})").alias(name)
            for name in DIMENSIONS
        ),
    )

    def estimate_top_k(name: str) -> Column:
        items = F.expr(f"approx_top_k_estimate({name}, {math.ceil(1 / threshold)})")
        return F.struct(F.lit(name).alias("dimension"), items.alias("items"))

    # Unlike a global aggregate, grouping by a constant returns no row when there are no sketches to merge.
    merged_sketches = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("alerts").alias("total_alerts"),
        *(
            F.expr(f"approx_top_k_combine({name}, {TRACKED_VALUES})").alias(name)
            for name in DIMENSIONS
        ),
    )
    return (
        merged_sketches.withColumn(
            "dimensions", F.array(*map(estimate_top_k, DIMENSIONS))
        )
        .select("total_alerts", F.inline("dimensions"))
        .select(
            "dimension",
            F.inline("items").alias("value", "estimated_alerts"),
            "total_alerts",
        )
        .filter(
            F.col("value").isNotNull()
            & (F.col("estimated_alerts") >= threshold * F.col("total_alerts"))
        )
    )
