"""Detector monitoring without labels, and transaction sampling for manual labeling."""

from itertools import compress, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.config import DEFAULTS, DriftRule, Scoring
from fraudloom.functions.clock import period_start
from fraudloom.functions.risk import MAX_SCORE, exceeds
from fraudloom.operators.distributions import order_statistics
from fraudloom.operators.skew import partition_group

BLIND_REVIEW_COLUMNS = (
    *schemas.BASE_COLUMNS,
    "merchant_name",
    *schemas.LOCATION_COLUMNS,
    "risk_tier",
)


def adaptive_drift_threshold(
    drift: DataFrame, percentile: int = 99, rule: DriftRule = DEFAULTS.drift
) -> DataFrame:
    """Flag absolute z-scores above an exact percentile of the previous calendar month's absolute z-scores.

    Falls back to the rule's fixed threshold if the previous month has no z-scores. ``drift`` is read twice.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must lie between 1 and 100")
    month = period_start("transaction_timestamp", "month")
    shifted_z_scores = drift.select(
        F.add_months(month, 1).alias("month"), F.abs("z_score").alias("size")
    )
    percentile_rank = {"z_threshold": lambda count: F.ceil(count * percentile / 100)}
    monthly_thresholds = order_statistics(
        shifted_z_scores, "month", "size", percentile_rank
    )
    threshold = F.coalesce("z_threshold", F.lit(float(rule.max_z)))
    return (
        drift.withColumn("month", month)
        .join(F.broadcast(monthly_thresholds), "month", "left")
        .select(
            "transaction_id",
            "z_score",
            threshold.alias("z_threshold"),
            exceeds(F.abs("z_score"), threshold).alias("flag_adaptive_drift"),
        )
    )


def score_stability(
    scores: DataFrame, scoring: Scoring = DEFAULTS.scoring
) -> DataFrame:
    """Compute the population stability index (PSI) of each month's risk scores against the previous calendar month.

    Add-one smoothing over all possible scores keeps the index finite when a score is missing from a month.
    """
    flag_combinations = product((False, True), repeat=len(scoring.weights))
    score_bins = sorted(
        {
            min(sum(compress(scoring.weights, flags)), MAX_SCORE)
            for flags in flag_combinations
        }
    )
    shares = (
        (F.count_if(F.col("risk_score") == score) + 1)
        / (F.count("*") + len(score_bins))
        for score in score_bins
    )
    monthly_shares = scores.groupBy(
        period_start("transaction_timestamp", "month").alias("month")
    ).agg(F.count("*").alias("transactions"), F.array(*shares).alias("shares"))
    month_window = Window.orderBy("month")
    has_prev_month = F.add_months(F.lag("month").over(month_window), 1) == F.col(
        "month"
    )

    def compute_psi_term(share: Column, prev_share: Column) -> Column:
        return (share - prev_share) * F.log(share / prev_share)

    psi = F.aggregate(
        F.zip_with("shares", "shares_before", compute_psi_term),
        F.lit(0.0),
        lambda acc, term: acc + term,
    )
    return monthly_shares.withColumn(
        "shares_before", F.when(has_prev_month, F.lag("shares").over(month_window))
    ).select("month", "transactions", psi.alias("stability_index"))


def blind_review_sample(scores: DataFrame, per_tier: int = 200) -> DataFrame:
    """Return a weighted sample stratified by tier, taking the transactions whose IDs have the lowest SHA-256 hashes.

    The sample is reproducible from the IDs alone and excludes labels. ``scores`` is read twice.
    """
    sampled = scores.withColumns(
        {"digest": F.sha2("transaction_id", 256), "group": partition_group()}
    )
    # Each partition shuffles only its top rows, which are pruned per group before the final ranking in one task per tier.
    for partition_columns in (["risk_tier", "group"], ["risk_tier"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy("digest", "transaction_id")
        )
        sampled = sampled.withColumn("rank", rank).filter(F.col("rank") <= per_tier)
    weight = F.count("*") / F.least(F.count("*"), F.lit(per_tier))
    tier_weights = scores.groupBy("risk_tier").agg(weight.alias("sample_weight"))
    return sampled.join(F.broadcast(tier_weights), "risk_tier").select(
        *BLIND_REVIEW_COLUMNS, "sample_weight"
    )
