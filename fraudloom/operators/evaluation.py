"""Classification metrics that evaluate detector flags against fraud labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import period_start
from fraudloom.functions.exact import ratio_or_zero, rounded_ratio
from fraudloom.functions.metrics import precision_recall_f1
from fraudloom.functions.risk import tier_rank
from fraudloom.operators.labels import get_latest_reports
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.scoring import rescore
from fraudloom.vocabulary import ARCHETYPES, FLAGS, OVERALL, TIERS, Archetype

CONFUSION_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
METRIC_DIGITS = 6


def is_labeled_as(archetype: Archetype) -> Column:
    """Return whether the labeled fraud type equals this archetype's label; false if the type is null."""
    return F.col("labeled_fraud_type").eqNullSafe(archetype.label)


def confusion_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the overall and per-archetype confusion matrices in a single pass.

    The overall row excludes unlabeled transactions. An archetype's row compares its own flag with the labeled
    type, so flagging a different fraud type counts as a false positive.
    """
    comparisons = {OVERALL: (F.col("detected_fraud"), F.col("labeled_fraud"))}
    comparisons |= {
        archetype.name: (F.col(archetype.flag), is_labeled_as(archetype))
        for archetype in ARCHETYPES
    }

    def build_matrix(name: str, predicted: Column, actual: Column) -> Column:
        outcomes = (
            predicted & actual,
            predicted & ~actual,
            ~predicted & actual,
            ~predicted & ~actual,
        )
        counts = (
            F.count_if(outcome).alias(cell)
            for cell, outcome in zip(CONFUSION_COLUMNS, outcomes, strict=True)
        )
        return F.struct(F.lit(name).alias("archetype"), *counts)

    matrices = F.array(
        *(build_matrix(name, *columns) for name, columns in comparisons.items())
    )
    return (
        scores.groupBy(*by)
        .agg(matrices.alias("matrices"))
        .select(*by, F.inline("matrices"))
    )


def model_evaluation(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``confusion_counts`` with precision, recall, F1, accuracy and false-positive rate."""
    return _with_metrics(confusion_counts(scores, by))


def combined_evaluation(*parts: DataFrame) -> DataFrame:
    """Merge ``model_evaluation`` results by summing their confusion counts and recomputing the metrics."""
    return _with_metrics(
        union_by_name(parts)
        .groupBy("archetype")
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_COLUMNS))
    )


def monthly_model_evaluation(scores: DataFrame) -> DataFrame:
    """Run ``model_evaluation`` per calendar month to track detector degradation as fraud patterns change."""
    return model_evaluation(
        scores.withColumn("month", period_start("transaction_timestamp", "month")),
        by=["month"],
    )


def external_label_evaluation(scores: DataFrame, reports: DataFrame) -> DataFrame:
    """Run ``model_evaluation`` with labels from external reports.

    A transaction counts as fraud only if its latest resolved report confirms it.
    """
    confirmed_fraud = (
        get_latest_reports(reports)
        .filter("is_fraud")
        .select("transaction_id", "is_fraud", "fraud_type")
    )
    labels = {
        "labeled_fraud": F.col("is_fraud").isNotNull(),
        "labeled_fraud_type": F.col("fraud_type"),
    }
    return model_evaluation(
        scores.join(confirmed_fraud, "transaction_id", "left").withColumns(labels)
    )


def evaluation_report(evaluation: DataFrame) -> DataFrame:
    """Return the five metrics without the raw counts, ordered by archetype."""
    return evaluation.drop(*CONFUSION_COLUMNS, "total_samples").orderBy("archetype")


def metrics_long(evaluation: DataFrame) -> DataFrame:
    """Unpivot precision, recall and F1 into one row per detector and metric."""
    display_names = {
        "precision_score": "Precision",
        "recall_score": "Recall",
        "f1_score": "F1",
    }
    detector_metrics = evaluation.filter(
        F.col("archetype") != OVERALL
    ).withColumnsRenamed(display_names)
    return detector_metrics.unpivot(
        "archetype", list(display_names.values()), "metric", "value"
    )


def confusion_grid(evaluation: DataFrame) -> DataFrame:
    """Return the overall confusion matrix, with actual classes as rows and predicted classes as columns."""
    grid = F.stack(
        F.lit(2),
        *(F.lit("Actual Fraud"), "true_positives", "false_negatives"),
        *(F.lit("Actual Legit"), "false_positives", "true_negatives"),
    )
    overall = evaluation.filter(F.col("archetype") == OVERALL)
    return overall.select(grid.alias("actual", "predicted_fraud", "predicted_legit"))


def scoring_config_comparison(
    scores: DataFrame, scoring_configs: DataFrame
) -> DataFrame:
    """Compute alert volume and cumulative precision and recall for each candidate config and risk tier.

    Cumulative metrics cover a tier and all higher ones. Transactions are pre-aggregated by flag combination, so only
    those eight rows are rescored.
    """
    is_fraud = F.col("labeled_fraud")
    flag_counts = scores.groupBy(*FLAGS, "detected_fraud", "risk_tier").agg(
        F.count("*").alias("rows"),
        F.count_if(is_fraud).alias("fraud"),
        F.count_if(~is_fraud).alias("legit"),
    )
    config_tiers = scoring_configs.select(
        "config_name", F.explode(F.lit(list(TIERS))).alias("risk_tier")
    )

    def sum_if_flagged(count: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("detected_fraud"), count)))

    tier_counts = (
        union_by_name([rescore(flag_counts, scoring_configs), config_tiers])
        .groupBy("config_name", "risk_tier")
        .agg(
            sum_if_flagged(F.col("rows")).alias("alerts"),
            sum_if_flagged(
                F.when(F.col("risk_tier") != F.col("previous_tier"), F.col("rows"))
            ).alias("moved_in"),
            sum_if_flagged(F.col("fraud")).alias("fraud_alerts"),
            sum_if_flagged(F.col("legit")).alias("legit_alerts"),
            F.sum("fraud").alias("fraud"),
        )
    )
    config_window = Window.partitionBy("config_name")
    cumulative_window = config_window.orderBy(tier_rank(F.col("risk_tier")))
    tp = F.sum("fraud_alerts").over(cumulative_window)
    fp = F.sum("legit_alerts").over(cumulative_window)
    cumulative_metrics = {
        "cumulative_precision": ratio_or_zero(tp, tp + fp),
        "cumulative_recall": ratio_or_zero(tp, F.sum("fraud").over(config_window)),
    }
    return tier_counts.withColumns(cumulative_metrics).drop("fraud")


def _with_metrics(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    total = tp + fp + fn + tn
    return counts.withColumns(
        {
            "total_samples": total,
            **precision_recall_f1(tp, fp, fn, METRIC_DIGITS),
            "accuracy": rounded_ratio(tp + tn, total, METRIC_DIGITS),
            "false_positive_rate": ratio_or_zero(fp, fp + tn, METRIC_DIGITS),
        }
    )
