"""Detector evaluation and tuning of thresholds, weights and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.operators import calibration, evaluation, monitoring, scoring
from fraudloom.plans import training
from fraudloom.queries import derived
from fraudloom.scratch import Scratch, resolve_output_dir
from fraudloom.sources.inputs import read_input
from fraudloom.vocabulary import OVERALL

# Models are trained on labels before this date and evaluated on transactions on or after it.
TRAINING_SPLIT = date(2025, 10, 1)


def confusion_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts for the overall prediction against the label."""
    return evaluation.confusion_counts(derived.scores(spark, data_dir)).filter(
        F.col("archetype") == OVERALL
    )


def confusion_by_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts for each detector flag against its fraud archetype."""
    return evaluation.confusion_counts(derived.scores(spark, data_dir)).filter(
        F.col("archetype") != OVERALL
    )


def confusion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall confusion matrix of actual versus predicted fraud."""
    return evaluation.confusion_grid(
        evaluation.confusion_counts(derived.scores(spark, data_dir))
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five evaluation metrics, ordered by archetype."""
    return evaluation.evaluation_report(
        evaluation.model_evaluation(derived.scores(spark, data_dir))
    )


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's precision, recall and F1 in long format, one metric per row."""
    return evaluation.metrics_long(
        evaluation.model_evaluation(derived.scores(spark, data_dir))
    )


def monthly_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts and metrics per month."""
    return evaluation.monthly_model_evaluation(derived.scores(spark, data_dir))


def external_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts and metrics using external fraud reports as labels."""
    reports = read_input(spark, data_dir, "fraud_reports")
    return evaluation.external_label_evaluation(
        derived.scores(spark, data_dir), reports
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the risk score distribution."""
    return monitoring.score_stability(derived.scores(spark, data_dir))


def calibrate_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold sweep for the travel detector."""
    return calibration.threshold_calibration(
        derived.scores(spark, data_dir), [calibration.SPEED_SWEEP]
    )


def calibrate_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold sweep for the velocity detector."""
    return calibration.threshold_calibration(
        derived.scores(spark, data_dir), [calibration.COUNT_SWEEP]
    )


def calibrate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold sweep for the drift detector."""
    return calibration.threshold_calibration(
        derived.scores(spark, data_dir), [calibration.Z_SWEEP]
    )


def calibration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ordered curve per detector, with its best operating point flagged."""
    return calibration.calibration_curves(
        calibration.threshold_calibration(derived.scores(spark, data_dir))
    )


def full_precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's precision and recall at every distinct value of its evidence column."""
    return calibration.full_precision_recall_curves(derived.scores(spark, data_dir))


def quarterly_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select thresholds from historical data each quarter and evaluate them on the following quarter."""
    return calibration.quarterly_recalibration(derived.scores(spark, data_dir))


def joint_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the three detectors' thresholds and return the overall F1 of each combination."""
    return calibration.joint_threshold_search(derived.scores(spark, data_dir))


def rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every alert's score and tier under each stored configuration of weights and cutoffs."""
    rescored = scoring.rescore(
        derived.alerts(spark, data_dir), read_input(spark, data_dir, "scoring_configs")
    )
    return rescored.select(
        "config_name", "transaction_id", "risk_score", "risk_tier", "previous_tier"
    )


def scoring_config_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review volume and fraud per tier across the stored scoring configurations."""
    scoring_configs = read_input(spark, data_dir, "scoring_configs")
    return evaluation.scoring_config_comparison(
        derived.scores(spark, data_dir), scoring_configs
    )


def learned_signal_weights(
    spark: SparkSession, data_dir: str, split: date = TRAINING_SPLIT
) -> DataFrame:
    """Fit score weights to historical labels using logistic regression."""
    return training.learned_signal_weights(derived.scores(spark, data_dir), split)


def boosted_fraud_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: date = TRAINING_SPLIT,
) -> DataFrame:
    """Train and save a gradient-boosted model, and return fraud probabilities for the holdout transactions."""
    with Scratch(spark) as scratch:
        scores = scratch.keep(
            derived.scores(spark, data_dir).drop(*training.UNUSED_COLUMNS)
        )
        return training.boosted_fraud_scores(
            scores, split, resolve_output_dir(spark, output_dir)
        ).predictions


def boosted_feature_importance(
    spark: SparkSession, data_dir: str, split: date = TRAINING_SPLIT
) -> DataFrame:
    """Derive score weights from a gradient-boosted model's feature importances for each detector's evidence."""
    with Scratch(spark) as scratch:
        scores = scratch.keep(
            derived.scores(spark, data_dir).drop(*training.UNUSED_COLUMNS)
        )
        return training.boosted_feature_importance(scores, split)
