"""Train models on historical labels: logistic regression for score weights, and a gradient-boosted fraud model."""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudloom import filesystem, schemas
from fraudloom.functions.clock import timestamp_ntz_literal
from fraudloom.functions.risk import MAX_SCORE
from fraudloom.operators.boosting import BoostingResult, fit_boosted_trees
from fraudloom.scratch import Scratch
from fraudloom.session import run_concurrently
from fraudloom.sources.tables import replace_table
from fraudloom.vocabulary import DRIFT, FLAGS, TRAVEL, VELOCITY

log = logging.getLogger(__name__)

# L2 regularization: the loss adds half this value times the sum of squared flag coefficients, so the fit is unique.
RIDGE_PENALTY = 1e-4

# Features as SQL expressions over the score table. To avoid leakage, none uses a label or a later transaction.
EVIDENCE_FEATURES = {
    TRAVEL: ("ground_speed_mph", "distance_miles", TRAVEL.flag),
    VELOCITY: ("txn_count_60s", "amount_sum_60s - amount", VELOCITY.flag),
    DRIFT: ("z_score", "try_divide(amount, rolling_avg_30d)", DRIFT.flag),
}
CONTEXT_FEATURES = (
    "amount",
    "time_gap_hours",
    "rolling_std_30d",
    "hour(transaction_timestamp)",
    "risk_score",
)
# Score table columns that no model uses.
UNUSED_COLUMNS = (
    "user_id",
    *schemas.MERCHANT_COLUMNS,
    *schemas.LOCATION_COLUMNS,
    *schemas.COORDINATE_COLUMNS,
    "prev_city",
    "labeled_fraud_type",
)


class BoostedModelResult(NamedTuple):
    """Stored predictions for the holdout period, and the holdout ROC AUC of the model and the rule-based score."""

    predictions: DataFrame
    quality: DataFrame


def learned_signal_weights(scores: DataFrame, split_date: date) -> DataFrame:
    """Fit a logistic regression on the three flags and return its coefficients with weights that sum to 100.

    Training uses labels before ``split_date``. Rows with the same flags and label are interchangeable, so they are
    aggregated into at most 16 rows weighted by count. The result is empty unless both classes are present.
    """
    spark = scores.sparkSession
    terms = []
    with Scratch(spark) as scratch:
        grouped_counts = scratch.keep(
            _training_rows(scores, split_date).groupBy(*FLAGS, "label").count()
        )
        if _has_both_classes(grouped_counts):
            regression = LogisticRegression(
                weightCol="count",
                regParam=RIDGE_PENALTY,
                standardization=False,
                tol=1e-12,
            )
            model = regression.fit(
                VectorAssembler(inputCols=list(FLAGS), outputCol="features").transform(
                    grouped_counts
                )
            )
            terms = [
                ("intercept", model.intercept),
                *zip(FLAGS, model.coefficients.toArray().tolist(), strict=True),
            ]
    clipped_coefficient = F.when(
        F.col("term") != "intercept", F.greatest("coefficient", F.lit(0.0))
    )
    weight = F.try_divide(
        MAX_SCORE * clipped_coefficient,
        F.sum(clipped_coefficient).over(Window.partitionBy()),
    )
    return spark.createDataFrame(terms, "term string, coefficient double").withColumn(
        "weight", weight
    )


def boosted_fraud_scores(
    scores: DataFrame, split_date: date, root: str
) -> BoostedModelResult:
    """Train on labels before ``split_date``, save the model, then score and evaluate the remaining transactions.

    If the training data lacks either class, no model is trained and the scaled risk score is used as a fallback.
    ``scores`` is read more than once.
    """
    features = [
        *(feature for group in EVIDENCE_FEATURES.values() for feature in group),
        *CONTEXT_FEATURES,
    ]
    fit_result = _fit_trees(_training_rows(scores, split_date), features)
    holdout = scores.filter(
        F.col("transaction_timestamp") >= timestamp_ntz_literal(split_date)
    )
    if fit_result:
        fit_result.model.write().overwrite().save(
            filesystem.join(root, "boosted_model")
        )
        holdout = with_fraud_probability(holdout, fit_result.model)
    else:
        log.warning(
            "no model was trained: the transactions before %s do not have both labels",
            split_date,
        )
        holdout = holdout.withColumn(
            "fraud_probability", F.col("risk_score") / MAX_SCORE
        )
    holdout = holdout.select(
        "transaction_id", "labeled_fraud", "risk_score", "fraud_probability"
    )
    predictions = replace_table(holdout, filesystem.join(root, "boosted_scores"))
    return BoostedModelResult(
        predictions,
        replace_table(
            _evaluate_predictions(predictions), filesystem.join(root, "boosted_quality")
        ),
    )


def load_boosted_model(root: str) -> PipelineModel:
    """Load the model that ``boosted_fraud_scores`` saved under ``root``."""
    return PipelineModel.load(filesystem.join(root, "boosted_model"))


def with_fraud_probability(scores: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's ``fraud_probability`` to rows of the score table."""
    return model.transform(scores).select(
        *scores.columns, F.col("probability").alias("fraud_probability")
    )


def boosted_feature_importance(scores: DataFrame, split_date: date) -> DataFrame:
    """Fit trees on the evidence features and return each detector's importance, as a fraction and as a score weight."""
    detector_features = [
        (archetype, feature)
        for archetype, group in EVIDENCE_FEATURES.items()
        for feature in group
    ]
    fit_result = _fit_trees(
        _training_rows(scores, split_date),
        [feature for _, feature in detector_features],
    )
    importances = fit_result.importances if fit_result else []
    rows = [
        (archetype.name, feature, importance)
        for (archetype, feature), importance in zip(detector_features, importances)
    ]
    importance_df = scores.sparkSession.createDataFrame(
        rows, "archetype string, feature string, importance double"
    )
    return importance_df.groupBy("archetype").agg(
        F.max(F.struct("importance", "feature"))["feature"].alias("strongest_feature"),
        F.sum("importance").alias("importance"),
        (MAX_SCORE * F.sum("importance")).alias("weight"),
    )


def _training_rows(scores: DataFrame, split_date: date) -> DataFrame:
    training_df = scores.filter(
        (F.col("transaction_timestamp") < timestamp_ntz_literal(split_date))
        & F.col("labeled_fraud").isNotNull()
    )
    return training_df.withColumn("label", F.col("labeled_fraud").cast("double")).drop(
        *schemas.SCORE_LABEL_COLUMNS
    )


def _has_both_classes(df: DataFrame) -> bool:
    return tuple(df.agg(F.min("label"), F.max("label")).first()) == (0.0, 1.0)


def _fit_trees(training_df: DataFrame, features: list[str]) -> BoostingResult | None:
    return (
        fit_boosted_trees(training_df, features)
        if _has_both_classes(training_df)
        else None
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    score_columns = ("fraud_probability", "risk_score")
    labeled = predictions.dropna(subset="labeled_fraud").select(
        F.col("labeled_fraud").cast("double").alias("label"),
        *(F.col(name).cast("double") for name in score_columns)
    )
    auc_values = [None] * len(score_columns)
    if _has_both_classes(labeled):
        evaluators = [
            BinaryClassificationEvaluator(rawPredictionCol=name)
            for name in score_columns
        ]
        auc_values = run_concurrently(
            *(partial(evaluator.evaluate, labeled) for evaluator in evaluators)
        )
    log.info(
        "area under the ROC curve in the unseen period: model %s, risk score %s",
        *auc_values
    )
    rows = list(zip(score_columns, auc_values, strict=True))
    return predictions.sparkSession.createDataFrame(
        rows, "ranked_by string, area_under_roc double"
    )
