"""Trained models reach the optimum where it can be verified and outperform rule-based scores on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from fraudloom.functions.clock import timestamp_ntz_literal
from fraudloom.operators import trees
from fraudloom.plans import training
from fraudloom.queries import derived
from fraudloom.queries.tuning import TRAINING_SPLIT
from fraudloom.scratch import keep
from fraudloom.vocabulary import ARCHETYPES, FLAGS, TRAVEL, VELOCITY
from tests.compare import collect_by_key, records


@pytest.fixture(scope="module")
def scores(spark, data_root):
    return keep(derived.scores(spark, str(data_root / "sf0.01")))


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def boosted(scores, model_dir):
    return training.boosted_fraud_scores(scores, TRAINING_SPLIT, model_dir)


def is_holdout():
    return F.col("transaction_timestamp") >= timestamp_ntz_literal(TRAINING_SPLIT)


def area_under_roc(pdf: pd.DataFrame, score_col: str) -> float:
    labeled_pdf = pdf.dropna(subset="labeled_fraud")
    is_fraud = labeled_pdf.labeled_fraud.astype(bool)
    return (
        labeled_pdf[score_col].rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2
    ) / (~is_fraud).sum()


def test_learned_coefficients_minimize_regularized_loss(scores):
    fit_by_term = {
        row.term: row
        for row in training.learned_signal_weights(scores, TRAINING_SPLIT).collect()
    }
    train_df = (
        scores.where(~is_holdout())
        .dropna(subset="labeled_fraud")
        .select(F.lit(1), *FLAGS, "labeled_fraud")
    )
    data = np.array(records(train_df), dtype=float)
    features, labels = data[:, :-1], data[:, -1]
    coefficients = np.array(
        [fit_by_term[term].coefficient for term in ("intercept", *FLAGS)]
    )
    errors = 1 / (1 + np.exp(-features @ coefficients)) - labels
    gradient = features.T @ errors / len(labels) + 1e-4 * coefficients * [0, 1, 1, 1]
    assert np.abs(gradient).max() < 1e-7
    assert fit_by_term["intercept"].weight is None
    assert [fit_by_term[flag].weight for flag in FLAGS] == pytest.approx(
        100 * coefficients[1:] / coefficients[1:].sum()
    )


def test_negatively_correlated_or_always_false_flags_get_no_weight(scores):
    inverted_df = scores.withColumns(
        {"labeled_fraud": ~F.col("detected_fraud"), TRAVEL.flag: F.lit(False)}
    )
    weights_df = training.learned_signal_weights(inverted_df, TRAINING_SPLIT)
    assert collect_by_key(weights_df, "coefficient", "term")[TRAVEL.flag] == 0
    assert records(weights_df, "weight") == [(None,)] * 4


def test_single_class_labels_yield_no_weights_but_valid_probabilities(scores, tmp_path):
    no_fraud_df = scores.withColumn("labeled_fraud", F.lit(False))
    assert training.learned_signal_weights(no_fraud_df, TRAINING_SPLIT).isEmpty()
    assert training.boosted_feature_importance(no_fraud_df, TRAINING_SPLIT).isEmpty()
    predictions_df = training.boosted_fraud_scores(
        no_fraud_df, TRAINING_SPLIT, str(tmp_path)
    ).predictions
    assert (
        predictions_df.where("fraud_probability BETWEEN 0 AND 1").count()
        == scores.where(is_holdout()).count()
    )


def test_boosted_model_outperforms_rules_on_holdout(scores, boosted):
    predictions_pdf = boosted.predictions.toArrow().to_pandas()
    assert (
        len(predictions_pdf)
        == predictions_pdf.transaction_id.nunique()
        == scores.where(is_holdout()).count()
    )
    assert predictions_pdf.fraud_probability.between(0, 1).all()
    auc_by_column = {
        column: area_under_roc(predictions_pdf, column)
        for column in ("fraud_probability", "risk_score")
    }
    assert auc_by_column["fraud_probability"] > max(0.8, auc_by_column["risk_score"])
    assert dict(records(boosted.quality)) == pytest.approx(auc_by_column, abs=0.005)


def test_saved_model_scores_unlabeled_rows(scores, boosted, model_dir):
    unlabeled_df = scores.where(is_holdout()).drop(
        "labeled_fraud", "labeled_fraud_type"
    )
    rescored_df = training.with_fraud_probability(
        unlabeled_df, training.load_boosted_model(model_dir)
    )
    assert collect_by_key(rescored_df, "fraud_probability") == collect_by_key(
        boosted.predictions, "fraud_probability"
    )


def test_predictions_are_independent_of_holdout_labels_and_row_order(
    scores, boosted, tmp_path
):
    flipped_df = scores.withColumn(
        "labeled_fraud", F.col("labeled_fraud") != is_holdout()
    )
    flipped_df = keep(flipped_df.repartition(3, "city"))
    predictions_df = training.boosted_fraud_scores(
        flipped_df, TRAINING_SPLIT, str(tmp_path)
    ).predictions
    assert collect_by_key(predictions_df, "fraud_probability") == pytest.approx(
        collect_by_key(boosted.predictions, "fraud_probability")
    )


def test_tree_fitted_on_packed_rows_matches_spark_decision_tree(spark):
    df = spark.range(900, numPartitions=3).selectExpr(
        "id % 7 * 3 a", "id % 11 b", "pmod(hash(id), 50) label"
    )
    blocks_df = keep(trees.pack_rows(df))
    tree = trees.fit_tree(
        blocks_df,
        2,
        lambda columns: columns[-1].astype(float),
        depth=4,
        min_leaf_rows=20,
    )
    bucketizer = Bucketizer(
        splitsArray=[list(range(21))] * 2,
        inputCols=["a", "b"],
        outputCols=["a_bin", "b_bin"],
    )
    df = VectorAssembler(
        inputCols=bucketizer.getOutputCols(), outputCol="features"
    ).transform(bucketizer.transform(df))
    reference_model = DecisionTreeRegressor(maxDepth=4, minInstancesPerNode=20).fit(df)
    assert blocks_df.count() == 9
    assert (
        reference_model.transform(df)
        .where(f"prediction = {tree.as_sql(['a', 'b'])}")
        .count()
        == 900
    )
    assert tree.gains / tree.gains.sum() == pytest.approx(
        reference_model.featureImportances.toArray()
    )


def test_model_is_independent_of_partitioning(scores):
    single_partition_df, multi_partition_df = (
        training.boosted_feature_importance(scores.repartition(n), TRAINING_SPLIT)
        for n in (1, 5)
    )
    assert collect_by_key(single_partition_df, "weight", "archetype") == pytest.approx(
        collect_by_key(multi_partition_df, "weight", "archetype")
    )


def test_predictive_detector_dominates_feature_importance(scores):
    relabeled_df = scores.withColumn("labeled_fraud", F.col("txn_count_60s") >= 5)
    weights = collect_by_key(
        training.boosted_feature_importance(relabeled_df, TRAINING_SPLIT),
        "weight",
        "archetype",
    )
    assert set(weights) == {archetype.name for archetype in ARCHETYPES}
    assert sum(weights.values()) == pytest.approx(100)
    assert weights[VELOCITY.name] > 95
