"""Compute risk scores and attributed alerts from detector outputs."""

from collections.abc import Mapping
from dataclasses import fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.config import DEFAULTS, RiskConfig, Scoring
from fraudloom.functions import risk
from fraudloom.operators.detectors import detect_all
from fraudloom.operators.relational import union_by_name
from fraudloom.scratch import keep
from fraudloom.vocabulary import FLAGS, Archetype

# Approximate number of candidate scoring configs sent to a task at once.
SETTINGS_PER_CHUNK = 10_000


def risk_scores(transactions: DataFrame, config: RiskConfig = DEFAULTS) -> DataFrame:
    """Return each valid transaction with its three detector flags, evidence, risk score, tier and prediction."""
    return score_signals(detect_all(transactions, config), config.scoring)


def score_signals(signals: DataFrame, scoring: Scoring = DEFAULTS.scoring) -> DataFrame:
    """Build the score table from transactions that already have all detector output columns."""
    return as_score_table(add_verdict_columns(signals, scoring))


def add_verdict_columns(
    signals: DataFrame, scoring: Scoring = DEFAULTS.scoring
) -> DataFrame:
    """Add ``risk_score``, ``risk_tier`` and ``detected_fraud`` to rows that have the three flags."""
    points = risk.risk_points(scoring.weights)
    predictions = (
        risk.risk_score(points),
        risk.risk_tier(points, scoring.cutoffs),
        risk.any_flag(),
    )
    return signals.withColumns(
        dict(zip(schemas.PREDICTION_COLUMNS, predictions, strict=True))
    )


def as_score_table(scored_df: DataFrame) -> DataFrame:
    """Project to the score table schema, renaming label columns to distinguish them from predictions."""
    label_renames = dict(
        zip(schemas.LABEL_COLUMNS, schemas.SCORE_LABEL_COLUMNS, strict=True)
    )
    return scored_df.withColumnsRenamed(label_renames).select(
        *schemas.RISK_SCORE_COLUMNS
    )


def scored_transactions(scores: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the transaction columns and any ``extra_columns`` from a score table, for reuse as history."""
    label_renames = dict(
        zip(schemas.SCORE_LABEL_COLUMNS, schemas.LABEL_COLUMNS, strict=True)
    )
    return scores.withColumnsRenamed(label_renames).select(
        *schemas.TRANSACTION_COLUMNS, *extra_columns
    )


def extract_detector_findings(scores: DataFrame, archetype: Archetype) -> DataFrame:
    """Return the rows and columns of one detector's table that are available in a score table."""
    signals = scores.filter(is_evaluated()).withColumnsRenamed(
        dict(zip(schemas.SCORE_LABEL_COLUMNS, schemas.LABEL_COLUMNS, strict=True))
    )
    return signals.select(
        *(
            name
            for name in schemas.DETECTOR_TABLE_COLUMNS[archetype]
            if name in signals.columns
        )
    )


def is_evaluated() -> Column:
    """Return whether the detectors ran on a scored transaction. If so, its velocity count includes at least itself."""
    return F.col("txn_count_60s").isNotNull()


def combine_signals(
    transactions: DataFrame,
    detector_tables: Mapping[Archetype, DataFrame],
    scoring: Scoring = DEFAULTS.scoring,
) -> DataFrame:
    """Build the score table by joining separately stored detector outputs. Missing flags default to false.

    A table shared by several detectors is read and joined only once.
    """
    columns_by_table: dict[DataFrame, list[str]] = {}
    for archetype, table in detector_tables.items():
        columns_by_table.setdefault(table, []).extend(
            [archetype.flag, *schemas.EVIDENCE_COLUMNS[archetype]]
        )
    signals = transactions
    for table, columns in columns_by_table.items():
        signals = signals.join(
            table.select("transaction_id", *columns), "transaction_id", "left"
        )
    return score_signals(signals.fillna(False, subset=list(FLAGS)), scoring)


def fraud_attribution(scores: DataFrame) -> DataFrame:
    """Return one alert per flagged transaction, with its primary attribution and whether it matches the label."""
    attribution_columns = {
        "primary_fraud_attribution": risk.primary_attribution(),
        "detection_accuracy": risk.detection_accuracy(F.col("labeled_fraud")),
    }
    return (
        scores.filter("detected_fraud")
        .withColumns(attribution_columns)
        .select(*schemas.FRAUD_ATTRIBUTION_COLUMNS)
    )


def rescore(alerts: DataFrame, scoring_configs: DataFrame) -> DataFrame:
    """Return one row per alert and scoring config, with its ``config_name``, ``risk_score`` and ``risk_tier``.

    Flags are unchanged and the original tier is renamed to ``previous_tier``. Configs are attached as a single
    array through a scalar subquery to avoid shuffling the alerts. Large sets of configs are applied in chunks.
    """
    num_chunks = scoring_configs.count() // SETTINGS_PER_CHUNK + 1
    alerts = keep(alerts) if num_chunks > 1 else alerts
    chunk_id = F.pmod(F.xxhash64("config_name"), F.lit(num_chunks))
    return union_by_name(
        _rescore_chunk(alerts, scoring_configs.filter(chunk_id == i))
        for i in range(num_chunks)
    )


def _rescore_chunk(alerts: DataFrame, scoring_configs: DataFrame) -> DataFrame:
    config_columns = [field.name for field in fields(Scoring)]
    config_array = scoring_configs.agg(
        F.collect_list(F.struct("config_name", *config_columns))
    ).scalar()
    scoring = Scoring(*map(F.col, config_columns))
    points = risk.risk_points(scoring.weights)
    return (
        alerts.withColumnRenamed("risk_tier", "previous_tier")
        .withColumn("_settings", config_array)
        .select("*", F.inline("_settings"))
        .withColumns(
            {
                "risk_score": risk.risk_score(points),
                "risk_tier": risk.risk_tier(points, scoring.cutoffs),
            }
        )
        .drop("_settings", *config_columns)
    )
