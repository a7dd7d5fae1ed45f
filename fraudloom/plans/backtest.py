"""Score real transactions together with injected fraud, in isolation from the production tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from fraudloom import filesystem, schemas
from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.operators.detectors import detect_all
from fraudloom.operators.evaluation import model_evaluation
from fraudloom.operators.scenarios import add_scenarios
from fraudloom.operators.scoring import as_score_table, add_verdict_columns
from fraudloom.scratch import Scratch
from fraudloom.session import run_concurrently
from fraudloom.sources.tables import replace_table
from fraudloom.vocabulary import FLAGS


class Backtest(NamedTuple):
    """The injected transactions with their flags and scores, and the metrics over both real and injected rows."""

    scenarios: DataFrame
    evaluation: DataFrame


def run_backtest(
    transactions: DataFrame,
    injected: DataFrame,
    root: str,
    config: RiskConfig = DEFAULTS,
) -> Backtest:
    """Score real and injected transactions against their combined history and write the results under ``root``."""
    with Scratch(transactions.sparkSession) as scratch:
        combined = add_scenarios(transactions, scratch.keep(injected))
        scored = scratch.keep(
            add_verdict_columns(detect_all(combined, config), config.scoring)
        )
        injected_scores = scored.filter("is_injected").select(
            *schemas.TRANSACTION_COLUMNS, *FLAGS, "risk_score", "detected_fraud"
        )
        metrics = model_evaluation(as_score_table(scored))
        result_tables = run_concurrently(
            lambda: replace_table(
                injected_scores, filesystem.join(root, "backtest_scenarios")
            ),
            lambda: replace_table(
                metrics, filesystem.join(root, "backtest_evaluation")
            ),
        )
    return Backtest(*result_tables)
