"""The five gold tables, either fully rebuilt from scores or updated incrementally.

Each incremental update appends one batch to the scores and alerts. The other three tables hold ratios of counts and
sums, so they can be derived from their existing rows and the new scores. An incremental update therefore never reads or
rewrites earlier scores.
"""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudloom.config import Scoring
from fraudloom.operators import calibration, evaluation, profiles, scoring
from fraudloom.session import run_concurrently
from fraudloom.sources.tables import TableSnapshot, TableSet

GOLD_TABLES = (
    "risk_scores",
    "user_risk_profiles",
    "fraud_attribution",
    "model_evaluation",
    "threshold_calibration",
)
SCORES, USERS, ALERTS, EVALUATION, CALIBRATION = GOLD_TABLES

# Tables that depend only on the scores. The threshold sweep excludes rows that no detector has evaluated.
SCORE_TABLE_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    ALERTS: scoring.fraud_attribution,
    EVALUATION: evaluation.model_evaluation,
    CALIBRATION: lambda scores: calibration.threshold_calibration(
        scores.filter(scoring.is_evaluated())
    ),
}

_METRIC_COMBINERS = {
    EVALUATION: evaluation.combined_evaluation,
    CALIBRATION: calibration.combined_calibration,
}


class GoldTables:
    """The gold tables present in a directory. Each call commits its changes atomically."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._tables = TableSet(spark, root)

    def names(self) -> list[str]:
        return self._tables.names()

    def table(self, name: str) -> TableSnapshot:
        return self._tables.table(name)._replace(
            hidden=profiles.RUNNING_TOTALS if name == USERS else ()
        )

    def settings(self) -> Scoring:
        """Return the weights and cutoffs used to compute the stored scores."""
        return Scoring(**self._tables.notes().get("settings", {}))

    def last_run(self) -> int:
        """Return the last detector run included in all five tables, or 0 if they weren't built together from runs."""
        return self._tables.notes().get("run", 0)

    def detach(self) -> None:
        """Record a reset of the detector tables. The gold tables stay readable but can no longer be extended."""
        if self.last_run():
            self._tables.change().commit(run=0)

    def store(self, name: str, df: DataFrame, settings: Scoring) -> DataFrame:
        """Overwrite one table and return a DataFrame over the written data."""
        change = self._tables.change()
        stored = change.replace(name, df)
        change.commit(
            run=0, **({"settings": asdict(settings)} if name == SCORES else {})
        )
        return stored

    def rebuild(
        self,
        scores: DataFrame,
        user_profiles: DataFrame,
        settings: Scoring,
        run_number: int = 0,
    ) -> None:
        """Overwrite all five tables. The scores are materialized once and read back to build the other four."""
        change = self._tables.change()
        scores = change.replace(SCORES, scores)
        builders = SCORE_TABLE_BUILDERS | {
            USERS: lambda df: profiles.running_risk_profiles(
                df, user_profiles, settings
            )
        }
        run_concurrently(
            *(
                partial(lambda name: change.replace(name, builders[name](scores)), name)
                for name in builders
            )
        )
        change.commit(run=run_number, settings=asdict(settings))

    def extend(
        self, scores: DataFrame, user_profiles: DataFrame, run_number: int
    ) -> None:
        """Add the scores from runs after ``last_run`` through ``run_number``, and refresh users' home locations."""
        change = self._tables.change()
        existing_table = self._tables.table

        def update_user_profiles() -> None:
            risk_profiles = profiles.running_risk_profiles(
                scores, user_profiles, self.settings(), existing_table(USERS).read()
            )
            change.replace(USERS, risk_profiles)

        def update_table(name: str) -> None:
            if name in _METRIC_COMBINERS:
                change.replace(
                    name,
                    _METRIC_COMBINERS[name](
                        existing_table(name).read(), SCORE_TABLE_BUILDERS[name](scores)
                    ),
                )
            else:
                change.append(name, SCORE_TABLE_BUILDERS[name](scores))

        if run_number > self.last_run():
            scores = change.append(SCORES, scores)
            run_concurrently(
                update_user_profiles,
                *(partial(update_table, name) for name in SCORE_TABLE_BUILDERS)
            )
        else:
            update_user_profiles()
        change.commit(run=run_number)
