"""Streaming jobs for raw transaction files: validation, alerting and hourly monitoring.

Results are emitted in the micro-batch that triggers them. If a transaction later arrives out of order, the affected
results are recomputed and alerts that no longer apply are retracted.
"""

from abc import abstractmethod
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import filesystem, schemas
from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.functions.clock import floor_timestamp
from fraudloom.functions.exact import sum_money_if
from fraudloom.operators import detectors, validation
from fraudloom.operators.joins import semi_join
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.revision import AFFECTED, find_affected_with_history
from fraudloom.operators.scoring import add_verdict_columns
from fraudloom.scratch import Scratch
from fraudloom.session import run_concurrently
from fraudloom.sources.keyed import MergeResult
from fraudloom.sources.tables import BatchTable
from fraudloom.streaming.history import RecentHistory
from fraudloom.streaming.job import StreamJob
from fraudloom.vocabulary import CRITICAL, DRIFT, TRAVEL, VELOCITY, Archetype

ALERT_COLUMNS = {
    TRAVEL: (
        *schemas.BASE_COLUMNS,
        "city",
        "prev_transaction_id",
        "prev_city",
        *schemas.TRAVEL_METRICS,
    ),
    VELOCITY: (*schemas.BASE_COLUMNS, *schemas.EVIDENCE_COLUMNS[VELOCITY]),
    DRIFT: (*schemas.BASE_COLUMNS, *schemas.BASELINE_METRICS, "z_score"),
}


class DetectorSpec(NamedTuple):
    """A detector function, its lookback window, and whether it also needs the previous transaction."""

    detect: Callable[[DataFrame], DataFrame]
    reach: timedelta
    uses_previous: bool


class ValidationStream(StreamJob):
    """Writes the first delivery of each valid transaction to ``transactions`` and invalid rows to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.transactions = self._table(
            "transactions", "transaction_id", dated_by=schemas.DATE, owned_by="user_id"
        )
        self.quarantine = BatchTable(spark, filesystem.join(root, "quarantine"))

    def process(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        self._admit(batch_df, batch_id, scratch)

    def _admit(
        self, batch_df: DataFrame, batch_id: int, scratch: Scratch
    ) -> MergeResult:
        df = validation.deliveries(batch_df).withColumn(
            "reason", validation.defect_reason()
        )
        valid_df = df.filter(F.col("reason").isNull()).drop("reason")
        valid_df = validation.with_date(
            valid_df.withColumn("is_late", validation.is_late())
        )
        merge_result, _ = run_concurrently(
            lambda: self.transactions.merge(
                valid_df, ["ingested_at"], scratch, batch_id
            ),
            lambda: self.quarantine.append(
                df.filter(F.col("reason").isNotNull()), batch_id
            ),
        )
        return merge_result


class _DetectionStream(ValidationStream):
    """Runs a detector on the on-time transactions. Late arrivals are routed to ``late`` and excluded from history."""

    def __init__(
        self, spark: SparkSession, root: str, detector_spec: DetectorSpec
    ) -> None:
        super().__init__(spark, root)
        self.late = self._table(
            "late_transactions", "transaction_id", dated_by=schemas.DATE
        )
        self._detection = detector_spec
        self._recent = RecentHistory(
            spark, root, detector_spec.reach, detector_spec.uses_previous
        )

    def process(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        ingested_df, replaced_df = self._admit(batch_df, batch_id, scratch)
        run_concurrently(
            lambda: self._judge(ingested_df, replaced_df, batch_id, scratch),
            lambda: self.late.upsert(
                ingested_df.filter("is_late"), batch_id, withdrawn=replaced_df
            ),
        )

    def _judge(
        self,
        ingested_df: DataFrame,
        replaced_df: DataFrame,
        batch_id: int,
        scratch: Scratch,
    ) -> None:
        """Publish detection results for the on-time transactions that this micro-batch added or may have affected."""
        detect, lookback, uses_previous = self._detection
        is_on_time = ~F.col("is_late")
        if self.transactions.exists(before=batch_id):
            changes_df = union_by_name([ingested_df, replaced_df]).filter(is_on_time)
            transactions_df, user_transactions_df = (
                self.transactions.read(batch_id + 1, users_df).filter(is_on_time)
                for users_df in (None, changes_df)
            )
            history_df = self._recent.trim(
                transactions_df, changes_df, batch_id, wanted=user_transactions_df
            )
            detector_input_df = find_affected_with_history(
                history_df, changes_df, lookback, uses_previous, scratch
            )
        else:
            detector_input_df = ingested_df.filter(is_on_time).withColumn(
                AFFECTED, F.lit(True)
            )
        self._publish(
            detect(detector_input_df).filter(AFFECTED),
            union_by_name([detector_input_df.filter(AFFECTED), replaced_df]),
            batch_id,
        )

    @abstractmethod
    def _publish(
        self, results_df: DataFrame, stale_df: DataFrame, batch_id: int
    ) -> None:
        """Write the new detection results, replacing any previous results for the transactions in ``stale_df``."""


class AlertStream(_DetectionStream):
    """Maintains the transactions flagged by a single detector in ``alerts``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archetype: Archetype,
        config: RiskConfig = DEFAULTS,
    ) -> None:
        travel = config.travel
        velocity = config.velocity
        drift = config.drift
        detector_specs = {
            TRAVEL: DetectorSpec(
                partial(detectors.detect_impossible_travel, rule=travel),
                timedelta(0),
                True,
            ),
            VELOCITY: DetectorSpec(
                partial(detectors.detect_velocity_spikes, rule=velocity),
                velocity.window,
                False,
            ),
            DRIFT: DetectorSpec(
                partial(detectors.detect_behavioral_drift, rule=drift),
                drift.baseline,
                False,
            ),
        }
        super().__init__(spark, root, detector_specs[archetype])
        self.archetype = archetype
        self.alerts = self._table("alerts", "transaction_id", dated_by=schemas.DATE)

    def _publish(
        self, results_df: DataFrame, stale_df: DataFrame, batch_id: int
    ) -> None:
        alerts_df = results_df.filter(self.archetype.flag).select(
            *ALERT_COLUMNS[self.archetype], schemas.DATE
        )
        self.alerts.upsert(alerts_df, batch_id, withdrawn=stale_df)


class MonitorStream(_DetectionStream):
    """Aggregates transaction volume, alerts and amount at risk by clock hour and country into ``hourly``."""

    def __init__(
        self, spark: SparkSession, root: str, config: RiskConfig = DEFAULTS
    ) -> None:
        super().__init__(
            spark,
            root,
            DetectorSpec(
                partial(detectors.detect_all, config=config), config.reach, True
            ),
        )
        self.config = config
        self.verdicts = self._table("verdicts", "transaction_id", dated_by=schemas.DATE)
        self.hourly = self._table("hourly", "hour_start", "country")

    def _publish(
        self, results_df: DataFrame, stale_df: DataFrame, batch_id: int
    ) -> None:
        hour_start = floor_timestamp(
            F.col("transaction_timestamp"), timedelta(hours=1)
        ).alias("hour_start")
        verdicts_df = add_verdict_columns(results_df, self.config.scoring).select(
            "transaction_id",
            schemas.DATE,
            hour_start,
            "country",
            "amount",
            "detected_fraud",
            "risk_tier",
        )
        verdicts_df = self.verdicts.upsert(verdicts_df, batch_id, withdrawn=stale_df)
        affected_keys_df = stale_df.select(hour_start, "country").distinct()
        if self.verdicts.exists(before=batch_id):
            # Recompute the affected hours instead of applying deltas, so rows are never double-counted.
            min_date = stale_df.agg(F.min(schemas.DATE)).first()[0]
            verdicts_df = semi_join(
                self.verdicts.read(before=batch_id + 1).filter(
                    F.col(schemas.DATE) >= min_date
                ),
                affected_keys_df,
            )
        hourly_df = verdicts_df.groupBy("hour_start", "country").agg(
            F.count("*").alias("transactions"),
            F.count_if("detected_fraud").alias("alerts"),
            F.count_if(F.col("risk_tier") == CRITICAL).alias("critical_alerts"),
            sum_money_if(F.col("detected_fraud"), F.col("amount")).alias(
                "alert_amount"
            ),
        )
        self.hourly.upsert(hourly_df, batch_id, withdrawn=affected_keys_df)
