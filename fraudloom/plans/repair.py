"""A persisted score table that supports merging late-arriving transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import filesystem, schemas
from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.operators.joins import anti_join
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.revision import recompute_affected_signals
from fraudloom.operators.scoring import (
    as_score_table,
    risk_scores,
    scored_transactions,
    add_verdict_columns,
)
from fraudloom.scratch import Scratch
from fraudloom.sources.keyed import KeyedTable
from fraudloom.sources.tables import BatchTable


class RepairableScores:
    """Risk scores keyed by transaction ID in ``scores``, with each merge's changes recorded in ``change_log``."""

    def __init__(
        self, spark: SparkSession, root: str, config: RiskConfig = DEFAULTS
    ) -> None:
        self.spark = spark
        self.config = config
        self.scores = KeyedTable(
            spark, filesystem.join(root, "scores"), "transaction_id", owned_by="user_id"
        )
        self.change_log = BatchTable(spark, filesystem.join(root, "score_changes"))

    def create(self, transactions: DataFrame) -> None:
        """Initialize the table by scoring the given valid transactions."""
        if self.scores.exists():
            raise ValueError(
                "the score table exists already; merge further transactions into it"
            )
        self.scores.upsert(risk_scores(transactions, self.config))

    def merge(self, late_transactions: DataFrame) -> DataFrame:
        """Insert valid transactions missing from the table and rescore the rows whose history they affect.

        The resulting table matches a full rebuild. Only changed rows are written, in a single upsert, so the merge is
        idempotent and safe to interrupt. Returns this merge's change log: inserted rows and rows whose score changed.
        """
        batch_number = self.scores.next_number()
        detections = F.struct(*schemas.DETECTION_COLUMNS)
        previous_detections = F.col("former")
        with Scratch(self.spark) as scratch:
            inserts = scratch.keep(
                anti_join(
                    late_transactions.select(*schemas.TRANSACTION_COLUMNS),
                    self.scores.look_up(late_transactions),
                )
            )
            # Pass each existing row's previous results through the detectors to avoid joining them back afterwards.
            existing = scored_transactions(
                self.scores.read(owners=inserts), detections.alias("former")
            )
            signals = recompute_affected_signals(
                union_by_name([existing, inserts]), inserts, scratch, self.config
            )
            changed_rows = scratch.keep(
                add_verdict_columns(signals, self.config.scoring).filter(
                    ~detections.eqNullSafe(previous_detections)
                )
            )
            score_changes = changed_rows.filter(
                ~previous_detections["risk_score"].eqNullSafe(F.col("risk_score"))
            ).select(
                "transaction_id",
                "user_id",
                F.when(previous_detections.isNull(), "INSERTED")
                .otherwise("UPDATED")
                .alias("change_type"),
                previous_detections["risk_score"].alias("old_risk_score"),
                F.col("risk_score").alias("new_risk_score"),
            )
            # Write the change log first: a retry can only reproduce it while the scores are still unchanged.
            logged_changes = self.change_log.append(score_changes, batch_number)
            self.scores.upsert(as_score_table(changed_rows), batch_number)
        return logged_changes
