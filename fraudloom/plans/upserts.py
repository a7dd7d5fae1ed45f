"""Keyed tables maintained by upserts: triage cases, transaction labels and user profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import filesystem, schemas
from fraudloom.operators import labels, triage
from fraudloom.operators.joins import join_lookup
from fraudloom.operators.profiles import observed_spending
from fraudloom.scratch import Scratch, keep
from fraudloom.session import run_concurrently
from fraudloom.sources.keyed import KeyedTable


class CaseTable:
    """The latest decision for each reviewed transaction. Decisions with an unknown state go to ``rejected``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        cases_path, rejected_path = (
            filesystem.join(root, name) for name in ("cases", "rejected_decisions")
        )
        self.cases = KeyedTable(
            spark, cases_path, "transaction_id", latest_by=triage.DECISION_ORDER
        )
        self.rejected = KeyedTable(
            spark, rejected_path, "decision_id", latest_by=["decided_at"]
        )

    def record(self, decisions: DataFrame) -> None:
        """Upsert decisions without reading the table. The latest decision wins regardless of arrival order."""
        run_concurrently(
            lambda: self.cases.upsert(
                decisions.filter(triage.is_accepted()).select(*triage.CASE_COLUMNS)
            ),
            lambda: self.rejected.upsert(decisions.filter(~triage.is_accepted())),
        )


class LabelTable:
    """The current labels for each transaction. Reports are held in ``unmatched`` until their transaction arrives."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        labels_path, unmatched_path = (
            filesystem.join(root, name) for name in ("labels", "unmatched_reports")
        )
        self.labels = KeyedTable(
            spark, labels_path, "transaction_id", latest_by=labels.REPORT_ORDER
        )
        self.unmatched = KeyedTable(spark, unmatched_path, "report_id")

    def add_transactions(self, transactions: DataFrame) -> None:
        """Insert valid transactions with their original labels, then apply any pending reports that now match.

        Existing transactions are not overwritten by the insert.
        """
        original_labels = transactions.select(
            "transaction_id",
            *schemas.LABEL_COLUMNS,
            F.lit("ORIGINAL").alias("label_source"),
            *(
                F.lit(None).cast(schemas.FRAUD_REPORTS[name]).alias(name)
                for name in ("report_id", "reported_at")
            ),
        )
        self.labels.upsert(original_labels)
        if self.unmatched.exists():
            with Scratch(self.spark) as scratch:
                matched, _ = self._sorted_out(self.unmatched.read(), scratch)
                if not matched.isEmpty():
                    self._apply(matched)
                    self.unmatched.upsert(matched.limit(0), withdrawn=matched)

    def merge_reports(self, reports: DataFrame) -> None:
        """Update each transaction's labels from its latest decided report, regardless of arrival order."""
        with Scratch(self.spark) as scratch:
            matched, unmatched = self._sorted_out(
                labels.filter_decided_reports(reports), scratch
            )
            run_concurrently(
                lambda: self._apply(matched),
                lambda: self.unmatched.upsert(unmatched.distinct()),
            )

    def _sorted_out(
        self, reports: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Split reports into ``(matched, unmatched)`` by whether their transaction is in the label table."""
        known_ids = self.labels.look_up(reports.select("transaction_id").distinct())
        known_ids = scratch.keep(
            known_ids.select("transaction_id", F.lit(True).alias("is_known"))
        )
        joined = join_lookup(
            reports, known_ids, "transaction_id", ["report_id"], "left"
        )
        is_known = F.col("is_known").isNotNull()
        return joined.filter(is_known).select(*reports.columns), joined.filter(
            ~is_known
        ).select(*reports.columns)

    def _apply(self, reports: DataFrame) -> None:
        source = F.lit("REPORT").alias("label_source")
        self.labels.upsert(
            reports.select(
                "transaction_id",
                *schemas.LABEL_COLUMNS,
                source,
                "report_id",
                "reported_at",
            )
        )


class ProfileTable:
    """One profile per user, with expected spending updated from observed transactions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.profiles = KeyedTable(spark, filesystem.join(root, "profiles"), "user_id")

    def add_stated(self, profiles: DataFrame) -> None:
        """Insert self-reported profiles for new users. Existing profiles are left unchanged."""
        with Scratch(self.spark) as scratch:
            self.profiles.merge(profiles, ["user_id"], scratch)

    def refresh(self, scores: DataFrame) -> DataFrame:
        """Upsert spending statistics from unflagged transactions and return all profiles with their ``change_type``."""
        existing = (
            self.profiles.read()
            .drop("avg_amount", "std_amount")
            .withColumn("change_type", F.lit("UPDATED"))
        )
        changes = keep(
            observed_spending(scores)
            .join(existing, "user_id", "left")
            .fillna({"change_type": "INSERTED"})
        )
        self.profiles.upsert(changes.select(*schemas.USER_PROFILES))
        refreshed = self.profiles.read().join(
            changes.select("user_id", "change_type"), "user_id", "left"
        )
        return refreshed.fillna({"change_type": "KEPT"})
