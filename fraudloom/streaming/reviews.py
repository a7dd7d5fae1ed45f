"""Streaming jobs for delayed fraud labels: analyst decisions and external fraud reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.operators import triage, validation
from fraudloom.operators.labels import match_reports
from fraudloom.operators.relational import union_by_name
from fraudloom.scratch import Scratch
from fraudloom.session import run_concurrently
from fraudloom.streaming.job import StreamJob


class DispositionStream(StreamJob):
    """Maintains each reviewed transaction's latest decision, first decision time and decision count in ``cases``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.decisions = self._table("decisions", "decision_id")
        self.cases = self._table("cases", "transaction_id")

    def process(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        accepted_df = batch_df.filter(triage.is_accepted()).select(*triage.CASE_COLUMNS)
        new_decisions_df = self.decisions.merge(
            accepted_df, ["decided_at"], scratch, batch_id
        ).stored
        case_dfs = [
            new_decisions_df.withColumns(
                {"first_decided_at": F.col("decided_at"), "decision_count": F.lit(1)}
            )
        ]
        if self.cases.exists(before=batch_id):
            case_dfs.append(
                self.cases.look_up(
                    new_decisions_df.select("transaction_id").distinct(),
                    case_dfs[0].columns,
                    batch_id,
                )
            )
        updated_cases_df = (
            union_by_name(case_dfs)
            .groupBy("transaction_id")
            .agg(
                F.max(F.struct("decided_at", "decision_id", "disposition")).alias(
                    "latest"
                ),
                F.min("first_decided_at").alias("first_decided_at"),
                F.sum("decision_count").alias("decision_count"),
            )
            .select("transaction_id", "latest.*", "first_decided_at", "decision_count")
        )
        self.cases.upsert(updated_cases_df, batch_id)


class ReportMatchStream(StreamJob):
    """Joins fraud reports to transactions and upserts them into ``matches``, regardless of which side arrives first.

    Expects two sources: raw transactions and fraud reports, in that order.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.transactions = self._table("transactions", "transaction_id")
        self.reports = self._table("reports", "transaction_id", "report_id")
        self.matches = self._table("matches", "report_id")

    def combine(self, *batch_dfs: DataFrame) -> DataFrame:
        raw_transactions_df, reports_df = batch_dfs
        valid_df = validation.deliveries(raw_transactions_df).filter(
            validation.defect_reason().isNull()
        )
        return union_by_name(
            [valid_df.select(*schemas.BASE_COLUMNS, "ingested_at"), reports_df]
        )

    def process(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        is_report = F.col("report_id").isNotNull()
        transactions_df = batch_df.filter(~is_report).select(
            *schemas.BASE_COLUMNS, "ingested_at"
        )
        reports_df = batch_df.filter(is_report).select(*schemas.FRAUD_REPORTS)
        transactions_result, reports_result = run_concurrently(
            lambda: self.transactions.merge(
                transactions_df, ["ingested_at"], scratch, batch_id
            ),
            lambda: self.reports.merge(reports_df, ["reported_at"], scratch, batch_id),
        )
        pending_reports_df = reports_result.stored
        if self.reports.exists(before=batch_id):
            existing_reports_df = self.reports.look_up(
                transactions_result.stored, list(schemas.FRAUD_REPORTS), batch_id
            )
            pending_reports_df = scratch.keep(
                union_by_name([pending_reports_df, existing_reports_df])
            )
        reported_transactions_df = self.transactions.look_up(
            pending_reports_df.select("transaction_id").distinct(),
            schemas.BASE_COLUMNS,
            batch_id + 1,
        )
        self.matches.upsert(
            match_reports(pending_reports_df, scratch.keep(reported_transactions_df)),
            batch_id,
            withdrawn=pending_reports_df,
        )
