"""Streaming jobs for the live JSON feed: ingestion, scoring and health monitoring."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.functions.clock import floor_timestamp, hours_between
from fraudloom.operators.feed import FEED_TRANSACTION, parse_messages
from fraudloom.operators.joins import semi_join, anti_join
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.revision import recompute_affected_signals
from fraudloom.operators.scoring import score_signals, scored_transactions
from fraudloom.operators.validation import is_late, with_date
from fraudloom.scratch import Scratch
from fraudloom.session import run_concurrently
from fraudloom.sources.keyed import KeyedTable, MergeResult
from fraudloom.streaming.history import RecentHistory
from fraudloom.streaming.job import StreamJob

_MAX_DELAY_COLUMN = "max_delay_hours"


class FeedIngestStream(StreamJob):
    """Writes the first valid message per transaction to ``transactions`` and invalid messages to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.transactions = self._table("transactions", "transaction_id")
        self.quarantine = self._table("quarantine", "message_id")

    def process(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        self._admit(batch_df, batch_id, scratch)

    def _admit(
        self, batch_df: DataFrame, batch_id: int, scratch: Scratch
    ) -> MergeResult:
        parsed_df = scratch.keep(parse_messages(batch_df))
        valid_df = parsed_df.filter(F.col("reason").isNull()).select(*FEED_TRANSACTION)
        rejected_df = parsed_df.filter(F.col("reason").isNotNull()).select(
            *schemas.FEED_MESSAGES, "reason"
        )
        merge_result, _ = run_concurrently(
            lambda: self.transactions.merge(
                valid_df, ["message_id"], scratch, batch_id
            ),
            lambda: self.quarantine.upsert(rejected_df.distinct(), batch_id),
        )
        return merge_result


class FeedScoringStream(FeedIngestStream):
    """Scores new, on-time feed transactions into ``scores`` and routes late arrivals to ``late``.

    ``history`` holds the valid transactions that predate the feed, including their date column. They are used as
    user history, and duplicates of them in the feed are not scored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: KeyedTable,
        config: RiskConfig = DEFAULTS,
    ) -> None:
        super().__init__(spark, root)
        self.history = history
        self.config = config
        self.scores = self._table(
            "scores", "transaction_id", dated_by=schemas.DATE, owned_by="user_id"
        )
        self.late = self._table(
            "late_transactions", "transaction_id", dated_by=schemas.DATE
        )
        self._recent = RecentHistory(spark, root, config.reach, uses_previous=True)

    def process(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        ingested_df, replaced_df = map(
            with_date, self._admit(batch_df, batch_id, scratch)
        )
        is_late_arrival = is_late("received_at")
        run_concurrently(
            lambda: self._score(
                ingested_df.filter(~is_late_arrival), replaced_df, batch_id, scratch
            ),
            lambda: self.late.upsert(
                ingested_df.filter(is_late_arrival), batch_id, withdrawn=replaced_df
            ),
        )

    def _score(
        self,
        on_time_df: DataFrame,
        replaced_df: DataFrame,
        batch_id: int,
        scratch: Scratch,
    ) -> None:
        duplicate_ids_df = self.history.look_up(on_time_df).select("transaction_id")
        new_df = scratch.keep(
            anti_join(
                on_time_df.select(*schemas.PAYMENT_COLUMNS, schemas.DATE),
                duplicate_ids_df,
            )
        )
        pre_feed_df = self.history.read().select(
            *schemas.TRANSACTION_COLUMNS, schemas.DATE
        )
        changes_df = union_by_name([new_df, replaced_df])

        def read_transactions(users_df: DataFrame | None = None) -> DataFrame:
            feed_dfs = [new_df]
            if self.scores.exists(before=batch_id):
                scored_df = scored_transactions(
                    self.scores.read(batch_id, users_df), F.col(schemas.DATE)
                )
                feed_dfs.append(
                    anti_join(scored_df, replaced_df.select("transaction_id"))
                )
            return union_by_name(
                [
                    pre_feed_df,
                    union_by_name(feed_dfs).withColumn("from_feed", F.lit(True)),
                ]
            )

        history_df = self._recent.trim(
            read_transactions(),
            changes_df,
            batch_id,
            wanted=read_transactions(changes_df),
        )
        signals_df = recompute_affected_signals(
            history_df, changes_df, scratch, self.config
        )
        scores_df = score_signals(signals_df.filter("from_feed"), self.config.scoring)
        self.scores.upsert(with_date(scores_df), batch_id, withdrawn=replaced_df)


class FeedHealthStream(StreamJob):
    """Aggregates feed volume, rejects and delays by arrival hour into ``hourly``. Messages are not deduplicated."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.hourly = self._table("hourly", "hour_start")

    def process(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        is_valid = F.col("reason").isNull()
        received_at = F.col("received_at")
        delay_hours = F.when(
            is_valid, hours_between(F.col("transaction_timestamp"), received_at)
        )
        count_exprs = {
            "messages": F.count("*"),
            "rejected": F.count_if(~is_valid),
            "late": F.count_if(is_valid & is_late("received_at")),
        }
        by_hour = parse_messages(batch_df).groupBy(
            floor_timestamp(received_at, timedelta(hours=1)).alias("hour_start")
        )
        hourly_df = by_hour.agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(delay_hours).alias(_MAX_DELAY_COLUMN)
        )
        if self.hourly.exists(before=batch_id):
            hourly_df = scratch.keep(hourly_df)
            existing_df = semi_join(
                self.hourly.read(before=batch_id), hourly_df.select("hour_start")
            )
            sum_exprs = (F.sum(name).alias(name) for name in count_exprs)
            hourly_df = (
                existing_df.union(hourly_df)
                .groupBy("hour_start")
                .agg(*sum_exprs, F.max(_MAX_DELAY_COLUMN).alias(_MAX_DELAY_COLUMN))
            )
        self.hourly.upsert(hourly_df, batch_id)
