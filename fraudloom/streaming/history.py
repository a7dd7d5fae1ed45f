"""History pruning that bounds how much each micro-batch reads, regardless of how long the stream has run."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import filesystem
from fraudloom.operators.history import get_latest_per_user
from fraudloom.schemas import DATE
from fraudloom.sources.tables import BatchTable


class RecentHistory:
    """Replaces the history before a *cutoff* date with a snapshot of each user's last transaction before that date.

    The cutoff lags the changes' lookback window by ``MARGIN`` and advances in steps of at least that size. In the rare
    case that a change needs data before the cutoff, the full history is read and the snapshot is rebuilt.
    """

    MARGIN = timedelta(days=7)

    def __init__(
        self, spark: SparkSession, root: str, reach: timedelta, uses_previous: bool
    ) -> None:
        self._stand_ins = BatchTable(spark, filesystem.join(root, "older_history"))
        self._reach = reach
        self._uses_previous = uses_previous

    def trim(
        self,
        transactions_df: DataFrame,
        changes_df: DataFrame,
        batch_id: int,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Prune ``transactions_df`` to the history that micro-batch ``batch_id`` needs.

        ``transactions_df`` must have the date column and already reflect the changes. ``wanted`` is an optional,
        cheaper subset with all rows of the changed users. If given, the full input is read only to build a snapshot.
        """
        wanted = transactions_df if wanted is None else wanted
        min_change_ts = changes_df.agg(F.min("transaction_timestamp")).first()[0]
        if min_change_ts is None:
            return wanted.limit(0)
        lookback_start = (min_change_ts - self._reach).date()
        if not self._uses_previous:
            return wanted.filter(F.col(DATE) >= lookback_start)

        if latest_batch_ids := self._stand_ins.batches(before=batch_id)[-1:]:
            snapshot_df = self._stand_ins.read(latest_batch_ids)
            snapshot_row = snapshot_df.select("cutoff").first()
            if snapshot_row and snapshot_row.cutoff <= lookback_start:
                if lookback_start - snapshot_row.cutoff < 2 * self.MARGIN:
                    return _history_since_cutoff(
                        wanted, snapshot_row.cutoff, snapshot_df
                    )
                transactions_df = _history_since_cutoff(
                    transactions_df, snapshot_row.cutoff, snapshot_df
                )

        cutoff = lookback_start - self.MARGIN
        new_snapshot_df = get_latest_per_user(
            transactions_df.filter(F.col(DATE) < cutoff)
        ).withColumn("cutoff", F.lit(cutoff))
        return _history_since_cutoff(
            wanted, cutoff, self._stand_ins.append(new_snapshot_df, batch_id)
        )


def _history_since_cutoff(
    transactions_df: DataFrame, cutoff: date, snapshot_df: DataFrame
) -> DataFrame:
    return transactions_df.filter(F.col(DATE) >= cutoff).union(
        snapshot_df.select(*transactions_df.columns)
    )
