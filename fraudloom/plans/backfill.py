"""A date-partitioned score table that supports backfilling a date range."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudloom import filesystem, schemas
from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.functions.clock import timestamp_ntz_literal
from fraudloom.operators.history import history_since
from fraudloom.operators.scoring import risk_scores
from fraudloom.operators.validation import with_date
from fraudloom.schemas import DATE
from fraudloom.scratch import Scratch
from fraudloom.sources.tables import replace_partitioned_table, replace_table


class DailyScores:
    """Risk scores stored as Parquet, partitioned by transaction date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._written_schema: StructType | None = None

    def read(self) -> DataFrame:
        """Read the stored scores, including the ``transaction_date`` partition column."""
        reader = (
            self.spark.read.schema(self._written_schema)
            if self._written_schema
            else self.spark.read
        )
        return reader.parquet(self.path)

    def replace(self, scores: DataFrame) -> None:
        """Overwrite the whole table."""
        replace_partitioned_table(self._by_date(scores), self.path, DATE)

    def backfill(
        self,
        transactions: DataFrame,
        start_date: date,
        end_date: date,
        config: RiskConfig = DEFAULTS,
    ) -> None:
        """Recompute the partitions from ``start_date`` to ``end_date`` inclusive, leaving the others unchanged.

        ``transactions`` must contain all valid transactions, but only the date range and its lookback history are
        scored. An interrupted backfill is safe to rerun.
        """
        if start_date > end_date:
            raise ValueError(
                f"the range starts on {start_date}, after its end on {end_date}"
            )
        start_time = datetime.combine(start_date, time.min)
        event_time = F.col("transaction_timestamp")
        through_end_date = transactions.select(*schemas.TRANSACTION_COLUMNS).filter(
            event_time < timestamp_ntz_literal(end_date + timedelta(days=1))
        )
        observation = Observation()
        with Scratch(self.spark) as scratch:
            scoring_input = scratch.keep(
                history_since(through_end_date, start_time - config.reach)
            )
            scores = self._by_date(
                risk_scores(scoring_input, config).filter(
                    event_time >= timestamp_ntz_literal(start_time)
                )
            )
            writer = scores.observe(
                observation, F.collect_set(DATE).alias("dates")
            ).write
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite", partitionBy=DATE
            )
        # Dynamic partition overwrite skips dates with no output rows, so clear any stale rows in those partitions.
        for day in self._stored_dates() - set(observation.get["dates"]):
            if start_date <= day <= end_date:
                replace_table(
                    scores.drop(DATE).limit(0),
                    filesystem.join(self.path, f"{DATE}={day}"),
                )

    def daily_totals(self) -> DataFrame:
        """Return the transaction count, alert count and total risk score for each stored date."""
        aggregations = {
            "transactions": F.count("*"),
            "alerts": F.count_if("detected_fraud"),
            "total_risk_score": F.sum("risk_score"),
        }
        return (
            self.read()
            .groupBy(DATE)
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )

    def _by_date(self, scores: DataFrame) -> DataFrame:
        """Add the date column and rebalance on it, so small dates get one file and large ones span many tasks."""
        dated_scores = with_date(scores)
        self._written_schema = dated_scores.schema
        return dated_scores.hint("rebalance", DATE)

    def _stored_dates(self) -> set[date]:
        partition_specs = (
            name.partition("=")
            for name in filesystem.list_subdirectories(self.spark, self.path)
        )
        return {
            date.fromisoformat(value)
            for column, _, value in partition_specs
            if column == DATE
        }
