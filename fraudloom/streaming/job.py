"""Base class for streaming jobs that apply micro-batches to tables with exactly-once semantics.

Duplicates can arrive at any time, an earlier delivery can appear in a later file, and a user's previous transaction
is needed regardless of age. No watermark bounds this state, and keeping a month of a hot user's data under one state
store key would not scale. State is therefore kept in tables, and the batch operators run on each micro-batch.

The stream carries only file paths. Each micro-batch reads its files with the declared schema, as a batch job would,
so files with different timestamp units are converted and a missing column fails the stream.

Micro-batch ``n`` reads every table as it was before batch ``n`` and writes with batch ID ``n``. When Spark replays
a micro-batch after a restart, it overwrites the same directories, which makes the replay idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudloom import filesystem
from fraudloom.operators.relational import union_by_name
from fraudloom.scratch import Scratch
from fraudloom.sources.inputs import ParquetSource
from fraudloom.sources.keyed import KeyedTable

_CHECKPOINT_DIR = "checkpoint"


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``root``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def combine(self, *batch_dfs: DataFrame) -> DataFrame:
        """Union the new rows from all sources into one micro-batch."""
        return union_by_name(batch_dfs)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Apply one micro-batch to the tables."""

    def start(
        self, *sources: ParquetSource, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '5 minutes', or with ``availableNow`` if none is given.

        A single checkpoint tracks the progress of all sources.
        """
        subdirs = filesystem.list_subdirectories(self.spark, self.root)
        if subdirs and _CHECKPOINT_DIR not in subdirs:
            raise ValueError(
                f"{self.root} has tables but no checkpoint, so their batch numbers would be used again"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            union_by_name(
                source.arriving_files().withColumn("input", F.lit(index))
                for index, source in enumerate(sources)
            )
            .writeStream.foreachBatch(
                lambda files_df, batch_id: self._apply(
                    sources, files_df.collect(), batch_id
                )
            )
            .option("checkpointLocation", filesystem.join(self.root, _CHECKPOINT_DIR))
            .trigger(**trigger)
            .start()
        )

    def run(self, *sources: ParquetSource, interval: str | None = None) -> None:
        """Start the query and await termination. The tables are created even if no files have arrived yet."""
        self.start(*sources, interval=interval).awaitTermination()
        if filesystem.list_subdirectories(self.spark, self.root) == [_CHECKPOINT_DIR]:
            self._apply(sources, [], 0)

    def _table(self, name: str, *key: str, **table_options: str) -> KeyedTable:
        return KeyedTable(
            self.spark, filesystem.join(self.root, name), *key, **table_options
        )

    def _apply(
        self,
        sources: Sequence[ParquetSource],
        files: Sequence[tuple[str, int]],
        batch_id: int,
    ) -> None:
        paths_by_source = (
            [path for path, source_index in files if source_index == index]
            for index in range(len(sources))
        )
        with Scratch(self.spark) as scratch:
            self.process(
                self.combine(*map(ParquetSource.read_files, sources, paths_by_source)),
                batch_id,
                scratch,
            )
