"""Parquet tables that let an interrupted job restart safely.

Use ``replace_table`` for data that can be rebuilt from its inputs, and ``TableSet`` for data that must stay readable
during a rebuild. ``BatchTable`` appends one directory per batch. A batch is visible only once it is marked complete, so
partial writes are never read and are overwritten on retry. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudloom import filesystem

BATCH_COLUMN = "batch"


class TableNotFoundError(LookupError):
    """Raised when a table has no committed data."""


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains anything other than Spark output."""
    if not filesystem.contains_only_spark_output(df.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that are not the output of a Spark job, so it is not replaced"
        )
    return filesystem.with_zstd_compression(df.write).mode("overwrite")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with ``df`` and return it as read from storage."""
    get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitioned_table(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite all partitions of the table with ``df``, partitioned by ``partition_column``."""
    get_overwrite_writer(df, path).option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=partition_column
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``replace_table``, raising if it is missing or only partially written."""
    if not filesystem.is_complete(spark, path):
        raise TableNotFoundError(f"{path} holds no completely written table")
    return spark.read.parquet(path)


class BatchTable:
    """An append-only table partitioned by batch ID. Reusing an ID overwrites that batch.

    With ``sorted_by``, files are sorted by that column so filters on it can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sorted_by: str | None = None,
        schema: StructType | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.sorted_by = sorted_by
        self._schema = schema

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally only those below ``before``."""
        partition_specs = (
            name.partition("=")
            for name in filesystem.list_subdirectories(self.spark, self.path)
        )
        batch_ids = sorted(
            int(value) for column, _, value in partition_specs if column == BATCH_COLUMN
        )
        batch_ids = [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]
        # Batches are written sequentially, so only the last can be incomplete.
        while batch_ids and not self.is_complete(batch_ids[-1]):
            batch_ids.pop()
        return batch_ids

    def folder(self, batch_id: int) -> str:
        return filesystem.join(self.path, f"{BATCH_COLUMN}={batch_id}")

    def is_complete(self, batch_id: int) -> bool:
        return filesystem.is_complete(self.spark, self.folder(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return it as read from storage."""
        get_overwrite_writer(self._in_order(df), self.folder(batch_id)).parquet(
            self.folder(batch_id)
        )
        self._schema = df.schema
        return self.read([batch_id]).drop(BATCH_COLUMN)

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the table with a single batch and return it as read from storage."""
        if not filesystem.list_subdirectories(self.spark, self.path):
            return self.append(df, batch_id)
        replace_partitioned_table(
            self._in_order(df).withColumn(BATCH_COLUMN, F.lit(batch_id)),
            self.path,
            BATCH_COLUMN,
        )
        # The partitioned write marks only the table root as complete, and creates no batch directory for empty input.
        df.limit(0).write.parquet(self.folder(batch_id), mode="append")
        self._schema = df.schema
        return self.read([batch_id]).drop(BATCH_COLUMN)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all committed batches by default), with the batch ID in the ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            raise TableNotFoundError(f"{self.path} holds no completely written batch")
        reader = self.spark.read.option("basePath", self.path)
        if self._schema:
            return reader.schema(self._schema).parquet(*map(self.folder, batch_ids))
        df = reader.parquet(*map(self.folder, batch_ids))
        self._schema = df.drop(BATCH_COLUMN).schema
        return df

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df


class CommitLog:
    """A log of small JSON entries where the latest is the current state. Jobs commit writes by appending an entry."""

    _FILE = "entry.json"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._entries = BatchTable(spark, path)

    def latest(self) -> dict:
        """Return the latest committed entry, or an empty dict if there is none."""
        if not (entry_ids := self._entries.batches()):
            return {}
        path = filesystem.join(self._entries.folder(entry_ids[-1]), self._FILE)
        return json.loads(filesystem.read_text(self._spark, path))

    def append(self, entry: dict) -> None:
        entry_dir = self._entries.folder(max(self._entries.batches(), default=0) + 1)
        filesystem.write_text(
            self._spark, filesystem.join(entry_dir, self._FILE), json.dumps(entry)
        )
        filesystem.mark_complete(self._spark, entry_dir)


class TableSnapshot(NamedTuple):
    """A snapshot of a ``TableSet`` table when it was opened: batches 1 to ``last``, excluding ``hidden`` columns.

    ``build`` is stable across appends, so an incremental consumer can tell which batches it is missing.
    """

    batches: BatchTable
    build: str
    last: int
    hidden: Sequence[str] = ()

    def read(self, after: int = 0) -> DataFrame:
        return self.batches.read(range(after + 1, self.last + 1)).drop(
            BATCH_COLUMN, *self.hidden
        )


class TableSet:
    """A set of named tables that are updated atomically.

    Each table has two directories: overwrites go to the inactive one, and appends add a batch to the active one.
    A single commit log entry then publishes all writes, along with the writer's ``notes`` metadata.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.journal = CommitLog(spark, filesystem.join(root, "versions"))

    def names(self) -> list[str]:
        return list(self.journal.latest().get("tables", {}))

    def notes(self) -> dict:
        return self.journal.latest().get("notes", {})

    def table(self, name: str) -> TableSnapshot:
        if not (state := self.journal.latest().get("tables", {}).get(name)):
            raise TableNotFoundError(
                f"{self.root} holds no completely written table {name}"
            )
        return TableSnapshot(
            self.batches_of(name, state), state["build"], state["last"]
        )

    def change(self) -> TableTransaction:
        return TableTransaction(self)

    def batches_of(self, name: str, state: dict) -> BatchTable:
        path = filesystem.join(self.root, state["copy"], name)
        return BatchTable(self.spark, path, schema=StructType.fromJson(state["schema"]))


class TableTransaction:
    """Staged writes to a ``TableSet``, at most one per table, that become visible only after ``commit``."""

    def __init__(self, tables: TableSet) -> None:
        self._tables = tables
        entry = tables.journal.latest()
        self._states = entry.get("tables", {})
        self._notes = entry.get("notes", {})

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a full overwrite of a table and return the rows as read from storage."""
        inactive_copy = get_inactive_copy(self._states.get(name, {}).get("copy"))
        state = self._states[name] = {
            "copy": inactive_copy,
            "build": uuid.uuid4().hex,
            "last": 1,
        }
        state["schema"] = df.schema.jsonValue()
        return self._tables.batches_of(name, state).replace(df, 1)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Stage an append to an existing table and return the new rows as read from storage."""
        state = self._states[name]
        state["last"] += 1
        return self._tables.batches_of(name, state).append(df, state["last"])

    def commit(self, **notes: object) -> None:
        self._tables.journal.append(
            {"tables": self._states, "notes": self._notes | notes}
        )


def get_inactive_copy(active_copy: str | None) -> str:
    """Return the name of the inactive directory in the pair that rebuilds alternate between."""
    return "b" if active_copy == "a" else "a"
