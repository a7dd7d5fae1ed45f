"""Reshard a Parquet table to new shard capacities with minimal data movement.

A sharded table is a list of files, each holding consecutive slots (row positions) of one shard. A minimum-cost flow
determines how many bytes each old shard retains and how many it transfers to each new shard. A shard retains a prefix
of its rows, and each transfer takes the next contiguous range. Only files that lose rows are rewritten, by tasks that
stream them to their new shards, so only row sizes are shuffled. All other files are reused in place.

Files are never modified or deleted, so the old table stays readable and an interrupted job is safe to rerun. Rows are
assigned individually, regardless of content: duplicate rows and identical texts may land in different shards, which
avoids skew from duplicates. Rows are wrapped in a struct, so any column names are allowed. An empty table has no files.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudloom import filesystem
from fraudloom.llm.transfers import Transfer, plan_transfers
from fraudloom.operators.joins import broadcast_if_small
from fraudloom.operators.relational import empty, union_by_name
from fraudloom.operators.skew import running_totals
from fraudloom.scratch import Scratch
from fraudloom.sources.tables import BatchTable

Planner = Callable[[Mapping[int, int], Sequence[int]], list[Transfer]]


class ShardFile(NamedTuple):
    """A data file. ``uri`` is URL-encoded, as Spark reports it. ``base``, if set, is the partition discovery root."""

    uri: str
    shard: int
    first_slot: int
    rows: int
    base: str = ""


class ShardRange(NamedTuple):
    """A half-open range ``[low, high)`` of bytes or slots in a source shard, and its destination shard."""

    shard: int
    low: int
    high: int
    destination: int


@dataclass(frozen=True)
class ShardedTable:
    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> ShardedTable:
        """Load a plain Parquet table with one shard per file, largest first so that the largest files stay in place.

        Partition columns are included in the rows, and rewritten files store them as regular columns.
        """
        is_partitioned = any(
            "=" in name for name in filesystem.list_subdirectories(spark, path)
        )
        base_path = filesystem.qualify_path(spark, path) if is_partitioned else ""
        df = spark.read.parquet(path, recursiveFileLookup=not is_partitioned)
        metadata = df.metadataColumn("_metadata")
        counts = (
            df.groupBy(-metadata["file_size"], metadata["file_path"]).count().collect()
        )
        files = (
            ShardFile(uri, shard, 0, num_rows, base_path)
            for shard, (_, uri, num_rows) in enumerate(sorted(counts))
        )
        return cls(spark, df.schema, tuple(files))

    @classmethod
    def open(cls, spark: SparkSession, table_dir: str) -> ShardedTable:
        """Open the table written by the latest completed ``reshard`` into ``table_dir``."""
        manifests = _manifest_table(spark, table_dir)
        manifest = manifests.read(manifests.batches()[-1:])
        files = (
            manifest.select(*ShardFile._fields).orderBy("shard", "first_slot").collect()
        )
        return cls(
            spark,
            manifest.schema["row"].dataType,
            tuple(ShardFile(*file) for file in files),
        )

    def read(self) -> DataFrame:
        """Read each ``row`` as a struct with its ``shard`` and ``slot``, a contiguous zero-based index in the shard."""
        if not self.files:
            return empty(
                self.spark,
                StructType()
                .add("row", self.schema)
                .add("shard", "integer")
                .add("slot", "long"),
            )
        df = union_by_name(
            map(self._rows_below, sorted({file.base for file in self.files}))
        )
        joined = df.join(broadcast_if_small(self._manifest()), "uri")
        return joined.select(
            "row", "shard", (F.col("first_slot") + F.col("at")).alias("slot")
        )

    def reshard(
        self,
        capacities: int | Sequence[int],
        row_size: Column,
        table_dir: str,
        planner: Planner = plan_transfers,
    ) -> ShardedTable:
        """Return the resharded table, adding its rewritten files and manifest to ``table_dir``.

        ``capacities`` is either each shard's size in bytes or a number of equally sized shards. ``row_size`` is the
        byte size of a ``row``, clamped to at least 1. Rows are assigned by their middle byte, so each range of rows is
        within one row of its planned size.
        """
        with Scratch(self.spark) as scratch:
            row_sizes = scratch.keep(
                self.read().select(
                    "shard", "slot", F.greatest(row_size, F.lit(1)).alias("size")
                )
            )
            shard_sizes = dict(row_sizes.groupBy("shard").sum("size").collect())
            if isinstance(capacities, int):
                total_bytes = sum(shard_sizes.values())
                capacities = [
                    (total_bytes + i) // capacities for i in reversed(range(capacities))
                ]
            slot_ranges = _transfers_to_slot_ranges(
                row_sizes, planner(shard_sizes, capacities)
            )
        retained_counts = {
            r.shard: r.high
            for r in slot_ranges
            if r.destination == r.shard and r.low == 0
        }
        reused_files = [
            file
            for file in self.files
            if file.first_slot + file.rows <= retained_counts.get(file.shard, 0)
        ]
        affected = replace(
            self, files=tuple(sorted(set(self.files) - set(reused_files)))
        )
        new_files = affected._rewrite(
            slot_ranges, filesystem.join(table_dir, f"files-{uuid.uuid4().hex}")
        )
        table = replace(
            self, files=tuple(_assign_consecutive_slots([*reused_files, *new_files]))
        )
        manifests = _manifest_table(self.spark, table_dir)
        manifest = table._manifest().withColumn("row", F.lit(None).cast(self.schema))
        manifests.append(manifest.coalesce(1), max(manifests.batches(), default=-1) + 1)
        return table

    def _rows_below(self, base_path: str) -> DataFrame:
        paths = (
            filesystem.escape_glob(unquote(file.uri))
            for file in self.files
            if file.base == base_path
        )
        options = (
            {"basePath": base_path} if base_path else {"recursiveFileLookup": True}
        )
        df = self.spark.read.schema(self.schema).options(**options).parquet(*paths)
        metadata = df.metadataColumn("_metadata")
        return df.select(
            F.struct("*"), metadata["file_path"], metadata["row_index"]
        ).toDF("row", "uri", "at")

    def _manifest(self) -> DataFrame:
        types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string())
        return _create_dataframe(
            self.spark, self.files, dict(zip(ShardFile._fields, types))
        )

    def _rewrite(self, slot_ranges: Sequence[ShardRange], path: str) -> list[ShardFile]:
        """Write each row to the destination shard of its slot range and return the new files."""
        if not self.files:
            return []
        partition_col = "shard"
        while partition_col in map(str.lower, self.schema.names):
            partition_col += "_"
        routed = _with_destination(self.read(), F.col("slot"), slot_ranges)
        sorted_rows = routed.sortWithinPartitions("destination", "shard", "slot")
        sorted_rows.select(
            "row.*", F.col("destination").alias(partition_col)
        ).write.parquet(path, partitionBy=partition_col)
        written = self.spark.read.parquet(path)
        counts = (
            written.groupBy(
                written.metadataColumn("_metadata")["file_path"], partition_col
            )
            .count()
            .collect()
        )
        return [
            ShardFile(uri, shard, 0, num_rows)
            for uri, shard, num_rows in sorted(counts)
        ]


def _transfers_to_slot_ranges(
    row_sizes: DataFrame, transfers: Sequence[Transfer]
) -> list[ShardRange]:
    """Convert transfers from byte counts to slot ranges."""
    assigned_bytes, byte_ranges = Counter(), []
    for source, destination, size in transfers:
        byte_ranges.append(
            ShardRange(
                source,
                assigned_bytes[source],
                assigned_bytes[source] + size,
                destination,
            )
        )
        assigned_bytes[source] += size
    offsets = running_totals(row_sizes, "shard", ["slot"], {"end": F.col("size")})
    midpoint = F.col("end") - 1 - F.shiftright("size", 1)
    grouped_slots = _with_destination(offsets, midpoint, byte_ranges).groupBy(
        "shard", "destination"
    )
    slot_ranges = grouped_slots.agg(
        F.min("slot").alias("low"), (F.max("slot") + 1).alias("high")
    )
    return [
        ShardRange(*row) for row in slot_ranges.select(*ShardRange._fields).collect()
    ]


def _with_destination(
    df: DataFrame, position: Column, ranges: Sequence[ShardRange]
) -> DataFrame:
    """Join each row to the range containing ``position``, using a range join binned by the mean range width."""
    bin_width = sum(r.high - r.low for r in ranges) // max(len(ranges), 1) + 1
    bins = [
        (*r, bin_id)
        for r in ranges
        for bin_id in range(r.low // bin_width, (r.high - 1) // bin_width + 1)
    ]
    types = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
    lookup = _create_dataframe(
        df.sparkSession, bins, dict(zip((*ShardRange._fields, "cell"), types))
    )
    joined = df.withColumn(
        "cell", F.call_function("div", position, F.lit(bin_width))
    ).join(broadcast_if_small(lookup), ["shard", "cell"])
    return joined.filter((F.col("low") <= position) & (position < F.col("high")))


def _assign_consecutive_slots(files: Iterable[ShardFile]) -> Iterable[ShardFile]:
    next_slot = Counter()
    for file in sorted(files, key=lambda file: file.shard):
        yield file._replace(first_slot=next_slot[file.shard])
        next_slot[file.shard] += file.rows


def _create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], columns: Mapping[str, pa.DataType]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(columns)))
    )


def _manifest_table(spark: SparkSession, table_dir: str) -> BatchTable:
    return BatchTable(spark, filesystem.join(table_dir, "manifests"))
