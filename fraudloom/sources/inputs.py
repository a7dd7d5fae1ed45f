"""Batch and streaming readers that conform Parquet inputs to their declared schemas.

Column types, such as timestamp precision, may differ between the files of one input. Every file's footer is checked,
and each group of files with the same schema is cast separately.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import filesystem, schemas
from fraudloom.functions.clock import from_micros
from fraudloom.operators.relational import empty, union_by_name
from fraudloom.sources.footers import group_files_by_schema

# Spark config that uses event time as ingestion time for files without ``ingested_at``. Their rows are then never
# considered late, and the arrival order of duplicates is unknown.
ASSUME_ON_TIME_SETTING = "spark.fraudloom.assumeLoadedOnTime"

# Spark config for the maximum number of files per micro-batch. If unset, a micro-batch reads all pending files.
FILES_PER_BATCH_SETTING = "spark.fraudloom.filesPerBatch"

# Source file and row index of each raw row, used to distinguish exact duplicates.
LINEAGE_SCHEMA = {"source_file": "string", "source_row": "bigint"}

# Metadata columns that identify a specific version of a file.
FILE_VERSION_COLUMNS = ("path", "modificationTime", "length")

_TIME_COLUMNS = ("txn_timestamp", "timestamp")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


class ParquetSource(NamedTuple):
    """A Parquet file or directory and its declared schema."""

    spark: SparkSession
    path: str
    schema: Mapping[str, str]

    def read(self, with_origin: bool = False) -> DataFrame:
        """Read all rows with exactly the declared schema, plus the ``LINEAGE_SCHEMA`` columns if ``with_origin``."""
        full_df = self._open([self.path])
        groups = group_files_by_schema(self.spark, filesystem.get_input_files(full_df))
        group_dfs = map(self._open_files, groups) if len(groups) > 1 else [full_df]
        return union_by_name(self._as_declared(df, with_origin) for df in group_dfs)

    def read_files(self, paths: Sequence[str], with_origin: bool = False) -> DataFrame:
        """Like ``read``, but read only the given input files."""
        if not paths:
            columns = {**self.schema, **(LINEAGE_SCHEMA if with_origin else {})}
            return empty(
                self.spark,
                ", ".join(f"{name} {data_type}" for name, data_type in columns.items()),
            )
        groups = group_files_by_schema(self.spark, paths)
        return union_by_name(
            self._as_declared(self._open_files(group), with_origin) for group in groups
        )

    def files(self) -> DataFrame:
        """List the ``FILE_VERSION_COLUMNS`` of the current input files without opening them."""
        return self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).select(*FILE_VERSION_COLUMNS)

    def arriving_files(self) -> DataFrame:
        """Return a streaming DataFrame with the ``path`` of each existing or newly arriving file."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        if files_per_batch := self.spark.conf.get(FILES_PER_BATCH_SETTING, None):
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts directories and globs, so pass a single file as a glob that matches only it.
        parent_dir, separator, name = self.path.rpartition("/")
        pattern = (
            f"{parent_dir}{separator}{{{name}}}"
            if filesystem.is_file(self.spark, self.path)
            else self.path
        )
        return reader.load(pattern, recursiveFileLookup=True).select("path")

    def _open(self, patterns: Sequence[str], **options: str) -> DataFrame:
        # Spark can only read nanosecond timestamps as longs, and this cannot be enabled per read.
        self.spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        return self.spark.read.options(**options).parquet(*patterns)

    def _open_files(self, paths: Sequence[str]) -> DataFrame:
        partition_options = (
            {"basePath": self.path}
            if filesystem.is_directory(self.spark, self.path)
            else {}
        )
        return self._open(
            [filesystem.escape_glob(path) for path in paths], **partition_options
        )

    def _as_declared(self, df: DataFrame, with_origin: bool) -> DataFrame:
        fallback_columns = {"txn_timestamp": _TIME_COLUMNS}
        if self.spark.conf.get(ASSUME_ON_TIME_SETTING, "false").lower() == "true":
            fallback_columns["ingested_at"] = _TIME_COLUMNS
        source_types = dict(df.dtypes)
        source_columns = {
            name: next(
                (
                    source
                    for source in (name, *fallback_columns.get(name, ()))
                    if source in source_types
                ),
                None,
            )
            for name in self.schema
        }
        if missing := [
            name for name, source in source_columns.items() if source is None
        ]:
            raise MissingColumnsError(
                f"{df.inputFiles()[0]} lacks the declared columns {', '.join(missing)}"
            )
        columns = [
            _cast_column(source, source_types[source], self.schema[name]).alias(name)
            for name, source in source_columns.items()
        ]
        if with_origin:
            file_column, row_column = LINEAGE_SCHEMA
            columns += [
                F.col("_metadata.file_path").alias(file_column),
                F.col("_metadata.row_index").alias(row_column),
            ]
        return df.select(*columns)


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``, which may be a single file or a directory."""
    return filesystem.join(data_dir, f"{table}.parquet")


def get_input_source(spark: SparkSession, data_dir: str, table: str) -> ParquetSource:
    """Return the source for one of ``schemas.INPUT_TABLES`` under ``data_dir``."""
    return ParquetSource(
        spark, input_path(data_dir, table), schemas.INPUT_TABLES[table]
    )


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of ``schemas.INPUT_TABLES`` from ``data_dir``."""
    return get_input_source(spark, data_dir, table).read()


def read_with_schema(
    spark: SparkSession, path: str, schema: Mapping[str, str], with_origin: bool = False
) -> DataFrame:
    """Read ``path`` with exactly the declared schema, plus the ``LINEAGE_SCHEMA`` columns if ``with_origin``."""
    return ParquetSource(spark, path, schema).read(with_origin)


def _cast_column(name: str, source_type: str, declared_type: str) -> Column:
    """Cast to the declared type. Integer timestamps are epoch nanoseconds, and timezone-aware ones are read as UTC."""
    if source_type == declared_type:
        return F.col(name)
    if (source_type, declared_type) == ("bigint", "timestamp_ntz"):
        return from_micros(F.expr(f"({name} - pmod({name}, 1000)) div 1000"))
    if (source_type, declared_type) == ("timestamp", "timestamp_ntz"):
        return from_micros(F.unix_micros(name))
    return F.col(name).cast(declared_type)
