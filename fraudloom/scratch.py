"""Scratch directories on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fraudloom import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class Scratch:
    """A new, uniquely named folder below ``spark.checkpoint.dir``.

    Only this folder is ever removed: at the end of a ``with`` block, or else when the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.path = filesystem.join(
            _shared_root(spark), f"fraudloom-{uuid.uuid4().hex}"
        )
        self._file_system, self._created = filesystem.resolve(spark, self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize to Parquet and read back, which truncates lineage, enables pruning and gives size statistics."""
        path = filesystem.join(self.path, uuid.uuid4().hex)
        filesystem.with_zstd_compression(rows.write).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the directory. DataFrames returned by ``keep`` can no longer be read."""
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with ``Scratch.keep`` so that it stays readable until the application exits."""
    return Scratch(rows.sparkSession).keep(rows)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a scratch directory that is deleted when the application exits."""
    return str(output_dir) if output_dir else Scratch(spark).path


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
    )
