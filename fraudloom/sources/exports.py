"""Outputs for downstream consumers: the bronze layer, Parquet exports and the dispositions CSV."""

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import filesystem, schemas
from fraudloom.session import run_concurrently
from fraudloom.sources.inputs import LINEAGE_SCHEMA, input_path, read_with_schema
from fraudloom.sources.tables import (
    TableSnapshot,
    TableNotFoundError,
    get_overwrite_writer,
    read_table,
    replace_table,
)

log = logging.getLogger(__name__)

DISPOSITIONS_SCHEMA = "transaction_id string, disposition string"

# Records which batches of a stored table an export directory contains. Parquet readers ignore this file.
_MANIFEST_FILE = "_contents.json"

# RFC 4180 quoting, with no whitespace trimming.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_bronze(
    spark: SparkSession, transactions_path: str, profiles_path: str, bronze_dir: str
) -> DataFrame:
    """Copy both raw inputs to bronze, sorting transactions by user and time, and return the written transactions.

    The last sort key is a hash of the lineage columns, so range partitioning can split rows with equal user and time.
    """
    transactions_target, profiles_target = (
        input_path(bronze_dir, name) for name in ("raw_transactions", "user_profiles")
    )
    for source, target in (
        (transactions_path, transactions_target),
        (profiles_path, profiles_target),
    ):
        if filesystem.is_same_path(spark, source, target):
            raise FileExistsError(
                f"{source} is an input and cannot be replaced by its own copy"
            )
    sort_keys = [
        F.asc_nulls_last("user_id"),
        F.asc_nulls_last("txn_timestamp"),
        "_tiebreak",
    ]
    raw_df = read_with_schema(
        spark, transactions_path, schemas.RAW_TRANSACTIONS, with_origin=True
    )
    sorted_df = (
        raw_df.withColumn("_tiebreak", F.xxhash64(*LINEAGE_SCHEMA))
        .orderBy(*sort_keys)
        .select(*schemas.RAW_TRANSACTIONS)
    )
    profiles = read_with_schema(spark, profiles_path, schemas.USER_PROFILES)
    bronze_transactions, _ = run_concurrently(
        lambda: replace_table(sorted_df, transactions_target),
        lambda: replace_table(profiles, profiles_target),
    )
    return bronze_transactions


def export_tables(
    load_table: Callable[[str], DataFrame | TableSnapshot],
    names: Sequence[str],
    export_dir: str,
    prefix: str,
    stop_on_error: bool,
    only_new: bool = False,
) -> dict[str, DataFrame]:
    """Write each table as unpartitioned Parquet, overwriting previous exports, and return the exported tables.

    With ``only_new``, an export that already contains a stored table's earlier batches has only the new ones appended.
    If a table fails to export, the error is raised when ``stop_on_error`` is set; otherwise it is logged and skipped.
    """

    def export_table(name: str) -> DataFrame | None:
        table_dir = filesystem.join(export_dir, prefix + name)
        try:
            if isinstance(table := load_table(name), TableSnapshot):
                return _export_batches(table, table_dir, only_new)
            get_overwrite_writer(table, table_dir).parquet(table_dir)
            return read_table(table.sparkSession, table_dir)
        except (
            TableNotFoundError,
            FileExistsError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            if stop_on_error:
                raise
            log.warning("could not export %s: %s", name, error)
            return None

    # Export sequentially when failing fast, so that a failure prevents the remaining exports from starting.
    results = (
        map(export_table, names)
        if stop_on_error
        else run_concurrently(*(partial(export_table, name) for name in names))
    )
    return {
        prefix + name: df
        for name, df in zip(names, results, strict=True)
        if df is not None
    }


def export_dispositions(cases: DataFrame, path: str) -> DataFrame:
    """Write each transaction's current disposition as CSV, overwriting any previous export, and read it back."""
    get_overwrite_writer(cases.select("transaction_id", "disposition"), path).options(
        **_CSV_OPTIONS
    ).csv(path)
    return read_dispositions(cases.sparkSession, path)


def read_dispositions(spark: SparkSession, path: str) -> DataFrame:
    """Read a dispositions export. IDs are never null, so restore the empty strings that Spark parses as null."""
    dispositions = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=DISPOSITIONS_SCHEMA, multiLine=True
    )
    return dispositions.fillna({"transaction_id": ""})


def _export_batches(
    snapshot: TableSnapshot, table_dir: str, only_new: bool
) -> DataFrame:
    """Export a snapshot's batches and record them in the manifest.

    Appends are not atomic, so the manifest is invalidated first. An interrupted append then forces a full re-export.
    """
    spark = snapshot.batches.spark
    manifest_path = filesystem.join(table_dir, _MANIFEST_FILE)

    def build_manifest(last_batch: int) -> dict:
        return {
            "build": snapshot.build,
            "last": last_batch,
            "files": filesystem.count_data_files(spark, table_dir),
        }

    manifest = _read_manifest(spark, manifest_path) if only_new else {}
    last_exported_batch = (
        manifest["last"]
        if manifest and manifest == build_manifest(manifest["last"])
        else 0
    )
    if not last_exported_batch:
        get_overwrite_writer(snapshot.read(), table_dir).parquet(table_dir)
    elif last_exported_batch < snapshot.last:
        filesystem.write_text(spark, manifest_path, "{}")
        filesystem.with_zstd_compression(
            snapshot.read(after=last_exported_batch).write
        ).parquet(table_dir, mode="append")
    if last_exported_batch < snapshot.last:
        filesystem.write_text(
            spark, manifest_path, json.dumps(build_manifest(snapshot.last))
        )
    return read_table(spark, table_dir)


def _read_manifest(spark: SparkSession, path: str) -> dict:
    try:
        return (
            json.loads(filesystem.read_text(spark, path))
            if filesystem.exists(spark, path)
            else {}
        )
    except (json.JSONDecodeError, Py4JJavaError):
        return {}
