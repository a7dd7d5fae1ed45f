"""Maintenance for tables written by streaming and upsert jobs. Must not run while those jobs are writing."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fraudloom import filesystem
from fraudloom.scratch import Scratch
from fraudloom.sources.keyed import KeyedTable

_REPORT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "row_count": pa.int64(),
        "files_before": pa.int64(),
        "files_after": pa.int64(),
        "folders_expired": pa.int64(),
        "folders_to_expire": pa.int64(),
    }
)


def find_keyed_tables(spark: SparkSession, root: str) -> Iterator[KeyedTable]:
    """Recursively yield the keyed tables at or under ``root``."""
    if table := KeyedTable.at(spark, root):
        yield table
        return
    for name in sorted(filesystem.list_subdirectories(spark, root)):
        if "=" not in name:
            yield from find_keyed_tables(spark, filesystem.join(root, name))


def maintain(
    spark: SparkSession, root: str, tables: Iterable[KeyedTable] | None = None
) -> DataFrame:
    """Compact each table into large files and drop its superseded rows. Defaults to all tables under ``root``.

    Current rows are unchanged, and every job can resume. An old version is deleted only if the given table instance
    created it. Versions from earlier runs are counted as ``folders_to_expire``: they are no longer read, and
    ``superseded_folders`` lists them for cleanup by the storage retention policy.
    """
    report = []
    for table in find_keyed_tables(spark, root) if tables is None else tables:
        files_before = len(table.read().inputFiles())
        folders_before = set(filesystem.list_subdirectories(spark, table.path))
        table.rewrite()
        compacted = table.read()
        folders_expired = len(
            folders_before - set(filesystem.list_subdirectories(spark, table.path))
        )
        table_name = table.path.removeprefix(root.rstrip("/")).lstrip("/")
        with Scratch(spark) as scratch:
            row_count = table.read_whole(scratch).count()
        report.append(
            (
                table_name,
                row_count,
                files_before,
                len(compacted.inputFiles()),
                folders_expired,
                len(table.superseded()),
            )
        )
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(report, pa.struct(_REPORT_SCHEMA)))
    )


def superseded_folders(spark: SparkSession, root: str) -> DataFrame:
    """List each ``folder`` under ``root`` that is no longer needed by readers or restarted jobs."""
    folders = [
        folder
        for table in find_keyed_tables(spark, root)
        for folder in table.superseded()
    ]
    return spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))
