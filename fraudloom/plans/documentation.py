"""Build a warehouse's data catalog: table descriptions, lineage and column statistics."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom import filesystem
from fraudloom.operators.relational import empty, union_by_name
from fraudloom.plans.gold import ALERTS, CALIBRATION, EVALUATION, SCORES, USERS
from fraudloom.plans.incremental import TABLE_NAMES
from fraudloom.plans.warehouse import STAGING_VIEWS, Warehouse
from fraudloom.sources.catalog import LAYER_NAMES
from fraudloom.sources.tables import replace_table
from fraudloom.vocabulary import DRIFT, TRAVEL, VELOCITY


class TableDoc(NamedTuple):
    description: str
    built_from: list[str]


_PAYMENTS, _PROFILES = STAGING_VIEWS

TABLE_DOCS = {
    _PAYMENTS: TableDoc(
        "Every delivery of a card transaction, repeats included.", ["raw_transactions"]
    ),
    _PROFILES: TableDoc(
        "The home and the spending that each user stated.", ["user_profiles"]
    ),
    TABLE_NAMES[TRAVEL]: TableDoc(
        "Each transaction's distance and speed from its user's previous one.",
        [_PAYMENTS],
    ),
    TABLE_NAMES[VELOCITY]: TableDoc(
        "The user's count and sum in the moments up to each transaction.", [_PAYMENTS]
    ),
    TABLE_NAMES[DRIFT]: TableDoc(
        "Each amount's z-score against its user's recent spending.", [_PAYMENTS]
    ),
    SCORES: TableDoc(
        "Each valid transaction's flags, evidence, score and tier.",
        [_PAYMENTS, *TABLE_NAMES.values()],
    ),
    ALERTS: TableDoc(
        "Each flagged transaction's cause, and whether its label agrees.", [SCORES]
    ),
    USERS: TableDoc(
        "Each user's volume, spend, flags, scores and tier.", [SCORES, _PROFILES]
    ),
    EVALUATION: TableDoc(
        "Confusion counts and metrics against the labels, overall and per detector.",
        [SCORES],
    ),
    CALIBRATION: TableDoc(
        "Precision, recall and F1 of each detector at other thresholds.", [SCORES]
    ),
}

_CATALOG_SCHEMA = """
    table_name string, layer_name string, description string, built_from array<string>, upstream array<string>,
    stored_bytes bigint, row_count bigint, position int, column_name string, data_type string, null_count bigint
"""


def write_catalog(warehouse: Warehouse, path: str | None = None) -> DataFrame:
    """Write and return a catalog with one row per column of each existing table, by default under ``catalog``.

    ``built_from`` lists a table's direct sources and ``upstream`` its transitive dependencies, whether or not they
    exist. ``stored_bytes`` is null for staging views and shared by the three detector tables. Each table is scanned
    once and none is modified. The tables are also published, so everything in the catalog can be queried with SQL.
    """
    table_profiles = (
        _profile_table(name, df) for name, df in warehouse.publish().items()
    )
    catalog = union_by_name(
        [empty(warehouse.spark, _CATALOG_SCHEMA), *table_profiles]
    ).repartition(1)
    sorted_catalog = catalog.sortWithinPartitions("table_name", "position")
    return replace_table(
        sorted_catalog, path or filesystem.join(warehouse.root, "catalog")
    )


def upstream(name: str) -> Iterator[str]:
    """Yield the tables and inputs that a table depends on, directly or transitively. May yield duplicates."""
    for source in TABLE_DOCS[name].built_from if name in TABLE_DOCS else []:
        yield source
        yield from upstream(source)


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    column_stats_sql = ", ".join(
        f"struct({position} AS position, '{column}' AS column_name, '{data_type}' AS data_type,"
        f" count(*) - count({column}) AS null_count)"
        for position, (column, data_type) in enumerate(df.dtypes, 1)
    )
    return df.agg(
        F.count("*").alias("row_count"),
        F.expr(f"array({column_stats_sql})").alias("columns"),
    ).select(
        F.lit(name).alias("table_name"),
        F.lit(LAYER_NAMES[name]).alias("layer_name"),
        F.lit(TABLE_DOCS[name].description).alias("description"),
        F.lit(TABLE_DOCS[name].built_from).alias("built_from"),
        F.lit(sorted(set(upstream(name)))).alias("upstream"),
        F.lit(None if name in STAGING_VIEWS else _table_size_bytes(df))
        .cast("bigint")
        .alias("stored_bytes"),
        "row_count",
        F.inline("columns"),
    )


def _table_size_bytes(df: DataFrame) -> int:
    directories = {path.rpartition("/")[0] for path in filesystem.get_input_files(df)}
    return sum(
        filesystem.size_in_bytes(df.sparkSession, directory)
        for directory in directories
    )
