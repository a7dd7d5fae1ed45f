"""Helpers for comparing Spark results with DuckDB reference queries and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudloom import schemas
from fraudloom.queries import sql


def expected_table(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in schemas.INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(sql.statement(query_name)))


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str | Path
) -> None:
    assert_same_rows(result, expected_table(query_name, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        if not all(map(_is_close, got.values(), wanted.values())):
            assert got == wanted


def records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def collect_by_key(df: DataFrame, column: str, key: str = "transaction_id") -> dict:
    """Collect a mapping from ``key`` to ``column``, asserting that the keys are unique."""
    pairs = records(df, key, column)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, recursively."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def _sorted_rows(table: pa.Table) -> list[dict]:
    doubles_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in doubles_last]
    ).to_pylist()


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
