"""Fault injection helpers that fail a job at a chosen write to simulate losing the cluster."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from fraudloom.filesystem import mark_complete

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"
_original_write_parquet = DataFrameWriter.parquet
_failure_points: set[tuple[str, str]] = set()


def write_or_stop(
    writer: DataFrameWriter, path: str, *args: object, **kwargs: object
) -> None:
    """Replace ``DataFrameWriter.parquet``. An injected failure leaves the data files but no success marker."""
    if not _should_fail(path):
        return _original_write_parquet(writer, path, *args, **kwargs)
    _original_write_parquet(
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
        path,
        *args,
        **kwargs,
    )
    raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


def mark_or_stop(spark: SparkSession, path: str) -> None:
    """Replace ``filesystem.mark_complete``, raising if the path matches a failure point."""
    if _should_fail(path):
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
    mark_complete(spark, path)


def _should_fail(path: str) -> bool:
    return any(
        path.startswith(prefix) and path.endswith(suffix)
        for prefix, suffix in _failure_points.copy()
    )


@contextmanager
def stopped_while_writing(folder: Path, path_ending: str) -> Iterator[None]:
    """Fail matching writes under ``folder`` and assert that the block raises. Requires the ``stoppable`` fixture."""
    failure_point = (f"{folder}/", path_ending)
    _failure_points.add(failure_point)
    try:
        with pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE):
            yield
    finally:
        _failure_points.remove(failure_point)
