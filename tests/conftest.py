import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from fraudloom import filesystem
from fraudloom.session import build_session
from tests.builders import make_edge_case_tables, append_input_file
from tests.faults import mark_or_stop, write_or_stop
from tests.sessions import SKEW_SETTINGS, session_with
from tests.shuffles import PREFILTER_SETTINGS, WriteMetrics, collect_shuffle_metrics

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a time zone with DST, since results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("fraudloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def skewed_spark(spark: SparkSession) -> SparkSession:
    """Return a session that uses large-scale plans on small inputs: hot keys are split and lookups not broadcast."""
    return session_with(spark, SKEW_SETTINGS)


@pytest.fixture(scope="session")
def sifting_spark(spark: SparkSession) -> SparkSession:
    """Return a session that prefilters inputs of only a few hundred rows and supports collecting shuffle metrics."""
    return session_with(spark, PREFILTER_SETTINGS)


@pytest.fixture
def writes(monkeypatch: pytest.MonkeyPatch) -> list[WriteMetrics]:
    """Record each Parquet write and its shuffle metrics. Use with ``sifting_spark``."""
    write_metrics = []
    original_write = DataFrameWriter.parquet

    def record_write(
        writer: DataFrameWriter, path: str, *args: object, **kwargs: object
    ) -> None:
        write_metrics.append(
            WriteMetrics(path, writer._df.count(), collect_shuffle_metrics(writer._df))
        )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return write_metrics


@pytest.fixture(params=["spark", "skewed_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test with both the default and the skew-handling query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stoppable() -> Iterator[None]:
    """Let ``faults.stopped_while_writing`` inject failures into Parquet writes and journal entries."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_or_stop)
        patch.setattr(filesystem, "mark_complete", mark_or_stop)
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory populated from ``builders.make_edge_case_tables``."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in make_edge_case_tables().items():
        append_input_file(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory where all tables are empty except the static reference tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table, rows in make_edge_case_tables().items():
        append_input_file(
            data_dir,
            table,
            rows if table in ("scoring_configs", "places", "place_pairs") else [],
        )
    return str(data_dir)
