"""Helpers for collecting shuffle metrics from physical plans."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from fraudloom.operators.joins import MAX_BROADCAST_ROWS_SETTING

PREFILTER_SETTINGS = {
    MAX_BROADCAST_ROWS_SETTING: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
}


class ShuffleMetrics(NamedTuple):
    rows: int
    types: dict[str, str]


class WriteMetrics(NamedTuple):
    path: str
    rows: int
    shuffles: list[ShuffleMetrics]


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute the plan and return the row count and schema written by each shuffle. AQE must be disabled."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return list(_iter_shuffle_metrics(plan))


def count_shuffled_rows(column: str, shuffles: list[ShuffleMetrics]) -> int:
    """Return the total number of rows written by shuffles that include ``column``."""
    return sum(shuffle.rows for shuffle in shuffles if column in shuffle.types)


def _iter_shuffle_metrics(node) -> Iterator[ShuffleMetrics]:
    if node.nodeName() == "Exchange":
        types = {
            field.name(): field.dataType().simpleString()
            for field in node.schema().fields()
        }
        yield ShuffleMetrics(
            node.metrics().apply("shuffleRecordsWritten").value(), types
        )
    for index in range(node.children().size()):
        yield from _iter_shuffle_metrics(node.children().apply(index))
