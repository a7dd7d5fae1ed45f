"""Helpers for creating separately configured sessions and running test cases concurrently on a shared SparkContext."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from fraudloom.operators.joins import MAX_BROADCAST_ROWS_SETTING
from fraudloom.operators.skew import MIN_HOT_ROWS_SETTING

# Force the large-scale code paths on small inputs: split hot keys and disable broadcast joins.
SKEW_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "8",
    MAX_BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def compute_cases_concurrently(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[Callable]:
    """Run ``compute`` concurrently with the parameters of each selected test that uses the calling fixture.

    A single case leaves most cores idle on inputs this small. The yielded function waits for one case's result.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params
        for item in tests
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {frozenset(case.items()): pool.submit(compute, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)
