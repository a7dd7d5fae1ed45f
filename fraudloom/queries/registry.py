"""Registry of all public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fraudloom.queries import (
    backtests,
    casework,
    dashboard,
    detection,
    staging,
    streams,
    tuning,
    warehouse,
)

QUERY_MODULES = (
    staging,
    detection,
    warehouse,
    dashboard,
    casework,
    tuning,
    backtests,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
