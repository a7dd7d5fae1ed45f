"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers use only interval arithmetic and dates.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def floor_timestamp(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a fixed interval, such as a minute or an hour."""
    micros = to_micros(timestamp)
    return from_micros(micros - F.pmod(micros, F.lit(timedelta_to_micros(interval))))


def period_start(timestamp: Column | str, period: str) -> Column:
    """Return the first day of the calendar ``month`` or ``quarter``."""
    return F.trunc(F.to_date(timestamp), period)
