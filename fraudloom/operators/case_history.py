"""Case state history: validity periods (SCD Type 2) and the transitions between them.

The case table holds only the latest decision, but auditors need point-in-time state and team leads need reopen
rates. Both are derived from the decision log, regardless of the order in which it was written.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.clock import (
    MICROS_PER_HOUR,
    timestamp_ntz_literal,
    micros_between,
    to_micros,
)
from fraudloom.functions.exact import WIDE_INTEGER
from fraudloom.operators.skew import with_neighbours
from fraudloom.operators.triage import CASE_COLUMNS, is_accepted
from fraudloom.scratch import Scratch, keep
from fraudloom.vocabulary import CONFIRMED_FRAUD, FALSE_POSITIVE

_ORDER_COLUMNS = ("time", "decision_id")
_CLOSED_STATES = (CONFIRMED_FRAUD, FALSE_POSITIVE)


def build_state_periods(decisions: DataFrame) -> DataFrame:
    """Return one row per contiguous period that a case spent in a ``disposition``, with the previous and next states.

    A period covers [``valid_from``, ``valid_to``), where ``valid_to`` is null for the current one, and ``decision_id``
    is the decision that opened it. Duplicates, unknown states and no-op updates do not open a period. When decisions
    share a timestamp, all but the last get a zero-length period. A case does not need to fit in a single task.
    """
    accepted = decisions.filter(is_accepted()).select(*CASE_COLUMNS).distinct()
    with Scratch(decisions.sparkSession) as scratch:
        events = scratch.keep(
            accepted.withColumn("time", to_micros(F.col("decided_at")))
        )
        changes = keep(
            with_neighbours(events, "transaction_id", _ORDER_COLUMNS, ["disposition"])
            .select(
                *events.columns,
                F.col("previous.disposition").alias("previous_disposition")
            )
            .filter(~F.col("disposition").eqNullSafe(F.col("previous_disposition")))
        )
    return with_neighbours(
        changes, "transaction_id", _ORDER_COLUMNS, ["disposition", "decided_at"]
    ).select(
        "transaction_id",
        "decision_id",
        "disposition",
        F.col("decided_at").alias("valid_from"),
        F.col("next.decided_at").alias("valid_to"),
        "previous_disposition",
        F.col("next.disposition").alias("next_disposition"),
    )


def get_states_as_of(periods: DataFrame, as_of: date) -> DataFrame:
    """Return the period in effect for each case at ``as_of``. A date is treated as the start of that day."""
    has_ended = F.coalesce(
        F.col("valid_to") <= timestamp_ntz_literal(as_of), F.lit(False)
    )
    return periods.filter(
        (F.col("valid_from") <= timestamp_ntz_literal(as_of)) & ~has_ended
    )


def summarise_transitions(periods: DataFrame) -> DataFrame:
    """Return the count, distinct cases and mean hours in the source state for each state transition.

    ``overturns`` flags transitions out of a closed state, which either reopen the case or reverse its verdict.
    """
    duration_micros = micros_between(F.col("valid_from"), F.col("valid_to")).cast(
        WIDE_INTEGER
    )
    return (
        periods.filter(F.col("next_disposition").isNotNull())
        .groupBy(
            F.col("disposition").alias("from_disposition"),
            F.col("next_disposition").alias("to_disposition"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("transaction_id").alias("cases"),
            (
                F.sum(duration_micros).cast("double") / F.count("*") / MICROS_PER_HOUR
            ).alias("mean_hours_before"),
        )
        .withColumn("overturns", F.col("from_disposition").isin(*_CLOSED_STATES))
    )
