"""Incremental recomputation of the signals that inserted or deleted transactions can affect.

Time is bucketed into *slots* at least as long as the lookback window. A user's changes in one slot involve at most that
slot and the two adjacent ones, so changes that are far apart do not trigger reprocessing of the rows between them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.functions.clock import floor_timestamp
from fraudloom.operators.detectors import detect_all
from fraudloom.operators.joins import join_lookup, semi_join_if_small
from fraudloom.operators.relational import union_by_name
from fraudloom.scratch import Scratch

AFFECTED = "affected"

# Bounds the number of slots per user by elapsed time, regardless of transaction volume.
_MIN_SLOT_DURATION = timedelta(hours=6)


def find_affected_with_history(
    transactions: DataFrame,
    changes: DataFrame,
    lookback: timedelta,
    include_neighbours: bool,
    scratch: Scratch,
) -> DataFrame:
    """Return the transactions the changes may affect, flagged ``AFFECTED``, and the history needed to recompute them.

    ``transactions`` must already reflect ``changes``, which are materialized rows with a user ID and a timestamp. A change
    affects the same user's transactions up to ``lookback`` after it and, if ``include_neighbours`` is set, the next one
    regardless of the gap. Other users' rows are scanned, but not shuffled as long as the changed users can be broadcast.
    """
    event_time = F.col("transaction_timestamp")
    slot_duration = max(lookback, _MIN_SLOT_DURATION)
    slot = floor_timestamp(event_time, slot_duration).alias("slot")
    slot_interval = F.lit(slot_duration)
    changed_slots = changes.groupBy("user_id", slot).agg(
        F.min(event_time).alias("first"), F.max(event_time).alias("last")
    )
    slot_start = F.col("slot")
    first_change = F.col("first")
    last_change = F.col("last")
    null = F.lit(None)
    history_start = first_change - F.lit(lookback)
    affected_end = last_change + F.lit(lookback)
    candidate_bounds = F.array(
        F.when(
            history_start < slot_start,
            _slot_bounds(slot_start - slot_interval, history_start, null, null),
        ),
        _slot_bounds(slot_start, slot_start, first_change, null),
        F.when(
            affected_end >= slot_start + slot_interval,
            _slot_bounds(slot_start + slot_interval, null, null, affected_end),
        ),
    )
    bounds_dfs = [
        changed_slots.select("user_id", F.inline(candidate_bounds)).dropna(
            subset="slot"
        )
    ]
    if include_neighbours:
        user_transactions = semi_join_if_small(
            transactions, changes.select("user_id").distinct()
        )
        bounds_dfs.append(
            _neighbour_slot_bounds(
                user_transactions.withColumn("slot", slot), changed_slots
            )
        )
    join_key = F.struct("user_id", "slot").alias("place")
    aggs = (F.min("needed_from"), F.min("affected_from"), F.max("affected_until"))
    bounds = (
        union_by_name(bounds_dfs)
        .groupBy(join_key)
        .agg(*aggs)
        .toDF("place", "needed_from", "affected_from", "affected_until")
    )
    keyed_transactions = transactions.withColumn("place", F.struct("user_id", slot))
    candidates = join_lookup(
        keyed_transactions, scratch.keep(bounds), "place", ["transaction_id"], "inner"
    )
    is_affected = (
        (event_time >= F.col("affected_from")) | (event_time <= F.col("affected_until"))
    ).eqNullSafe(True)
    affected_with_history = candidates.filter(
        is_affected | (event_time >= F.col("needed_from"))
    )
    return scratch.keep(
        affected_with_history.select(*transactions.columns, is_affected.alias(AFFECTED))
    )


def recompute_affected_signals(
    transactions: DataFrame,
    changes: DataFrame,
    scratch: Scratch,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Return the ``detect_all`` output for only those transactions that the changes may have affected."""
    return detect_all(
        find_affected_with_history(transactions, changes, config.reach, True, scratch),
        config,
    ).filter(AFFECTED)


def _slot_bounds(
    slot: Column, needed_from: Column, affected_from: Column, affected_until: Column
) -> Column:
    """Build a struct of a slot's bounds: the trailing range needed as history, and the affected trailing and leading ranges."""
    field_names = "slot", "needed_from", "affected_from", "affected_until"
    bounds_type = (
        f"struct<{', '.join(f'{name}: timestamp_ntz' for name in field_names)}>"
    )
    return F.struct(slot, needed_from, affected_from, affected_until).cast(bounds_type)


def _neighbour_slot_bounds(
    slotted_transactions: DataFrame, changed_slots: DataFrame
) -> DataFrame:
    """Return bounds marking the last transactions before each changed slot as history and the first ones after it as affected."""
    event_time = F.col("transaction_timestamp")
    transaction_times = slotted_transactions.select("user_id", "slot", event_time)
    aggs = (
        F.min(event_time).alias("earliest"),
        F.max(event_time).alias("latest"),
        (F.count("first") > 0).alias("changed"),
    )
    slots = (
        union_by_name([transaction_times, changed_slots])
        .groupBy("user_id", "slot")
        .agg(*aggs)
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    needed_from = F.when(F.lead("changed").over(user_window), F.col("latest")).alias(
        "needed_from"
    )
    affected_until = F.when(
        F.lag("changed").over(user_window), F.col("earliest")
    ).alias("affected_until")
    bounds = slots.select("user_id", "slot", needed_from, affected_until)
    return bounds.dropna("all", subset=["needed_from", "affected_until"])
