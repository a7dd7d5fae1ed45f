"""Column expressions that derive risk points, scores, tiers and attribution from detector flags."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudloom.vocabulary import ARCHETYPES, CRITICAL, FLAGS, HIGH, LOW, MEDIUM, TIERS

MAX_SCORE = 100


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return whether ``value`` is strictly greater than ``threshold``, or false if either is null."""
    return F.coalesce(value > threshold, F.lit(False))


def any_flag() -> Column:
    """Return whether any detector fired, regardless of its weight."""
    return reduce(operator.or_, map(F.col, FLAGS))


def risk_points(weights: Sequence[Column | int]) -> Column:
    """Sum the weights of the flags that are set. ``weights`` must follow the order of ``ARCHETYPES``."""
    points = (
        F.when(F.col(flag), weight).otherwise(0)
        for flag, weight in zip(FLAGS, weights, strict=True)
    )
    return reduce(operator.add, points)


def risk_score(points: Column) -> Column:
    """Cap the points at ``MAX_SCORE``."""
    return F.least(points, F.lit(MAX_SCORE))


def risk_tier(points: Column, cutoffs: Sequence[Column | int]) -> Column:
    """Return the most severe tier whose cutoff is met by the uncapped points."""
    critical, high, medium = cutoffs
    return (
        F.when(points >= critical, CRITICAL)
        .when(points >= high, HIGH)
        .when(points >= medium, MEDIUM)
        .otherwise(LOW)
    )


def tier_rank(tier: Column) -> Column:
    """Rank a tier from 1 (most severe) to 4 (least severe)."""
    return F.array_position(F.lit(list(TIERS)), tier).cast("int")


def primary_attribution() -> Column:
    """An alert's cause: its first pair of flags, as in 'MULTI: Travel + Drift', or else its only flag's title."""
    pair_labels = [
        F.when(
            F.col(left.flag) & F.col(right.flag),
            f"MULTI: {left.short_name.title()} + {right.short_name.title()}",
        )
        for left, right in combinations(ARCHETYPES, 2)
    ]
    return F.coalesce(
        *pair_labels,
        *(F.when(F.col(archetype.flag), archetype.title) for archetype in ARCHETYPES),
    )


def detection_accuracy(labeled_fraud: Column) -> Column:
    """Classify an alert as a true or false positive, or as unknown if it has no label."""
    return (
        F.when(labeled_fraud.isNull(), "UNKNOWN")
        .when(labeled_fraud, "TRUE_POSITIVE")
        .otherwise("FALSE_POSITIVE")
    )
