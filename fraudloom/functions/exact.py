"""Sums, means and standard deviations that do not depend on row order.

Amounts are summed as integer cents and divided once, at the end. Results are therefore the same for any partitioning,
equal amounts have a standard deviation of exactly zero, and ties round away from zero. A double has cent precision
up to about 10**13. A single outlier must not fail a job, so ``sum_cents`` and ``WideMoments`` fall back to floating
point on 64-bit overflow.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_PER_UNIT = 100
# Above this amount, a double loses cent precision.
MAX_EXACT_AMOUNT = 1e13
WIDE_INTEGER = "decimal(38,0)"

_LOW_BITS = 25


def to_cents_double(amount: Column) -> Column:
    """Convert an amount of any magnitude to whole cents, as a double."""
    return F.rint(amount * CENTS_PER_UNIT)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents. The result must fit in 64 bits."""
    return to_cents_double(amount).cast("long")


def sum_cents(cents: Column) -> Column:
    """Sum ``to_cents_double`` values or their partial sums, as integers if they fit. Null if there are no values."""
    exact_sum = F.when(F.max(F.abs(cents)) < 2.0**63, F.try_sum(cents.try_cast("long")))
    return F.coalesce(exact_sum.cast("double"), F.sum(cents))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the ratio rounded to ``digits`` decimal places, or null if the denominator is 0.

    Scaling before the division keeps ties exactly representable, so they round away from zero.
    """
    scale = float(10**digits)
    return F.round(F.try_divide(numerator * scale, denominator)) / scale


def ratio_or_zero(
    numerator: Column, denominator: Column, digits: int | None = None
) -> Column:
    """Return the ratio, rounded if ``digits`` is given, or 0 where it is undefined."""
    ratio = (
        F.try_divide(numerator, denominator)
        if digits is None
        else rounded_ratio(numerator, denominator, digits)
    )
    return F.coalesce(ratio, F.lit(0.0))


def cents_to_amount(cents: Column) -> Column:
    """Convert fractional cents to an amount rounded to two decimal places."""
    return F.round(cents) / CENTS_PER_UNIT


def sum_money(amount: Column) -> Column:
    """Sum the non-null amounts exactly, returning null if there are none."""
    return sum_cents(to_cents_double(amount)) / CENTS_PER_UNIT


def sum_money_if(condition: Column, amount: Column) -> Column:
    """Sum the amounts exactly over rows matching ``condition``, returning 0 if there are none."""
    return F.coalesce(sum_money(F.when(condition, amount)), F.lit(0.0))


def mean_money(amount: Column) -> Column:
    """Average the non-null amounts to the nearest cent, returning null if there are none."""
    return cents_to_amount(
        F.try_divide(sum_cents(to_cents_double(amount)), F.count(amount))
    )


class Moments(NamedTuple):
    """Count, sum and sum of squares of amounts in cents. Moments can be added and subtracted exactly."""

    amounts: Column
    cents: Column
    squares: Column

    @classmethod
    def of(cls, cents: Column) -> Moments:
        """Return the moments of a single amount, all zero if it is null."""
        cents_or_zero = F.coalesce(cents, F.lit(0))
        return cls(
            cents.isNotNull().cast("long"),
            cents_or_zero,
            cents_or_zero.cast(WIDE_INTEGER) * cents_or_zero,
        )

    @classmethod
    def from_columns(cls, prefix: str = "") -> Moments:
        """Build moments from the ``amounts``, ``cents`` and ``squares`` columns, optionally prefixed."""
        return cls(*(F.col(prefix + field) for field in cls._fields))

    def sums(self) -> list[Column]:
        """Return a sum aggregate for each moment, aliased as ``from_columns`` expects."""
        return [F.sum(value).alias(field) for field, value in self._asdict().items()]

    def mean_cents(self) -> Column:
        return F.try_divide(self.cents, self.amounts)

    def deviation_cents(self) -> Column:
        """Return the population standard deviation in cents."""
        return F.try_divide(self.scaled_deviation(), self.amounts)

    def scaled_deviation(self) -> Column:
        """Return the standard deviation multiplied by the count.

        The sum of squares is first centered on the integer part of the mean, in exact arithmetic. This avoids
        catastrophic cancellation, and equal amounts give exactly 0 regardless of magnitude or count.
        """
        mean = F.call_function("div", self.cents, F.greatest(self.amounts, F.lit(1)))
        remainder = self.cents - mean * self.amounts
        centered_squares = self.squares - mean * (
            self.cents.cast(WIDE_INTEGER) + remainder
        )
        return F.sqrt(
            centered_squares.cast("double") * self.amounts
            - remainder.cast("double") * remainder
        )

    def scaled_distance(self, cents: Column) -> Column:
        """Return ``(cents - mean) * count``, matching the scale of ``scaled_deviation``."""
        return (cents.cast(WIDE_INTEGER) * self.amounts - self.cents).cast("double")


def split_cents(amount: Column) -> tuple[Column, Column]:
    """Return two cents columns: a long up to ``MAX_EXACT_AMOUNT`` and a double beyond it. The unused one is null."""
    is_oversized = F.abs(amount) > MAX_EXACT_AMOUNT
    return F.when(~is_oversized, to_cents(amount)), F.when(
        is_oversized, amount * CENTS_PER_UNIT
    )


class WideMoments(NamedTuple):
    """Moments for amounts of any magnitude and count, stored as doubles and, where possible, also in ``exact``.

    ``exact.cents`` is null if an amount exceeds ``MAX_EXACT_AMOUNT`` or the sum overflows 64 bits.
    """

    exact: Moments
    cents: Column
    squares: Column

    @staticmethod
    def measures(cents: str, oversized_cents: str) -> dict[str, str]:
        """Return SQL aggregates over the two ``split_cents`` columns. The results can be added and subtracted.

        The high and low bits of the cents are summed separately, which is several times cheaper than summing decimals.
        """
        return {
            "amounts": f"count({cents})",
            "high": f"sum(shiftright({cents}, {_LOW_BITS}))",
            "low": f"sum({cents} & {2**_LOW_BITS - 1})",
            "squares": f"sum(CAST({cents} AS {WIDE_INTEGER}) * {cents})",
            "vast": f"count({oversized_cents})",
            "vast_cents": f"sum({oversized_cents})",
            "vast_squares": f"sum({oversized_cents} * {oversized_cents})",
        }

    @classmethod
    def from_columns(cls, prefix: str) -> WideMoments:
        """Build moments from the ``measures`` columns with the given prefix."""
        int_sum = f"try_add(try_multiply({prefix}high, {2**_LOW_BITS}), {prefix}low)"
        exact_exprs = (
            f"{prefix}amounts + {prefix}vast",
            f"IF({prefix}vast = 0, {int_sum}, NULL)",
            f"{prefix}squares",
        )
        cents = f"{prefix}high * {2**_LOW_BITS}D + {prefix}low + IF({prefix}vast = 0, 0, {prefix}vast_cents)"
        squares = (
            f"double({prefix}squares) + IF({prefix}vast = 0, 0, {prefix}vast_squares)"
        )
        return cls(Moments(*map(F.expr, exact_exprs)), F.expr(cents), F.expr(squares))

    @property
    def amounts(self) -> Column:
        return self.exact.amounts

    def mean_cents(self) -> Column:
        return F.try_divide(self.cents, self.amounts)

    def deviation_cents(self) -> Column:
        """Return the population standard deviation in cents."""
        return F.try_divide(self.scaled_deviation(), self.amounts)

    def scaled_deviation(self) -> Column:
        """See ``Moments``. The floating-point fallback treats rounding noise as 0 and returns null on overflow."""
        scaled_squares = self.squares * self.amounts
        approx_stddev = F.sqrt(
            F.round(1 - F.try_divide(self.cents**2, scaled_squares), 14)
            * scaled_squares
        )
        return F.coalesce(
            self.exact.scaled_deviation(), F.nanvl(approx_stddev, F.lit(None))
        )

    def scaled_distance(self, amount: Column) -> Column:
        """Return ``(amount - mean) * count`` in cents, matching the scale of ``scaled_deviation``."""
        cents, _ = split_cents(amount)
        return F.coalesce(
            self.exact.scaled_distance(cents),
            amount * CENTS_PER_UNIT * self.amounts - self.cents,
        )
