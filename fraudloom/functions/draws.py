"""Pseudorandom values hashed from a seed and a row key, so they are deterministic across retries and repartitioning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyedRandom:
    """Generates an independent value per row and ``salt``. Rows with equal ``key`` columns get the same values."""

    seed: str
    key: tuple[str, ...]

    def fraction(self, salt: str) -> Column:
        """Return a uniform random value in [0, 1)."""
        hash_value = F.xxhash64(F.lit(f"{self.seed}/{salt}"), *self.key)
        return F.shiftrightunsigned(hash_value, 11) / float(2**53)

    def uniform(self, salt: str, low: float, high: float) -> Column:
        """Return a uniform random value between ``low`` and ``high``."""
        return low + self.fraction(salt) * (high - low)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return low + F.floor(self.fraction(salt) * (high - low + 1))

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Return a random element of ``options``."""
        return F.get(
            F.lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )
