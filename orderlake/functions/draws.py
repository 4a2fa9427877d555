"""Deterministic, seeded random values derived from a row's id.

Unlike `rand`, a hash produces the same value regardless of partitioning and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftrightunsigned, xxhash64


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates random columns keyed by `id_column`. Each `name` selects an independent random stream."""

    seed: int
    id_column: str

    def _bits(self, name: str) -> Column:
        salt = lit(f"{self.seed}:{self.id_column}:{name}")
        return xxhash64(self.id_column, salt)

    def uniform(self, name: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return shiftrightunsigned(self._bits(name), 11) / float(1 << 53)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        return pmod(self._bits(name), lit(high - low + 1)) + low

    def choice(self, name: str, values: Sequence[str]) -> Column:
        return get(
            lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def weighted_choice(self, name: str, weights: Mapping[str, int]) -> Column:
        return self.choice(
            name, [value for value, weight in weights.items() for _ in range(weight)]
        )

    def amount(self, name: str, low: int, high: int) -> Column:
        """Return a random monetary amount between `low` and `high`, inclusive, with cent precision."""
        return self.integer(name, low * 100, high * 100) / 100
