"""Data-skipping layout that lets a small batch look up rows by key without a full table scan.

Keys that tend to arrive together share a bucket, called a slot, and files are sorted by slot. A batch's slots
are converted to a few range predicates, which Parquet uses to skip row groups and pages. The number of slots
is fixed, so the predicates can be computed for a batch of any size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, unix_date

SLOT_COLUMN = "slot"

_NUM_SLOTS = 1 << 18
_RANGES_PER_FILTER = 32
_ID_BLOCK_BITS = 12
_GROUPS_PER_DAY = 64


@dataclass(frozen=True)
class Slots:
    """Maps keys to slots. `key` names the key columns and `block` builds the expression for a key's block number."""

    key: tuple[str, ...]
    block: Callable[[], Column]

    @classmethod
    def by_id(cls, id_column: str) -> "Slots":
        return cls((id_column,), lambda: shiftright(id_column, _ID_BLOCK_BITS))

    @classmethod
    def by_id_and_day(cls, id_column: str, day_column: str) -> "Slots":
        """Split each day into several slots by id, so a late row requires scanning only part of that day."""
        return cls(
            (id_column, day_column),
            lambda: unix_date(day_column) * _GROUPS_PER_DAY
            + pmod(id_column, lit(_GROUPS_PER_DAY)),
        )

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Add the slot column and sort by it within partitions, ready for writing."""
        return df.withColumn(SLOT_COLUMN, self._slot()).sortWithinPartitions(
            SLOT_COLUMN
        )

    def near(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Filter `stored_df` to slot ranges that cover every key in `keys_df`.

        Only the largest gaps between slots are skipped, so the result may include non-matching rows.
        """
        slots = np.sort(
            keys_df.select(self._slot().alias(SLOT_COLUMN))
            .dropna()
            .distinct()
            .toArrow()[SLOT_COLUMN]
            .to_numpy()
        )
        gaps = np.diff(slots)
        largest_gap_indices = np.sort(np.argsort(gaps)[1 - _RANGES_PER_FILTER :])
        slot_groups = np.split(
            slots, largest_gap_indices[gaps[largest_gap_indices] > 1] + 1
        )
        predicates = [
            f"{SLOT_COLUMN} BETWEEN {group[0]} AND {group[-1]}"
            for group in slot_groups
            if len(group)
        ]
        return stored_df.filter(" OR ".join(predicates) or "false").drop(SLOT_COLUMN)

    def _slot(self) -> Column:
        return pmod(self.block(), lit(_NUM_SLOTS)).cast("int")
