"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, least

from orderlake.functions.bitmaps import bit_mask, word_index
from orderlake.workspace import materialize

# 32 MB of word indexes and bitmap words, enough for between 2 and 134 million ids.
MAX_BROADCAST_WORDS = 1 << 21


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has few rows per key.

    No broadcast hint is used, since every table grows with the shop. Spark broadcasts `lookup_df`
    while its size is below the threshold, and otherwise splits skewed partitions of `df` across
    tasks. That skew join optimization requires both sides to come directly from a shuffle, but
    a table that was just deduplicated or aggregated by the join key would not be shuffled again.
    Wrapping the key in a no-op expression hides that partitioning so the optimization still applies.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup_df.withColumns({key: least(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose integer `key` appears in the same column of `ids`.

    The ids are materialized as a bitmap with up to 64 times fewer rows, so Spark can broadcast
    much larger id sets before it has to shuffle the wide rows of `df`.
    """
    words = ids.groupBy(word_index(key).alias("word")).agg(
        bit_or(bit_mask(key)).alias("bits")
    )
    bitmap = materialize(words, "id_bitmap")
    return df.join(
        bitmap,
        (word_index(key) == bitmap["word"])
        & (bitmap["bits"].bitwiseAND(bit_mask(key)) != 0),
        "semi",
    )


class IdSet:
    """A bitmap of the integers in the single-column `ids`, materialized once to filter several large tables.

    If its row count is small enough, the bitmap is broadcast (`is_broadcast`) and filtering preserves
    partitioning and row order. A larger bitmap uses a shuffle join.
    """

    def __init__(self, ids: DataFrame):
        (key,) = ids.columns
        words = ids.groupBy(word_index(key).alias("_word")).agg(
            bit_or(bit_mask(key)).alias("_bits")
        )
        bitmap = materialize(words, "id_bitmap")
        self.is_broadcast = bitmap.count() <= MAX_BROADCAST_WORDS
        self._bitmap = broadcast(bitmap) if self.is_broadcast else bitmap
        self._matches = (word_index(key) == col("_word")) & (
            col("_bits").bitwiseAND(bit_mask(key)) != 0
        )

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return df.join(self._bitmap, self._matches, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is null or not in the set."""
        return df.join(self._bitmap, self._matches, "left_anti")
