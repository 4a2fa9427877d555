"""Deterministic deduplication and top-k selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    when,
)

from orderlake.functions.bitmaps import bit_mask, word_index
from orderlake.functions.text import or_default
from orderlake.workspace import materialize


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key according to `order_by`, with a 1-based row number in `rank_col`.

    Spark turns the row number filter into a partial `WindowGroupLimit` before the shuffle,
    so each map task emits at most `k` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per non-null key, sorting by the other columns in ascending order with nulls last."""
    order_by = [asc_nulls_last(name) for name in df.columns if name != key]
    return first_per_key(df.filter(isnotnull(key)), [key], order_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `version_cols`. Null versions are treated as oldest."""
    return first_per_key(df, keys, [desc_nulls_last(name) for name in version_cols])


def flag_possible_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add `may_repeat`, which is true for every duplicated numeric id. Nearby ids may be false positives."""
    may_repeat = or_default(col("_repeats").bitwiseAND(bit_mask(key)), 0) != 0
    with_bitmap = df.join(
        _build_duplicate_bitmap(df, key), word_index(key) == col("_word"), "left"
    )
    return with_bitmap.select(*df.columns, may_repeat.alias("may_repeat"))


def _build_duplicate_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Materialize a bitmap covering all duplicate ids. Each task packs its ids into bitmap words before the shuffle.

    An id that occurs twice is set in the OR of its word's bit masks but not in their XOR. If that does not
    account for the word's row count, some id occurs more than twice, and all ids in the word are flagged.
    """
    present_bits = bit_or(bit_mask(key))
    even_count_bits = present_bits.bitwiseXOR(bit_xor(bit_mask(key)))
    counts_match = count("*") == bit_count(present_bits) + bit_count(even_count_bits)
    grouped_by_word = df.filter(isnotnull(key)).groupBy(word_index(key).alias("_word"))
    bitmap = grouped_by_word.agg(
        when(counts_match, even_count_bits).otherwise(present_bits).alias("_repeats")
    )
    return materialize(bitmap.filter(col("_repeats") != 0), "repeated_ids")
