"""Exact deduplication by most-significant-digit radix partitioning. Compares the texts themselves, not hashes.

All documents start in one group. Each round splits the unresolved groups by their next bytes, and a group
is resolved once it has one document or its texts are exhausted. The digit width grows each round, so the
number of rounds is logarithmic in the length of the longest common prefix.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    replace,
    struct,
    substr,
    substring,
    when,
)

from orderlake.llm.tables import deduplicate_by_id, store
from orderlake.operators.joins import lookup_join, semi_join_ids
from orderlake.workspace import release

Normaliser = Callable[[Column], Column]

_WHITE_SPACE = " \t\n\v\f\r"
_FIRST_DIGIT_BYTES = 128
_DIGIT_GROWTH = 16
_WIDEST_DIGIT_BYTES = 1 << 30


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text. Null is treated as empty."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), _WHITE_SPACE, coalesce(text, lit(""))
    )


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Return each `doc_id` with its duplicate group's `group_size` and `keep_id`, and whether it is `kept`.

    Texts are compared after applying `normalise`. The one with the most characters is kept, with ties broken by
    smallest id. Null and empty texts form one group. Null and duplicate ids are resolved by `deduplicate_by_id`.
    """
    return _group_equal_texts(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"), normalise
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all their columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return semi_join_ids(
        docs, _group_equal_texts(docs, normalise).filter("kept"), "doc_id"
    )


def _group_equal_texts(docs: DataFrame, normalise: Normaliser) -> DataFrame:
    text = coalesce("text", lit(""))
    root = docs.select(
        col("doc_id").cast("long"),
        length(text).alias("n_chars"),
        lit(0).cast("long").alias("keep_id"),
        coalesce(normalise(text), lit("")).cast("binary").alias("rest"),
    )
    is_unresolved = isnotnull("rest")
    output_columns = ["doc_id", "keep_id", "group_size"]

    # The first digit resolves most documents, so the rest of their text is never shuffled.
    width = _FIRST_DIGIT_BYTES
    prefixes = store(
        root.withColumn("rest", substring("rest", 1, width)), "radix_heads"
    )
    first_level = store(_refine_groups(prefixes, width), "radix_level")
    release(prefixes)
    resolved_dfs = [first_level.filter(~is_unresolved).select(output_columns)]

    level = store(
        semi_join_ids(root, first_level.filter(is_unresolved), "doc_id"), "radix_level"
    )
    while not level.filter(is_unresolved).isEmpty():
        width = min(width * _DIGIT_GROWTH, _WIDEST_DIGIT_BYTES)
        previous_level = level
        level = store(_refine_groups(level.filter(is_unresolved), width), "radix_level")
        release(previous_level)
        resolved_dfs.append(
            store(level.filter(~is_unresolved).select(output_columns), "radix_leaves")
        )
    release(level)
    return reduce(DataFrame.union, resolved_dfs).withColumn(
        "kept", col("doc_id") == col("keep_id")
    )


def _refine_groups(df: DataFrame, width: int) -> DataFrame:
    """Split each group by the next `width` bytes of `rest`, setting `rest` to null for resolved groups.

    Each group is keyed by the id of the document it would keep. Group statistics use an aggregate and a
    join rather than a window, so that a heavily skewed group is never shuffled to a single task.
    """
    df = df.withColumns(
        {"digit": substring("rest", 1, width), "rest": substr("rest", lit(width + 1))}
    )
    representative_id = F.min(struct(-col("n_chars"), "doc_id"))["doc_id"]
    group_stats = df.groupBy("keep_id", "digit").agg(
        count("*").alias("size"), representative_id.alias("best")
    )
    joined_df = lookup_join(
        df, group_stats.filter(col("size") > 1), ["keep_id", "digit"], "left"
    )
    return joined_df.select(
        "doc_id",
        "n_chars",
        coalesce("best", "doc_id").alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        when(isnotnull("size") & (length("digit") == width), col("rest")).alias("rest"),
    )
