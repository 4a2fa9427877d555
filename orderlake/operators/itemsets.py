"""Frequent itemset mining with exact support counts.

Frequent itemsets are extended one item at a time: within a basket, two frequent itemsets that
differ in their last item produce one candidate (Zaki, "Scalable algorithms for association mining").
Items are sorted by ascending support, which keeps those sibling groups small. Two optimizations
limit the cost of large baskets without dropping any:

- An itemset in `n` baskets appears in at least one that is not among the `n - 1` largest, so the
  largest baskets are excluded from candidate generation. Each item has a bitmask of the largest
  baskets that contain it, and the bits shared by a candidate's items are added to its support count.
- Any other large basket is split into tiles that are processed by separate tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from orderlake.functions.text import or_default
from orderlake.operators.joins import lookup_join
from orderlake.operators.reshape import union_all
from orderlake.session import fixed_task_count
from orderlake.workspace import materialize, release

_MAX_BITMASK_BASKETS = 63


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int, tile_size: int = 128
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` items that appear in at least `min_support` baskets.

    `basket_items` holds distinct (`basket`, `item`) rows and is read several times, so it should be
    materialized. The result has the sorted array `items` and the support count `baskets`.
    """
    occurrences = _item_occurrences(basket_items, min_support, tile_size)
    levels, prefix_cols, materialized_dfs = [], [], []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(occurrences, prefix_cols, f"item_{size - 1}")
        prefix_cols = [*prefix_cols, f"item_{size - 1}"]
        item_cols = [*prefix_cols, "item"]
        if size < max_size:
            # Materialize the candidates because both the support count and the next level read them.
            candidates = materialize(candidates, "candidates")
            release(*materialized_dfs)
            materialized_dfs = [candidates]
            frequent = materialize(
                _filter_by_support(candidates, item_cols, min_support), "itemsets"
            )
            occurrences = lookup_join(candidates, frequent, item_cols, "left_semi")
        else:
            frequent = _filter_by_support(candidates, item_cols, min_support)
        levels.append(
            frequent.select(sort_array(array(*item_cols)).alias("items"), "baskets")
        )
    return union_all(levels)


def _filter_by_support(
    candidates: DataFrame, item_cols: list[str], min_support: int
) -> DataFrame:
    support = count("*") + bit_count(F.max("in_largest"))
    return (
        candidates.groupBy(*item_cols)
        .agg(support.alias("baskets"))
        .filter(col("baskets") >= min_support)
    )


def _item_occurrences(
    basket_items: DataFrame, min_support: int, tile_size: int
) -> DataFrame:
    """Return the occurrences of frequent items, excluding the largest baskets.

    Each row has the item's `support`, its `in_largest` bitmask and the number of `blocks` in its basket.
    """
    large_baskets = (
        basket_items.groupBy("basket").count().filter(col("count") > tile_size)
    )
    largest_baskets = large_baskets.orderBy(desc("count"), "basket").take(
        min(min_support - 1, _MAX_BITMASK_BASKETS)
    )
    mask = _basket_bit_mask([row.basket for row in largest_baskets])

    items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("support"), bit_or(mask).alias("in_largest"))
        .filter(col("support") >= min_support)
    )
    blocks = large_baskets.select(
        "basket", ceil(col("count") / tile_size).cast("int").alias("blocks")
    )
    occurrences = lookup_join(
        lookup_join(basket_items.filter(mask == 0), items, "item"),
        blocks,
        "basket",
        "left",
    )
    return occurrences.withColumn("blocks", or_default("blocks", 1))


def _basket_bit_mask(basket_ids: list) -> Column:
    """Return a unique single-bit mask for each of the given baskets, and zero for all others."""
    masks = [
        when(col("basket") == basket_id, 1 << index)
        for index, basket_id in enumerate(basket_ids)
    ]
    return coalesce(*masks, lit(0)).cast("long")


def _extend_itemsets(
    occurrences: DataFrame, prefix_cols: list[str], new_prefix_col: str
) -> DataFrame:
    """Pair each itemset occurrence with its later siblings, moving its last item to `new_prefix_col`.

    A basket's items are hashed into blocks of about `tile_size`. A tile holds one or two blocks,
    which bounds the size of its collected list. Each item pair is generated in exactly one tile.
    """
    block = col("block")
    other_block = col("other")
    tile_keys = ["basket", *prefix_cols, "low", "high"]
    tiles = (
        occurrences.withColumn("block", pmod(F.hash("item"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        .repartition(fixed_task_count(occurrences.sparkSession), *tile_keys)
        .groupBy(*tile_keys, "blocks")
        .agg(
            sort_array(
                collect_list(struct("support", "item", "in_largest", "block"))
            ).alias("siblings")
        )
    )
    return (
        tiles.select("*", posexplode("siblings").alias("position", "earlier"))
        .withColumn(
            "later",
            explode(F.slice("siblings", col("position") + 2, F.size("siblings"))),
        )
        .filter(
            (col("low") == col("high")) | (col("earlier.block") != col("later.block"))
        )
        .select(
            "basket",
            "blocks",
            *prefix_cols,
            col("earlier.item").alias(new_prefix_col),
            "later.item",
            "later.support",
            col("earlier.in_largest")
            .bitwiseAND(col("later.in_largest"))
            .alias("in_largest"),
        )
    )
