"""Global ranks and running totals without a single-partition sort.

Rows are range-partitioned, and each partition is processed independently and then offset by the
totals of the preceding partitions. The partitions are materialized first, because their boundaries
are sampled and therefore nondeterministic. The given `order` must have no ties.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from orderlake.session import shuffle_partitions
from orderlake.workspace import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_rank(df: DataFrame, order: SortOrder, rank_col: str) -> DataFrame:
    """Add each row's 1-based global rank as `rank_col`."""
    local_rank = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges_df = materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), rank_col: local_rank}),
        "ranges",
    )
    ranked_df = ranges_df.join(_range_totals(ranges_df, {rank_col: lit(1)}), "_range")
    return ranked_df.select(
        *df.columns, (col(f"_before.{rank_col}") + col(rank_col)).alias(rank_col)
    )


def running_totals(
    df: DataFrame, order: SortOrder, terms: Mapping[str, Column]
) -> DataFrame:
    """Add each term's inclusive running total as `<name>` and its grand total as `<name>_overall`."""
    ranges_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    repartitioned_df = ranges_df.repartitionById(
        shuffle_partitions(df.sparkSession), "_range"
    )
    return repartitioned_df.join(_range_totals(ranges_df, terms), "_range").select(
        *df.columns,
        *(
            (col(f"_before.{name}") + F.sum(term).over(window)).alias(name)
            for name, term in terms.items()
        ),
        *(col(f"_overall.{name}").alias(f"{name}_overall") for name in terms),
    )


def _range_totals(ranges_df: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    """For each range, sum the terms over the preceding ranges (`_before`) and all ranges (`_overall`).

    There is one row per shuffle partition regardless of table size, so it is safe to sort in one task and broadcast.
    """

    def sum_terms_up_to(frame_end: int) -> Column:
        window = Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return struct(
            *(coalesce(F.sum(name).over(window), lit(0)).alias(name) for name in terms)
        )

    totals = ranges_df.groupBy("_range").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    offsets = sum_terms_up_to(-1)
    grand_totals = sum_terms_up_to(Window.unboundedFollowing)
    return broadcast(
        totals.select(
            "_range", offsets.alias("_before"), grand_totals.alias("_overall")
        )
    )
