"""Count rows during an action, without an extra scan."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    collect_list,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def run_and_count_rows(df: DataFrame, action: Callable[[DataFrame], object]) -> int:
    """Run an `action` that scans all of `df` once, and return the exact row count.

    A partition recomputed after executor loss would be counted twice, so each partition reports its id
    on its first row. If an id is reported twice, or no ids are reported, fall back to a separate `count()`.
    """
    observation = Observation()
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    marked_df = df.withColumn("_start", when(is_first_row, spark_partition_id()))
    metric_exprs = count("*").alias("rows"), collect_list("_start").alias("starts")
    action(marked_df.observe(observation, *metric_exprs).drop("_start"))
    metrics = observation.get
    partition_ids = metrics.get("starts", [])
    return (
        metrics["rows"]
        if 0 < len(partition_ids) == len(set(partition_ids))
        else df.count()
    )
