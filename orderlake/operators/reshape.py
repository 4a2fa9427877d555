"""DataFrame unions and row replication."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from orderlake.session import fixed_task_count

_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply `union_all`, adding each DataFrame's name in the leading column `label_col`."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, numbering the copies from 1 in `index_col`.

    Large counts are split into chunks that are exploded by separate tasks.
    """
    count, start = col(count_col), col("_start")
    return (
        df.filter(count > 0)
        .withColumn("_start", explode(sequence(lit(1), count, lit(_COPIES_PER_CHUNK))))
        .repartition(fixed_task_count(df.sparkSession), *df.columns, "_start")
        .withColumn(
            index_col,
            explode(sequence(start, least(count, start + (_COPIES_PER_CHUNK - 1)))),
        )
        .drop(count_col, "_start")
    )
