"""Shared operator helpers for cleaning input tables and materializing intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    to_json,
)

from orderlake.operators.dedup import first_per_key
from orderlake.session import temporary_settings
from orderlake.workspace import materialize

_LOW_DISK_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_MIN_TASK_BYTES = 4 << 20


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate table, which may range in size from a few ids to a whole corpus.

    Output is compressed with zstd and upstream shuffle files are cleaned up. Shuffle partitions are sized for
    the full corpus, so steps with small inputs are coalesced to avoid writing many small files.
    """
    spark = df.sparkSession
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(plan_leaves.apply(index).stats().sizeInBytes())
        for index in range(plan_leaves.size())
    )
    num_partitions = min(
        max(input_bytes // _MIN_TASK_BYTES, 2 * spark.sparkContext.defaultParallelism),
        1 << 30,
    )
    with temporary_settings(spark, _LOW_DISK_WRITE_CONF):
        return materialize(df.coalesce(num_partitions), label)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def deduplicate_by_id(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, sorted by `order_cols` ascending with nulls last.

    Only the ids are shuffled to detect duplicates, and only rows with duplicate ids are shuffled to resolve them.
    """
    df = df.filter(isnotnull(key))
    duplicate_ids = df.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = store(duplicate_ids, "repeated_ids")
    duplicate_rows = df.join(duplicate_ids, key, "semi").select(
        key, *order_cols, struct("*").alias("row")
    )
    deduplicated = first_per_key(
        duplicate_rows, [key], [*map(asc_nulls_last, order_cols), to_json("row")]
    )
    return df.join(duplicate_ids, df[key] == duplicate_ids[key], "anti").unionByName(
        deduplicated.select("row.*")
    )
