"""Skew-tolerant time series operators: lag, lead, as-of join and sessionization.

A window partitioned by the key alone would sort all rows of a hot key in a single task. These
operators first work within hourly buckets of each key. Only the first and last row of each bucket
then enter a per-key window, which propagates values across buckets. No window partition holds more
than one hour of a key's rows, or two rows per calendar hour.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.window import WindowSpec

from orderlake.functions.dates import to_micros, time_bucket_start
from orderlake.operators.joins import lookup_join

_MICROS_PER_BUCKET = 3_600_000_000


def with_previous(
    df: DataFrame, key: str, time_col: str, value: Column | str, output_col: str
) -> DataFrame:
    """Add the previous row's `value` per key, or null for the first row. Timestamps must be unique per key."""
    return _with_neighbour(df, key, unix_micros(time_col), value, output_col)


def with_next(
    df: DataFrame, key: str, time_col: str, value: Column | str, output_col: str
) -> DataFrame:
    """Add the next row's `value` per key, or null for the last row. Timestamps must be unique per key."""
    return _with_neighbour(df, key, -unix_micros(time_col), value, output_col)


def as_of_join(df: DataFrame, changes: DataFrame, key: str, time_col: str) -> DataFrame:
    """Join each row to its key's latest change at or before its timestamp, with nulls if there is none.

    `changes` must have one row per key and timestamp, and `df` should be pre-aggregated to few rows.
    """
    value_cols = [name for name in changes.columns if name not in (key, time_col)]
    tagged = changes.select(
        key, time_col, struct(*value_cols).alias("_change"), lit(False).alias("_is_row")
    )
    merged = df.withColumn("_is_row", lit(True)).unionByName(
        tagged, allowMissingColumns=True
    )

    bucketed, bucket_window, boundary_window = _slice(
        merged, key, unix_micros(time_col), "_is_row"
    )
    # The last pass forward-fills each bucket with the value its first row received from earlier buckets.
    for window in (
        bucket_window,
        boundary_window,
        Window.partitionBy(key, "_slice").orderBy("_position"),
    ):
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        bucketed = bucketed.withColumn(
            "_change", last("_change", ignorenulls=True).over(running_window)
        )
    return bucketed.filter("_is_row").select(*df.columns, "_change.*")


def filter_multi_row_sessions(
    df: DataFrame, key: str, time_col: str, gap: timedelta, start_col: str
) -> DataFrame:
    """Keep the rows of sessions with more than one row, adding the session start time as `start_col`.

    A session is a sequence of a key's rows at most `gap` apart. Rows in one time bucket of that
    length always share a session, so only the buckets need to be sorted.
    """
    bucketed = df.withColumn(
        "_slice", time_bucket_start(unix_micros(time_col), to_micros(gap))
    )
    window = Window.partitionBy(key).orderBy("_slice")
    merges_with_previous = col("_first") <= lag("_last").over(window) + gap
    merges_with_next = lead("_first").over(window) <= col("_last") + gap
    session_starts = (
        bucketed.groupBy(key, "_slice")
        .agg(
            F.min(time_col).alias("_first"),
            F.max(time_col).alias("_last"),
            count("*").alias("_rows"),
        )
        .withColumn(
            "_opens_at", when(merges_with_previous, None).otherwise(col("_first"))
        )
        .withColumn(
            "_is_shared", (col("_rows") > 1) | merges_with_previous | merges_with_next
        )
        .filter("_is_shared")
        .select(key, "_slice", F.max("_opens_at").over(window).alias(start_col))
    )
    return lookup_join(bucketed, session_starts, [key, "_slice"]).select(
        *df.columns, start_col
    )


def _with_neighbour(
    df: DataFrame, key: str, micros: Column, value: Column | str, output_col: str
) -> DataFrame:
    bucketed, bucket_window, boundary_window = _slice(df, key, micros)
    return (
        bucketed.withColumn(output_col, lag(value).over(bucket_window))
        .withColumn(
            output_col,
            when(col("_position") == 1, lag(value).over(boundary_window)).otherwise(
                col(output_col)
            ),
        )
        .select(*df.columns, output_col)
    )


def _slice(
    df: DataFrame, key: str, micros: Column, *tie_breakers: str
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return the rows numbered within hourly buckets, the per-bucket window and the window over boundary rows."""
    bucket_window = Window.partitionBy(key, "_slice").orderBy("_micros", *tie_breakers)
    bucketed = df.withColumns(
        {"_micros": micros, "_slice": time_bucket_start(micros, _MICROS_PER_BUCKET)}
    ).withColumns(
        {
            "_position": row_number().over(bucket_window),
            "_is_last": isnull(lead("_micros").over(bucket_window)),
        }
    )
    # Interior rows are not needed across buckets, so they stay partitioned by bucket to avoid skew.
    interior_bucket = when((col("_position") > 1) & ~col("_is_last"), col("_slice"))
    return (
        bucketed,
        bucket_window,
        Window.partitionBy(key, interior_bucket).orderBy("_slice", "_position"),
    )
