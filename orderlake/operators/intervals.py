"""Aggregate over an interval join without materializing every matching pair."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    stack,
    unix_micros,
    when,
)

from orderlake.functions.dates import to_micros, time_bucket_start
from orderlake.operators.joins import lookup_join
from orderlake.operators.reshape import union_all


def count_following_events(
    anchors: DataFrame, events: DataFrame, horizon: timedelta, skew_threshold: int = 8
) -> DataFrame:
    """For each distinct anchor, count the events with the same key in the closed interval [time, time + horizon].

    `anchors` has two columns, a key and a timestamp. `events` has a third with the event id, and one
    event may have several timestamps. The result has `key`, `time`, the number of distinct `events`
    and `first_at`, their earliest timestamp in the interval. The inputs are scanned several times.

    Keys with at most `skew_threshold` anchors use a plain join. For hot keys the join output would grow
    quadratically with the row count, so they use a sweep-line algorithm instead.
    """
    anchors, events = anchors.toDF("key", "time").distinct(), events.toDF(
        "key", "at", "event"
    )
    hot_keys = (
        anchors.groupBy("key")
        .count()
        .filter(col("count") > skew_threshold)
        .select("key")
    )
    if hot_keys.isEmpty():
        return _count_by_join(anchors, events, horizon)
    regular_dfs = (
        lookup_join(df, hot_keys, "key", "left_anti") for df in (anchors, events)
    )
    skewed_dfs = (
        lookup_join(df, hot_keys, "key", "left_semi") for df in (anchors, events)
    )
    return _count_by_join(*regular_dfs, horizon).unionByName(
        _count_by_sweep(*skewed_dfs, horizon)
    )


def _count_by_join(
    anchors: DataFrame, events: DataFrame, horizon: timedelta
) -> DataFrame:
    pairs = lookup_join(events, anchors, "key").filter(
        col("at").between(col("time"), col("time") + horizon)
    )
    return (
        union_all([pairs, anchors])
        .groupBy("key", "time")
        .agg(count_distinct("event").alias("events"), F.min("at").alias("first_at"))
    )


def _count_by_sweep(
    anchors: DataFrame, events: DataFrame, horizon: timedelta
) -> DataFrame:
    """Sweep each `horizon`-sized time bucket backwards, keeping a running count of the events in range.

    Rows with the same timestamp are aggregated first, so the amount a task has to sort is bounded by
    the timestamp resolution rather than the row count.
    """
    horizon_micros = to_micros(horizon)
    query_points = anchors.select(
        "key", "time", unix_micros("time").alias("micros"), lit(0).alias("change")
    )
    query_points = query_points.withColumn(
        "slice", time_bucket_start(col("micros"), horizon_micros)
    )
    sweep_window = Window.partitionBy("key", "slice").orderBy(desc("micros"))
    running_count = F.sum("change").over(sweep_window)
    return (
        union_all([query_points, _steps(events, horizon_micros)])
        .groupBy("key", "slice", "micros")
        .agg(
            F.max("time").alias("time"),
            F.sum("change").alias("change"),
            F.min("at").alias("at"),
        )
        .withColumns(
            {
                "events": running_count,
                "first_at": when(running_count > 0, F.min("at").over(sweep_window)),
            }
        )
        .filter(isnotnull("time"))
        .select("key", "time", "events", "first_at")
    )


def _steps(events: DataFrame, horizon_micros: int) -> DataFrame:
    """Return the deltas for the backward sweep of each time bucket: +1 as an event enters range, -1 as it leaves.

    Within a bucket, an event is in range up to its last timestamp in that bucket, and again from `horizon_micros`
    before its first timestamp in the next. Every timestamp is also emitted as a candidate for `first_at`.
    """
    micros = col("micros")
    last_ts = col("own")
    next_ts = col("ahead")
    bucket_start = time_bucket_start(micros, horizon_micros)
    event_times = events.withColumn("micros", unix_micros("at"))
    event_times = event_times.withColumn(
        "slice", explode(array(bucket_start, bucket_start - horizon_micros))
    )
    is_in_bucket = col("slice") == bucket_start
    bounds = event_times.groupBy("key", "slice", "event").agg(
        F.max(when(is_in_bucket, micros)).alias("own"),
        F.min(when(~is_in_bucket, micros)).alias("ahead"),
    )
    exit_ts = when(next_ts.isNotNull(), greatest(next_ts - horizon_micros - 1, last_ts))
    deltas = stack(lit(3), next_ts, lit(1), exit_ts, lit(-1), last_ts, lit(1)).alias(
        "micros", "change"
    )
    return union_all(
        [
            event_times.drop("event"),
            bounds.select("key", "slice", deltas).filter(micros.isNotNull()),
        ]
    )
