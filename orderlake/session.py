"""Session settings that the library depends on."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # Source timestamps have no time zone and represent UTC, as do the date buckets in every mart.
    "spark.sql.session.timeZone": "UTC",
    # A total that overflows must fail rather than wrap around.
    "spark.sql.ansi.enabled": "true",
    # `operators.joins.lookup_join` relies on adaptive query execution (AQE) to split skewed keys
    # across tasks, even when that adds a shuffle to a downstream aggregation.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Cluster and caller settings take precedence over these defaults.
DEFAULT_SETTINGS = {
    # Rows with a skewed key compress well, so partition size understates the work involved.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer a shuffled hash join to a sort-merge join when all partitions on one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE also size the final shuffle of a cached plan.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Python workers use memory outside the JVM heap, so send wide rows in small Arrow batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# These can only be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A load generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_SIZE_KEYS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_LARGEST_INPUT_KEY = "spark.orderlake.largestInputBytes"

_LEAST_TASK_BYTES = 4 << 20
_MOST_TASK_BYTES = 64 << 20
_SHUFFLED_BYTES_PER_STORED_BYTE = 2
_MAX_PARTITIONS = 200_000

# Separate locks avoid a deadlock: a block that overrides settings may wait on threads that apply defaults.
_SUGGESTION_LOCK = RLock()
_OVERRIDE_LOCK = RLock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and default settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_SETTINGS.items():
        _set_unless_overridden(spark, key, value)
    return spark


def build_session(
    app_name: str = "orderlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and cluster size are left to spark-submit."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    return configure(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Tune shuffle partitioning for the largest input table reported to this session so far.

    Large tables get enough partitions for each to fit in memory. Smaller tables get smaller tasks,
    so that a skewed key is split as soon as it exceeds one core's share of the work.
    """
    with _SUGGESTION_LOCK:
        if input_bytes <= int(spark.conf.get(_LARGEST_INPUT_KEY, "0")):
            return
        spark.conf.set(_LARGEST_INPUT_KEY, str(input_bytes))
        shuffle_bytes = input_bytes * _SHUFFLED_BYTES_PER_STORED_BYTE
        cores = spark.sparkContext.defaultParallelism
        for key in _PARTITION_SIZE_KEYS:
            _set_unless_overridden(
                spark,
                key,
                str(
                    min(
                        max(shuffle_bytes // cores, _LEAST_TASK_BYTES), _MOST_TASK_BYTES
                    )
                ),
            )
        num_partitions = min(shuffle_bytes // _MOST_TASK_BYTES, _MAX_PARTITIONS)
        if num_partitions > shuffle_partitions(spark):
            _set_unless_overridden(
                spark,
                _INITIAL_PARTITIONS_KEY,
                str(math.ceil(num_partitions / cores) * cores),
            )


def _set_unless_overridden(spark: SparkSession, key: str, value: str) -> None:
    """Update a setting only if it is unset or still has the value last suggested by the library."""
    tracking_key = f"spark.orderlake.suggested.{key}"
    with _SUGGESTION_LOCK:
        current_value = spark.conf.get(key, None)
        if current_value != value and current_value in (
            None,
            spark.conf.get(tracking_key, None),
        ):
            spark.conf.set(key, value)
            spark.conf.set(tracking_key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def fixed_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose partitions must not be coalesced by size.

    In local mode, running more tasks than cores only helps when the data volume requires it.
    """
    if is_local(spark) and spark.conf.get(_INITIAL_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return shuffle_partitions(spark)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. The block holds a lock, so keep it short."""
    with _OVERRIDE_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def with_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind `df` to a copy of its session, with overrides that do not affect jobs in other threads."""
    spark = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
