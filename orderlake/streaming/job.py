"""Base class for streaming jobs: root directory, checkpoint, trigger and reference time."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import timestamp_literal, parse_timestamp
from orderlake.session import fixed_task_count, temporary_settings
from orderlake.streaming.batch_log import BatchLog

BatchHandler = Callable[[DataFrame, int], object]

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk instead of the heap,
# and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `root` and resumes from them on restart.

    With an `interval` such as "1 minute" it runs until stopped; otherwise it processes all available
    data and terminates. Timestamps after `as_of` (by default, the batch start time) are invalid.
    """

    spark: SparkSession
    root: str
    interval: str | None = field(default=None, kw_only=True)
    as_of: datetime | None = field(default=None, kw_only=True)

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start or resume the job on its input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the results of all batches processed so far from the job's tables."""

    @abstractmethod
    def _logs(self) -> Sequence[BatchLog]:
        """Return the logs to which each batch writes a partition."""

    def _start(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start the query, calling `handler` with each batch's new or updated rows and its batch id."""

        def compact_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            for log in self._logs():
                log.compact(batch_id)
            handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(compact_and_handle)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def _start_stateful(
        self, aggregated_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(fixed_task_count(self.spark))
        }
        with temporary_settings(self.spark, {**_STATE_SETTINGS, **shuffle_settings}):
            return self._start(aggregated_df, handler)

    def _with_valid_time(self, df: DataFrame, time_column: str) -> DataFrame:
        """Parse `time_column` as a timestamp and drop rows where it is invalid or in the future."""
        now = (
            current_timestamp() if self.as_of is None else timestamp_literal(self.as_of)
        )
        return df.withColumn(time_column, parse_timestamp(time_column)).filter(
            col(time_column) <= now
        )
