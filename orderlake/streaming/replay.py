"""Replay stored tables through a streaming job for backfills or test runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.files import FileStore, create_file_stream_reader
from orderlake.workspace import create_scratch_folder


def replay(
    start_query: Callable[..., StreamingQuery], *dfs: DataFrame, num_deliveries: int = 3
) -> None:
    """Deliver all rows of the DataFrames as files, running the job to completion after each delivery.

    `start_query` takes one stream per DataFrame. Every run after the first resumes from the job's checkpoint.
    """
    sources = [_FileStreamSource(df, num_deliveries) for df in dfs]
    for delivery_id in range(num_deliveries):
        for source in sources:
            source.deliver(delivery_id)
        query = start_query(*(source.stream() for source in sources))
        try:
            query.awaitTermination()
        finally:
            query.stop()


class _FileStreamSource:
    """A file source that splits rows round-robin, so duplicates and adjacent rows arrive in different batches."""

    def __init__(self, df: DataFrame, num_deliveries: int):
        self._spark = df.sparkSession
        self._schema = df.schema
        folder = create_scratch_folder(self._spark, "replay")
        self._held = f"{folder}/held"
        self._watched = f"{folder}/inbox"
        self._files = FileStore(self._spark, folder)
        self._files.make_folder(self._watched)
        deliveries_df = df.withColumn(
            "delivery", monotonically_increasing_id() % num_deliveries
        )
        deliveries_df.write.partitionBy("delivery").parquet(self._held)

    def deliver(self, delivery_id: int) -> None:
        staged_path = f"{self._held}/delivery={delivery_id}"
        if self._files.exists(staged_path):
            self._files.move(staged_path, f"{self._watched}/{delivery_id}")

    def stream(self) -> DataFrame:
        return (
            create_file_stream_reader(self._spark)
            .schema(self._schema)
            .parquet(self._watched, recursiveFileLookup=True)
        )
