"""Streaming ingestion of landed CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from orderlake.concurrency import run_for_each
from orderlake.functions.text import is_blank
from orderlake.operators.reshape import union_labelled
from orderlake.schemas import KEYS, LONG, RAW_SCHEMAS, SOURCE_TABLES, build_schema
from orderlake.sources.raw_zone import parse_lines
from orderlake.streaming.batch_log import BatchLog, KeyedBatchLog
from orderlake.streaming.job import StreamJob
from orderlake.streaming.slots import Slots
from orderlake.workspace import cached

_LINE_COUNTS_SCHEMA = build_schema(line_count=LONG, null_id_lines=LONG)


class RawIngest(StreamJob):
    """Writes the first version of each source row to one of five typed tables and counts all lines.

    Rows are deduplicated against the target tables, so duplicates are detected however late they
    arrive. Duplicates within a batch are dropped before the shuffle.
    """

    def start(self, lines_df: DataFrame) -> StreamingQuery:
        source_lines_df = lines_df.filter(
            col("table_name").isin(*SOURCE_TABLES) & ~is_blank("line_text")
        )
        return self._start(
            source_lines_df.select("table_name", "line_text"), self._store
        )

    def table(self, table_name: str) -> DataFrame:
        return self._rows(table_name).read()

    def result(self) -> DataFrame:
        """Return the line count, null-id line count, stored row count and id range for each table with input."""

        def read_counts_and_ids(table_name: str) -> DataFrame:
            ids_df = self.table(table_name).select(col(KEYS[table_name]).alias("id"))
            return (
                self._counts(table_name)
                .read()
                .unionByName(ids_df, allowMissingColumns=True)
            )

        return (
            union_labelled(
                {
                    table_name: read_counts_and_ids(table_name)
                    for table_name in SOURCE_TABLES
                },
                "table_name",
            )
            .groupBy("table_name")
            .agg(
                *(F.sum(name).alias(name) for name in _LINE_COUNTS_SCHEMA.names),
                count("id").alias("stored_rows"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
            )
            .filter(col("line_count") > 0)
        )

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        def ingest_table(table_name: str) -> None:
            with cached(
                parse_lines(
                    table_name, lines_df.filter(col("table_name") == table_name)
                )
            ) as parsed_df:
                count_exprs = count("*").alias("line_count"), count_if(
                    isnull(KEYS[table_name])
                ).alias("null_id_lines")
                self._counts(table_name).write(batch_id, parsed_df.agg(*count_exprs))
                self._rows(table_name).write_unseen(batch_id, parsed_df)

        with cached(lines_df):
            run_for_each(self.spark, ingest_table, SOURCE_TABLES)

    def _logs(self) -> list[BatchLog]:
        return [*map(self._rows, SOURCE_TABLES), *map(self._counts, SOURCE_TABLES)]

    def _rows(self, table_name: str) -> KeyedBatchLog:
        return KeyedBatchLog(
            self.spark,
            f"{self.root}/{table_name}",
            RAW_SCHEMAS[table_name],
            Slots.by_id(KEYS[table_name]),
        )

    def _counts(self, table_name: str) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.root}/line_counts/{table_name}", _LINE_COUNTS_SCHEMA
        )
