"""Append-only tables for `foreachBatch`, which may deliver the same micro-batch more than once.

Writes are idempotent as long as each batch depends only on its own rows and those of earlier batches,
and overwrites its own partition.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orderlake.operators.dedup import deduplicate_by_key
from orderlake.operators.joins import lookup_join
from orderlake.schemas import INT, LONG, build_schema, get_column_types
from orderlake.sources.tables import ParquetTable
from orderlake.streaming.slots import SLOT_COLUMN, Slots

_BATCHES_PER_MERGE = 16


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table with one partition per batch, or per range of batches after compaction."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, batch: int, df: DataFrame) -> DataFrame:
        """Overwrite the batch's partition with `df` and read it back."""
        partition_path = f"{self.path}/batch={batch}"
        self._laid_out(df.to(self.schema)).write.mode("overwrite").parquet(
            partition_path
        )
        return self.spark.read.schema(self.schema).parquet(partition_path)

    def read(self) -> DataFrame:
        return self._table().read().select(*self.schema.names)

    def compact(self, batch: int) -> None:
        """Compact the last 16 batches into one partition before every 16th batch, the last 256 before every 256th, etc.

        Both the partition count and the number of rewrites per row grow logarithmically with the batch count.
        """
        num_batches = 1
        while batch and batch % (num_batches * _BATCHES_PER_MERGE) == 0:
            num_batches *= _BATCHES_PER_MERGE
        if num_batches == 1:
            return
        table = self._table()
        with table.changing() as change:
            files = [
                file
                for file in table.read().inputFiles()
                if batch - num_batches <= _parse_batch_id(file) < batch
            ]
            table.replace_files(
                change, files, table.read(files).withColumn("batch", lit(batch - 1))
            )

    def _table(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            self.path,
            build_schema(**get_column_types(self.schema), batch=LONG),
            "batch",
        ).created()

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class KeyedBatchLog(BatchLog):
    """A batch log that uses data skipping to look up rows from earlier batches by key."""

    slots: Slots

    def earlier_rows_near(self, batch: int, keys_df: DataFrame) -> DataFrame:
        """Return all rows from batches before `batch` whose key is in `keys_df`. May include non-matching rows."""
        history_df = self._table().read().filter(col("batch") < batch)
        return (self.slots.near(history_df, keys_df) if batch else history_df).select(
            *self.schema.names
        )

    def earlier_rows(self, batch: int, keys_df: DataFrame) -> DataFrame:
        """Return only the rows from batches before `batch` whose key is in `keys_df`, which must have unique keys."""
        key_columns = self.slots.key
        return lookup_join(
            self.earlier_rows_near(batch, keys_df),
            keys_df.select(*key_columns),
            key_columns,
            "left_semi",
        )

    def write_unseen(self, batch: int, df: DataFrame) -> DataFrame:
        """Write and return one row per non-null key, excluding keys already written by earlier batches."""
        (key_column,) = self.slots.key
        existing_keys_df = self.earlier_rows_near(batch, df).select(key_column)
        return self.write(
            batch,
            deduplicate_by_key(df, key_column).join(
                existing_keys_df, key_column, "left_anti"
            ),
        )

    def _table(self) -> ParquetTable:
        schema = build_schema(
            **get_column_types(self.schema), **{SLOT_COLUMN: INT}, batch=LONG
        )
        return ParquetTable(
            self.spark, self.path, schema, "batch", cluster_by=SLOT_COLUMN
        ).created()

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return self.slots.laid_out(df)


def _parse_batch_id(file_path: str) -> int:
    return int(file_path.split("/")[-2].removeprefix("batch="))
