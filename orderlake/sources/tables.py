"""Plain Parquet tables that support full overwrites and file-level copy-on-write updates."""

import math
import posixpath
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    ceil,
    col,
    count,
    floor,
    isnull,
    lag,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderlake.concurrency import run_concurrently
from orderlake.functions.bitmaps import bit_mask, word_index
from orderlake.operators.dedup import latest_per_key
from orderlake.operators.joins import IdSet, lookup_join
from orderlake.operators.ranking import with_rank
from orderlake.schemas import LONG, MONEY, TIME
from orderlake.session import temporary_settings, with_isolated_session
from orderlake.sources import journal
from orderlake.sources.files import FileStore
from orderlake.sources.journal import JournalEntry
from orderlake.workspace import cached, materialize

Combiner = Callable[[DataFrame, DataFrame], DataFrame]

_FILE_PATH_COLUMN = "_metadata.file_path"
_CLUSTER_BLOCK_BITS = 20
# Combine only small files, so that larger files keep their ID ranges.
_COPY_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}
# A task can write to this many partition directories before Spark falls back to sorting. A write fails
# if this is reverted between planning and execution, so it must not be set on a shared session.
_COPY_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with a declared schema, optionally partitioned by one column.

    `cluster_by` co-locates nearby IDs in the same files, so that changes to recent IDs affect few
    files. Updates rewrite the affected files and commit them through the journal. Replaced files are
    kept in `_replaced` next to the table. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    cluster_by: str | None = None
    rows_per_file: int = 4_000_000

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the full table or only the given files. Empty partition values are read as null."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        # For URIs without a host, `inputFiles` uses three slashes while the metadata column uses one.
        return (
            df
            if files is None
            else df.filter(
                col(_FILE_PATH_COLUMN).isin(
                    [file.replace(":///", ":/") for file in files]
                )
            )
        )

    def overwrite(self, df: DataFrame) -> "ParquetTable":
        """Overwrite the full table, discarding all existing data and any unfinished update."""
        writer = self._writer(self._laid_out(df))
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path
        )
        return self

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files in an all-or-nothing commit."""
        with self.changing() as entry:
            self.replace_files(entry, [], df)

    def created(self) -> "ParquetTable":
        """Create the table directory if it does not exist and return the table."""
        self._files().make_folder(self.path)
        return self

    def companion(
        self, name: str, schema: StructType, cluster_by: str | None = None
    ) -> "ParquetTable":
        """Get or create a hidden metadata table that is reset whenever this table is overwritten."""
        return ParquetTable(
            self.spark, f"{self.path}/_companions/{name}", schema, cluster_by=cluster_by
        ).created()

    def size(self) -> int:
        """Return the total size of the table's files in bytes."""
        return self._files().size(self.path)

    def mark(self, label: str) -> None:
        """Write a marker file that is invalidated if the table is overwritten or its size changes."""
        self._files().touch(self._marker(label))

    def is_marked(self, label: str) -> bool:
        fs = self._files()
        return fs.exists(self.path) and fs.exists(self._marker(label))

    def changing(self) -> AbstractContextManager[JournalEntry]:
        """Open a transaction on the journal shared by all tables in the same parent directory."""
        return journal.changing(
            self.spark, posixpath.dirname(self.created()._beside("_journal"))
        )

    def files_with(self, keys_df: DataFrame) -> list[str]:
        """Return the files containing any ID in the single-column `keys_df`. IDs are shuffled as bitmaps."""
        (key,) = keys_df.columns
        word = word_index(key).alias("word")
        bitmap = bit_or(bit_mask(key))
        file_bitmaps_df = (
            self.read()
            .groupBy(col(_FILE_PATH_COLUMN).alias("file"), word)
            .agg(bitmap.alias("held"))
        )
        joined_df = file_bitmaps_df.join(
            keys_df.groupBy(word).agg(bitmap.alias("wanted")), "word"
        )
        return _collect_file_paths(
            joined_df.filter(col("held").bitwiseAND(col("wanted")) != 0)
            .select("file")
            .distinct()
        )

    def rows_with(self, ids: IdSet) -> tuple[DataFrame, list[str]]:
        """Return the materialized rows matching `ids` and their source files, using a single table scan."""
        matched_df = materialize(
            ids.within(self.read().withColumn("_file", col(_FILE_PATH_COLUMN))),
            "found_rows",
        )
        return matched_df.drop("_file"), _collect_file_paths(
            matched_df.select(col("_file").alias("file")).distinct()
        )

    def replace_files(
        self, entry: JournalEntry, files: Collection[str], df: DataFrame
    ) -> None:
        """Stage `df` as the replacement for the given files."""
        self._stage(entry, files, self._laid_out(df))

    def replace_keys(
        self,
        entry: JournalEntry,
        keys_df: DataFrame,
        df: DataFrame,
        files: list[str] | None = None,
    ) -> None:
        """Replace rows matching the distinct keys in `keys_df` with `df`. Pass `files` to skip the file lookup."""
        files = self.files_with(keys_df) if files is None else files
        if files:
            self.replace_ids(entry, IdSet(keys_df), df, files)
        else:
            self.replace_files(entry, [], df.to(self.schema))

    def replace_ids(
        self, entry: JournalEntry, ids: IdSet, df: DataFrame, files: Collection[str]
    ) -> None:
        """Replace rows matching `ids` with `df`. All matching rows must be in the given files.

        The other rows in those files are already partitioned and clustered. Unless filtering them requires
        a shuffle, they are copied as is, and only `df` is shuffled, sorted and written to separate files.
        """
        unchanged_df, df = ids.outside(self.read(files)), df.to(self.schema)
        if not ids.is_broadcast:
            self.replace_files(entry, files, unchanged_df.unionByName(df))
            return

        def copy_unchanged_rows() -> None:
            if not self.partition_by:
                self._stage(entry, files, unchanged_df)
                return
            with temporary_settings(self.spark, _COPY_SCAN_SETTINGS):
                self._stage(
                    entry,
                    files,
                    with_isolated_session(unchanged_df, _COPY_WRITE_SETTINGS),
                )

        run_concurrently(
            self.spark, copy_unchanged_rows, lambda: self.replace_files(entry, [], df)
        )

    def rewrite(self, entry: JournalEntry, df: DataFrame) -> None:
        """Replace the full table with `df`, which may be derived from the table itself."""
        self.replace_files(entry, self.read().inputFiles(), df)

    def merge(self, df: DataFrame, key: str, combine: Combiner) -> None:
        """Merge `df` into the table on the ID column `key`.

        `combine` receives the existing rows that match an incoming key, followed by the incoming rows.
        Its result replaces both.
        """
        with self.changing() as entry, cached(df.to(self.schema)) as incoming_df:
            keys_df = incoming_df.select(key).distinct()
            files = self.files_with(keys_df)
            self.replace_keys(
                entry,
                keys_df,
                combine(
                    lookup_join(self.read(files), keys_df, key, "left_semi"),
                    incoming_df,
                ),
                files,
            )

    def upsert(
        self,
        entry: JournalEntry,
        df: DataFrame,
        key: str,
        version_columns: Collection[str],
    ) -> DataFrame:
        """Upsert the latest record per key, ordered by `version_columns`, and return the inserted or updated rows.

        The operation is idempotent and tolerates out-of-order batches. Null versions are treated as the oldest.
        """
        latest_df = materialize(
            latest_per_key(df.to(self.schema), [key], version_columns),
            "latest_versions",
        )
        files = self.files_with(latest_df.select(key))
        existing_df = self.read(files).select(
            key, struct(*version_columns).alias("stored")
        )
        updates_df = latest_df.join(existing_df, key, "left").filter(
            isnull("stored") | (struct(*version_columns) > col("stored"))
        )
        updates_df = (
            materialize(updates_df.drop("stored"), "newer_versions")
            if files
            else latest_df
        )
        self.replace_keys(entry, updates_df.select(key), updates_df, files)
        return updates_df

    def compact(self) -> None:
        """Compact a partitioned, clustered table into full-size files with contiguous ID ranges.

        A partition is skipped if none of its files is oversized, they are at least half full on average,
        and their ID ranges do not overlap.
        """
        with self.changing() as entry:
            files = self._untidy_files()
            if not files:
                return
            # The last sort key is only a salt that spreads a skewed ID across range partitions.
            salted_df = self.read(files).withColumn(
                "_row", xxhash64(_FILE_PATH_COLUMN, "_metadata.row_index")
            )
            ranked_df = with_rank(
                salted_df, [self.partition_by, self.cluster_by, "_row"], "_rank"
            )
            ranked_df = ranked_df.withColumn("_folder", struct(self.partition_by))
            offsets_df = materialize(
                ranked_df.groupBy("_folder").agg(F.min("_rank").alias("_first")),
                "folder_starts",
            )
            file_index = floor((col("_rank") - col("_first")) / self.rows_per_file)
            repartitioned_df = lookup_join(
                ranked_df, offsets_df, "_folder"
            ).repartition(self.partition_by, file_index)
            self._stage(
                entry,
                files,
                repartitioned_df.sortWithinPartitions(
                    self.partition_by, self.cluster_by, "_rank"
                ),
            )

    def _untidy_files(self) -> list[str]:
        file_stats = self.read().groupBy(
            self.partition_by, col(_FILE_PATH_COLUMN).alias("file")
        )
        file_stats = file_stats.agg(
            count("*"), F.min(self.cluster_by), F.max(self.cluster_by)
        )
        file_stats = file_stats.toDF("folder", "file", "rows", "least", "greatest")
        window = Window.partitionBy("folder")
        overlaps = lag("greatest").over(window.orderBy("least", "greatest")) > col(
            "least"
        )
        max_files = ceil(F.sum("rows").over(window) / math.ceil(self.rows_per_file / 2))
        needs_compaction = (
            overlaps
            | (col("rows") > self.rows_per_file)
            | (count("*").over(window) > max_files)
        )
        flagged_df = file_stats.withColumn("faulty", needs_compaction).withColumn(
            "untidy", bool_or("faulty").over(window)
        )
        return _collect_file_paths(flagged_df.filter("untidy"))

    def _stage(
        self, entry: JournalEntry, files: Collection[str], df: DataFrame
    ) -> None:
        staging = entry.staging_folder(self.path)
        archive_path = f"{self._beside('_replaced')}/{entry.name}"
        self._writer(df).mode("append").parquet(staging.path)
        table_path = staging.qualify(self.path)
        staging_path = staging.qualify(staging.path)
        entry.incoming += [
            (f"{staging_path}/{name}", f"{table_path}/{name}")
            for name in self._file_names(staging_path)
        ]
        for file in files:
            name = "/".join(unquote(file).split("/")[-2 if self.partition_by else -1 :])
            entry.outgoing.append((f"{table_path}/{name}", f"{archive_path}/{name}"))
            if partition_dir := posixpath.dirname(name):
                entry.emptied.append(
                    (
                        f"{table_path}/{partition_dir}",
                        f"{archive_path}/_emptied/{partition_dir}",
                    )
                )

    def _file_names(self, root: str) -> Iterator[str]:
        fs = self._files()
        for name in fs.children(root):
            yield from (
                (f"{name}/{file}" for file in fs.children(f"{root}/{name}"))
                if self.partition_by
                else [name]
            )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition column and ID block, so that skewed groups are written by multiple tasks."""
        partition_columns = [self.partition_by] if self.partition_by else []
        if not self.cluster_by:
            return df.hint("rebalance", *partition_columns) if partition_columns else df
        blocks_df = df.withColumn(
            "_block", shiftright(self.cluster_by, _CLUSTER_BLOCK_BITS)
        )
        return blocks_df.hint(
            "rebalance", *partition_columns, "_block"
        ).sortWithinPartitions(*partition_columns, self.cluster_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.to(self.schema).write.option(
            "maxRecordsPerFile", self.rows_per_file
        )
        if self.cluster_by:
            # Updates rewrite these files often, and dictionary encoding is slow for IDs, timestamps and amounts.
            high_cardinality_columns = (
                field.name
                for field in self.schema
                if field.dataType in (LONG, TIME, MONEY)
            )
            writer = writer.options(
                **{
                    f"parquet.enable.dictionary#{name}": "false"
                    for name in high_cardinality_columns
                }
            )
        return (
            writer
            if self.partition_by is None
            else writer.partitionBy(self.partition_by)
        )

    def _marker(self, label: str) -> str:
        return f"{self.path}/_{label}-{self.size()}-bytes"

    def _beside(self, directory: str) -> str:
        parent, name = posixpath.split(self._files().qualify(self.path))
        return posixpath.join(parent, directory, name)

    def _files(self) -> FileStore:
        return FileStore(self.spark, self.path)


def _collect_file_paths(files_df: DataFrame) -> list[str]:
    """Collect file paths to the driver, which already holds the full file listing for scan planning."""
    return files_df.select("file").toArrow()["file"].to_pylist()


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at `path` with `df` and read it back."""
    return ParquetTable(df.sparkSession, path, df.schema).overwrite(df).read()
