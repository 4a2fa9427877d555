"""Count tokens per document in flat, unindexed token files.

Each file is a sequence of fixed-width token ids with an end-of-document id after each document. Tasks scan
blocks of the file for that id. A prefix scan then gives each block the number of preceding documents and the
end offset of the last one, so documents can span any number of blocks and files can be arbitrarily large.
"""

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    struct,
)

from orderlake.llm.tables import store
from orderlake.session import fixed_task_count

_BLOCKS_PER_SECTION = 1024
_BLOCK_SCHEMA = "file string, file_tokens long, block long, ends array<long>"


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document under `path`: its `file`, its `doc_index` and `start` in that file, and `n_tokens`.

    `id_type` is a NumPy integer dtype. `end_id` is not counted, so two consecutive end ids produce an empty
    document. Ids after a file's last end id form a document with `terminated` set to false. Empty files produce
    no rows, and a truncated trailing id is ignored. Tasks read byte ranges through `pyarrow.fs`.
    """
    id_type = np.dtype(id_type)
    if not np.iinfo(id_type).min <= end_id <= np.iinfo(id_type).max:
        raise ValueError(f"{end_id} is not an id of type {id_type}")

    def find_doc_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                start = row["block"] * block_tokens
                stop = min(start + block_tokens, row["file_tokens"])
                ids = _read_ids(row["file"], start, stop, id_type)
                ends = start + np.flatnonzero(ids == end_id)
                if stop == row["file_tokens"] and ids[-1] != end_id:
                    ends = np.append(ends, stop)
                yield batch.slice(index, 1).append_column(
                    "ends", pa.ListArray.from_arrays([0, len(ends)], ends)
                )

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_sizes = files.select(
        col("path").alias("file"),
        floor(col("length") / id_type.itemsize).alias("file_tokens"),
    )
    block_ids = sequence(lit(0), ceil(col("file_tokens") / block_tokens) - 1)
    blocks = file_sizes.filter(col("file_tokens") > 0).withColumn(
        "block", explode(block_ids)
    )
    scanned = blocks.repartition(fixed_task_count(spark), "file", "block").mapInArrow(
        find_doc_ends, _BLOCK_SCHEMA
    )
    block_stats = {"documents": size("ends"), "last_end": array_max("ends")}
    doc_ends = store(
        scanned.filter(size("ends") > 0).withColumns(block_stats), "document_ends"
    )

    with_offsets = doc_ends.join(_prefix_scan_blocks(doc_ends), ["file", "block"])
    previous_ends = F.slice(concat(array("end_before"), "ends"), 1, size("ends")).alias(
        "previous"
    )
    spans = posexplode(arrays_zip(previous_ends, col("ends").alias("end"))).alias(
        "place", "span"
    )
    return with_offsets.select("file", "file_tokens", "documents_before", spans).select(
        "file",
        (col("documents_before") + col("place")).alias("doc_index"),
        (col("span.previous") + 1).alias("start"),
        (col("span.end") - col("span.previous") - 1).alias("n_tokens"),
        (col("span.end") < col("file_tokens")).alias("terminated"),
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and the path within it."""
    return FileSystem.from_uri(to_arrow_uri(path))


def to_arrow_uri(path: str) -> str:
    """Convert a path to a percent-encoded Arrow URI, mapping Hadoop's `s3a` and `s3n` schemes to `s3`."""
    return quote(re.sub(r"^s3[an]://", "s3://", path), safe="/:@")


def _read_ids(file: str, start: int, stop: int, id_type: np.dtype) -> np.ndarray:
    filesystem, path = resolve_filesystem(file)
    with filesystem.open_input_file(path) as source:
        data = source.read_at(
            (stop - start) * id_type.itemsize, start * id_type.itemsize
        )
    return np.frombuffer(data, id_type, stop - start)


def _prefix_scan_blocks(blocks: DataFrame) -> DataFrame:
    """Compute each block's `documents_before` count and `end_before` offset, which is -1 at the start of a file.

    The scan runs at two levels, within and across sections of blocks, so no task holds all blocks of a file.
    """

    def exclusive_scan(
        df: DataFrame, partition_cols: list[str], order_col: str, output_col: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        count = F.sum("documents").over(window)
        end = F.max("last_end").over(window)
        prefix = struct(
            coalesce(count, lit(0)).alias("count"), coalesce(end, lit(-1)).alias("end")
        )
        return df.select(*partition_cols, order_col, prefix.alias(output_col))

    blocks = blocks.withColumn("section", floor(col("block") / _BLOCKS_PER_SECTION))
    totals = blocks.groupBy("file", "section").agg(
        F.sum("documents").alias("documents"), F.max("last_end").alias("last_end")
    )
    block_scan = exclusive_scan(blocks, ["file", "section"], "block", "near")
    section_scan = exclusive_scan(totals, ["file"], "section", "far")
    return block_scan.join(section_scan, ["file", "section"]).select(
        "file",
        "block",
        (col("near.count") + col("far.count")).alias("documents_before"),
        greatest("near.end", "far.end").alias("end_before"),
    )
