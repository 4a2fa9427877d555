"""Join every word of a corpus to a lookup table that is too large to broadcast.

Exploding a corpus into one row per word would shuffle several times its size, heavily skewed towards
the partitions of a few frequent words. Instead, adjacent documents are grouped into dictionary-encoded
blocks of bounded size. Only the block dictionaries take part in the join, and the documents are stored
as compressed dictionary indices.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    inline,
    monotonically_increasing_id,
    posexplode_outer,
)

from orderlake.llm.arrays import frees_memory, lengths_to_offsets, split_batches
from orderlake.llm.tables import store, sanitize_text
from orderlake.llm.words import Words, merge_words
from orderlake.operators.joins import lookup_join
from orderlake.workspace import release

_BLOCK_BYTES = 32 << 20
_BLOCK_SCHEMA = (
    "documents binary, slots binary, words array<string>, counts array<long>"
)


class Block(NamedTuple):
    """A deserialized block. Document `i` consists of the rows of `entries` at `slots[offsets[i]:offsets[i + 1]]`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    slots: np.ndarray
    entries: pa.Table


def store_blocks(docs: DataFrame, tokenize: Callable[[pa.Array], Words]) -> DataFrame:
    """Split the documents into words and store them dictionary-encoded, one row per `block`."""

    @frees_memory
    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, chunks, buffered_bytes = [], [], 0
        for batch in split_batches(batches):
            doc_ids += batch["doc_id"].to_pylist()
            chunks.append(tokenize(batch["text"]))
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BLOCK_BYTES:
                yield _build_block_row(doc_ids, merge_words(chunks))
                doc_ids, chunks, buffered_bytes = [], [], 0
        if chunks:
            yield _build_block_row(doc_ids, merge_words(chunks))

    blocks = docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        encode_blocks, _BLOCK_SCHEMA
    )
    return store(
        blocks.withColumn("block", monotonically_increasing_id()), "word_blocks"
    )


def word_counts(blocks: DataFrame) -> DataFrame:
    """Return each distinct `word` in the corpus with its total `count`."""
    block_counts = blocks.select(
        inline(arrays_zip("words", "counts")).alias("word", "count")
    )
    return block_counts.groupBy("word").agg(F.sum("count").alias("count"))


def join_words(blocks: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join each block's dictionary to `lookup_df` on `word`, for `read_blocks`. Unmatched words get nulls."""

    def serialize_entries(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        # Parquet stores short lists in a third less space than Arrow IPC.
        entries = group.sort_by("slot").drop_columns(["block", "slot"])
        sink = pa.BufferOutputStream()
        pq.write_table(entries, sink, compression="zstd", use_dictionary=False)
        return pa.table(
            {"block": [key[0].as_py()], "entries": [sink.getvalue().to_pybytes()]}
        )

    block_words = blocks.select(
        "block", posexplode_outer("words").alias("slot", "word")
    )
    # Store the join result so the shuffle by word is freed before the shuffle by block needs the space.
    joined = store(
        lookup_join(block_words, lookup_df, "word", "left").drop("word"), "found_words"
    )
    entries = store(
        joined.groupBy("block").applyInArrow(
            serialize_entries, "block long, entries binary"
        ),
        "block_entries",
    )
    release(joined)
    return blocks.join(entries, "block").select("documents", "slots", "entries")


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for *ipc_blobs, entries_blob in zip(
            batch["documents"], batch["slots"], batch["entries"]
        ):
            documents, byte_planes = (
                pa.ipc.open_stream(blob.as_py()).read_all() for blob in ipc_blobs
            )
            entries = pq.ParquetFile(pa.BufferReader(entries_blob.as_py())).read(
                use_threads=False
            )
            slots = (
                np.column_stack([plane.to_numpy() for plane in byte_planes.columns])
                .view("<i4")
                .ravel()
            )
            offsets = lengths_to_offsets(documents["length"].to_numpy())
            yield Block(documents["doc_id"].combine_chunks(), offsets, slots, entries)


def _build_block_row(doc_ids: list[int | None], words: Words) -> pa.RecordBatch:
    # Putting frequent words first and splitting the indices into byte planes compresses them to a third.
    # Frequency ties are broken alphabetically, which compresses the dictionary best.
    counts = np.bincount(words.slots, minlength=len(words.distinct))
    alphabetical_order = pc.sort_indices(words.distinct).to_numpy()
    frequency_order = alphabetical_order[
        np.argsort(-counts[alphabetical_order], kind="stable")
    ]
    byte_planes = (
        np.argsort(frequency_order)
        .astype("<i4")[words.slots]
        .view(np.uint8)
        .reshape(-1, 4)
    )
    documents = pa.table(
        {"doc_id": pa.array(doc_ids, pa.int64()), "length": np.diff(words.offsets)}
    )
    return pa.record_batch(
        {
            "documents": [_serialize_table(documents)],
            "slots": [
                _serialize_table(
                    pa.table({f"byte_{i}": byte_planes[:, i] for i in range(4)})
                )
            ],
            "words": pa.ListArray.from_arrays(
                [0, len(counts)], words.distinct.take(frequency_order)
            ),
            "counts": pa.ListArray.from_arrays(
                [0, len(counts)], counts[frequency_order]
            ),
        }
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()
