"""Pack documents into training sequences in id order, using dynamic programming.

The corpus is split into shards of consecutive ids, balanced by byte size. Within a shard, sequence
boundaries are optimal: they minimise padding plus the penalties for splitting a document or a sentence.
Shards are determined only by the data, so the result does not depend on partitioning.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, octet_length

from orderlake.llm.arrays import (
    frees_memory,
    list_values,
    lengths_to_offsets,
    ranges,
    split_batches,
)
from orderlake.llm.byte_bpe import ByteBpe
from orderlake.llm.tables import store, sanitize_text
from orderlake.operators.ranking import running_totals
from orderlake.session import shuffle_partitions
from orderlake.workspace import release

_SENTENCE_END = re.compile(r"""\n|[.!?…。！？]["'”’»)\]]*$""")
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_MIN_ID = -(1 << 63)

# Shard start ids are sent to every task. Shards are enlarged if those ids would exceed 8 MB.
_MAX_SHARDS = 1 << 20
_TOKENS_PER_BATCH = 1 << 23


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length (`window`), end-of-document token id, and split penalties measured in padding tokens.

    A sentence can be split only if it is longer than an eighth of the window.
    """

    window: int = 2048
    end_id: int = 50256
    document_penalty: int = 32
    sentence_penalty: int = 128
    shard_bytes: int = 8 << 20


def pack(
    docs: DataFrame, tokenizer: ByteBpe, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    A piece covers `length` of the document's `doc_tokens` from `start`, placed at `offset` in `sequence_id`.
    `ids` holds its token ids as little-endian 32-bit integers. Sequence ids increase in corpus order,
    with gaps between shards. All rows are packed, including duplicates. Null ids sort first,
    and an empty text produces only the end-of-document token.
    """
    ends_sentence = np.array(
        [bool(_SENTENCE_END.search(text)) for text in tokenizer.token_texts()]
    )
    ends_sentence = np.pad(
        ends_sentence, (0, max(config.end_id + 1 - len(ends_sentence), 0))
    )
    id_type = np.min_scalar_type(len(ends_sentence) - 1)
    docs = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    start_ids = _shard_start_ids(docs, config.shard_bytes)

    @frees_memory
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in split_batches(batches):
            ids, offsets = list_values(encode(batch["text"]))
            terminated_ids = np.insert(ids.astype(id_type), offsets[1:], config.end_id)
            shards = (
                np.searchsorted(
                    start_ids, batch["doc_id"].fill_null(_MIN_ID).to_numpy(), "right"
                )
                - 1
            )
            columns = [
                shards.astype(np.int32),
                batch["doc_id"],
                _as_binary(terminated_ids, offsets + np.arange(len(offsets))),
            ]
            yield pa.record_batch(columns, ["shard", "doc_id", "ids"])

    @frees_memory
    def pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, documents in groupby(rows, itemgetter("shard")):
            next_sequence_id = shard << 32
            for doc_batch in _batch_documents(
                documents, _TOKENS_PER_BATCH * id_type.itemsize
            ):
                ids = np.frombuffer(b"".join(row["ids"] for row in doc_batch), id_type)
                offsets = lengths_to_offsets(
                    [len(row["ids"]) // id_type.itemsize for row in doc_batch]
                )
                cuts = find_optimal_cuts(
                    *_candidate_cuts(ends_sentence[ids], offsets, config), config.window
                )
                yield _build_piece_batch(
                    pa.array([row["doc_id"] for row in doc_batch], pa.int64()),
                    ids,
                    offsets,
                    cuts,
                    next_sequence_id,
                )
                next_sequence_id += len(cuts) - 1

    num_partitions = max(min(len(start_ids), shuffle_partitions(docs.sparkSession)), 1)
    tokens = docs.mapInArrow(
        tokenize, "shard int, doc_id long, ids binary"
    ).repartitionById(num_partitions, "shard")
    return tokens.sortWithinPartitions("shard", "doc_id", "ids").mapInArrow(
        pack_shards, _PIECE_SCHEMA
    )


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """Select the cuts from sorted `positions` that minimise padding plus `penalties`, including both endpoints.

    The token count is fixed, so each sequence costs a full window, and a position's best predecessor is the
    cheapest one within the preceding window. A monotonic queue tracks this sliding-window minimum.
    """
    queue = deque([(0, int(positions[0]), 0)])
    predecessors = [0]
    for index, (position, penalty) in enumerate(
        zip(positions[1:].tolist(), penalties[1:].tolist()), 1
    ):
        while position - queue[0][1] > window:
            queue.popleft()
        min_cost, _, predecessor = queue[0]
        predecessors.append(predecessor)
        cost = min_cost + window + penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return positions[cut_indices[::-1]]


def _shard_start_ids(docs: DataFrame, shard_bytes: int) -> np.ndarray:
    by_id = docs.groupBy(coalesce("doc_id", lit(_MIN_ID)).alias("id"))
    sizes = store(
        by_id.agg(F.sum(octet_length("text") + 1).alias("size")), "document_sizes"
    )
    cumulative = running_totals(sizes, ["id"], {"bytes": col("size")})
    shard_size = greatest(lit(shard_bytes), col("bytes_overall") / _MAX_SHARDS)
    start_ids = (
        cumulative.groupBy(floor((col("bytes") - col("size")) / shard_size))
        .agg(F.min("id").alias("id"))
        .toArrow()
    )
    release(sizes)
    return np.sort(start_ids["id"].to_numpy())


def _batch_documents(
    documents: Iterable[dict], target_bytes: int
) -> Iterator[list[dict]]:
    batch, size = [], 0
    for document in documents:
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
        batch.append(document)
        size += len(document["ids"])
    yield batch


def _candidate_cuts(
    ends_sentence: np.ndarray, offsets: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cut positions and their penalties. An end-of-document token stays with the last sentence."""
    penalties = np.full(len(ends_sentence) + 1, -1, np.int32)
    penalties[1:][ends_sentence] = config.document_penalty
    penalties[offsets[1:] - 1] = -1
    penalties[offsets] = 0

    starts = np.flatnonzero(penalties >= 0)
    lengths = np.diff(starts)
    step = max(config.window // 128, 1)
    cut_counts = np.where(lengths > config.window // 8, (lengths - 1) // step, 0)
    mid_sentence_cuts = np.repeat(starts[:-1], cut_counts) + step * ranges(
        np.ones_like(cut_counts), cut_counts
    )
    penalties[mid_sentence_cuts] = config.document_penalty + config.sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def _build_piece_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    bounds = np.union1d(offsets, cuts)
    starts = bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(edges, starts, "right") - 1 for edges in (offsets, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": _as_binary(ids.astype("<u4"), bounds),
        }
    )


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(offsets * ids.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(ids)],
    )
