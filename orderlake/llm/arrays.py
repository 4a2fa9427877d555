"""Ragged array helpers for use within a task. Data is stored as flat values plus row boundary offsets."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Vectorised text processing needs tens of bytes of working memory per byte of text.
_MAX_BATCH_TEXT_BYTES = 2 << 20


def frees_memory(
    task: Callable[[Iterable], Iterator],
) -> Callable[[Iterable], Iterator]:
    """Wrap a task to release unused memory to the OS on completion, so the idle worker does not retain it."""

    @wraps(task)
    def wrapper(batches):
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values, returning zero for empty rows."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def chunk_by_size(sizes, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, _MAX_BATCH_TEXT_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the `text` bytes in each, regardless of the session's batch size."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            yield batch[chunk]


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of all lists and their offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def concatenate_lists(
    lists: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each row of the ragged `indices` array."""
    values, list_offsets = list_values(lists.take(indices))
    return pa.ListArray.from_arrays(list_offsets[offsets].astype(np.int32), values)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so each output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
