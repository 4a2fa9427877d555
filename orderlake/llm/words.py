"""Dictionary-encode texts so that expensive operations run once per distinct word."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import lengths_to_offsets, utf8_bytes

_CACHE_BYTES = 32 << 20


class Words(NamedTuple):
    """Dictionary-encoded texts. Text `i` consists of the `distinct` words at `slots[offsets[i]:offsets[i + 1]]`."""

    distinct: pa.Array
    slots: np.ndarray
    offsets: np.ndarray


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = words.dictionary_encode()
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace, dropping empty words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    nonempty = pc.binary_length(words).to_numpy() > 0
    return Words(
        *_dictionary_encode(words.filter(nonempty)),
        offsets - np.searchsorted(np.flatnonzero(~nonempty), offsets)
    )


def cut_words(
    texts: pa.Array, split_between: np.ndarray, split_before: np.ndarray | None = None
) -> Words:
    """Split texts into words, preserving every byte.

    `split_between` and `split_before` are 256x256 boolean lookup tables of the byte pairs to split between or before.
    """
    data, offsets = utf8_bytes(texts)
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_between.take(byte_pairs)
    if split_before is not None:
        is_boundary[:-2] |= split_before.take(byte_pairs)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return Words(*_dictionary_encode(words), np.searchsorted(boundaries, offsets))


def merge_words(chunks: Sequence[Words]) -> Words:
    """Concatenate the texts of all chunks, re-encoding them against a shared dictionary."""
    distinct, index_map = _dictionary_encode(
        pa.concat_arrays([chunk.distinct for chunk in chunks])
    )
    dictionary_offsets = lengths_to_offsets([len(chunk.distinct) for chunk in chunks])
    slots = np.concatenate(
        [
            index_map[start:][chunk.slots]
            for start, chunk in zip(dictionary_offsets, chunks)
        ]
    )
    return Words(
        distinct,
        slots,
        lengths_to_offsets(
            np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
        ),
    )


class WordCache:
    """Memoizes a per-word function without eviction, since the first words a task sees include the frequent ones."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = indices < 0
        indices[is_cache_miss] = len(self._words) + np.arange(is_cache_miss.sum())
        new_words = distinct_words.filter(is_cache_miss)
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        if self._words.nbytes + self._values.nbytes < _CACHE_BYTES:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(indices)
