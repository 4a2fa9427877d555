"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top 8 bits of a hash select its bucket. Each bucket's minimum hash is encoded like a small float: 6 bits
for the leading zero count plus one, and the 10 bits after the leading one as a mantissa. Empty buckets hold 0.
"""

import numpy as np

from orderlake.llm.arrays import mix_hashes

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS

# Number of bits a double can represent exactly.
_FRACTION_BITS = 53
_LEVELS = 0.5 ** np.arange(1, 33)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a row of 16-bit registers for each row of hashes, which must be sorted in ascending order."""
    n_sets = len(offsets) - 1
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    register_indices = (
        np.repeat(np.arange(n_sets) * BUCKETS, np.diff(offsets)) + buckets
    )
    min_positions = np.flatnonzero(np.diff(register_indices, prepend=-1))
    fraction, exponent = np.frexp(
        (hashes[min_positions] << BUCKET_BITS >> (64 - _FRACTION_BITS) | 1).astype(
            float
        )
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(n_sets * BUCKETS, "<u2")
    registers[register_indices[min_positions]] = (
        _FRACTION_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(n_sets, BUCKETS)


def rows_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size with a false negative rate of at most `miss_rate` at `similarity`, or 1."""
    valid_sizes = (
        rows
        for rows in range(1, BUCKETS + 1)
        if (1 - similarity**rows) ** (BUCKETS // rows) <= miss_rate
    )
    return max(valid_sizes, default=1)


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of `band_size` registers to a 64-bit key. Sketches must be of non-empty sets."""
    n_bands = BUCKETS // band_size
    banded = _densify(registers)[:, : n_bands * band_size].reshape(
        -1, n_bands, band_size
    )
    keys = mix_hashes(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(band_size):
        keys = mix_hashes(keys + banded[:, :, row])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed random probe order.

    Without this, small sets would collide on bands simply because most of their buckets are empty.
    """
    probe_order = np.random.default_rng(0).permuted(
        np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1
    )
    dense = registers.copy()
    set_indices, buckets = np.nonzero(registers == 0)
    for attempt in range(BUCKETS):
        fill_values = registers[set_indices, probe_order[buckets, attempt]]
        dense[set_indices, buckets] = fill_values
        set_indices = set_indices[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of random register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed, and a register distinguishes
    2 ** MANTISSA_BITS equal intervals between consecutive powers of two.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    tail_probs = np.exp(-np.outer(rate + other_rates, _LEVELS))
    mean_interval_width = (tail_probs - tail_probs**2) @ _LEVELS / (1 << MANTISSA_BITS)
    return BUCKETS * rate * other_rates / (rate + other_rates) * mean_interval_width


def meets_similarity_threshold(
    threshold: float,
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return whether the collision-corrected Jaccard estimate against each other set reaches `threshold`.

    The estimate is (matching registers - expected collisions) / registers that are non-empty in either sketch.
    A tolerance of one register is allowed, since a single register has a large effect on small sets.
    """
    n_non_empty = np.count_nonzero(other_registers | registers, axis=1)
    margin = (
        n_non_empty
        - np.count_nonzero(other_registers != registers, axis=1)
        + 1
        - threshold * n_non_empty
    )
    is_similar = margin >= 0
    is_similar[is_similar] = margin[is_similar] >= expected_collisions(
        size, other_sizes[is_similar]
    )
    return is_similar
