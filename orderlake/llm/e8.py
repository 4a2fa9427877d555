"""Locality-sensitive hashing on E8, the best known lattice quantizer in eight dimensions.

Decoding follows Conway and Sloane, "Fast quantizing and decoding algorithms for lattice quantizers and codes".
"""

import math
from itertools import product

import numpy as np

# The 240 shortest lattice vectors: the offsets from a Voronoi cell to its face-adjacent neighbours.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Per-coordinate standard deviation of the projected difference of two vectors at the threshold (unit-volume cells).
_SPREAD = 0.08
_TRIAL_PAIRS = 4000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row. E8 is the even-sum integer points and their shifts by 1/2."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    is_integer_nearer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(is_integer_nearer[:, None], integer, half_integer)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_axes = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_axes] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_axes]
    )
    return rounded


class LatticeHash:
    """Multi-probe LSH with enough `tables` for a false negative rate of `miss` on unit vectors at the given `cosine`.

    Each table projects a vector to `blocks` eight-dimensional points, whose nearest lattice points define its cell.
    It also probes one neighbouring cell per block: the one across that block's nearest face.
    """

    def __init__(self, cosine: float, miss: float, blocks: int, seed: int):
        self._blocks, self._seed = blocks, seed
        self._scale = _SPREAD / math.sqrt(2 - 2 * cosine)
        rng = np.random.default_rng(seed)
        self._multipliers = rng.integers(-(1 << 63), 1 << 63, (blocks, 8))

        # A pair's projections differ by Gaussian noise regardless of the data, so the collision rate can be simulated.
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, blocks * 8))
        cells = self._cells(points)
        noisy_cells = self._cells(points + rng.normal(0, _SPREAD, points.shape))
        collision_rate = (
            (cells[:, :, None] == noisy_cells[:, None, :]).any(axis=(1, 2)).mean()
        )
        self.tables = math.ceil(math.log(miss) / math.log(1 - collision_rate))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit keys of each unit vector's primary and probed cells across all tables."""
        rng = np.random.default_rng([self._seed, vectors.shape[1]])
        width = self.tables * self._blocks * 8
        points = vectors @ rng.normal(
            0, self._scale, (vectors.shape[1], width)
        ) + rng.uniform(0, 2, width)
        cells = self._cells(points.reshape(-1, self._blocks * 8)).reshape(
            len(vectors), self.tables, -1
        )
        return (cells + rng.integers(-(1 << 63), 1 << 63, (self.tables, 1))).reshape(
            len(vectors), -1
        )

    def _cells(self, points: np.ndarray) -> np.ndarray:
        blocks = points.reshape(-1, 8)
        nearest = nearest_points(blocks)
        probe_offsets = ROOTS[((blocks - nearest) @ ROOTS.T).argmax(axis=1)]
        # Keys are linear in the doubled coordinates, so a neighbour's key is the primary key plus a delta.
        block_keys, probe_deltas = (
            (
                (2 * coords).astype(np.int64).reshape(-1, self._blocks, 8)
                * self._multipliers
            ).sum(axis=2)
            for coords in (nearest, probe_offsets)
        )
        primary_keys = block_keys.sum(axis=1, keepdims=True)
        return np.hstack([primary_keys, primary_keys + probe_deltas])
