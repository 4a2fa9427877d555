"""Test E8 decoding and near-duplicate vector search against brute-force references."""

import math

import numpy as np

from orderlake.llm.e8 import ROOTS, LatticeHash, nearest_points
from orderlake.llm.embedding_dedup import find_embedding_duplicates
from tests.comparison import assert_same_rows
from tests.frames import create_dataframe
from tests.llm.corpus import find_connected_components, with_conflicting_columns


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def deduplicate_brute_force(rows: list[tuple]) -> list[tuple]:
    rows = [row for row in rows if row[0] is not None]
    valid_vectors = {
        vec_id: (label, l2_normalize(np.array(vector) / max(map(abs, vector))))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    edges = [
        (a, b)
        for a, (label_a, vector_a) in valid_vectors.items()
        for b, (label_b, vector_b) in valid_vectors.items()
        if a != b
        and label_a == label_b
        and len(vector_a) == len(vector_b)
        and vector_a @ vector_b >= 0.98
    ]
    component_ids = find_connected_components({row[0] for row in rows}, edges)
    return [
        (
            vec_id,
            sum(a == vec_id for a, _ in edges),
            component_id,
            vec_id == component_id,
        )
        for vec_id, component_id in component_ids.items()
    ]


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).uniform(-3, 3, (500, 8))
    decoded = nearest_points(points)
    assert (
        len(ROOTS) == 240
        and (decoded.sum(axis=1) % 2 == 0).all()
        and (np.ptp(decoded % 1, axis=1) == 0).all()
    )
    neighbour_distances = np.linalg.norm((points - decoded)[:, None] - ROOTS, axis=2)
    assert (
        np.linalg.norm(points - decoded, axis=1) <= neighbour_distances.min(axis=1)
    ).all()


def test_hash_collides_for_threshold_pairs_but_not_unrelated_pairs():
    vectors, unrelated = l2_normalize(
        np.random.default_rng(2).normal(size=(2, 2_000, 64))
    )
    orthogonal = l2_normalize(
        unrelated - vectors * (vectors * unrelated).sum(axis=1, keepdims=True)
    )
    lattice_hash = LatticeHash(0.98, miss=0.002, blocks=4, seed=0)

    def compute_collision_rate(other_vectors: np.ndarray) -> float:
        return (
            (
                lattice_hash.keys(vectors)[:, :, None]
                == lattice_hash.keys(other_vectors)[:, None]
            )
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal)
        > 0.99
        and compute_collision_rate(unrelated) == 0
    )


def test_edge_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre, chain_start = l2_normalize(rng.normal(size=(2, 32)))
    cluster = [
        centre + rng.normal(0, stddev, 32) for stddev in rng.uniform(0.002, 0.035, 90)
    ]
    chain = [
        math.cos(angle) * chain_start - math.sin(angle) * centre
        for angle in np.arange(8) * 0.11
    ]
    vectors = [
        vector.tolist()
        for vector in [*cluster, *chain, *[cluster[0]] * 20, *rng.normal(size=(40, 32))]
    ]
    rows = [
        (int(vec_id), vector, 1)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 2.0],
        [1e300, 2e300],
    ]
    edge_cases = [
        *((vector, 1) for vector in [*edge_cases, [1e-300, 2e-300], [1.0, 2.0, 0.0]]),
        (vectors[0], 2),
        (vectors[0], None),
    ]
    rows += [(-index, *row) for index, row in enumerate(edge_cases * 2, 1)] + [
        rows[0],
        (None, vectors[0], 1),
    ]

    embeddings_df = with_conflicting_columns(
        create_dataframe(spark, rows, "vec_id long, embedding array<double>, label int")
    )
    assert_same_rows(
        find_embedding_duplicates(embeddings_df, part_rows=16),
        deduplicate_brute_force(rows),
    )
