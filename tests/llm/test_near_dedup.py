"""Test HyperMinHash and near-duplicate search against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from orderlake.llm import hyper_minhash
from orderlake.llm.near_dedup import Similarity, find_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    by_id,
    documents,
    find_connected_components,
)


def sketches(*hash_sets: np.ndarray) -> np.ndarray:
    return hyper_minhash.sketch(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
        np.cumsum([0, *map(len, hash_sets)]),
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 5 << 56 | 0b0001_1010101011 << 42
    (registers,) = sketches(np.array([min_hash, min_hash + (1 << 55)], np.uint64))
    assert registers[5] == 4 << 10 | 0b1010101011 and np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [100, 20_000])
def test_disjoint_sets_collide_at_expected_rate(size):
    registers = sketches(
        *np.random.default_rng(1).integers(0, 1 << 64, (300, size), np.uint64)
    )
    collision_counts = [
        ((sketch == registers[:index]) & (sketch != 0)).sum(axis=1)
        for index, sketch in enumerate(registers)
    ]
    expected = hyper_minhash.expected_collisions(size, np.array([size]))[0]
    assert np.concatenate(collision_counts).mean() == pytest.approx(expected, rel=0.15)


@pytest.mark.parametrize("union", [5, 40, 2_000])
def test_threshold_pairs_share_a_band_and_pass_similarity_filter(union):
    similarity = Similarity()
    intersection_size = union * 4 // 5
    hash_sets = np.random.default_rng(2).integers(0, 1 << 64, (500, union), np.uint64)
    full_sketches = sketches(*hash_sets)
    subset_sketches = sketches(*hash_sets[:, :intersection_size])
    rows_per_band = hyper_minhash.rows_per_band(0.8, similarity.miss)
    assert (
        (
            hyper_minhash.band_keys(full_sketches, rows_per_band)
            == hyper_minhash.band_keys(subset_sketches, rows_per_band)
        )
        .any(axis=1)
        .all()
    )
    for full_sketch, subset_sketch in zip(full_sketches, subset_sketches):
        assert hyper_minhash.meets_similarity_threshold(
            similarity.least_estimate,
            full_sketch,
            union,
            subset_sketch[None],
            np.array([intersection_size]),
        ).all()


def build_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with duplicates, a cluster near the threshold, an edit chain, and texts that only share a passage."""
    rng = random.Random(3)

    def generate_words(count: int) -> list[str]:
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        edit_indices = rng.sample(range(len(words)), num_edits)
        return [
            generate_words(1)[0] if index in edit_indices else word
            for index, word in enumerate(words)
        ]

    base_words = generate_words(120)
    shared_passage = generate_words(60)
    edit_chain = [generate_words(80)]
    for _ in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *(replace_random_words(base_words, rng.randrange(7)) for _ in range(70)),
        *(shared_passage + generate_words(n) for n in range(2, 30)),
    ]
    texts = [
        *map(" ".join, texts),
        "ONE",
        "one two",
        "One\ttwo",
        "two one",
        "É",
        "é",
        LONG_TEXT + " more",
    ]
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts, 100)]


@pytest.mark.parametrize(
    ("similarity", "part_rows"), [(Similarity(3, 85), 16), (Similarity(), 512)]
)
def test_components_match_brute_force_for_any_tile_size(spark, similarity, part_rows):
    rows = build_near_duplicate_corpus()
    shingles = {}
    shingle_size = similarity.shingle_words
    for doc_id, text in by_id(rows).items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    ]
    expected = [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), similarity, part_rows), expected
    )
