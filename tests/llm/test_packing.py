"""Test token ids against the reference tokenizer, and packing cut points against brute force."""

import os
import random
from itertools import combinations, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlake.llm.byte_bpe import DEFAULT_FILE, ByteBpe
from orderlake.llm.packing import PackingConfig, find_optimal_cuts, pack
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_random_texts


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.mark.parametrize("specials_as_text", [False, True])
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, specials_as_text):
    fragments = [
        *" \n\t\r  　\x85\x1c\x00.,'<|>-1é漢\U0001f600",
        " ",
        " ",
        "the",
        "s",
        "ll",
        "<|endoftext|>",
    ]
    texts = generate_random_texts(fragments, 5_000)
    tokenizer.encode_special_tokens = specials_as_text
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        ByteBpe(specials_as_text=specials_as_text)
        .encoder()(pa.array(texts))
        .to_pylist()
        == expected
    )


def test_optimal_cuts_have_minimum_cost():
    rng, window = random.Random(1), 10
    for _ in range(100):
        positions = np.cumsum([0, *(rng.randint(1, window) for _ in range(9))])
        penalties = dict(
            zip(positions, [0, *(rng.choice([0, 2, 7, 30]) for _ in range(8)), 0])
        )

        def compute_cost(cuts) -> float:
            return sum(
                (
                    window - (end - start) + penalties[end]
                    if end - start <= window
                    else np.inf
                )
                for start, end in pairwise(cuts)
            )

        candidates = (
            [0, *inner_cuts, positions[-1]]
            for num_cuts in range(9)
            for inner_cuts in combinations(positions[1:-1], num_cuts)
        )
        assert compute_cost(
            find_optimal_cuts(positions, np.array([*penalties.values()]), window)
        ) == min(map(compute_cost, candidates))


def test_sequences_reconstruct_corpus_in_order_regardless_of_partitioning(
    spark, tokenizer
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    config = PackingConfig(window=64, end_id=70_000, shard_bytes=50)
    packed = pack(docs_df, ByteBpe(), config).toArrow()
    chunks = sorted(packed.to_pylist(), key=itemgetter("sequence_id", "offset"))
    for _, sequence in groupby(chunks, itemgetter("sequence_id")):
        offsets, lengths = zip(*map(itemgetter("offset", "length"), sequence))
        assert (
            list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
            and sum(lengths) <= 64
        )

    reconstructed = []
    for chunk in chunks:
        if chunk["start"] == 0:
            reconstructed.append((chunk["doc_id"], chunk["doc_tokens"], []))
        assert chunk["start"] == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(np.frombuffer(chunk["ids"], "<u4").tolist())
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 70_000])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    encoded.sort(key=lambda row: (row[0] is not None, row))
    assert reconstructed == [(doc_id, len(ids), ids) for doc_id, ids in encoded]
    assert_same_rows(pack(docs_df.repartition(3), ByteBpe(), config), packed)


def test_splits_at_sentence_boundaries_only_to_reduce_sequence_count(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, " a b c." * num_sentences)
            for doc_id, num_sentences in enumerate([10, 10, 10, 15])
        ],
    )
    chunks_df = pack(docs_df, ByteBpe(), PackingConfig(window=64)).select(
        "sequence_id", "doc_id", "length"
    )
    assert_same_rows(
        chunks_df, [(0, 0, 41), (0, 1, 20), (1, 1, 21), (1, 2, 41), (2, 3, 61)]
    )
