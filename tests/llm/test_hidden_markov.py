"""Test the hidden Markov language model against exhaustive state sequence enumeration and on held-out text."""

import math
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import hidden_markov
from orderlake.llm.hidden_markov import HmmParameters
from orderlake.llm.word_blocks import Block
from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def tokens(text: str | None) -> list[str]:
    return [
        *re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode()),
        "",
    ]


def test_expected_counts_match_brute_force():
    rng = np.random.default_rng(1)
    params = HmmParameters(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T.copy(),
    )
    sequences = [[1, 2], [3], [0, 1, 1, 3, 2], [2, 2]]
    expected = HmmParameters(*map(np.zeros_like, params))
    for symbols in sequences:
        path_probs = {}
        for path in product(range(3), repeat=len(symbols)):
            transition_prob = math.prod(
                params.transition[state_pair] for state_pair in pairwise(path)
            )
            path_probs[path] = (
                params.start[path[0]]
                * transition_prob
                * params.emission[symbols, path].prod()
            )
        for path, probability in path_probs.items():
            posterior = probability / sum(path_probs.values())
            expected.start[path[0]] += posterior
            np.add.at(expected.emission, (symbols, list(path)), posterior)
            for state_pair in pairwise(path):
                expected.transition[state_pair] += posterior

    offsets = np.cumsum([0, *map(len, sequences)])
    block = Block(
        pa.array(range(4)),
        offsets,
        np.concatenate(sequences),
        pa.table({"symbol": range(4)}),
    )
    (time_steps,) = hidden_markov._pack_sequences(block)
    np.testing.assert_allclose(
        np.vstack(hidden_markov._expected_counts(params, time_steps)),
        np.vstack(expected),
    )


def test_computes_exact_likelihood_for_edge_cases(spark):
    training_rows = [*EDGE_CASE_ROWS[:9], *[(0, "the cat ÉÀ w1. w4.")] * 6]
    model = hidden_markov.train(documents(spark, training_rows), states=3, iterations=1)
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    symbols = dict(collect_rows(model.words.select("word", "symbol")))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    def get_emission_probs(token: str) -> np.ndarray:
        symbol = symbols.get(token, hidden_markov.UNSEEN_SYMBOL)
        return model.chain.emission[symbol] * (
            counts[token] / model.symbol_counts[symbol] if symbol else 1
        )

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        log_probs = np.log(model.chain.start)
        for token in tokens(text):
            log_probs = np.logaddexp.reduce(
                (log_probs + np.log(get_emission_probs(token)))[:, None]
                + np.log(model.chain.transition)
            )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens(text)
        )
        known_token_count = sum(token in counts for token in tokens(text))
        return (
            doc_id,
            len(tokens(text)),
            known_token_count,
            unigram_score,
            np.logaddexp.reduce(log_probs) / math.log(10),
        )

    np.testing.assert_allclose(sum(map(get_emission_probs, [*counts, "never seen"])), 1)
    actual = sorted(
        collect_rows(hidden_markov.score(documents(spark, EDGE_CASE_ROWS), model)),
        key=str,
    )
    assert actual == [
        pytest.approx(row)
        for row in sorted(
            (compute_expected_row(*row) for row in EDGE_CASE_ROWS), key=str
        )
    ]


def test_hidden_states_learn_word_cooccurrence(spark):
    rng = np.random.default_rng(2)
    topics = (["sun", "sea", "sand"], ["ice", "snow", "frost"])
    training_rows = [
        (doc_id, " ".join(rng.choice(topics[doc_id % 2], 40))) for doc_id in range(60)
    ]
    model = hidden_markov.train(documents(spark, training_rows))
    held_out_rows = [
        (1, "sun sea sand ice snow frost"),
        (2, "sun ice sea snow sand frost"),
    ]
    coherent, mixed = (
        hidden_markov.score(documents(spark, held_out_rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        coherent.base_score == pytest.approx(mixed.base_score)
        and coherent.score > mixed.score + 3
    )


def test_empty_training_set_gives_unseen_tokens_probability_one(spark):
    model = hidden_markov.train(documents(spark, []), iterations=1)
    assert collect_rows(hidden_markov.score(documents(spark, [(1, "a b")]), model)) == [
        pytest.approx((1, 3, 0, 0, 0))
    ]
