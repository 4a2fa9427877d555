"""Score documents with a hidden Markov language model trained by Baum-Welch.

A document's tokens are its words, with A-Z lowercased, followed by an end token. The hidden states emit
symbols: each frequent word has a dedicated symbol, and other words share one per suffix class. A word's
probability within its symbol is proportional to its corpus count. The matrices therefore have a fixed size
and are summed across partitions, while the word counts grow with the corpus and are only used in joins.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    right,
    row_number,
)

from orderlake.llm.arrays import (
    frees_memory,
    lengths_to_offsets,
    chunk_by_size,
    ranges,
    row_sums,
)
from orderlake.llm.tables import store
from orderlake.llm.word_blocks import (
    Block,
    join_words,
    read_blocks,
    store_blocks,
    word_counts,
)
from orderlake.llm.words import Words, split_words
from orderlake.workspace import release

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""
UNSEEN_SYMBOL = 0

_SUFFIX_CLASSES = 512
_LEAST_OWN_COUNT, _MOST_OWN_BYTES = 5, 64
_TOKENS_PER_BATCH = 1 << 18
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class HmmParameters(NamedTuple):
    """Initial state, `transition[state, next]` and `emission[symbol, state]` probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trained HMM parameters (`chain`), the vocabulary (`word`, `count`, `symbol`) and its count totals."""

    chain: HmmParameters
    words: DataFrame
    symbol_counts: np.ndarray
    distinct_tokens: int

    @property
    def train_tokens(self) -> int:
        return int(self.symbol_counts.sum())


def train(
    docs: DataFrame, states: int = 8, iterations: int = 4, max_word_symbols: int = 8192
) -> LanguageModel:
    """Fit a model to all tokens of all rows, including duplicates.

    Up to `max_word_symbols` frequent words are emitted directly. All unseen words are treated as one event
    with the same add-one smoothed probability in every state, which is 1 if the corpus is empty.
    """
    blocks = store_blocks(docs, _tokenize)
    vocabulary = _with_symbols(
        store(word_counts(blocks), "word_counts"), max_word_symbols
    )
    totals = (
        vocabulary.groupBy("symbol")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .toArrow()
    )
    symbols = totals["symbol"].to_numpy()
    symbol_counts = np.zeros(symbols.max(initial=UNSEEN_SYMBOL) + 1, np.int64)
    symbol_counts[symbols] = totals["tokens"].to_numpy()
    distinct_tokens = int(totals["words"].to_numpy().sum())
    unseen_prob = 1 / (symbol_counts.sum() + distinct_tokens + 1)

    sequences = store(
        join_words(blocks, vocabulary.select("word", "symbol")), "symbol_blocks"
    )
    release(blocks)
    params = _m_step(_initial_counts(symbol_counts, states), unseen_prob)
    for _ in range(iterations):
        params = _m_step(_corpus_expected_counts(sequences, params), unseen_prob)
    release(sequences)
    return LanguageModel(params, vocabulary, symbol_counts, distinct_tokens)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every input row, even if its `doc_id` is null or duplicated. An empty text has only the end token.

    `score` is the log10 probability of the text, marginalised over all state sequences. `base_score` is an
    add-one smoothed unigram baseline. `n_known` counts how many of the `n_tokens` were seen in training.
    """
    params = model.chain
    symbol_counts = np.maximum(model.symbol_counts, 1)
    smoothed_total = model.train_tokens + model.distinct_tokens + 1

    @frees_memory
    def score_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            counts = block.entries["count"].fill_null(0).to_numpy()
            log_prob_given_symbol = np.log10(
                np.maximum(counts, 1) / symbol_counts[_get_symbols(block)]
            )
            scores = row_sums(log_prob_given_symbol[block.slots], block.offsets)
            for packed in _pack_sequences(block):
                _, scales = _forward(params, packed)
                scores += np.bincount(
                    packed.documents, np.log10(scales[:, 0]), len(scores)
                )
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids,
                    "n_tokens": np.diff(block.offsets),
                    "n_known": row_sums((counts > 0)[block.slots], block.offsets),
                    "base_score": row_sums(
                        np.log10((counts + 1) / smoothed_total)[block.slots],
                        block.offsets,
                    ),
                    "score": scores,
                }
            )

    return join_words(store_blocks(docs, _tokenize), model.words).mapInArrow(
        score_blocks, _SCORE_SCHEMA
    )


def _tokenize(texts: pa.Array) -> Words:
    distinct_words, word_indices, offsets = split_words(texts)
    vocabulary = pa.concat_arrays([distinct_words, pa.array([END_TOKEN])])
    return Words(
        vocabulary,
        np.insert(word_indices, offsets[1:], len(distinct_words)),
        offsets + np.arange(len(offsets)),
    )


def _with_symbols(counts: DataFrame, max_word_symbols: int) -> DataFrame:
    by_frequency = [desc("count"), "word"]
    eligible_words = counts.filter(
        (col("count") >= _LEAST_OWN_COUNT) & (octet_length("word") <= _MOST_OWN_BYTES)
    )
    word_symbol = _SUFFIX_CLASSES + row_number().over(Window.orderBy(*by_frequency))
    top_words = store(
        eligible_words.orderBy(*by_frequency)
        .limit(max_word_symbols)
        .select("word", word_symbol.alias("own")),
        "frequent",
    )
    suffix_symbol = 1 + pmod(F.hash(right("word", lit(2))), lit(_SUFFIX_CLASSES))
    joined_df = counts.join(broadcast(top_words), "word", "left")
    return joined_df.select(
        "word", "count", coalesce("own", suffix_symbol).alias("symbol")
    )


def _get_symbols(block: Block) -> np.ndarray:
    return block.entries["symbol"].fill_null(UNSEEN_SYMBOL).to_numpy()


def _initial_counts(symbol_counts: np.ndarray, states: int) -> HmmParameters:
    """Initialise counts with random emissions and strong self-transitions, so that states specialise quickly."""
    state_weights = np.random.default_rng(0).dirichlet(
        np.ones(states), len(symbol_counts)
    )
    return HmmParameters(
        np.zeros(states),
        20 * states * np.eye(states),
        symbol_counts[:, None] * state_weights,
    )


def _m_step(counts: HmmParameters, unseen_prob: float) -> HmmParameters:
    """Normalise expected counts into probabilities, smoothed so that no text has zero probability."""
    start = counts.start + 1
    transition = counts.transition + 1
    emission = counts.emission + 0.1 * counts.emission.any(axis=1, keepdims=True)
    emission *= (1 - unseen_prob) / np.maximum(
        emission.sum(axis=0), np.finfo(float).tiny
    )
    emission[UNSEEN_SYMBOL] = unseen_prob
    return HmmParameters(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission,
    )


def _corpus_expected_counts(
    sequences: DataFrame, params: HmmParameters
) -> HmmParameters:
    """Run the E-step: accumulate expected counts in one stacked matrix per task, then sum them by row in Spark."""
    states = len(params.start)
    shape = np.vstack(params).shape
    columns = [f"state_{state}" for state in range(states)]

    @frees_memory
    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for block in read_blocks(batches):
            for packed in _pack_sequences(block):
                counts += np.vstack(_expected_counts(params, packed))
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([rows, *counts[rows].T], ["row", *columns])

    partial_counts = sequences.mapInArrow(
        accumulate_counts,
        ", ".join(["row long", *(f"{name} double" for name in columns)]),
    )
    totals = (
        partial_counts.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .toArrow()
    )
    stacked = np.zeros(shape)
    stacked[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in columns]
    )
    return HmmParameters(stacked[0], stacked[1 : states + 1], stacked[states + 1 :])


class _PackedSequences(NamedTuple):
    """Tokens in time-major order, longest document first. `widths[t]` is the batch size at position `t`."""

    symbols: np.ndarray
    documents: np.ndarray
    widths: np.ndarray


def _pack_sequences(block: Block) -> Iterator[_PackedSequences]:
    """Batch documents of similar length so that each time step takes a single matrix multiplication."""
    symbols = _get_symbols(block)[block.slots]
    lengths = np.diff(block.offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    for chunk in chunk_by_size(lengths[longest_first], _TOKENS_PER_BATCH):
        rows = longest_first[chunk]
        positions = np.arange(lengths[rows[0]])
        batch_sizes = np.searchsorted(-lengths[rows], -positions)
        doc_indices = rows[ranges(np.zeros_like(batch_sizes), batch_sizes)]
        yield _PackedSequences(
            symbols[block.offsets[doc_indices] + np.repeat(positions, batch_sizes)],
            doc_indices,
            batch_sizes,
        )


def _forward(
    params: HmmParameters, packed: _PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's filtered state distribution and its probability given the preceding tokens."""
    filtered = params.emission.take(packed.symbols, axis=0)
    scales = np.empty((len(packed.symbols), 1))
    predicted = params.start[None]
    transition = params.transition
    ones = np.ones((len(params.start), 1))
    for start, stop in pairwise(lengths_to_offsets(packed.widths).tolist()):
        alpha = filtered[start:stop]
        alpha *= predicted[: stop - start]
        alpha /= alpha.dot(ones, out=scales[start:stop])
        predicted = alpha.dot(transition)
    return filtered, scales


def _expected_counts(params: HmmParameters, packed: _PackedSequences) -> HmmParameters:
    """Compute expected start, transition and emission counts with the forward-backward algorithm."""
    filtered, scales = _forward(params, packed)
    # Scaled likelihood of the current and all later tokens, given the current state.
    likelihoods = params.emission.take(packed.symbols, axis=0)
    likelihoods /= scales
    offsets = lengths_to_offsets(packed.widths).tolist()
    transition_t = params.transition.T.copy()
    for prev_start, start, stop in zip(offsets[-3::-1], offsets[-2::-1], offsets[::-1]):
        likelihoods[prev_start : prev_start + stop - start] *= likelihoods[
            start:stop
        ].dot(transition_t)

    n_docs = offsets[1]
    prev_filtered = filtered.take(
        ranges(np.array(offsets[:-2], np.int64), packed.widths[1:]), axis=0
    )
    transitions = params.transition * (prev_filtered.T @ likelihoods[n_docs:])
    likelihoods[:n_docs] *= params.start
    likelihoods[n_docs:] *= np.matmul(
        prev_filtered, params.transition, out=filtered[n_docs:]
    )
    symbols = packed.symbols.astype(np.intp)
    emissions = [
        np.bincount(symbols, posterior, len(params.emission))
        for posterior in likelihoods.T
    ]
    return HmmParameters(
        likelihoods[:n_docs].sum(axis=0), transitions, np.column_stack(emissions)
    )
