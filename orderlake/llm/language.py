"""Language identification using unigram models over a fixed subword vocabulary.

Each language has its own piece probabilities. The forward algorithm sums a text's likelihood over all
segmentations, so no particular tokenization biases the result towards a language. The sum factorises
at every boundary that no piece spans, so it is computed once per distinct word.

Some trained language always scores highest, even for text in an unknown language. Scores are therefore
also compared with a uniform background model, which fits text in unknown languages better.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from orderlake.llm.arrays import (
    frees_memory,
    lengths_to_offsets,
    chunk_by_size,
    ranges,
    row_sums,
    split_batches,
    chunk_texts,
    utf8_bytes,
)
from orderlake.llm.piece_model import find_boundary_byte_pairs
from orderlake.llm.tables import store, sanitize_text
from orderlake.llm.words import WordCache, Words, cut_words
from orderlake.workspace import release

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_CHARACTER_BITS = 21
_WORD_END = (1 << _CHARACTER_BITS) - 1
_CELLS_PER_BATCH = 1 << 18
# Smoothing weight of the pooled distribution that is mixed into each language.
_SHARED_WEIGHT = 0.01
# Prior odds that a word comes from the background model. Limits the influence of a single name, address or key.
_FOREIGN_WORD_ODDS = 1e-3
_PREDICTION_FIELDS = ["lang", "score", "familiarity"]


class Lattice(NamedTuple):
    """Segmentation lattice for a batch of words.

    Edge `i` emits `pieces[i]` from node `tails[i]` to `heads[i]`. The nodes of word `w` start at `offsets[w]`.
    """

    tails: np.ndarray
    heads: np.ndarray
    pieces: np.ndarray
    offsets: np.ndarray

    def path_sums(self, log_weights: np.ndarray, backwards: bool = False) -> np.ndarray:
        """Return each node's forward (or backward) log sum over paths, for each column of `log_weights`."""
        node_counts = np.diff(self.offsets)
        depths = ranges(np.zeros_like(node_counts), node_counts)
        tails, heads, depths = (
            (self.heads, self.tails, -depths)
            if backwards
            else (self.tails, self.heads, depths)
        )
        order = np.argsort(depths[heads] * len(depths) + heads)
        tails = tails[order]
        heads = heads[order]
        log_weights = log_weights.take(order, axis=0)
        edge_offsets = np.flatnonzero(np.diff(heads, prepend=-1, append=-1))
        targets = heads[edge_offsets[:-1]]
        log_sums = np.zeros((len(depths), log_weights.shape[1]))
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(depths[targets])) + 1, len(targets)]
        ):
            edges = slice(edge_offsets[start], edge_offsets[end])
            incoming = log_sums.take(tails[edges], axis=0) + log_weights[edges]
            log_sums[targets[start:end]] = np.logaddexp.reduceat(
                incoming, edge_offsets[start:end] - edges.start
            )
        return log_sums


class Vocabulary:
    """A trie of subword pieces. An extra, final piece id represents out-of-vocabulary characters."""

    def __init__(self, pieces: Sequence[str]):
        self.size = len(pieces) + 1
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [
                nodes[prefix[:-1]] << _CHARACTER_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self._cuts = find_boundary_byte_pairs(pieces)

    def words(self, texts: pa.Array) -> Words:
        """Lowercase each text, prepend a space, replace line breaks with spaces and split it into words."""
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        normalised = np.insert(np.maximum(data, ord(" ")), offsets[:-1], ord(" "))
        buffers = map(pa.py_buffer, (offsets + np.arange(len(offsets)), normalised))
        return cut_words(
            pa.LargeStringArray.from_buffers(len(texts), *buffers), self._cuts
        )

    def lattices(
        self, words: pa.Array, num_columns: int = 1
    ) -> Iterator[tuple[slice, Lattice]]:
        """Yield word lattices in chunks small enough to hold `num_columns` columns of weights."""
        lengths = pc.utf8_length(words).to_numpy()
        for rows in chunk_by_size(lengths, _CELLS_PER_BATCH // num_columns):
            code_points = np.frombuffer(
                utf8_bytes(words[rows])[0].tobytes().decode().encode("utf-32-le"), "<u4"
            )
            code_points = np.insert(
                code_points, lengths_to_offsets(lengths[rows])[1:], _WORD_END
            )
            yield rows, Lattice(
                *self._edges(code_points), lengths_to_offsets(lengths[rows] + 1)
            )

    def _edges(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Find lattice edges with a vectorised trie traversal from every character position."""
        starts = np.flatnonzero(code_points != _WORD_END)
        nodes, edges = np.zeros_like(starts), []
        while len(starts):
            length = len(edges) + 1
            nodes = (
                self._steps.get_indexer(
                    nodes << _CHARACTER_BITS | code_points[starts + length - 1]
                )
                + 1
            )
            pieces = (
                self._piece_at[nodes] % self.size
                if length == 1
                else self._piece_at[nodes]
            )
            matched = np.flatnonzero(pieces >= 0)
            active = np.flatnonzero(nodes)
            edges.append((starts[matched], starts[matched] + length, pieces[matched]))
            starts, nodes = starts[active], nodes[active]
        return map(np.concatenate, zip(*edges))


class LanguageProfiles(NamedTuple):
    """The trained `languages` with their log `priors` and log `piece_weights[piece, language]`."""

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    piece_weights: np.ndarray


def train(
    docs: DataFrame,
    pieces: Iterable[str],
    documents_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageProfiles:
    """Fit piece probabilities to `text` and `lang` by expectation maximisation.

    Rows whose `lang` is null or `und` are ignored. A language with more than `documents_per_language`
    rows is downsampled to about that many using a hash of `doc_id`.
    """
    vocabulary = Vocabulary(list(pieces))
    labelled = docs.where(col("lang") != UNDETERMINED)
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    weights = np.full((vocabulary.size, len(doc_counts)), -np.log(vocabulary.size))
    if doc_counts:
        lang_id = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
        is_sampled = (
            pmod(xxhash64("doc_id"), get(lit(list(doc_counts.values())), lang_id))
            < documents_per_language
        )
        sample = labelled.where(is_sampled).select(
            lang_id.alias("language"), sanitize_text().alias("text")
        )
        word_counts = store(_word_counts(sample, vocabulary), "language_words")
        for _ in range(iterations):
            weights = _smoothed_weights(
                _expected_piece_counts(word_counts, vocabulary, weights)
            )
        release(word_counts)
    return LanguageProfiles(
        vocabulary, list(doc_counts), np.log(list(doc_counts.values())), weights
    )


def identify_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Return a struct with the most likely `lang` and its posterior probability as `score`. Ties break by name.

    `familiarity` is the probability of that language versus the background model, and is near 0 for text in
    an unknown language. Only words containing a letter are scored. If there are none (e.g. null or empty
    text), or no languages were trained, the result is `und` with both values 0.
    """
    vocabulary, languages, priors, piece_weights = profiles
    if not languages:
        return struct(
            *(
                lit(value).alias(name)
                for name, value in zip(_PREDICTION_FIELDS, (UNDETERMINED, 0.0, 0.0))
            )
        )
    weights = np.column_stack(
        [piece_weights, np.full(vocabulary.size, -np.log(vocabulary.size))]
    )

    def compute_log_likelihood_ratios(words: pa.Array) -> pa.Array:
        log_ratios = np.empty((len(words), len(languages)))
        for rows, lattice in vocabulary.lattices(words, weights.shape[1]):
            log_probs = lattice.path_sums(weights.take(lattice.pieces, axis=0))[
                lattice.offsets[1:] - 1
            ]
            log_ratios[rows] = np.logaddexp(
                log_probs[:, :-1] - log_probs[:, -1:], np.log(_FOREIGN_WORD_ODDS)
            )
        log_ratios[~_has_letter(words)] = 0
        return pa.FixedSizeListArray.from_arrays(log_ratios.ravel(), len(languages))

    @arrow_udf("lang string, score double, familiarity double")
    @frees_memory
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ratio_cache = WordCache(compute_log_likelihood_ratios)
        labels = pa.array([*languages, UNDETERMINED])
        for texts in batches:
            log_ratios = np.empty((len(texts), len(languages)))
            for rows in chunk_texts(texts):
                unique_words, word_indices, offsets = vocabulary.words(texts[rows])
                by_language = (
                    ratio_cache(unique_words)
                    .flatten()
                    .to_numpy()
                    .reshape(-1, len(languages))
                    .T.copy()
                )
                log_ratios[rows] = np.column_stack(
                    [row_sums(ratios[word_indices], offsets) for ratios in by_language]
                )
            log_joint = log_ratios + priors
            is_determined = log_ratios.any(axis=1)
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            best_ids = log_joint.argmax(axis=1)
            familiarity = np.exp(
                -np.logaddexp(0, -log_ratios[np.arange(len(texts)), best_ids])
            )
            predicted = labels.take(np.where(is_determined, best_ids, len(languages)))
            yield pa.StructArray.from_arrays(
                [predicted, posterior * is_determined, familiarity * is_determined],
                _PREDICTION_FIELDS,
            )

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and score every text twice.
    return predict.asNondeterministic()(sanitize_text(text))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Iterable[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` (default: all trained languages), preserving all columns.

    Both the `score` and the `familiarity` from `identify_language` must be at least `min_score`.
    """
    scored = docs.select(
        struct("*").alias("row"), identify_language("text", profiles).alias("found")
    )
    is_allowed = col("found.lang").isin(
        list(profiles.languages if languages is None else languages)
    )
    return scored.where(
        is_allowed & (least("found.score", "found.familiarity") >= min_score)
    ).select("row.*")


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)


def _word_counts(sample: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    @frees_memory
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            unique_words, word_indices, offsets = vocabulary.words(batch["text"])
            lang_ids = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
            keys = (word_indices.astype(np.int64) * MAX_LANGUAGES + lang_ids)[
                _has_letter(unique_words)[word_indices]
            ]
            keys, counts = np.unique(keys, return_counts=True)
            words = unique_words.take(keys // MAX_LANGUAGES)
            yield pa.record_batch(
                {"language": keys % MAX_LANGUAGES, "word": words, "count": counts}
            )

    partial_counts = sample.mapInArrow(
        count_words, "language long, word string, count long"
    )
    totals = partial_counts.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )
    return totals.repartition(sample.sparkSession.sparkContext.defaultParallelism)


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language over all word segmentations (the E-step)."""

    @frees_memory
    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(weights.size)
        for batch in batches:
            for rows, lattice in vocabulary.lattices(batch["word"]):
                word_indices = (
                    np.searchsorted(lattice.offsets, lattice.tails, "right") - 1
                )
                flat_indices = (
                    lattice.pieces * weights.shape[1]
                    + batch["language"].to_numpy()[rows][word_indices]
                )
                edge_weights = weights.take(flat_indices)
                alpha, beta = (
                    lattice.path_sums(edge_weights[:, None], backwards)[:, 0]
                    for backwards in (False, True)
                )
                posterior = np.exp(
                    alpha[lattice.tails]
                    + edge_weights
                    + beta[lattice.heads]
                    - beta[lattice.offsets[word_indices]]
                )
                np.add.at(
                    counts,
                    flat_indices,
                    posterior * batch["count"].to_numpy()[rows][word_indices],
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals = (
        word_counts.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), weights.size
    ).reshape(weights.shape)


def _smoothed_weights(counts: np.ndarray) -> np.ndarray:
    pooled_counts = counts.sum(axis=1, keepdims=True) + 1
    smoothed = (
        counts
        + (1 + _SHARED_WEIGHT * counts.sum(axis=0))
        * pooled_counts
        / pooled_counts.sum()
    )
    return np.log(smoothed / smoothed.sum(axis=0))
