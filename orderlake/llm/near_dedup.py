"""Near-duplicate detection using HyperMinHash LSH, similarity estimates and exact Jaccard verification.

1. Sketch every document and pick one representative per distinct shingle set.
2. Cluster sketches that share an LSH band and have a high enough estimated similarity.
3. Compare the texts within each cluster and keep only the verified links.

Steps 2 and 3 find connected components in tiles of bounded size, so duplicate groups are never expanded into pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orderlake.llm.arrays import (
    frees_memory,
    lengths_to_offsets,
    ranges,
    row_sums,
    mix_hashes,
    split_batches,
    utf8_bytes,
)
from orderlake.llm.hyper_minhash import (
    BUCKETS,
    band_keys,
    meets_similarity_threshold,
    rows_per_band,
    sketch,
)
from orderlake.llm.tables import deduplicate_by_id, store, sanitize_text
from orderlake.llm.tiles import (
    PART_ROWS,
    Matcher,
    component_members,
    linked_components,
    with_components,
)
from orderlake.llm.words import split_words
from orderlake.operators.joins import lookup_join, semi_join_ids
from orderlake.workspace import release

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, bytes long, fingerprint binary, registers binary"
)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`%.

    `miss` is the false negative probability allowed in each of banding and estimation, for a pair at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def least_estimate(self) -> float:
        threshold = self.percent / 100
        return threshold + NormalDist().inv_cdf(self.miss) * math.sqrt(
            threshold * (1 - threshold) / BUCKETS
        )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), part_rows: int = PART_ROWS
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each `doc_id`.

    `component_id` is the smallest id in the connected component, and `kept` is true for that document.
    Words are split on ASCII whitespace, with A-Z lowercased; shingles are compared by 64-bit hash. A text
    with too few words forms a single shingle, and one with no words matches nothing. Null and duplicate
    ids are handled by `deduplicate_by_id`. `part_rows` controls the tile size and does not affect the result.
    """
    return _assign_components(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"),
        similarity,
        part_rows,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return semi_join_ids(
        docs, _assign_components(docs, similarity, PART_ROWS).filter("kept"), "doc_id"
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, part_rows: int
) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), sanitize_text().alias("text")
    )
    sketches = store(_build_sketches(texts, similarity.shingle_words), "sketches")
    min_ids = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
    )
    node_id = coalesce("first", "doc_id").alias("node")
    nodes = store(
        lookup_join(sketches, min_ids, "fingerprint", "left").select(
            "doc_id", "n_shingles", node_id
        ),
        "nodes",
    )
    is_representative = (col("doc_id") == col("node")) & (col("n_shingles") > 0)
    representatives = semi_join_ids(
        sketches, nodes.filter(is_representative), "doc_id"
    ).withColumnRenamed("doc_id", "node")

    clusters = linked_components(
        _build_lsh_bands(
            representatives, rows_per_band(similarity.percent / 100, similarity.miss)
        ),
        representatives.select("node", "n_shingles", "registers"),
        _sketch_matcher(similarity.least_estimate),
        part_rows,
        unlinkable=lambda skewed_nodes: _find_unlinkable_nodes(
            semi_join_ids(texts, skewed_nodes, "node"), similarity
        ),
    )
    candidates = store(
        component_members(clusters).join(
            representatives.select("node", "bytes"), "node"
        ),
        "suspects",
    )
    links = linked_components(
        candidates,
        semi_join_ids(texts, candidates, "node"),
        _exact_jaccard_matcher(similarity),
        part_rows,
    )
    release(sketches, candidates)
    is_kept = col("doc_id") == col("component")
    return with_components(nodes, links).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_kept.alias("kept"),
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, plus the per-text offsets."""
    unique_words, word_indices, offsets = split_words(texts)
    word_bytes = unique_words.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that short texts form one full shingle and no shingle spans two texts.
    lengths = np.diff(offsets)
    starts = offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(word_indices) + shingle_words * (len(texts) + 1), np.uint64)
    padded[ranges(starts, lengths)] = word_hashes[word_indices]
    rolling = padded[:-shingle_words].copy()
    for shift in range(1, shingle_words):
        rolling *= np.uint64(_ODD_MULTIPLIER)
        rolling += padded[shift : shift - shingle_words]

    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    hashes = mix_hashes(rolling[ranges(starts, counts)])
    bounds = lengths_to_offsets(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = hashes[1:] != hashes[:-1]
    is_new[bounds[:-1][counts > 0]] = True
    return hashes[is_new], lengths_to_offsets(row_sums(is_new, bounds))


def _build_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    @frees_memory
    def sketch_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = _shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["node"],
                    "n_shingles": np.diff(offsets),
                    "bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "fingerprint": [
                        xxhash.xxh3_128_digest(doc_hashes)
                        for doc_hashes in np.split(hashes, offsets[1:-1])
                    ],
                    "registers": [
                        registers.tobytes() for registers in sketch(hashes, offsets)
                    ],
                }
            )

    return texts.mapInArrow(sketch_texts, _SKETCH_SCHEMA)


def _decode_registers(column: pa.Array) -> np.ndarray:
    return utf8_bytes(column)[0].view("<u2").reshape(-1, BUCKETS)


def _build_lsh_bands(sketches: DataFrame, band_size: int) -> DataFrame:
    @frees_memory
    def compute_band_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_keys(_decode_registers(batch["registers"]), band_size)
            yield pa.record_batch(
                {
                    "group": keys.ravel(),
                    "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                }
            )

    bands = sketches.select("node", "registers").mapInArrow(
        compute_band_keys, "group long, node long"
    )
    return bands.withColumn("bytes", lit(2 * BUCKETS))


def _sketch_matcher(threshold: float) -> Matcher:
    def build_predicate(tile: pa.RecordBatch):
        registers = _decode_registers(tile["registers"])
        sizes = tile["n_shingles"].to_numpy()
        return lambda row, others: meets_similarity_threshold(
            threshold, registers[row], sizes[row], registers[others], sizes[others]
        )

    return build_predicate


def _exact_jaccard_matcher(similarity: Similarity) -> Matcher:
    def build_predicate(tile: pa.RecordBatch):
        hashes, offsets = _shingle_sets(tile["text"], similarity.shingle_words)
        shingles = pa.array(hashes).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)

        def matches(row: int, others: np.ndarray) -> np.ndarray:
            in_row = np.zeros(len(shingles), bool)
            in_row[shingles[offsets[row] : offsets[row + 1]]] = True
            overlap = row_sums(
                in_row[shingles[ranges(offsets[others], sizes[others])]],
                lengths_to_offsets(sizes[others]),
            )
            return 100 * overlap >= similarity.percent * (
                sizes[row] + sizes[others] - overlap
            )

        return matches

    return build_predicate


def _find_unlinkable_nodes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return nodes with too many unshared shingles to match any other document in `texts`.

    This prunes, in linear time, the skewed LSH buckets caused by documents that only quote the same passage.
    """

    @frees_memory
    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = _shingle_sets(batch["text"], similarity.shingle_words)
            sizes = np.diff(offsets)
            nodes = np.repeat(batch["node"].to_numpy(), sizes)
            yield pa.record_batch(
                {
                    "shingle": hashes.view(np.int64),
                    "node": nodes,
                    "size": np.repeat(sizes, sizes),
                }
            )

    shingles = texts.mapInArrow(explode_shingles, "shingle long, node long, size long")
    doc_frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("owners"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unshared = (
        doc_frequencies.filter(col("owners") == 1).groupBy("node", "size").count()
    )
    return unshared.filter(
        100 * (col("size") - col("count")) < similarity.percent * col("size")
    ).select("node")
