"""Near-duplicate embedding detection: E8 LSH generates candidates and cosine similarity verifies them.

1. Exact duplicates are collapsed into one representative vector.
2. Vectors that share a primary or probed cell are compared and grouped into connected components.
3. Links are counted within each component. Core vectors, those within half the threshold angle of the
   centroid, are all linked to each other, so only pairs with a non-core vector need to be compared.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from orderlake.llm.arrays import frees_memory, list_values, ranges
from orderlake.llm.e8 import LatticeHash
from orderlake.llm.tables import deduplicate_by_id, store
from orderlake.llm.tiles import (
    PART_ROWS,
    component_members,
    linked_components,
    assign_non_core_tiles,
    with_components,
)
from orderlake.operators.joins import lookup_join
from orderlake.workspace import release

_VECTORS_PER_BATCH = 256
_ROUNDING_MARGIN = 1e-9


def find_embedding_duplicates(
    vectors: DataFrame,
    cosine: float = 0.98,
    miss_rate: float = 0.002,
    blocks: int = 4,
    seed: int = 0,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each `vec_id` with its `n_links`, `component_id` (the smallest connected id) and `kept` (true for that id).

    Two rows are linked if they have the same `label` and `embedding` dimension, and a similarity of at least
    `cosine`. Links at the threshold are missed with probability `miss_rate` and closer ones less often; there are no
    false positives. Each increment of `blocks` makes random collisions about 30 times rarer but needs more hash tables.
    Rows with a null label, or a null, zero or non-finite vector, are never linked. Null and duplicate
    ids are resolved by `deduplicate_by_id`. `part_rows` sets the tile size and does not affect the result.
    """
    if not 0 < cosine < 1:
        raise ValueError("cosine must lie strictly between 0 and 1")
    df = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    df = deduplicate_by_id(df, "vec_id", "embedding", "label")
    grouped = df.filter(_is_comparable()).groupBy("label", "embedding")
    distinct_df = store(
        grouped.agg(F.min("vec_id").alias("node"), count("*").alias("copies")),
        "distinct_vectors",
    )
    joined_df = lookup_join(
        df, distinct_df.filter(col("copies") > 1), ["label", "embedding"], "left"
    )
    nodes = joined_df.select(
        "vec_id", coalesce("node", "vec_id").alias("node"), "copies"
    )

    def build_cosine_matcher(tile: pa.RecordBatch):
        unit_vectors = _normalize_embeddings(tile["embedding"])
        spaces = tile["space"].to_numpy()
        adjacency = (unit_vectors @ unit_vectors.T >= cosine) & (
            spaces[:, None] == spaces
        )
        return lambda row, candidates: adjacency[row, candidates]

    payloads = distinct_df.select(
        "node", "embedding", xxhash64("label", size("embedding")).alias("space")
    )
    cells = store(
        _cells(payloads, LatticeHash(cosine, miss_rate, blocks, seed)), "lattice_cells"
    )
    components = linked_components(cells, payloads, build_cosine_matcher, part_rows)
    release(cells)
    link_counts = _count_links(
        component_members(components).join(distinct_df.drop("label"), "node"),
        cosine,
        part_rows,
    )

    n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
    is_representative = col("vec_id") == col("component")
    return with_components(
        lookup_join(nodes, link_counts, "node", "left"), components
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        col("component").alias("component_id"),
        is_representative.alias("kept"),
    )


def _is_comparable() -> Column:
    # Spark orders NaN above infinity.
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return L2-normalised float64 vectors, zero-padded to a common dimension."""
    values, offsets = list_values(embeddings)
    dims = np.diff(offsets)
    matrix = np.zeros((len(dims), dims.max()))
    matrix.ravel()[ranges(np.arange(len(dims)) * matrix.shape[1], dims)] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _batch_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            subset = batch.filter(dims == dim)
            yield from (
                subset.slice(start, _VECTORS_PER_BATCH)
                for start in range(0, len(subset), _VECTORS_PER_BATCH)
            )


def _cells(payloads: DataFrame, lattice: LatticeHash) -> DataFrame:
    @frees_memory
    def hash_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_dimension(batches):
            unit_vectors = _normalize_embeddings(batch["embedding"])
            keys = lattice.keys(unit_vectors) + batch["space"].to_numpy()[:, None]
            nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
            yield pa.record_batch(
                {
                    "group": keys.ravel(),
                    "node": nodes,
                    "bytes": np.full(keys.size, unit_vectors[0].nbytes),
                }
            )

    return payloads.mapInArrow(hash_vectors, "group long, node long, bytes long")


def _count_links(members: DataFrame, cosine: float, part_rows: int) -> DataFrame:
    """Count the `links` from each `node` to other nodes in its `group`, weighted by their `copies`."""

    def count_tile_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        unit_vectors = _normalize_embeddings(tile["embedding"])
        parts = tile["part"].to_numpy()
        is_tile_pair = (
            parts[:, None] + parts == key[1]["low"].as_py() + key[1]["high"].as_py()
        )
        np.fill_diagonal(is_tile_pair, False)
        links = (is_tile_pair & (unit_vectors @ unit_vectors.T >= cosine)) @ tile[
            "copies"
        ].to_numpy()
        return pa.table({"node": tile["node"], "links": links})

    members = store(_flag_core_members(members, cosine), "linked_vectors")
    core = members.filter("in_core")
    core_sizes = core.groupBy("group").agg(F.sum("copies").alias("size"))
    core_links = lookup_join(core, core_sizes, "group").select(
        "node", (col("size") - col("copies")).alias("links")
    )
    tile_assignments = assign_non_core_tiles(
        members.withColumn("bytes", 8 * size("embedding")), part_rows
    )
    non_core_links = tile_assignments.groupBy("group", "tile").applyInArrow(
        count_tile_links, "node long, links long"
    )
    return (
        core_links.union(non_core_links)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _flag_core_members(members: DataFrame, cosine: float) -> DataFrame:
    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a.cast("double") * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    coordinates = members.select(
        "group", posexplode("embedding").alias("axis", "value")
    )
    means = coordinates.groupBy("group", "axis").agg(avg("value").alias("mean"))
    centroids = means.groupBy("group").agg(
        sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre")
    )
    norm_product = sqrt(dot("embedding", "embedding")) * sqrt(dot("centre", "centre"))
    is_near_centroid = (
        dot("embedding", "centre")
        >= (math.sqrt((1 + cosine) / 2) + _ROUNDING_MARGIN) * norm_product
    )
    # Vectors whose squares could overflow or underflow fall back to pairwise comparison, which rescales them.
    in_core = norm_product.between(1e-100, 1e100) & is_near_centroid
    return lookup_join(members, centroids, "group").select(
        *members.columns, in_core.alias("in_core")
    )
