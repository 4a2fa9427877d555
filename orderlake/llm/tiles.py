"""Tiled pairwise comparison within groups of any size, without materializing the pairs.

Members are rows of (`group`, `node`, `bytes`), where `bytes` is the size of the payload needed to
compare the node. Each group is hash-partitioned into parts of bounded size, and a task processes one tile
of at most two parts at a time. It emits a few rows per node rather than one per pair.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlake.llm.arrays import frees_memory
from orderlake.llm.tables import store
from orderlake.operators.dedup import first_per_key
from orderlake.operators.graph import connected_components
from orderlake.operators.joins import lookup_join
from orderlake.workspace import release

# Takes a tile's rows and returns a function that tests which candidate rows are linked to a given row.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

PART_ROWS = 512
_PART_BYTES = 4 << 20
_ANCHORS = 16
_LINKS_PER_BATCH = 1 << 20
_LINK_SCHEMA = "node long, component long"


def linked_components(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    part_rows: int = PART_ROWS,
    unlinkable: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute the exact `connected_components` of the links that `matcher` finds within groups.

    `payloads` holds the columns that `matcher` reads, keyed by `node`. The first pass links each part together
    with a few anchor nodes replicated to all parts of its group, which connects a large cluster of similar nodes
    in linear time. The second pass compares only nodes outside their group's largest component with all others.
    Before that pass, the optional `unlinkable` callback returns the candidates proven to link to no other candidate.
    """
    groups = members.groupBy("group").agg(
        count("*").alias("size"),
        _count_parts(lit(True), part_rows).alias("parts"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    distinct_groups = first_per_key(
        groups.filter(col("size") > 1), ["roster", "size"], ["group"]
    ).drop("roster")
    members = store(lookup_join(members, distinct_groups, "group"), "members")

    is_anchor = pmod(xxhash64("group", "node"), col("size")) < _ANCHORS
    tiles = when(is_anchor, sequence(lit(0), col("parts") - 1)).otherwise(
        array(_assign_part("parts"))
    )
    assignments = members.select(
        "group", "node", col("node").alias("component"), explode(tiles).alias("tile")
    )
    components = _compute_components(_spanning_links(assignments, payloads, matcher))

    candidates = members.filter(col("parts") > 1).select("group", "node", "bytes")
    if not candidates.isEmpty():
        if unlinkable:
            candidates = candidates.join(
                unlinkable(candidates.select("node")), "node", "anti"
            )
        candidates = store(with_components(candidates, components), "divided_groups")
        component_sizes = (
            candidates.groupBy("group", "component").count().groupBy("group")
        )
        cores = component_sizes.agg(
            max_by("component", "count").alias("largest"),
            count("*").alias("components"),
        )
        cores = store(cores.filter(col("components") > 1), "cores")
        if not cores.isEmpty():
            flagged = lookup_join(candidates, cores, "group").withColumn(
                "in_core", col("component") == col("largest")
            )
            extra_links = _spanning_links(
                assign_non_core_tiles(flagged, part_rows), payloads, matcher
            )
            components = _compute_components(components.union(extra_links))
        release(candidates, cores)
    release(members)
    return components


def with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each `node`, which is its own id unless it is connected to a node with a smaller id."""
    return lookup_join(nodes, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def component_members(components: DataFrame) -> DataFrame:
    """Return every linked `node`, including component roots, with its component as `group`."""
    roots = (
        components.select("component")
        .distinct()
        .select(col("component").alias("node"), "component")
    )
    return components.unionByName(roots).withColumnRenamed("component", "group")


def assign_non_core_tiles(members: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Add `part` and `tile` so that every pair of members in a group shares a tile, unless both are `in_core`.

    A tile is a pair of parts, (`low`, `high`). Two members are compared in the tile formed by their two parts.
    """
    in_core = col("in_core")
    part_counts = members.groupBy("group").agg(
        _count_parts(~in_core, part_rows).alias("rim_parts"),
        _count_parts(in_core, part_rows).alias("core_parts"),
    )
    part = when(in_core, col("rim_parts") + _assign_part("core_parts")).otherwise(
        _assign_part("rim_parts")
    )
    num_partners = col("rim_parts") + when(in_core, 0).otherwise(col("core_parts"))
    assignments = lookup_join(
        members, part_counts.filter(col("rim_parts") > 0), "group"
    ).select(
        *members.columns,
        part.alias("part"),
        explode(sequence(lit(0), num_partners - 1)).alias("partner")
    )
    tile = struct(
        least("part", "partner").alias("low"), greatest("part", "partner").alias("high")
    )
    return assignments.select(*members.columns, "part", tile.alias("tile"))


def _count_parts(condition: Column, part_rows: int) -> Column:
    weight = least(greatest("bytes", lit(_PART_BYTES // part_rows)), lit(_PART_BYTES))
    return ceil(F.sum(when(condition, weight).otherwise(0)) / _PART_BYTES)


def _assign_part(num_parts_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_parts_col))


def _spanning_links(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return links spanning each tile's connected components. Most tiles are tiny, so each task streams many."""

    @frees_memory
    def find_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _iter_complete_tiles(batches):
            labels = batch["component"].to_numpy()[: bounds[-1]]
            merged = np.concatenate(
                [
                    _flood_fill(labels[a:b], matcher(batch[a:b]))
                    for a, b in pairwise(bounds)
                ]
            )
            yield pa.record_batch(
                {
                    "node": labels[merged != labels],
                    "component": merged[merged != labels],
                }
            )

    tile_rows = assignments.select(
        xxhash64("group", "tile").alias("tile"), "node", "component"
    ).join(payloads, "node")
    return (
        tile_rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_links, _LINK_SCHEMA)
    )


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield sorted rows with the bounds of their complete tiles, buffering each batch's last tile for the next batch."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        tiles = buffer["tile"].to_numpy()
        bounds = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist()]
        if len(bounds) > 1:
            yield buffer, bounds
            buffer = buffer[bounds[-1] :]
    if buffer is not None:
        yield buffer, [0, len(buffer)]


def _compute_components(links: DataFrame) -> DataFrame:
    """Run `connected_components` in fewer iterations by first contracting bounded batches of links to star graphs."""

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.empty((0, 2), np.int64)
        for batch in batches:
            if len(pairs) >= _LINKS_PER_BATCH:
                yield _contract_to_stars(pairs)
                pairs = pairs[:0]
            pairs = np.vstack(
                [
                    pairs,
                    np.column_stack([column.to_numpy() for column in batch.columns]),
                ]
            )
        yield _contract_to_stars(pairs)

    links = store(links, "links")
    coalesced_links = links.coalesce(links.count() // _LINKS_PER_BATCH + 1)
    components = connected_components(
        coalesced_links.mapInArrow(contract, _LINK_SCHEMA)
    )
    release(links)
    return components


def _contract_to_stars(pairs: np.ndarray) -> pa.RecordBatch:
    """Link each node to the smallest node in its component, using root hooking and pointer jumping."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pa.record_batch({"node": nodes, "component": nodes[roots]})


def _flood_fill(
    labels: np.ndarray, matches: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest component label reachable from each row. Rows already connected are not compared."""
    merged = labels.copy()
    unvisited = np.argsort(labels)
    while len(unvisited):
        root = labels[unvisited[0]]
        reached = labels[unvisited] == root
        frontier = unvisited[reached].tolist()
        unvisited = unvisited[~reached]
        while frontier and len(unvisited):
            linked = matches(frontier.pop(), unvisited)
            if linked.any():
                reached = np.isin(labels[unvisited], labels[unvisited[linked]])
                merged[unvisited[reached]] = root
                frontier = frontier + unvisited[reached].tolist()
                unvisited = unvisited[~reached]
    return merged
