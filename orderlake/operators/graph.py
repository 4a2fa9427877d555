"""Graph algorithms implemented as iterative joins, without collecting any node's adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from orderlake.functions.text import or_default
from orderlake.operators.dedup import first_per_key
from orderlake.operators.joins import lookup_join
from orderlake.workspace import materialize, release

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by its minimum node id. That root node is omitted.

    `pairs` is an edge list with two columns of node ids. Edges are rewired towards smaller ids until every
    component is a star, which takes a number of iterations logarithmic in its size (Kiveris et al.,
    "Connected components in MapReduce and beyond").
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct(), "edges")
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)), "edges")
        release(previous_edges)
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    rewired_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    with_min_neighbour = lookup_join(edges, _min_neighbours(edges), "high")
    return with_min_neighbour.select(
        rewired_node.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("is_leaf")
    )
    return nodes.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the `degree` and weighted PageRank `score` of each `node` in an undirected graph.

    `edges` holds each edge once, as (`a`, `b`, `weight`). Isolated nodes distribute their score uniformly
    over all nodes. Having no incoming edges, they all share the same score, which is tracked as a scalar
    on the driver. Each iteration is therefore one join and one aggregation, with no action in between.
    """
    edges = materialize(edges, "links")
    directed_edges = edges.toDF("node", "target", "weight").unionByName(
        edges.toDF("target", "node", "weight")
    )
    node_stats = directed_edges.groupBy("node").agg(
        count("*").alias("degree"), F.sum("weight").alias("strength")
    )
    nodes = materialize(nodes.join(node_stats, "node", "left"), "nodes")
    node_count, connected_count = nodes.agg(count("*"), count("degree")).first()
    uniform_prob = 1 / max(node_count, 1)

    # A node's strength (weighted degree) equals its total incoming weight, so each aggregation recomputes it.
    base_score = uniform_prob
    scores = nodes.filter(isnotnull("degree")).select(
        "node", "strength", lit(base_score).alias("score")
    )
    checkpoints = []
    for iteration in range(1, iterations + 1):
        base_score = (
            1 - damping + damping * base_score * (node_count - connected_count)
        ) * uniform_prob
        contributions = scores.select(
            "node", (col("score") / col("strength")).alias("per_weight")
        )
        incoming_score = F.sum(col("per_weight") * col("weight"))
        scores = (
            lookup_join(directed_edges, contributions, "node")
            .groupBy(col("target").alias("node"))
            .agg(
                F.sum("weight").alias("strength"),
                (base_score + damping * incoming_score).alias("score"),
            )
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
            release(*checkpoints)
            checkpoints = [scores]

    return nodes.join(scores.select("node", "score"), "node", "left").select(
        "node",
        or_default("degree", 0).alias("degree"),
        coalesce("score", lit(base_score)).alias("score"),
    )


def bipartite_communities(edges: DataFrame, sweeps: int) -> DataFrame:
    """Assign a `community` to each node in the first column of `edges`, a materialized table of distinct pairs.

    Each node in the second column starts in its own community. Label propagation then alternates between
    the two sides: a node joins the community where its edge count most exceeds that expected by chance
    (Barber and Clark, "Detecting network communities by propagating labels under constraints").
    This finds a local optimum: the number of communities depends on the data, and a densely connected
    group may be split across two.
    """
    left, right = edges.columns
    edge_count = edges.count()
    degrees = {
        side: edges.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        for side in (left, right)
    }
    edges = materialize(
        lookup_join(lookup_join(edges, degrees[left], left), degrees[right], right),
        "links",
    )

    def propagate_labels(dst: str, src: str, src_labels: DataFrame) -> DataFrame:
        volumes = src_labels.groupBy("community").agg(
            F.sum(f"{src}_degree").alias("volume")
        )
        candidates = lookup_join(
            src_labels.select(src, "community"), volumes, "community"
        )
        votes = (
            lookup_join(edges, candidates, src)
            .groupBy(dst, f"{dst}_degree", "community", "volume")
            .count()
        )
        modularity_gain = col("count") - col(f"{dst}_degree") * (
            col("volume") / edge_count
        )
        best_labels = first_per_key(votes, [dst], [modularity_gain.desc(), "community"])
        return materialize(
            best_labels.select(dst, f"{dst}_degree", "community"), "communities"
        )

    left_labels = propagate_labels(
        left, right, degrees[right].withColumn("community", col(right))
    )
    for _ in range(sweeps):
        right_labels = propagate_labels(right, left, left_labels)
        previous_labels = left_labels
        left_labels = propagate_labels(left, right, right_labels)
        release(previous_labels, right_labels)
    return left_labels.select(left, "community")
