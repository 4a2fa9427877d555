"""Single-machine reference implementations for testing the distributed algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids


def itemsets(
    basket_items: Iterable[tuple[int, int]], min_baskets: int, max_size: int
) -> dict[tuple, int]:
    baskets = defaultdict(set)
    for basket, item in basket_items:
        baskets[basket].add(item)
    sizes = range(2, max_size + 1)
    counts = Counter(
        s
        for items in baskets.values()
        for size in sizes
        for s in combinations(sorted(items), size)
    )
    return {items: count for items, count in counts.items() if count >= min_baskets}


def pagerank(
    nodes: set[int], weights: dict[tuple, int], iterations: int
) -> dict[int, float]:
    adjacency = defaultdict(dict)
    for (a, b), weight in weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    scores = dict.fromkeys(nodes, 1 / max(len(nodes), 1))
    for _ in range(iterations):
        contributions = Counter()
        for node in nodes:
            targets = adjacency[node] or dict.fromkeys(nodes, 1)
            total_weight = sum(targets.values())
            for target, weight in targets.items():
                contributions[target] += scores[node] * weight / total_weight
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
