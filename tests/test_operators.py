"""Tests for the generic operators against brute-force results, using random data skewed towards one key."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, desc

from orderlake.operators import graph, timeline
from orderlake.operators.counting import run_and_count_rows
from orderlake.operators.dedup import flag_possible_duplicates, deduplicate_by_key
from orderlake.operators.intervals import count_following_events
from orderlake.operators.itemsets import frequent_itemsets
from orderlake.operators.ranking import running_totals, with_rank
from orderlake.operators.reshape import repeat_rows
from orderlake.session import temporary_settings
from tests import brute_force
from tests.awkward_shop import MAX_LONG_ID, NAN
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_dataframe


@pytest.fixture
def draw():
    return random.Random(7)


def generate_skewed_events(rng, count, steps=600):
    """Return (key, timestamp) pairs on a five-minute grid spanning the Unix epoch. About half have key 0."""
    start = datetime(1969, 12, 31)
    return [
        (
            rng.choice([0, rng.randrange(1, 30)]),
            start + timedelta(minutes=5 * rng.randrange(steps)),
        )
        for _ in range(count)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, time in sorted(rows):
        groups[key].append(time)
    return groups


def test_deduplicate_keeps_smallest_row_with_nan_after_numbers_and_nulls_last(spark):
    rows = [
        (1, None, 1.0),
        (1, "b", None),
        (1, "b", NAN),
        (2, "a", NAN),
        (2, "a", 9.0),
        (None, "a", 1.0),
    ] * 2
    deduplicated_df = deduplicate_by_key(
        create_dataframe(spark, rows, "id long, name string, price double").repartition(
            3
        ),
        "id",
    )
    assert_same_rows(deduplicated_df, [(1, "b", "NaN"), (2, "a", 9.0)])


def test_flags_all_duplicate_ids_but_not_unique_ids_adjacent_to_a_duplicate_pair(spark):
    counts_by_id = {
        -MAX_LONG_ID - 1: 2,
        -1: 3,
        0: 1,
        1: 2,
        63: 2,
        64: 4,
        128: 3,
        129: 2,
        192: 1,
        MAX_LONG_ID: 5,
        None: 2,
    }
    df = create_dataframe(
        spark,
        [(row_id,) for row_id, count in counts_by_id.items() for _ in range(count)],
        "id long",
    )
    flagged = collect_rows(flag_possible_duplicates(df, "id"))
    assert Counter(row_id for row_id, _ in flagged) == counts_by_id
    assert {
        row_id for row_id, is_possible_duplicate in flagged if not is_possible_duplicate
    } == {0, 192, None}


def test_ranks_and_running_totals_continue_across_range_partitions(spark, draw):
    rows = [(row_id, draw.choice([5, draw.randrange(100)])) for row_id in range(500)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    cumulative_sums = list(accumulate(value for _, value in sorted_rows))
    df = create_dataframe(spark, rows, "id long, value long")
    order_by = [desc("value"), "id"]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_rank(df, order_by, "rank")
        totals_df = running_totals(df, order_by, {"sum": col("value")})
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )
    assert_same_rows(
        totals_df,
        [
            (*row, total, cumulative_sums[-1])
            for row, total in zip(sorted_rows, cumulative_sums)
        ],
    )


def test_rows_are_repeated_across_chunks(spark):
    df = create_dataframe(
        spark, [("none", 0), ("one", 1), ("many", 20_001)], "name string, times long"
    )
    assert_same_rows(
        repeat_rows(df, "times", "copy"),
        [("one", 1)] + [("many", n) for n in range(1, 20_002)],
    )


def test_lag_and_lead_values_cross_hour_boundaries(spark, draw):
    rows = list(set(generate_skewed_events(draw, 500)))
    df = create_dataframe(spark, rows, "key long, time timestamp")
    df = timeline.with_previous(df, "key", "time", "time", "before")
    df = timeline.with_next(df, "key", "time", "time", "after")
    expected = [
        (key, *times)
        for key, key_times in group_by_key(rows).items()
        for times in zip(key_times, [None, *key_times], [*key_times[1:], None])
    ]
    assert_same_rows(df, expected)


def test_as_of_join_uses_latest_change_even_if_value_is_null(spark, draw):
    rows = generate_skewed_events(draw, 400)
    values = {
        change: draw.choice([None, *range(9)])
        for change in generate_skewed_events(draw, 80)
    }
    change_times = group_by_key(values)

    def get_value_as_of(key, time):
        num_changes = bisect_right(change_times[key], time)
        return values[key, change_times[key][num_changes - 1]] if num_changes else None

    joined_df = timeline.as_of_join(
        create_dataframe(spark, rows, "key long, time timestamp"),
        create_dataframe(
            spark,
            [(*change, value) for change, value in values.items()],
            "key long, time timestamp, value long",
        ),
        "key",
        "time",
    )
    assert_same_rows(
        joined_df, [(key, time, get_value_as_of(key, time)) for key, time in rows]
    )


def test_session_gap_boundary_is_inclusive(spark, draw):
    rows = generate_skewed_events(draw, 400)
    gap = timedelta(minutes=30)
    expected = []
    for key, times in group_by_key(rows).items():
        sessions = [times[:1]]
        for previous_time, time in pairwise(times):
            if time - previous_time > gap:
                sessions.append([])
            sessions[-1].append(time)
        expected += [
            (key, time, session[0])
            for session in sessions
            if len(session) > 1
            for time in session
        ]
    actual_df = timeline.filter_multi_row_sessions(
        create_dataframe(spark, rows, "key long, time timestamp"),
        "key",
        "time",
        gap,
        "start",
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("few", [0, 8, 1_000], ids=["swept", "mixed", "joined"])
def test_counts_distinct_following_events_within_horizon(spark, draw, few):
    window_starts = generate_skewed_events(draw, 400, steps=200)
    horizon = timedelta(hours=1)
    events = [
        (key, time, draw.randrange(12))
        for key, time in generate_skewed_events(draw, 150, steps=200)
    ]
    expected = []
    for key, time in set(window_starts):
        following = [
            (event_time, event)
            for event_key, event_time, event in events
            if event_key == key and time <= event_time <= time + horizon
        ]
        expected.append(
            (
                key,
                time,
                len({event for _, event in following}),
                min(following, default=[None])[0],
            )
        )
    actual_df = count_following_events(
        create_dataframe(spark, window_starts, "key long, time timestamp"),
        create_dataframe(spark, events, "key long, time timestamp, event long"),
        horizon,
        few,
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(4, 3), (4, 128), (1, 4)])
def test_itemsets_are_exact_when_large_baskets_are_tiled_or_handled_separately(
    spark, draw, min_baskets, tile_size
):
    basket_sizes = [20, 14, 12, 12, 9] + [draw.randint(1, 5) for _ in range(60)]
    basket_items = [
        (basket, item)
        for basket, size in enumerate(basket_sizes)
        for item in draw.sample(range(-5, 15), size)
    ]
    actual_df = frequent_itemsets(
        create_dataframe(spark, basket_items, "basket long, item long"),
        min_baskets,
        4,
        tile_size,
    )
    expected = brute_force.itemsets(basket_items, min_baskets, 4)
    assert sorted(
        (tuple(items), count) for items, count in collect_rows(actual_df)
    ) == sorted(expected.items())


def test_connected_components_handles_long_chains_and_large_star_graphs(spark, draw):
    chain_nodes = draw.sample(range(1_000, 2_000), 200)
    star_edges = [(MAX_LONG_ID, leaf) for leaf in range(-150, -1)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        (7, 7),
        *((draw.randrange(100), draw.randrange(100)) for _ in range(50)),
    ]
    expected = [
        (node, component_id)
        for node, component_id in brute_force.components(edges).items()
        if node != component_id
    ]
    assert_same_rows(
        graph.connected_components(
            create_dataframe(spark, edges + edges[:9], "a long, b long")
        ),
        expected,
    )


def test_pagerank_redistributes_scores_of_dangling_nodes(spark, draw):
    nodes = set(range(40))
    weights = {
        (draw.choice([0, draw.randrange(15)]), draw.randrange(15, 30)): draw.randint(
            1, 9
        )
        for _ in range(60)
    }
    edges_df = create_dataframe(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "a long, b long, weight long",
    )
    actual = collect_rows(
        graph.pagerank(spark.range(40).toDF("node"), edges_df, iterations=7)
    )
    assert {node: score for node, _, score in actual} == pytest.approx(
        brute_force.pagerank(nodes, weights, 7)
    )
    assert all(
        degree == sum(node in edge for edge in weights) for node, degree, _ in actual
    )


def test_communities_group_similar_buyers_without_merging_on_shared_best_seller(
    spark, draw
):
    edges = {
        (buyer, 100 * (1 + buyer % 2) + item)
        for buyer in range(40)
        for item in draw.sample(range(5), 4)
    }
    edges |= {(buyer, 999) for buyer in range(40)}
    actual = collect_rows(
        graph.bipartite_communities(
            create_dataframe(spark, list(edges), "buyer long, item long"), sweeps=2
        )
    )
    community_sizes = Counter(community for _, community in actual)
    assert community_sizes.total() == 40 and min(community_sizes.values()) >= 10
    assert len({(buyer % 2, community) for buyer, community in actual}) == len(
        community_sizes
    )


def test_run_and_count_rows_does_not_rescan_input(spark, tmp_path, monkeypatch):
    df = spark.range(0, 1_000, numPartitions=5).select(
        (col("id") % 7).alias("key"), "id"
    )
    monkeypatch.setattr(
        type(df), "count", lambda _: pytest.fail("the rows were scanned again")
    )
    assert (
        run_and_count_rows(
            df,
            lambda observed_df: deduplicate_by_key(observed_df, "key").write.parquet(
                str(tmp_path / "out")
            ),
        )
        == 1_000
    )
