"""Tests for duplicate account groups and product centrality against brute force, as they have no SQL equivalent."""

from collections import Counter
from itertools import combinations

import pytest

from orderlake.queries import customers, products
from orderlake.queries.cleaning import CLEAN_CUSTOMERS_SQL
from orderlake.queries.marts import WITH_LINES
from tests import awkward_shop, brute_force
from tests.comparison import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def are_linked(left: dict, right: dict) -> bool:
    def get_name_location_key(account):
        return [
            (account[column] or "").lower()
            for column in ("first_name", "last_name", "country", "city")
        ]

    same_email = left["email"] == right["email"] and left["email"] not in (
        None,
        "",
        "none@shop.example",
    )
    return same_email or (
        get_name_location_key(left) == get_name_location_key(right)
        and not {"", "unknown"} & {*get_name_location_key(left)}
    )


def test_duplicate_customer_groups_match_pairwise_comparison(spark, data_dir):
    accounts = run_sql(CLEAN_CUSTOMERS_SQL, data_dir).to_pylist()
    edges = [
        (a["customer_id"], b["customer_id"])
        for a, b in combinations(accounts, 2)
        if are_linked(a, b)
    ]
    groups = brute_force.components(
        edges + [(account["customer_id"],) * 2 for account in accounts]
    )
    group_sizes = Counter(groups.values())
    expected = [
        (customer_id, group_id, group_sizes[group_id])
        for customer_id, group_id in groups.items()
    ]
    assert_same_rows(customers.duplicate_customer_groups(spark, data_dir), expected)


def test_accounts_link_transitively_on_both_match_keys_but_not_on_missing_values(
    spark, tmp_path
):
    # Synthetic customer records.
    accounts = [
        (4, "Éva", "Lind", "eva@shop.example", "UMT", "Dub"),
        (3, "ÉVA", "LIND", "lind@shop.example", "umt", "Dub"),
        (2, "E.", "Lind", " LIND@shop.example", "UMT", "Far"),
        (5, "Eva", "Lind", "none@shop.example", "UMT", "Dub"),
        (6, None, "Moss", "none@shop.example", "UMT", "Dub"),
        (7, None, "Moss", None, "UMT", "Dub"),
        (8, "Al", "Moss", None, "UMT", None),
        (9, "Al", "Moss", " ", "UMT", None),
    ]
    data_dir = awkward_shop.write(
        tmp_path, {"raw_customers": [(*account, "2024-01-01") for account in accounts]}
    )
    singletons = [(customer_id, customer_id, 1) for customer_id in range(5, 10)]
    assert_same_rows(
        customers.duplicate_customer_groups(spark, data_dir),
        [(2, 2, 3), (3, 2, 3), (4, 2, 3), *singletons],
    )


def test_centrality_matches_reference_pagerank(spark, data_dir):
    order_products = collect_rows(
        run_sql(f"{WITH_LINES} SELECT order_id, product_id FROM lines", data_dir)
    )
    weights = brute_force.itemsets(order_products, min_baskets=2, max_size=2)
    expected = brute_force.pagerank(
        {product_id for _, product_id in order_products}, weights, iterations=20
    )
    degrees = Counter(product_id for pair in weights for product_id in pair)

    actual = collect_rows(products.product_centrality(spark, data_dir))
    assert {product_id: score for product_id, _, score in actual} == pytest.approx(
        expected, rel=1e-9
    )
    assert all(degree == degrees[product_id] for product_id, degree, _ in actual)
