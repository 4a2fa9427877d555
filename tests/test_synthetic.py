"""Tests for synthetic source data generation."""

import math
from datetime import timedelta

import pytest
from orderlake.queries.shop import AS_OF
from orderlake.schemas import KEYS
from orderlake.sources import synthetic
from orderlake.sources.synthetic import Sizes, generate
from tests.comparison import collect_rows

SIZES = Sizes.for_orders(20_001)


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: df.toArrow().to_pandas()
        for name, df in generate(spark, SIZES, 1, AS_OF).items()
    }


def test_primary_keys_are_sequential_and_foreign_keys_are_valid(tables):
    assert SIZES == Sizes(
        customers=4_001,
        products=801,
        orders=20_001,
        order_items=80_004,
        payments=20_001,
    )
    for name, key in KEYS.items():
        assert sorted(tables[name][key]) == list(range(1, getattr(SIZES, name) + 1))
    assert tables["orders"].customer_id.between(1, SIZES.customers).all()
    assert tables["order_items"].order_id.between(1, SIZES.orders).all()
    assert tables["order_items"].product_id.between(1, SIZES.products).all()
    assert tables["payments"].order_id.equals(tables["payments"].payment_id)


@pytest.mark.parametrize(
    ("table", "column", "low", "high"),
    [
        ("customers", "signup_date", AS_OF.date().replace(year=2020), AS_OF.date()),
        ("products", "price", 5, 2_000),
        ("products", "stock_quantity", 0, 1_000),
        ("orders", "order_date", AS_OF - timedelta(days=730), AS_OF),
        ("order_items", "unit_price", 5, 2_000),
        ("payments", "payment_date", AS_OF - timedelta(days=730), AS_OF),
        ("payments", "amount", 10, 5_000),
    ],
)
def test_values_span_expected_range(tables, table, column, low, high):
    values = tables[table][column]
    margin = (high - low) / 50
    assert low <= values.min() <= low + margin and high - margin <= values.max() <= high
    if values.dtype == float:
        assert all(float(f"{amount:.2f}") == amount for amount in values)


@pytest.mark.parametrize(
    ("table", "column", "weights"),
    [
        ("customers", "country", dict.fromkeys(synthetic.COUNTRIES, 1)),
        ("products", "category", dict.fromkeys(synthetic.CATEGORIES, 1)),
        (
            "orders",
            "status",
            {"completed": 3, "pending": 1, "cancelled": 1, "shipped": 1},
        ),
        ("orders", "shipping_country", dict.fromkeys(synthetic.COUNTRIES, 1)),
        ("order_items", "quantity", dict.fromkeys(range(1, 6), 1)),
        ("payments", "payment_method", dict.fromkeys(synthetic.PAYMENT_METHODS, 1)),
        ("payments", "payment_status", {"paid": 3, "failed": 1, "refunded": 1}),
    ],
)
def test_categorical_values_follow_expected_distribution(
    tables, table, column, weights
):
    values = tables[table][column]
    assert set(values) == set(weights)
    for value, weight in weights.items():
        probability = weight / sum(weights.values())
        assert abs((values == value).mean() - probability) <= 5 * math.sqrt(
            probability * (1 - probability) / len(values)
        )


def test_columns_are_uncorrelated(tables):
    correlations = tables["order_items"].corr().to_numpy()
    assert (abs(correlations) > 0.02).sum() == len(correlations)


def test_emails_are_derived_from_name_and_id(tables):
    for row in tables["customers"].itertuples():
        assert (
            row.email
            == f"{row.first_name}.{row.last_name}{row.customer_id}@example.com".lower()
        )


def test_generation_is_deterministic_per_seed(spark):
    baseline_rows, same_seed_rows, other_seed_rows = (
        collect_rows(generate(spark, Sizes.for_orders(50), seed, AS_OF)["orders"])
        for seed in (1, 1, 2)
    )
    assert baseline_rows == same_seed_rows != other_seed_rows


def test_rejects_inconsistent_table_sizes():
    with pytest.raises(ValueError, match="empty"):
        Sizes(customers=0, products=1, orders=1, order_items=1, payments=1)
