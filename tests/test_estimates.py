"""Tests that sketches and samples stay within their documented error bounds."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from orderlake.plans.customers import estimate_distinct_buyers
from orderlake.plans.diagnostics import sample_orders_by_status, find_frequent_products
from orderlake.queries import customers, diagnostics, revenue, sql
from orderlake.queries.cleaning import CLEAN_ORDERS_SQL
from orderlake.queries.marts import WITH_LINES
from orderlake.queries.shop import AS_OF, Shop
from tests.comparison import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT country, period, count(*), count(DISTINCT customer_id) FROM (
            SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
            FROM fact_archive WHERE customer_id IS NOT NULL AND order_date <= {sql.NOW}
        ) GROUP BY ALL"""
    exact_counts = {row[:3]: row[3] for row in collect_rows(run_sql(query, data_dir))}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(customers.approx_distinct_buyers(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_buyer_sketch_is_accurate_at_high_cardinality_and_ignores_duplicates(spark):
    lines_df = spark.range(300_000).selectExpr(
        "id AS customer_id", "TIMESTAMP '2024-01-01' order_date", "'UMT' country"
    )
    duplicated_df = lines_df.union(lines_df).repartition(3)
    estimates_df, duplicated_estimates_df = (
        estimate_distinct_buyers(df, AS_OF).drop("line_count")
        for df in (lines_df, duplicated_df)
    )
    assert_same_rows(estimates_df, duplicated_estimates_df)
    assert [
        buyer_count for *_, buyer_count in collect_rows(estimates_df)
    ] == pytest.approx([300_000] * 3, rel=0.05)


def test_order_value_quantiles_are_within_half_a_percentile(spark, data_dir):
    query = f"""{WITH_LINES} SELECT country, list(value)
        FROM (SELECT country, {sql.total()} AS value FROM lines GROUP BY country, order_id) GROUP BY country"""
    values_by_country = dict(collect_rows(run_sql(query, data_dir)))
    estimates = collect_rows(revenue.approx_order_value_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(
        itertools.product(values_by_country, (25, 50, 75, 90, 99))
    )
    for country, percentile, order_count, quantile in estimates:
        values = values_by_country[country]
        assert order_count == len(values) and quantile in values
        assert (
            sum(value < quantile for value in values)
            <= (percentile / 100 + 0.005) * order_count
        )
        assert (
            sum(value <= quantile for value in values)
            >= (percentile / 100 - 0.005) * order_count
        )


def assert_heavy_hitters(estimates: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.002 * total
    } <= {row[0] for row in estimates}
    for product_id, estimate, total_rows in estimates:
        assert total_rows == total
        assert (
            exact_counts[product_id]
            >= 0.001 * total
            >= abs(estimate - exact_counts[product_id])
        )


def test_all_heavy_hitter_products_are_detected(spark, data_dir):
    query = "SELECT product_id, count(*) FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY 1"
    exact_counts = Counter(dict(collect_rows(run_sql(query, data_dir))))
    assert_heavy_hitters(
        collect_rows(diagnostics.approx_heavy_products(spark, data_dir)), exact_counts
    )


def test_heavy_hitters_are_detected_when_long_tail_exceeds_sketch_capacity(spark):
    row_id = col("id")
    product_col = (
        when(row_id % 500 == 1, -1)
        .when(row_id % 1_002 == 2, -2)
        .when(row_id % 3 == 0, -3)
        .otherwise(row_id)
    )
    items_df = spark.range(400_000).select(product_col.alias("product_id"))
    assert_heavy_hitters(
        collect_rows(find_frequent_products(items_df)),
        Counter(product_id for (product_id,) in collect_rows(items_df)),
    )


def test_audit_sample_is_stratified_by_status_at_expected_rates(spark, data_dir):
    orders = collect_rows(run_sql(CLEAN_ORDERS_SQL, data_dir))
    sample = collect_rows(diagnostics.audit_sample_orders(spark, data_dir))
    assert {row[:5] for row in sample} <= set(orders)
    for status, stratum_size in Counter(order[3] for order in orders).items():
        rate = min(1, max(0.02, 50 / stratum_size))
        stratum_sample = [row[5:] for row in sample if row[3] == status]
        assert set(stratum_sample) == {(stratum_size, rate)}
        assert abs(len(stratum_sample) - rate * stratum_size) <= 5 * math.sqrt(
            stratum_size * rate * (1 - rate)
        )


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    orders_df = Shop(spark, small_dir).clean("orders")
    sample = collect_rows(sample_orders_by_status(orders_df, seed=1))
    assert_same_rows(sample_orders_by_status(orders_df.repartition(5), seed=1), sample)
    assert set(collect_rows(sample_orders_by_status(orders_df, seed=2))) != set(sample)
