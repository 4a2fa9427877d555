"""The seven sales marts and the overall summary.

Each takes one of the pre-aggregated views of `Sales`. An order has one date and one customer, so
once lines are aggregated by order, summing `orders` gives the exact distinct order count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from orderlake.functions.dates import calendar_columns
from orderlake.functions.money import (
    exact_sum,
    mean_amount,
    sum_amount,
    to_amount,
    to_cents,
)
from orderlake.functions.text import full_name, or_default
from orderlake.operators.reshape import union_all
from orderlake.schemas import WAREHOUSE_TABLES

DAY_COLUMNS = ("year", "month", "day")


def daily_sales(order_totals: DataFrame) -> DataFrame:
    avg_order_value = mean_amount(exact_sum("cents"), F.sum("orders")).alias(
        "average_order_value"
    )
    return _aggregate_sales_by_period(order_totals, DAY_COLUMNS, avg_order_value)


def monthly_sales(order_totals: DataFrame) -> DataFrame:
    return _aggregate_sales_by_period(order_totals, ("year", "month"))


def yearly_sales(order_totals: DataFrame) -> DataFrame:
    return _aggregate_sales_by_period(order_totals, ("year",))


def _aggregate_sales_by_period(
    totals: DataFrame, period_columns: tuple[str, ...], *extra_aggs: Column
) -> DataFrame:
    return totals.groupBy(*calendar_columns("order_date", *period_columns)).agg(
        F.sum("orders").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        sum_amount().alias("total_sales"),
        *extra_aggs,
    )


def sales_by_country(customer_totals: DataFrame) -> DataFrame:
    return _aggregate_sales_by(customer_totals, "country")


def sales_by_category(product_totals: DataFrame) -> DataFrame:
    return _aggregate_sales_by(product_totals, "category")


def _aggregate_sales_by(totals: DataFrame, column: str) -> DataFrame:
    return totals.groupBy(column).agg(
        sum_amount().alias("total_sales"), F.sum("quantity").alias("total_quantity")
    )


def customer_sales(customer_totals: DataFrame) -> DataFrame:
    return customer_totals.select(
        "customer_id",
        full_name("first_name", "last_name").alias("customer_name"),
        "country",
        col("orders").alias("total_orders"),
        col("quantity").alias("total_quantity"),
        to_amount("cents").alias("total_spending"),
    )


def product_sales(product_totals: DataFrame) -> DataFrame:
    return product_totals.select(
        "product_id",
        "product_name",
        "category",
        col("quantity").alias("total_quantity"),
        to_amount("cents").alias("total_sales"),
    )


def sales_summary(customer_totals: DataFrame) -> DataFrame:
    """Return one row of overall metrics. With no sales, the counts are zero and the other metrics are null."""
    order_count = or_default(F.sum("orders"), 0)
    return customer_totals.agg(
        to_amount(exact_sum("cents")).alias("total_sales"),
        F.sum("quantity").alias("total_quantity_sold"),
        order_count.alias("number_of_orders"),
        count("*").alias("number_of_customers"),
        mean_amount(exact_sum("cents"), order_count).alias("average_order_value"),
    )


def apply_mart_delta(
    mart_name: str, stored: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update a stored mart by subtracting `removed` and adding `added`.

    Both deltas are marts built from whole orders. Rows with no remaining order lines are dropped.
    """
    spec = WAREHOUSE_TABLES[mart_name]
    sign = col("sign")
    cents = exact_sum(sign * to_cents(col(spec.revenue)))
    order_count = F.sum(sign * col("total_orders"))
    measures = {
        "total_orders": order_count,
        "total_quantity": F.sum(sign * col("total_quantity")),
        spec.revenue: to_amount(cents),
        "average_order_value": mean_amount(cents, order_count),
    }
    signed_dfs = (
        df.withColumn("sign", lit(value))
        for df, value in ((stored, 1), (removed, -1), (added, 1))
    )
    grouped = union_all(signed_dfs).groupBy(
        *(name for name in spec.schema.names if name not in measures)
    )
    totals = grouped.agg(
        *(measures[name].alias(name) for name in spec.schema.names if name in measures)
    )
    return totals.filter(col("total_quantity") > 0)


def get_key_columns(mart_name: str) -> list[str]:
    """Return the columns that uniquely identify a row of the mart."""
    columns = WAREHOUSE_TABLES[mart_name].schema.names
    return [name for name in columns if name in DAY_COLUMNS] or columns[:1]


def sort_mart(mart_name: str, df: DataFrame) -> DataFrame:
    """Sort calendar marts by date and other marts by descending revenue, with ties broken by key."""
    keys = get_key_columns(mart_name)
    return (
        df.orderBy(*keys)
        if "year" in keys
        else df.orderBy(desc(WAREHOUSE_TABLES[mart_name].revenue), *keys)
    )
