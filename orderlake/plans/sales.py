"""Sales model: clean order items joined to their order, product and customer.

A sales line is an item that matches all three. Revenue includes every order status and uses the item's
unit price, and `country` is the customer's country. Amounts are represented as exact `cents`.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from orderlake.functions.dates import timestamp_literal
from orderlake.functions.money import exact_sum, line_amount, line_cents, to_cents
from orderlake.functions.text import or_default
from orderlake.operators.joins import lookup_join
from orderlake.schemas import FACT_SCHEMA, SALES_TABLES


def additive_measures() -> list[Column]:
    """Return sums of `quantity` and `cents`, keeping the column names so they can be re-aggregated."""
    return [F.sum("quantity").alias("quantity"), exact_sum("cents").alias("cents")]


@dataclass(frozen=True)
class Sales:
    """Views of the four clean sales tables at line, order, customer or product grain.

    The aggregated views sum the items before joining, so a very large order or a best-selling
    product enters its join as a single row.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def from_tables(cls, get_clean_table: Callable[[str], DataFrame]) -> "Sales":
        return cls(**{table: get_clean_table(table) for table in SALES_TABLES})

    def with_orders(self, orders: DataFrame) -> "Sales":
        """Return a copy with the entire orders table replaced."""
        return replace(self, orders=orders)

    def of_orders(self, orders: DataFrame) -> "Sales":
        """Return a copy restricted to a small set of orders, filtering out all other items up front."""
        items = lookup_join(
            self.order_items, orders.select("order_id"), "order_id", "left_semi"
        )
        return replace(self, orders=orders, order_items=items)

    def lines(self) -> DataFrame:
        """Return one row per sales line, with the columns of all four tables and `cents`.

        Joining orders to customers first saves one shuffle of the items, the largest table.
        """
        items = lookup_join(self.order_items, self.products, "product_id")
        orders = lookup_join(self.orders, self.customers, "customer_id")
        return lookup_join(items, orders, "order_id").withColumn("cents", line_cents())

    def priced_lines(self) -> DataFrame:
        """Return `lines` with the published `total_amount` column instead of `cents`."""
        return self.lines().withColumn("total_amount", line_amount()).drop("cents")

    def fact(self) -> DataFrame:
        return self.priced_lines().select(*FACT_SCHEMA.names)

    def order_totals(self) -> DataFrame:
        """Join `valued_orders` to customers, returning one row per order with at least one sales line."""
        return lookup_join(self.valued_orders(), self.customers, "customer_id")

    def valued_orders(self) -> DataFrame:
        """Return orders with `quantity` and `cents` summed over known products, and `orders` set to 1.

        Orders with no matching customer are included.
        """
        items = lookup_join(
            self.order_items,
            self.products.select("product_id"),
            "product_id",
            "left_semi",
        )
        totals = (
            items.withColumn("cents", line_cents())
            .groupBy("order_id")
            .agg(*additive_measures())
        )
        return self.orders.join(totals, "order_id").withColumn("orders", lit(1))

    def customer_totals(self) -> DataFrame:
        """Return one row per buyer, with the customer columns, `last_order_at`, `orders`, `quantity` and `cents`."""
        measures = (
            F.max("order_date").alias("last_order_at"),
            count("*").alias("orders"),
            *additive_measures(),
        )
        return self.customers.join(
            self.valued_orders().groupBy("customer_id").agg(*measures), "customer_id"
        )

    def product_totals(self) -> DataFrame:
        """Return one row per product sold, with the product columns, `quantity` and `cents`."""
        return self.products.join(
            self.ordered_items().groupBy("product_id").agg(*additive_measures()),
            "product_id",
        )

    def ordered_items(self) -> DataFrame:
        """Return items ordered by known customers, with the order columns and `cents`. Includes unknown products."""
        orders = lookup_join(
            self.orders,
            self.customers.select("customer_id"),
            "customer_id",
            "left_semi",
        )
        return lookup_join(self.order_items, orders, "order_id").withColumn(
            "cents", line_cents()
        )


def get_fact_lines(fact: DataFrame) -> DataFrame:
    """Return the rows of a stored fact table, adding `cents` derived from `total_amount`."""
    return fact.withColumn("cents", to_cents(col("total_amount")))


def get_booked_lines(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Filter an unvalidated fact table to revenue rows: dated up to `as_of`, with a finite amount of at least 0.01."""
    is_revenue = col("total_amount").between(0.01, sys.float_info.max)
    return get_fact_lines(
        fact.filter(is_revenue & (col("order_date") <= timestamp_literal(as_of)))
    )


def aggregate_fact_by_product(fact: DataFrame) -> DataFrame:
    """Sum `quantity` and `cents` by product and category over a stored fact table."""
    return (
        get_fact_lines(fact).groupBy("product_id", "category").agg(*additive_measures())
    )


def aggregate_fact_by_customer_and_by_day(fact: DataFrame) -> DataFrame:
    """Aggregate `orders`, `quantity` and `cents` by customer and by day in one scan of a stored fact table.

    Customer rows have `customer_id` and `country` set; daily rows have `order_date` set.
    """
    # Clean customers never have a null country, but an empty partition value is read back as null.
    country = or_default("country", "").alias("country")
    day = to_date("order_date").alias("order_date")
    orders = (
        get_fact_lines(fact)
        .groupBy("order_id", "customer_id", country, day)
        .agg(*additive_measures())
    )
    groups = orders.groupingSets(
        [["customer_id", "country"], ["order_date"]],
        "customer_id",
        "country",
        "order_date",
    )
    return groups.agg(count("*").alias("orders"), *additive_measures())
