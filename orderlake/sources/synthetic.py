"""Generate synthetic source tables of any size to populate an empty environment.

Values are derived from a seeded hash of the row ID, so tasks generate rows independently without a
shuffle, and the output is deterministic for a given seed.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    lit,
    lower,
    timestamp_seconds,
    to_date,
    unix_seconds,
)

from orderlake.functions.dates import timestamp_literal
from orderlake.functions.draws import RandomColumnGenerator
from orderlake.schemas import CLEAN_SCHEMAS, KEYS

# Countries, product categories and payment methods are sampled uniformly.
COUNTRIES = ("Egypt", "Saudi Arabia", "UAE", "Jordan", "Kuwait", "Qatar")
CATEGORIES = (
    "Electronics",
    "Clothing",
    "Shoes",
    "Home",
    "Beauty",
    "Sports",
    "Books",
    "Gaming",
    "Accessories",
    "Furniture",
)
PAYMENT_METHODS = ("credit_card", "debit_card", "cash", "paypal", "bank_transfer")

# Order and payment statuses with their relative weights.
ORDER_STATUSES = {"completed": 3, "pending": 1, "cancelled": 1, "shipped": 1}
PAYMENT_STATUSES = {"paid": 3, "failed": 1, "refunded": 1}

TRADING_DAYS = 730
SIGNUP_DAYS = 5 * 365

# Components of synthetic names.
_SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiou"]
_CITY_SUFFIXES = ("bury", "dale", "field", "ford", "haven", "mouth", "port", "ton")
_PRODUCT_ADJECTIVES = (
    "Classic",
    "Compact",
    "Deluxe",
    "Everyday",
    "Foldable",
    "Light",
    "Modular",
    "Sturdy",
)
_PRODUCT_NOUNS = (
    "Bundle",
    "Collection",
    "Edition",
    "Kit",
    "Model",
    "Pack",
    "Series",
    "Set",
)

_ROWS_PER_TASK = 2_000_000
_MIN_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Sizes:
    """Row counts for the five source tables."""

    customers: int
    products: int
    orders: int
    order_items: int
    payments: int

    def __post_init__(self):
        if self.payments > self.orders:
            raise ValueError("each payment needs an order of its own")
        if (self.orders and not self.customers) or (
            self.order_items and not (self.orders and self.products)
        ):
            raise ValueError("a table with rows cannot refer to an empty one")

    @classmethod
    def for_orders(cls, num_orders: int) -> "Sizes":
        """Derive row counts from default ratios: five orders per customer, 25 per product, four items per order."""
        return cls(
            math.ceil(num_orders / 5),
            math.ceil(num_orders / 25),
            num_orders,
            4 * num_orders,
            num_orders,
        )


def generate(
    spark: SparkSession, sizes: Sizes, seed: int, as_of: datetime
) -> dict[str, DataFrame]:
    """Generate the five source tables with IDs starting at 1, valid foreign keys and no timestamps after `as_of`."""
    tables = {}
    for table, generate_columns in _GENERATORS.items():
        ids_df = _generate_ids(spark, getattr(sizes, table)).toDF(KEYS[table])
        columns = generate_columns(
            RandomColumnGenerator(seed, KEYS[table]), sizes, timestamp_literal(as_of)
        )
        tables[table] = ids_df.withColumns(columns).to(CLEAN_SCHEMAS[table])
    return tables


def _generate_ids(spark: SparkSession, count: int) -> DataFrame:
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _MIN_ROWS_PER_TASK
    )
    return spark.range(
        1, count + 1, numPartitions=max(1, parallelism, count // _ROWS_PER_TASK)
    )


def _word(draw: RandomColumnGenerator, name: str, num_syllables: int) -> Column:
    first_syllable = draw.choice(
        name, [syllable.capitalize() for syllable in _SYLLABLES]
    )
    return concat(
        first_syllable,
        *(draw.choice(f"{name} {i}", _SYLLABLES) for i in range(1, num_syllables)),
    )


def _random_trading_timestamp(draw: RandomColumnGenerator, now: Column) -> Column:
    return timestamp_seconds(
        unix_seconds(now) - draw.integer("age", 0, TRADING_DAYS * 86_400 - 1)
    )


def _generate_customer_columns(
    draw: RandomColumnGenerator, _sizes: Sizes, now: Column
) -> dict[str, Column]:
    first_name = _word(draw, "first name", 2)
    last_name = _word(draw, "last name", 3)
    email_prefix = lower(concat_ws(".", first_name, last_name))
    return {
        "first_name": first_name,
        "last_name": last_name,
        "email": concat(
            email_prefix, col("customer_id").cast("string"), lit("@example.com")
        ),
        "country": draw.choice("country", COUNTRIES),
        "city": concat(
            _word(draw, "town", 2), draw.choice("town ending", _CITY_SUFFIXES)
        ),
        "signup_date": date_sub(
            to_date(now), draw.integer("age", 0, SIGNUP_DAYS).cast("int")
        ),
    }


def _generate_product_columns(
    draw: RandomColumnGenerator, _sizes: Sizes, _now: Column
) -> dict[str, Column]:
    words = (
        _word(draw, "brand", 3),
        draw.choice("quality", _PRODUCT_ADJECTIVES),
        draw.choice("kind", _PRODUCT_NOUNS),
    )
    return {
        "product_name": concat_ws(" ", *words),
        "category": draw.choice("category", CATEGORIES),
        "price": draw.amount("price", 5, 2_000),
        "stock_quantity": draw.integer("stock", 0, 1_000),
    }


def _generate_order_columns(
    draw: RandomColumnGenerator, sizes: Sizes, now: Column
) -> dict[str, Column]:
    return {
        "customer_id": draw.integer("customer", 1, sizes.customers),
        "order_date": _random_trading_timestamp(draw, now),
        "status": draw.weighted_choice("status", ORDER_STATUSES),
        "shipping_country": draw.choice("country", COUNTRIES),
    }


def _generate_order_item_columns(
    draw: RandomColumnGenerator, sizes: Sizes, _now: Column
) -> dict[str, Column]:
    return {
        "order_id": draw.integer("order", 1, sizes.orders),
        "product_id": draw.integer("product", 1, sizes.products),
        "quantity": draw.integer("quantity", 1, 5),
        "unit_price": draw.amount("price", 5, 2_000),
    }


def _generate_payment_columns(
    draw: RandomColumnGenerator, _sizes: Sizes, now: Column
) -> dict[str, Column]:
    return {
        "order_id": col("payment_id"),
        "payment_method": draw.choice("method", PAYMENT_METHODS),
        "payment_status": draw.weighted_choice("status", PAYMENT_STATUSES),
        "payment_date": _random_trading_timestamp(draw, now),
        "amount": draw.amount("amount", 10, 5_000),
    }


_GENERATORS = {
    "customers": _generate_customer_columns,
    "products": _generate_product_columns,
    "orders": _generate_order_columns,
    "order_items": _generate_order_item_columns,
    "payments": _generate_payment_columns,
}
