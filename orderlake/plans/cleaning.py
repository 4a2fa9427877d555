"""Cleaning of the five source tables.

Every table goes through the same steps: deduplicate by id, validate, normalise.
Deduplication comes first, so an id is dropped entirely if its retained row is invalid. The rules
are declared once and used for both the clean tables and the rejected-row reports.
"""

from dataclasses import dataclass, field
from datetime import datetime
from functools import lru_cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    to_date,
    trim,
    when,
)

from orderlake.functions.conditions import clamp_non_negative, is_positive
from orderlake.functions.dates import timestamp_literal, parse_date, parse_timestamp
from orderlake.functions.text import (
    normalize_code,
    normalize_text,
    or_default,
    normalize_place_name,
)
from orderlake.operators.dedup import flag_possible_duplicates, deduplicate_by_key
from orderlake.operators.reshape import repeat_rows
from orderlake.schemas import KEYS
from orderlake.workspace import materialize


@dataclass(frozen=True)
class Requirement:
    """A validation rule on raw columns. A false or null result fails the row; each can have its own reason."""

    holds: Column
    reason: str
    reason_if_null: str | None = None

    def failure(self) -> Column:
        return when(isnull(self.holds), self.reason_if_null or self.reason).when(
            ~self.holds, self.reason
        )


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules in order of precedence, and the expressions that normalise valid rows."""

    requirements: list[Requirement]
    normalised: dict[str, Column] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop invalid rows and normalise the rest."""
        return df.filter(
            reduce(and_, (rule.holds for rule in self.requirements))
        ).withColumns(self.normalised)

    def reason(self) -> Column:
        """Return the row's rejection reason, or null if it is valid."""
        return coalesce(*(rule.failure() for rule in self.requirements))


def require_not_null(col_name: str, reason: str = "null_reference") -> Requirement:
    return Requirement(isnotnull(col_name), reason)


def require_positive(col_name: str, reason: str) -> Requirement:
    return Requirement(is_positive(col_name), reason)


def require_not_future(time_col: Column, now: Column) -> Requirement:
    return Requirement(time_col <= now, "future_date", reason_if_null="bad_date")


def _customer_rules(now: Column) -> CleaningRules:
    return CleaningRules(
        [require_not_future(parse_date("signup_date"), to_date(now))],
        {
            "first_name": trim("first_name"),
            "last_name": trim("last_name"),
            "email": normalize_text("email"),
            "country": normalize_place_name("country"),
            "city": normalize_place_name("city"),
            "signup_date": col("signup_date").try_cast("date"),
        },
    )


def _product_rules(_now: Column) -> CleaningRules:
    return CleaningRules(
        [require_positive("price", "bad_price")],
        {
            "product_name": trim("product_name"),
            "category": or_default(trim("category"), "Uncategorized"),
            "stock_quantity": clamp_non_negative("stock_quantity"),
        },
    )


def _order_rules(now: Column) -> CleaningRules:
    return CleaningRules(
        [
            require_not_null("customer_id"),
            require_not_future(parse_timestamp("order_date"), now),
        ],
        {
            "order_date": col("order_date").try_cast("timestamp"),
            "status": normalize_code("status"),
            "shipping_country": or_default("shipping_country", "Unknown"),
        },
    )


def _order_item_rules(_now: Column) -> CleaningRules:
    return CleaningRules(
        [
            require_not_null("order_id"),
            require_not_null("product_id"),
            require_positive("quantity", "bad_quantity"),
            require_positive("unit_price", "bad_price"),
        ]
    )


def _payment_rules(_now: Column) -> CleaningRules:
    """Build the payment rules. Invalid dates and amounts are accepted because the money was still transferred."""
    return CleaningRules(
        [require_not_null("order_id")],
        {
            "payment_status": normalize_code("payment_status"),
            "payment_date": parse_timestamp("payment_date"),
        },
    )


_RULES = {
    "customers": _customer_rules,
    "products": _product_rules,
    "orders": _order_rules,
    "order_items": _order_item_rules,
    "payments": _payment_rules,
}


@lru_cache(maxsize=len(_RULES))
def rules_for(table: str, as_of: datetime) -> CleaningRules:
    """Return the cleaning rules for a source table. Dates after `as_of` count as future dates."""
    return _RULES[table](timestamp_literal(as_of))


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if dtype == "string" else name
            for name, dtype in df.dtypes
        )
    )


def clean(table: str, raw_df: DataFrame, as_of: datetime) -> DataFrame:
    """Deduplicate a raw source table by id, drop invalid rows and normalise the rest."""
    return rules_for(table, as_of).apply(
        deduplicate_by_key(nullify_empty_strings(raw_df), KEYS[table])
    )


def deduplicate_and_validate(
    table: str, raw_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Deduplicate raw rows by id and add the rejection `reason`, which is null for valid rows."""
    return deduplicate_by_key(nullify_empty_strings(raw_df), KEYS[table]).withColumn(
        "reason", rules_for(table, as_of).reason()
    )


def rejected(table: str, raw_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return every raw row that `clean` drops, with its `reason`. The two outputs account for all raw rows.

    Only rows that are invalid or have a duplicate id can be dropped. This subset is small, so it is
    materialized first, with identical rows collapsed into counts, and only the subset is deduplicated.
    """
    key = KEYS[table]
    df = nullify_empty_strings(raw_df)
    reason = when(isnull(key), "null_id").otherwise(rules_for(table, as_of).reason())
    candidates = flag_possible_duplicates(df, key).filter(
        col("may_repeat") | reason.isNotNull()
    )
    versions = materialize(
        candidates.groupBy(*df.columns).agg(count("*").alias("copies")), "suspects"
    )

    deduplicated = deduplicate_by_key(versions.drop("copies"), key)
    duplicates = versions.unionByName(deduplicated.withColumn("copies", lit(-1)))
    duplicates = duplicates.groupBy(*df.columns).agg(F.sum("copies").alias("copies"))
    duplicates = duplicates.withColumn(
        "reason", when(isnull(key), "null_id").otherwise("duplicate")
    )
    invalid = deduplicated.withColumn("reason", reason).filter(isnotnull("reason"))
    return repeat_rows(duplicates, "copies", "copy").drop("copy").unionByName(invalid)
