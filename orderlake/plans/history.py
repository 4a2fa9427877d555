"""Customer and order change history, built from repeated extractions of the source."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    unix_micros,
)

from orderlake.functions.dates import MICROS_PER_DAY
from orderlake.functions.money import sum_amount
from orderlake.functions.text import empty_as_null, normalize_text, normalize_place_name
from orderlake.operators.dedup import latest_per_key
from orderlake.operators.joins import lookup_join
from orderlake.operators.timeline import as_of_join, with_next, with_previous
from orderlake.plans.cleaning import rules_for, nullify_empty_strings
from orderlake.plans.sales import additive_measures

# An order's latest update is chosen by extraction time, with ties broken by arrival order.
UPDATE_VERSION_COLUMNS = ("extracted_at", "update_id")
COUNTRY_VERSION_COLUMNS = ("extracted_at", "version_id")

_TRACKED_COLUMNS = ("email", "country", "city")


def valid_order_updates(updates: DataFrame, as_of: datetime) -> DataFrame:
    """Return the normalized updates that pass the order cleaning rules. Each is validated independently."""
    return rules_for("orders", as_of).apply(
        nullify_empty_strings(updates).filter(isnotnull("order_id"))
    )


def get_latest_order_updates(valid_updates: DataFrame) -> DataFrame:
    return latest_per_key(valid_updates, ["order_id"], UPDATE_VERSION_COLUMNS)


def apply_order_updates(orders: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each order into the clean orders, inserting late-arriving orders."""
    latest_updates = get_latest_order_updates(valid_updates).select(*orders.columns)
    return orders.join(latest_updates, "order_id", "left_anti").unionByName(
        latest_updates
    )


def count_status_transitions(orders: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """Count the observed transitions between order statuses, with the mean order age at observation.

    An order's first update is compared with its stored row. If there is no stored row, `from_status` is null.
    """
    age_days = (
        unix_micros("extracted_at") - unix_micros("order_date")
    ) / MICROS_PER_DAY
    updates = latest_per_key(valid_updates, ["order_id", "extracted_at"], ["update_id"])
    updates = with_previous(updates, "order_id", "extracted_at", "status", "previous")
    return (
        lookup_join(
            updates,
            orders.select("order_id", col("status").alias("stored")),
            "order_id",
            "left",
        )
        .withColumn("from_status", coalesce("previous", "stored"))
        .filter(~col("from_status").eqNullSafe(col("status")))
        .groupBy("from_status", col("status").alias("to_status"))
        .agg(count("*").alias("transition_count"), avg(age_days).alias("mean_age_days"))
    )


def get_country_versions(versions: DataFrame) -> DataFrame:
    """Return the normalized country for every version with a non-null `customer_id`."""
    country = normalize_place_name(empty_as_null("country")).alias("country")
    return versions.filter(isnotnull("customer_id")).select(
        "customer_id", country, *COUNTRY_VERSION_COLUMNS
    )


def apply_country_updates(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Update clean customers with the non-null values in `countries`, which has at most one row per customer."""
    joined = customers.join(
        countries.select("customer_id", col("country").alias("stated")),
        "customer_id",
        "left",
    )
    return joined.withColumn("country", coalesce("stated", "country")).drop("stated")


def get_customer_snapshots(versions: DataFrame) -> DataFrame:
    """Return each customer's normalized email, country and city at every extraction time."""
    snapshots = versions.filter(isnotnull("customer_id")).select(
        "customer_id",
        col("extracted_at").alias("valid_from"),
        "version_id",
        normalize_text(empty_as_null("email")).alias("email"),
        normalize_place_name(empty_as_null("country")).alias("country"),
        normalize_place_name(empty_as_null("city")).alias("city"),
    )
    return latest_per_key(
        snapshots, ["customer_id", "valid_from"], ["version_id"]
    ).drop("version_id")


def customer_history(versions: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension with one row per validity period of a customer's tracked values."""
    tracked = struct(*_TRACKED_COLUMNS)
    snapshots = with_previous(
        get_customer_snapshots(versions), "customer_id", "valid_from", tracked, "before"
    )
    changes = snapshots.filter(~tracked.eqNullSafe(col("before"))).drop("before")
    periods = with_next(changes, "customer_id", "valid_from", "valid_from", "valid_to")
    return periods.withColumn("is_current", isnull("valid_to"))


def sales_by_country_at_order_time(
    order_totals: DataFrame, versions: DataFrame
) -> DataFrame:
    """Aggregate sales by the customer's country as of the order date, falling back to their current country."""
    totals = order_totals.groupBy(
        "customer_id", "order_date", col("country").alias("present_country")
    ).agg(count("*").alias("orders"), *additive_measures())
    history = get_customer_snapshots(versions).select(
        "customer_id", col("valid_from").alias("order_date"), "country"
    )
    return (
        as_of_join(totals, history, "customer_id", "order_date")
        .withColumn("country", coalesce("country", "present_country"))
        .groupBy("country")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            sum_amount().alias("total_sales"),
            sum_amount(where=col("country") != col("present_country")).alias(
                "moved_sales"
            ),
        )
    )
