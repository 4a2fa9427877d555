"""Payment reports: amounts collected by method, failed attempts, and reconciliation against order totals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    unix_micros,
    when,
)

from orderlake.functions.conditions import first_matching_label
from orderlake.functions.dates import MICROS_PER_DAY, timestamp_literal, month_start
from orderlake.functions.money import (
    exact_sum,
    line_cents,
    ratio,
    sum_amount,
    sum_cents,
    to_amount,
    to_cents,
)
from orderlake.functions.text import normalize_code, or_default
from orderlake.operators.dedup import first_per_key
from orderlake.operators.joins import lookup_join
from orderlake.operators.reshape import union_all
from orderlake.workspace import materialize


def has_status(status: str) -> Column:
    return col("payment_status") == status


def summarize_payment_methods(payments: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, refunds and amounts by payment method and month."""
    return (
        payments.withColumns(
            {
                "cents": to_cents(col("amount")),
                "payment_method": normalize_code("payment_method"),
            }
        )
        .groupBy("payment_method", month_start("payment_date").alias("payment_month"))
        .agg(
            count("*").alias("payment_count"),
            *(
                count_if(has_status(status)).alias(f"{status}_count")
                for status in ("paid", "failed", "refunded")
            ),
            *(
                sum_amount(where=has_status(status)).alias(f"{status}_amount")
                for status in ("paid", "refunded")
            ),
            ratio(count_if(has_status("failed")), count("*")).alias("failure_rate"),
        )
    )


def reconcile_payments(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each order's due, paid and refunded amounts, with its reconciliation status in `verdict`.

    The three tables are unioned and aggregated once by order to avoid two outer joins.
    """
    entries = union_all(
        [
            orders.select("order_id", lit(True).alias("is_order")),
            items.select("order_id", line_cents().alias("due")),
            payments.select(
                "order_id", "payment_status", to_cents(col("amount")).alias("cents")
            ),
        ]
    )
    balances = entries.groupBy("order_id").agg(
        (count("is_order") > 0).alias("is_order"),
        sum_cents("due").alias("due"),
        count("payment_status").alias("payment_count"),
        sum_cents(where=has_status("paid")).alias("paid"),
        sum_cents(where=has_status("refunded")).alias("refunded"),
    )
    order_exists, payment_count, due, paid = map(
        col, ("is_order", "payment_count", "due", "paid")
    )
    status_conditions = {
        "no_order": ~order_exists,
        "no_payment": payment_count == 0,
        "refunded": (paid == 0) & (col("refunded") > 0),
        "matched": paid == due,
        "underpaid": paid < due,
    }
    return balances.filter(order_exists | (payment_count > 0)).select(
        "order_id",
        to_amount(due).alias("due_amount"),
        "payment_count",
        to_amount(paid).alias("paid_amount"),
        to_amount("refunded").alias("refunded_amount"),
        first_matching_label(status_conditions, otherwise="overpaid").alias("verdict"),
    )


def find_double_charges(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Find amounts charged more than once for an order, with the `excess_amount` still to be refunded.

    A duplicate counts only if the order remains fully paid without it, which excludes equal installments.
    The net paid amount is the sum of the order's paid payments minus its refunded ones. If several amounts
    are duplicated, the larger ones are refunded first. Only positive amounts count as actual transactions.
    """
    cents = col("cents")
    charge_count = col("charge_count")
    by_amount = (
        payments.filter(has_status("paid") | has_status("refunded"))
        .groupBy("order_id", to_cents(col("amount")).alias("cents"))
        .agg(
            count_if(has_status("paid")).alias("charge_count"),
            count_if(has_status("refunded")).alias("refund_count"),
            F.max(when(has_status("paid"), col("payment_date"))).alias(
                "last_charged_at"
            ),
        )
    )
    by_amount = materialize(by_amount.filter(cents > 0), "payments_by_amount")
    entries = [
        items.select("order_id", line_cents().alias("due")),
        by_amount.select(
            "order_id", ((charge_count - col("refund_count")) * cents).alias("kept")
        ),
    ]
    balances = (
        union_all(entries)
        .groupBy("order_id")
        .agg(*(exact_sum(name).alias(name) for name in ("due", "kept")))
    )

    def refundable_cents(surplus: Column) -> Column:
        return greatest(
            least((charge_count - 1) * cents, surplus - surplus % cents), lit(0.0)
        )

    overpayment = col("kept") - col("due")
    larger_amounts = (
        Window.partitionBy("order_id")
        .orderBy(cents.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    excess = refundable_cents(
        overpayment
        - or_default(exact_sum(refundable_cents(overpayment), larger_amounts), 0)
    )
    return (
        lookup_join(by_amount.filter(charge_count > 1), balances, "order_id")
        .filter(overpayment >= cents)
        .select(
            "order_id",
            to_amount(cents).alias("amount"),
            "charge_count",
            "last_charged_at",
            to_amount("due").alias("due_amount"),
            to_amount(excess).alias("excess_amount"),
        )
        .filter(col("excess_amount") > 0)
    )


def summarize_payment_recovery(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize recovery rate and time to recovery by the method of each order's first failed payment.

    An order with any paid payment counts as recovered, regardless of its timestamp. `lost_amount` sums the
    positive first failed amounts of unrecovered orders. Timestamps that are null or after `as_of` are treated
    as unknown and sort last. `mean_wait_days` covers only the intervals from a known failure time to a known
    payment time at or after it.
    """
    valid_time = when(
        col("payment_date") <= timestamp_literal(as_of), unix_micros("payment_date")
    )
    attempts = payments.filter(has_status("failed") | has_status("paid")).withColumn(
        "at", valid_time
    )
    failures = first_per_key(
        attempts.filter(has_status("failed")),
        ["order_id"],
        [asc_nulls_last("at"), "payment_id"],
    )
    failures = failures.select(
        "order_id",
        normalize_code("payment_method").alias("payment_method"),
        col("at").alias("failed_at"),
        to_cents(col("amount")).alias("cents"),
    )
    failures = materialize(failures, "first_failures")
    wait_micros = col("at") - col("failed_at")
    recoveries = (
        lookup_join(
            attempts.filter(has_status("paid")),
            failures.select("order_id", "failed_at"),
            "order_id",
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("paid"),
            F.min(when(wait_micros >= 0, wait_micros)).alias("wait"),
        )
    )
    return (
        failures.join(recoveries, "order_id", "left")
        .groupBy("payment_method")
        .agg(
            count("*").alias("failed_orders"),
            count("paid").alias("recovered_orders"),
            ratio(count("paid"), count("*")).alias("recovery_rate"),
            (avg("wait") / MICROS_PER_DAY).alias("mean_wait_days"),
            sum_amount(where=isnull("paid") & (col("cents") > 0)).alias("lost_amount"),
        )
    )
