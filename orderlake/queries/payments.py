"""Payment reports."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import payments
from orderlake.queries import sql
from orderlake.queries.cleaning import WITH_CLEAN_TABLES
from orderlake.queries.shop import AS_OF, Shop


def payment_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment attempts, failures, refunds and amount paid by method and month."""
    return payments.summarize_payment_methods(Shop(spark, data_dir).clean("payments"))


_PAID, _REFUNDED = (
    sql.total(sql.cents("amount"), f"payment_status = '{status}'")
    for status in ("paid", "refunded")
)
PAYMENT_METHOD_SUMMARY_SQL = f"""{WITH_CLEAN_TABLES}
    SELECT coalesce(lower(trim(payment_method, ' ')), 'unknown') AS payment_method,
        CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, count(*) AS payment_count,
        count(*) FILTER (payment_status = 'paid') AS paid_count,
        count(*) FILTER (payment_status = 'failed') AS failed_count,
        count(*) FILTER (payment_status = 'refunded') AS refunded_count,
        {_PAID} AS paid_amount, {_REFUNDED} AS refunded_amount, failed_count / payment_count AS failure_rate
    FROM clean_payments GROUP BY 1, 2
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's amount due against its payments and refunds, and classify the result."""
    shop = Shop(spark, data_dir)
    return payments.reconcile_payments(
        shop.clean("orders"), shop.clean("order_items"), shop.clean("payments")
    )


PAYMENT_RECONCILIATION_SQL = f"""{WITH_CLEAN_TABLES},
    ids AS (SELECT order_id FROM clean_orders UNION SELECT order_id FROM clean_payments),
    due AS (
        SELECT order_id, {sql.total(sql.cents("quantity * unit_price"))} AS due_amount
        FROM ids LEFT JOIN clean_order_items USING (order_id) GROUP BY 1
    ),
    received AS (
        SELECT order_id, count(payment_id) AS payment_count, {_PAID} AS paid_amount, {_REFUNDED} AS refunded_amount
        FROM ids LEFT JOIN clean_payments USING (order_id) GROUP BY 1
    )
    SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM clean_orders) THEN 'no_order'
        WHEN payment_count = 0 THEN 'no_payment' WHEN paid_amount = 0 AND refunded_amount > 0 THEN 'refunded'
        WHEN paid_amount = due_amount THEN 'matched' WHEN paid_amount < due_amount THEN 'underpaid'
        ELSE 'overpaid' END AS verdict
    FROM due JOIN received USING (order_id)
"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders overpaid through duplicate charges of the same amount, with the refund due."""
    shop = Shop(spark, data_dir)
    return payments.find_double_charges(
        shop.clean("order_items"), shop.clean("payments")
    )


DOUBLE_CHARGES_SQL = f"""{WITH_CLEAN_TABLES},
    dues AS (SELECT order_id, sum({sql.cents("quantity * unit_price")}) AS due FROM clean_order_items GROUP BY 1),
    moved AS (
        SELECT *, {sql.cents("amount")} AS cents, payment_status = 'paid' AS is_paid FROM clean_payments
        WHERE payment_status IN ('paid', 'refunded') AND cents > 0
    ),
    balances AS (
        SELECT order_id, due, sum(if(is_paid, cents, -cents)) - due AS overpaid FROM moved JOIN dues USING (order_id)
        GROUP BY order_id, due
    ),
    repeats AS (
        SELECT order_id, cents, due, overpaid, count(*) AS charge_count, max(payment_date) AS last_charged_at,
            least(charge_count - 1, overpaid // cents) * cents AS claim
        FROM moved JOIN balances USING (order_id) WHERE is_paid AND overpaid > 0 GROUP BY 1, 2, 3, 4
    )
    SELECT order_id, cents / 100 AS amount, charge_count, last_charged_at, due / 100 AS due_amount,
        least(claim, unclaimed // cents * cents) / 100 AS excess_amount
    FROM (
        SELECT *, overpaid + claim - sum(claim) OVER (PARTITION BY order_id ORDER BY cents DESC) AS unclaimed
        FROM repeats
    ) WHERE excess_amount > 0
"""


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders recovered after a failed payment, and the unrecovered amount, by payment method."""
    return payments.summarize_payment_recovery(
        Shop(spark, data_dir).clean("payments"), AS_OF
    )


RECOVERY_AFTER_FAILURE_SQL = f"""{WITH_CLEAN_TABLES},
    attempts AS (SELECT *, if(payment_date <= {sql.NOW}, epoch_us(payment_date), NULL) AS made_at FROM clean_payments),
    paid AS (SELECT * FROM attempts WHERE payment_status = 'paid'),
    failures AS (
        SELECT *, order_id IN (SELECT order_id FROM paid) AS is_recovered,
            (SELECT min(made_at) FROM paid WHERE order_id = f.order_id AND made_at >= f.made_at) - made_at AS wait
        FROM attempts AS f WHERE payment_status = 'failed'
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY made_at NULLS LAST, payment_id) = 1
    )
    SELECT coalesce(lower(trim(payment_method, ' ')), 'unknown') AS payment_method, count(*) AS failed_orders,
        count(*) FILTER (is_recovered) AS recovered_orders, recovered_orders / failed_orders AS recovery_rate,
        avg(wait) / 86400e6 AS mean_wait_days,
        {sql.total(sql.cents("amount"), "NOT is_recovered AND amount > 0")} AS lost_amount
    FROM failures GROUP BY 1
"""
