"""Streaming queries. Each replays its full input in three batches, stopping the job after each batch."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.queries import marts, sql
from orderlake.queries.ingestion import PARSED_LINES_SQL
from orderlake.queries.shop import AS_OF, Shop
from orderlake.schemas import KEYS
from orderlake.streaming.daily_sales import LiveDailySales
from orderlake.streaming.ingest import RawIngest
from orderlake.streaming.orders import LatestOrderStatus, OrderBursts
from orderlake.streaming.payments import OrderPaymentMatch, PaymentFailureRates
from orderlake.streaming.replay import replay
from orderlake.workspace import create_output_folder


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed lines as a stream, store deduplicated source rows, and count lines and rows per table."""
    job = RawIngest(spark, create_output_folder(spark, "raw_ingest"))
    replay(job.start, Shop(spark, data_dir).landed_lines())
    return job.result()


_ID_BY_TABLE = " ".join(f"WHEN '{name}' THEN {key}" for name, key in KEYS.items())
INGESTED_ROWS_SQL = f"""
    SELECT table_name, count(*) AS line_count, count(*) - count(id) AS null_id_lines,
        count(DISTINCT id) AS stored_rows, min(id) AS min_id, max(id) AS max_id
    FROM (SELECT table_name, CASE table_name {_ID_BY_TABLE} END AS id FROM ({PARSED_LINES_SQL})) GROUP BY 1
"""


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily sales mart from a stream of raw order items."""
    shop = Shop(spark, data_dir)
    lookups = shop.stored_clean_tables(["orders", "products", "customers"])
    job = LiveDailySales(
        spark, create_output_folder(spark, "live_daily_sales"), **lookups, as_of=AS_OF
    )
    replay(job.start, shop.raw("order_items"))
    return job.result()


STREAMED_DAILY_SALES_SQL = marts.DAILY_SALES_SQL


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's latest status from a stream with late and duplicate updates."""
    job = LatestOrderStatus(spark, create_output_folder(spark, "latest_orders"))
    replay(job.start, Shop(spark, data_dir).order_updates())
    return job.result()


LATEST_ORDER_STATUS_SQL = f"""
    SELECT order_id, update_id, extracted_at, status, min(extracted_at) OVER updates AS first_seen_at,
        count(*) OVER updates AS update_count, bool_or(status = 'cancelled') OVER updates AS ever_cancelled
    FROM (SELECT DISTINCT order_id, update_id, extracted_at, {sql.normalize_code("status")} AS status FROM order_updates)
    WHERE order_id IS NOT NULL
    WINDOW updates AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (updates ORDER BY extracted_at DESC, update_id DESC) = 1
"""


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and payment streams to identify orders that were not paid within 24 hours."""
    shop = Shop(spark, data_dir)
    job = OrderPaymentMatch(
        spark, create_output_folder(spark, "order_payment_match"), as_of=AS_OF
    )
    replay(job.start, shop.raw("orders"), shop.raw("payments"))
    return job.result()


_PLACED_ORDERS_SQL = f"""
    SELECT order_id, customer_id, {sql.strict_timestamp("order_date")} AS placed_at FROM raw_orders
    WHERE order_id IS NOT NULL AND placed_at <= {sql.NOW}
"""
_PAYMENT_ATTEMPTS_SQL = f"""
    SELECT payment_id, order_id, {sql.normalize_code("payment_method")} AS method,
        {sql.normalize_code("payment_status")} AS outcome, {sql.strict_timestamp("payment_date")} AS attempted_at
    FROM raw_payments WHERE payment_id IS NOT NULL AND attempted_at <= {sql.NOW}
"""
TIMELY_PAYMENTS_SQL = f"""
    SELECT o.order_id, placed_at AS order_date, count(DISTINCT payment_id) AS paid_payments,
        min(attempted_at) AS first_paid_at
    FROM ({_PLACED_ORDERS_SQL}) AS o LEFT JOIN ({_PAYMENT_ATTEMPTS_SQL}) AS p
        ON o.order_id = p.order_id AND outcome = 'paid'
            AND attempted_at BETWEEN placed_at AND placed_at + INTERVAL 24 HOUR
    GROUP BY 1, 2
"""


def stream_payment_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per payment method over 24-hour windows that slide every six hours."""
    job = PaymentFailureRates(
        spark, create_output_folder(spark, "payment_failures"), as_of=AS_OF
    )
    replay(job.start, Shop(spark, data_dir).raw("payments"))
    return job.result()


PAYMENT_FAILURE_RATES_SQL = f"""
    SELECT time_bucket(INTERVAL 6 HOUR, attempted_at) - to_hours(back) AS window_start, method AS payment_method,
        count(DISTINCT payment_id) AS payment_count,
        count(DISTINCT payment_id) FILTER (outcome = 'failed') AS failed_count,
        failed_count / payment_count AS failure_rate
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM ({_PAYMENT_ATTEMPTS_SQL})) GROUP BY 1, 2
"""


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer sessions with multiple orders, such as double submissions, using a 30-minute session gap."""
    job = OrderBursts(spark, create_output_folder(spark, "order_bursts"), as_of=AS_OF)
    replay(job.start, Shop(spark, data_dir).raw("orders"))
    return job.result()


ORDER_BURSTS_SQL = f"""
    WITH spaced AS (
        SELECT *, placed_at > lag(placed_at) OVER timeline + INTERVAL 30 MINUTE AS opens
        FROM ({_PLACED_ORDERS_SQL}) WHERE customer_id IS NOT NULL
        WINDOW timeline AS (PARTITION BY customer_id ORDER BY placed_at)
    )
    SELECT customer_id, min(placed_at) AS first_order_at, max(placed_at) AS last_order_at,
        count(DISTINCT order_id) AS order_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY placed_at) AS burst FROM spaced)
    GROUP BY customer_id, burst HAVING order_count > 1
"""
