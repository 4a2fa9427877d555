"""Queries for the five clean tables and audits of the rows dropped during cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.jobs.quarantine import quarantine_rejected_rows
from orderlake.operators.reshape import union_labelled
from orderlake.plans import quality
from orderlake.queries import sql
from orderlake.queries.shop import AS_OF, Shop
from orderlake.schemas import KEYS, RAW_SCHEMAS, SOURCE_TABLES, TEXT
from orderlake.sources.zones import CleanZone
from orderlake.workspace import create_output_folder


def _deduplicate_sql(table: str) -> str:
    key, *value_columns = RAW_SCHEMAS[table].names
    columns = (
        f"nullif({c.name}, '') AS {c.name}" if c.dataType == TEXT else c.name
        for c in RAW_SCHEMAS[table]
    )
    return f"""(
        SELECT * FROM (SELECT {", ".join(columns)} FROM raw_{table} WHERE {key} IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {", ".join(f"{c} NULLS LAST" for c in value_columns)}) = 1
    )"""


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customers with a valid, non-future signup date, trimming text and lowercasing emails."""
    return Shop(spark, data_dir).clean("customers")


CLEAN_CUSTOMERS_SQL = f"""
    SELECT * FROM (
        SELECT customer_id, {sql.trimmed("first_name")} AS first_name, {sql.trimmed("last_name")} AS last_name,
            lower({sql.trimmed("email")}) AS email, {sql.normalize_place_name("country")} AS country,
            {sql.normalize_place_name("city")} AS city, {sql.strict_date("signup_date")} AS signup_date
        FROM {_deduplicate_sql("customers")}
    ) WHERE signup_date <= {sql.NOW}
"""


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated products with a positive price, filling a missing category or stock with defaults."""
    return Shop(spark, data_dir).clean("products")


CLEAN_PRODUCTS_SQL = f"""
    SELECT product_id, {sql.trimmed("product_name")} AS product_name,
        coalesce({sql.trimmed("category")}, 'Uncategorized') AS category, price,
        CASE WHEN stock_quantity > 0 THEN stock_quantity ELSE 0 END AS stock_quantity
    FROM {_deduplicate_sql("products")} WHERE isfinite(price) AND price > 0
"""


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders with a customer ID and a valid, non-future timestamp, normalizing the status."""
    return Shop(spark, data_dir).clean("orders")


def valid_orders_sql(source: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT * REPLACE ({sql.strict_timestamp("order_date")} AS order_date, {sql.normalize_code("status")} AS status,
                coalesce(nullif(shipping_country, ''), 'Unknown') AS shipping_country)
            FROM {source}
        ) WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date <= {sql.NOW}
    """


CLEAN_ORDERS_SQL = valid_orders_sql(_deduplicate_sql("orders"))


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated items with non-null order and product IDs and a positive quantity and price."""
    return Shop(spark, data_dir).clean("order_items")


CLEAN_ORDER_ITEMS_SQL = f"""
    SELECT * FROM {_deduplicate_sql("order_items")}
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND isfinite(unit_price) AND unit_price > 0
"""


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated payments with an order ID. Unparseable timestamps become null and the row is kept."""
    return Shop(spark, data_dir).clean("payments")


CLEAN_PAYMENTS_SQL = f"""
    SELECT * REPLACE ({sql.normalize_code("payment_status")} AS payment_status,
        {sql.strict_timestamp("payment_date")} AS payment_date)
    FROM {_deduplicate_sql("payments")} WHERE order_id IS NOT NULL
"""

# WITH clause prefix that defines a CTE for each of the five clean tables.
WITH_CLEAN_TABLES = f"""
    WITH clean_customers AS ({CLEAN_CUSTOMERS_SQL}), clean_products AS ({CLEAN_PRODUCTS_SQL}),
        clean_orders AS ({CLEAN_ORDERS_SQL}), clean_order_items AS ({CLEAN_ORDER_ITEMS_SQL}),
        clean_payments AS ({CLEAN_PAYMENTS_SQL})
"""


def build_clean_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write all five tables, and return the raw, clean and dropped row counts of each."""
    shop = Shop(spark, data_dir)
    clean_tables = CleanZone(spark, create_output_folder(spark, "clean")).store(
        shop.clean_tables()
    )
    return quality.build_cleaning_audit(shop.raw_tables(), clean_tables)


_ROW_COUNTS_SQL = sql.union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS raw_rows, (SELECT count(*) FROM clean_{table}) AS clean_rows
        FROM raw_{table}"""
    for table in SOURCE_TABLES
)
CLEANING_AUDIT_SQL = f"{WITH_CLEAN_TABLES} SELECT *, raw_rows - clean_rows AS dropped_rows FROM ({_ROW_COUNTS_SQL})"


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped during cleaning, and return the table, ID and rejection reason of each."""
    raw_tables = Shop(spark, data_dir).raw_tables()
    quarantined = quarantine_rejected_rows(
        spark, raw_tables, create_output_folder(spark, "quarantine"), AS_OF
    )
    rejections = {
        name: df.select(col(KEYS[name]).alias("row_id"), "reason")
        for name, df in quarantined.items()
    }
    return union_labelled(rejections, "table_name")


_SIGNUP_DATE = sql.strict_date("signup_date")
_ORDER_DATE = sql.strict_timestamp("order_date")
_REJECTION_REASONS = {
    "customers": f"WHEN {_SIGNUP_DATE} IS NULL THEN 'bad_date' WHEN {_SIGNUP_DATE} > {sql.NOW} THEN 'future_date'",
    "products": "WHEN price IS NULL OR price <= 0 OR NOT isfinite(price) THEN 'bad_price'",
    "orders": f"""WHEN customer_id IS NULL THEN 'null_reference' WHEN {_ORDER_DATE} IS NULL THEN 'bad_date'
        WHEN {_ORDER_DATE} > {sql.NOW} THEN 'future_date'""",
    "order_items": """WHEN order_id IS NULL OR product_id IS NULL THEN 'null_reference'
        WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
        WHEN unit_price IS NULL OR unit_price <= 0 OR NOT isfinite(unit_price) THEN 'bad_price'""",
    "payments": "WHEN order_id IS NULL THEN 'null_reference'",
}
REJECTED_ROWS_SQL = sql.union_all(
    f"""SELECT '{table}' AS table_name, {key} AS row_id, reason FROM (
            SELECT {key}, CASE WHEN {key} IS NULL THEN 'null_id'
                WHEN row_number() OVER (PARTITION BY {key}) > 1 THEN 'duplicate' END AS reason FROM raw_{table}
            UNION ALL SELECT {key}, CASE {_REJECTION_REASONS[table]} END FROM {_deduplicate_sql(table)}
        ) WHERE reason IS NOT NULL""" for table, key in KEYS.items()
)
