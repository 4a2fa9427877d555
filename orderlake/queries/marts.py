"""Queries for the sales join, the fact table, the overall summary and the seven marts."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import marts
from orderlake.queries import sql
from orderlake.queries.cleaning import WITH_CLEAN_TABLES
from orderlake.queries.shop import Shop, create_analytics_zone

_LINE_COLUMNS = (
    "order_item_id order_id customer_id product_id quantity unit_price order_date status shipping_country "
    "product_name category price stock_quantity first_name last_name email country city signup_date total_amount"
).split()


def lines_sql(orders_table: str) -> str:
    """Build the SQL for the sales lines of the given orders table."""
    return f"""
        SELECT *, {sql.cents("quantity * unit_price")} AS cents, CAST(cents AS DOUBLE) / 100 AS total_amount
        FROM clean_order_items JOIN {orders_table} USING (order_id)
            JOIN clean_products USING (product_id) JOIN clean_customers USING (customer_id)
    """


# WITH clause prefix that defines CTEs for the clean tables and their sales `lines`.
WITH_LINES = f"{WITH_CLEAN_TABLES}, lines AS ({lines_sql('clean_orders')})"


def _write_and_read_mart(name: str, df: DataFrame) -> DataFrame:
    """Write a mart and read it back sorted."""
    return marts.sort_mart(
        name, create_analytics_zone(df.sparkSession).table(name).overwrite(df).read()
    )


def sales_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean items to their clean order, product and customer, and add the line amount."""
    return Shop(spark, data_dir).sales().priced_lines().select(*_LINE_COLUMNS)


SALES_JOIN_SQL = f"{WITH_LINES} SELECT {', '.join(_LINE_COLUMNS)} FROM lines"


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by customer country, and read it back."""
    fact = Shop(spark, data_dir).sales().fact()
    return create_analytics_zone(spark).table("fact_sales").overwrite(fact).read()


def fact_sql(lines_table: str) -> str:
    return f"""
        SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, total_amount, category, status,
            nullif(country, '') AS country
        FROM {lines_table}
    """


FACT_SALES_SQL = WITH_LINES + fact_sql("lines")


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with total revenue, units, orders, buyers and average order value."""
    return marts.sales_summary(Shop(spark, data_dir).sales().customer_totals())


_UNITS = "CAST(sum(quantity) AS BIGINT)"
_ORDERS = "count(DISTINCT order_id)"
_AVERAGE_ORDER_VALUE = (
    f"CAST((2 * sum(cents) + {_ORDERS}) // nullif(2 * {_ORDERS}, 0) AS DOUBLE) / 100"
)
_PERIOD_MEASURES = f"{_ORDERS} AS total_orders, {_UNITS} AS total_quantity, {sql.total()} AS total_sales"

SALES_SUMMARY_SQL = f"""{WITH_LINES}
    SELECT CAST(sum(cents) AS DOUBLE) / 100 AS total_sales, {_UNITS} AS total_quantity_sold,
        {_ORDERS} AS number_of_orders, count(DISTINCT customer_id) AS number_of_customers,
        {_AVERAGE_ORDER_VALUE} AS average_order_value
    FROM lines
"""


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of orders, units, revenue and average order value per day."""
    return _write_and_read_mart(
        "daily_sales", marts.daily_sales(Shop(spark, data_dir).sales().order_totals())
    )


def daily_sales_sql(lines_table: str) -> str:
    return f"""
        SELECT {sql.date_parts("order_date", "year", "month", "day")}, {_PERIOD_MEASURES},
            {_AVERAGE_ORDER_VALUE} AS average_order_value
        FROM {lines_table} GROUP BY ALL ORDER BY 1, 2, 3
    """


DAILY_SALES_SQL = WITH_LINES + daily_sales_sql("lines")


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of orders, units and revenue per month."""
    return _write_and_read_mart(
        "monthly_sales",
        marts.monthly_sales(Shop(spark, data_dir).sales().order_totals()),
    )


MONTHLY_SALES_SQL = f"""{WITH_LINES}
    SELECT {sql.date_parts("order_date", "year", "month")}, {_PERIOD_MEASURES} FROM lines GROUP BY ALL ORDER BY 1, 2
"""


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of orders, units and revenue per year."""
    return _write_and_read_mart(
        "yearly_sales", marts.yearly_sales(Shop(spark, data_dir).sales().order_totals())
    )


YEARLY_SALES_SQL = f"""{WITH_LINES}
    SELECT {sql.date_parts("order_date", "year")}, {_PERIOD_MEASURES} FROM lines GROUP BY ALL ORDER BY 1
"""


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of orders, units and spending per customer."""
    return _write_and_read_mart(
        "customer_sales",
        marts.customer_sales(Shop(spark, data_dir).sales().customer_totals()),
    )


CUSTOMER_SALES_SQL = f"""{WITH_LINES}
    SELECT customer_id, concat_ws(' ', first_name, last_name) AS customer_name, country, {_ORDERS} AS total_orders,
        {_UNITS} AS total_quantity, {sql.total()} AS total_spending
    FROM lines GROUP BY ALL ORDER BY total_spending DESC, customer_id
"""


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of units and revenue per product."""
    return _write_and_read_mart(
        "product_sales",
        marts.product_sales(Shop(spark, data_dir).sales().product_totals()),
    )


PRODUCT_SALES_SQL = f"""{WITH_LINES}
    SELECT product_id, product_name, category, {_UNITS} AS total_quantity, {sql.total()} AS total_sales
    FROM lines GROUP BY ALL ORDER BY total_sales DESC, product_id
"""


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of revenue and units per customer country."""
    return _write_and_read_mart(
        "sales_by_country",
        marts.sales_by_country(Shop(spark, data_dir).sales().customer_totals()),
    )


SALES_BY_COUNTRY_SQL = f"""{WITH_LINES}
    SELECT country, {sql.total()} AS total_sales, {_UNITS} AS total_quantity
    FROM lines GROUP BY ALL ORDER BY total_sales DESC, country
"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of revenue and units per product category."""
    return _write_and_read_mart(
        "sales_by_category",
        marts.sales_by_category(Shop(spark, data_dir).sales().product_totals()),
    )


SALES_BY_CATEGORY_SQL = f"""{WITH_LINES}
    SELECT category, {sql.total()} AS total_sales, {_UNITS} AS total_quantity
    FROM lines GROUP BY ALL ORDER BY total_sales DESC, category
"""
