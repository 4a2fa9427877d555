"""Revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import revenue
from orderlake.queries import sql
from orderlake.queries.marts import WITH_LINES
from orderlake.queries.shop import Shop


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with a seven-day moving average, year-to-date total and running total."""
    return revenue.compute_daily_trend(Shop(spark, data_dir).sales().order_totals())


DAILY_REVENUE_TREND_SQL = f"""{WITH_LINES},
    sold AS (SELECT CAST(order_date AS DATE) AS sales_date, sum(cents) AS cents FROM lines GROUP BY 1),
    days AS (
        SELECT CAST(unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY)) AS DATE) AS sales_date
        FROM sold
    )
    SELECT sales_date, cents / 100 AS total_sales,
        avg(cents) OVER (ORDER BY sales_date ROWS 6 PRECEDING) / 100 AS average_7_days,
        sum(cents) OVER (PARTITION BY year(sales_date) ORDER BY sales_date) / 100 AS year_to_date_sales,
        sum(cents) OVER (ORDER BY sales_date) / 100 AS running_sales
    FROM (SELECT sales_date, coalesce(cents, 0) AS cents FROM days LEFT JOIN sold USING (sales_date))
"""


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down reported monthly revenue by order status: completed, shipped, pending, cancelled or other."""
    return revenue.compute_status_mix(Shop(spark, data_dir).sales().order_totals())


_STATUS_SALES = ", ".join(
    sql.total(where=f"status = '{status}'") + f" AS {status}_sales"
    for status in revenue.ORDER_STATUSES
)
ORDER_STATUS_MIX_SQL = f"""{WITH_LINES}
    SELECT {sql.date_parts("order_date", "year", "month")}, {_STATUS_SALES},
        {sql.total(where=f"status NOT IN {revenue.ORDER_STATUSES}")} AS other_sales,
        count(DISTINCT order_id) FILTER (status = 'cancelled') / count(DISTINCT order_id) AS cancellation_rate
    FROM lines GROUP BY ALL
"""


def cross_border_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by customer country and shipping country."""
    return revenue.compute_cross_border_flows(
        Shop(spark, data_dir).sales().order_totals()
    )


CROSS_BORDER_SALES_SQL = f"""{WITH_LINES}
    SELECT country, trim(shipping_country, ' ') AS shipping_country, count(DISTINCT order_id) AS total_orders,
        {sql.total()} AS total_sales,
        sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY country), 0) AS country_share
    FROM lines GROUP BY 1, 2
"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per country, since the mean alone does not show the distribution."""
    return revenue.estimate_order_value_quantiles(
        Shop(spark, data_dir).sales().order_totals()
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived lines, orders and revenue by country, category and status, with all subtotals."""
    return revenue.build_sales_cube(Shop(spark, data_dir).archived_lines())


SALES_CUBE_SQL = f"""
    SELECT CAST(grouping(country, category, status) AS INTEGER) AS grouping_level, country, category, status,
        count(*) AS line_count, count(DISTINCT order_id) AS total_orders, {sql.total()} AS total_sales
    FROM ({sql.ARCHIVED_LINES}) GROUP BY CUBE (country, category, status) HAVING count(*) > 0
"""


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in archived revenue for each category."""
    return revenue.compute_category_growth(Shop(spark, data_dir).archived_lines())


CATEGORY_GROWTH_SQL = f"""
    WITH months AS (
        SELECT category, date_trunc('month', order_date) AS start, sum(cents) AS cents
        FROM ({sql.ARCHIVED_LINES}) GROUP BY ALL
    )
    SELECT now.category, {sql.date_parts("now.start", "year", "month")}, now.cents / 100 AS total_sales,
        m.cents / 100 AS previous_month_sales, y.cents / 100 AS previous_year_sales,
        (now.cents - m.cents) / m.cents AS month_growth, (now.cents - y.cents) / y.cents AS year_growth
    FROM months AS now
    LEFT JOIN months AS m ON m.category IS NOT DISTINCT FROM now.category AND m.start = now.start - INTERVAL 1 MONTH
    LEFT JOIN months AS y ON y.category IS NOT DISTINCT FROM now.category AND y.start = now.start - INTERVAL 1 YEAR
"""
