"""Customer reports."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import customers, marts
from orderlake.queries import sql
from orderlake.queries.cleaning import WITH_CLEAN_TABLES
from orderlake.queries.marts import CUSTOMER_SALES_SQL, WITH_LINES
from orderlake.queries.shop import AS_OF, Shop
from orderlake.workspace import materialize


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by spending, with their share of total revenue."""
    mart = marts.customer_sales(Shop(spark, data_dir).sales().customer_totals())
    return customers.top_spenders(materialize(mart, "customer_sales"))


TOP_CUSTOMERS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY total_spending DESC, customer_id) AS INTEGER) AS spending_rank,
        * EXCLUDE (total_quantity), total_spending / nullif(sum(total_spending) OVER (), 0) AS revenue_share
    FROM ({CUSTOMER_SALES_SQL}) QUALIFY spending_rank <= 20
"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(
        customers.buying_profiles(
            Shop(spark, data_dir).sales().customer_totals(), AS_OF
        )
    )


_RFM_SORT_ORDERS = {
    "recency": "recency_days DESC",
    "frequency": "total_orders",
    "monetary": "total_spending",
}
_RFM_SCORES_SQL = ", ".join(
    f"CAST(1 + 5 * (rank() OVER (ORDER BY {sort_order}) - 1) // count(*) OVER () AS INTEGER) AS {measure}_score"
    for measure, sort_order in _RFM_SORT_ORDERS.items()
)
CUSTOMER_RFM_SQL = f"""{WITH_LINES}
    SELECT *, {_RFM_SCORES_SQL} FROM (
        SELECT customer_id, CAST(date_diff('day', max(order_date), {sql.NOW}) AS INTEGER) AS recency_days,
            count(DISTINCT order_id) AS total_orders, {sql.total()} AS total_spending
        FROM lines GROUP BY 1
    )
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active customers and revenue for each signup cohort."""
    return customers.cohort_retention(Shop(spark, data_dir).sales())


COHORT_RETENTION_SQL = f"""{WITH_LINES},
    members AS (
        SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
            count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
        FROM clean_customers
    )
    SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since_signup,
        cohort_size, count(DISTINCT customer_id) AS active_customers, {sql.total()} AS total_sales,
        active_customers / cohort_size AS active_share
    FROM lines JOIN members USING (customer_id) GROUP BY 1, 2, 3
"""


def new_and_returning_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly buyers and revenue into new and returning, using the archive as purchase history."""
    shop = Shop(spark, data_dir)
    return customers.new_and_returning(shop.sales().order_totals(), shop.fact_archive())


NEW_AND_RETURNING_SALES_SQL = f"""{WITH_LINES},
    firsts AS (
        SELECT customer_id, date_trunc('month', min(order_date)) AS first_month
        FROM (SELECT customer_id, order_date FROM lines UNION ALL SELECT customer_id, order_date FROM fact_archive)
        GROUP BY 1
    )
    SELECT {sql.date_parts("order_date", "year", "month")},
        count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
        count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_customers,
        {sql.total(where="is_new")} AS new_sales, {sql.total(where="NOT is_new")} AS returning_sales
    FROM (SELECT *, date_trunc('month', order_date) = first_month AS is_new FROM lines JOIN firsts USING (customer_id))
    GROUP BY ALL
"""


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and maximum days between consecutive orders for each repeat customer."""
    return customers.purchase_gaps(Shop(spark, data_dir).clean("orders"))


REPEAT_PURCHASE_GAPS_SQL = f"""{WITH_CLEAN_TABLES}
    SELECT customer_id, count(*) AS total_orders, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
        max(gap) AS max_gap_days, max(order_date) AS last_order_at
    FROM (
        SELECT *, (epoch_us(order_date) - lag(epoch_us(order_date)) OVER timeline) / 86400e6 AS gap FROM clean_orders
        WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_date)
    ) GROUP BY 1 HAVING count(*) > 1
"""


def customers_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid customers missing from the customer mart, with the reason for each."""
    return customers.without_sales(Shop(spark, data_dir).sales())


CUSTOMERS_WITHOUT_SALES_SQL = f"""{WITH_LINES}
    SELECT customer_id, email, country, signup_date, count(order_id) AS clean_order_count,
        CASE WHEN clean_order_count = 0 THEN 'no_orders' ELSE 'no_valid_lines' END AS reason
    FROM clean_customers LEFT JOIN clean_orders USING (customer_id)
    WHERE customer_id NOT IN (SELECT customer_id FROM lines) GROUP BY 1, 2, 3, 4
"""


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate accounts by transitive matches on email or on name and city."""
    return customers.find_duplicate_accounts(Shop(spark, data_dir).clean("customers"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers in the archive per country by month, by year and overall."""
    return customers.estimate_distinct_buyers(
        Shop(spark, data_dir).fact_archive(), AS_OF
    )
