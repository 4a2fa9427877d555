"""Product reports and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import products
from orderlake.plans.baskets import Baskets
from orderlake.queries import sql
from orderlake.queries.marts import WITH_LINES
from orderlake.queries.shop import AS_OF, Shop


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each customer country and category."""
    return products.get_best_sellers(Shop(spark, data_dir).sales())


TOP_PRODUCTS_PER_MARKET_SQL = f"""{WITH_LINES}
    SELECT country, category,
        CAST(row_number() OVER (PARTITION BY country, category ORDER BY sum(cents) DESC, product_id) AS INTEGER)
            AS sales_rank,
        product_id, product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity, {sql.total()} AS total_sales
    FROM lines GROUP BY country, category, product_id, product_name QUALIFY sales_rank <= 3
"""


def discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discounts relative to list price for each category."""
    return products.summarize_discounts(Shop(spark, data_dir).sales().lines())


DISCOUNT_BY_CATEGORY_SQL = f"""{WITH_LINES}
    SELECT category, count(*) AS line_count, count(*) FILTER (unit_price < price) AS discounted_lines,
        count(*) FILTER (unit_price > price) AS marked_up_lines, {sql.total("list_cents")} AS list_value,
        {sql.total()} AS total_sales, sum(list_cents - cents) / nullif(sum(list_cents), 0) AS discount_rate
    FROM (SELECT *, {sql.cents("quantity * price")} AS list_cents FROM lines) GROUP BY category
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return products.compute_price_elasticity(Shop(spark, data_dir).sales().lines())


PRICE_ELASTICITY_SQL = f"""{WITH_LINES}
    SELECT category, count(*) AS line_count,
        CASE WHEN stddev_pop(x) >= 0.000001 THEN regr_slope(y, x) END AS elasticity,
        CASE WHEN stddev_pop(x) >= 0.000001 THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN stddev_pop(x) >= 0.000001 AND min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
    FROM (SELECT category, ln(unit_price / price) AS x, ln(quantity) AS y FROM lines) GROUP BY category
"""


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per product, based on the last 90 days of sales."""
    return products.compute_stock_cover(Shop(spark, data_dir).sales(), AS_OF)


STOCK_COVER_SQL = f"""{WITH_LINES}
    SELECT product_id, p.category, p.stock_quantity,
        CAST(coalesce(sum(quantity) FILTER (order_date > {sql.NOW} - INTERVAL 90 DAY), 0) AS BIGINT) AS recent_quantity,
        max(order_date) AS last_sold_at,
        CAST(p.stock_quantity AS BIGINT) * 90 / nullif(recent_quantity, 0) AS days_of_cover
    FROM clean_products AS p LEFT JOIN lines USING (product_id) GROUP BY 1, 2, 3
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes, with cutoffs at 80% and 95% of cumulative revenue."""
    return products.assign_abc_classes(Shop(spark, data_dir).sales().product_totals())


PRODUCT_ABC_CLASSES_SQL = f"""{WITH_LINES}
    SELECT product_id, cents / 100 AS total_sales, sales_rank, so_far / nullif(overall, 0) AS cumulative_share,
        CASE WHEN (so_far - cents) * 100 < overall * 80 THEN 'A' WHEN (so_far - cents) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class
    FROM (
        SELECT *, row_number() OVER best AS sales_rank, sum(cents) OVER best AS so_far, sum(cents) OVER () AS overall
        FROM (SELECT product_id, sum(cents) AS cents FROM lines GROUP BY 1)
        WINDOW best AS (ORDER BY cents DESC, product_id)
    )
"""


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.from_lines(Shop(spark, data_dir).sales().lines())


_WITH_BASKETS = (
    f"{WITH_LINES}, baskets AS (SELECT DISTINCT order_id, product_id FROM lines)"
)
_BASKET_COUNT = "(SELECT count(DISTINCT order_id) FROM baskets)"


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with confidence and lift."""
    return _load_baskets(spark, data_dir).pairs()


BASKET_PAIRS_SQL = f"""{_WITH_BASKETS},
    counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM baskets)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b,
        count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
        count(*) * {_BASKET_COUNT} / (a.orders * b.orders) AS lift
    FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: frequent itemsets of two to four products that appear in at least ten orders."""
    return _load_baskets(spark, data_dir).bundles()


_ITEMSET_CTES = ", ".join(f"""sets_{size} AS (
        SELECT order_id, list_append(ids, product_id) AS ids FROM sets_{size - 1} JOIN baskets USING (order_id)
        WHERE product_id > ids[-1] QUALIFY count(*) OVER (PARTITION BY sets_{size - 1}.ids, product_id) >= 10
    )""" for size in (2, 3, 4))
FREQUENT_PRODUCT_SETS_SQL = f"""{_WITH_BASKETS},
    sets_1 AS (SELECT order_id, [product_id] AS ids FROM baskets), {_ITEMSET_CTES}
    SELECT array_to_string(ids, ',') AS product_ids, CAST(len(ids) AS INTEGER) AS set_size, count(*) AS order_count,
        count(*) / {_BASKET_COUNT} AS support
    FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY ids
"""


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sold product's PageRank in the co-purchase graph to find anchor products for cross-selling."""
    return _load_baskets(spark, data_dir).centrality()
