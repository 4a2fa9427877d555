"""Data quality checks for the source tables and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs.quarantine import quarantine_violating_rows
from orderlake.jobs.validate import check_warehouse, validate
from orderlake.plans import history, marts, quality
from orderlake.queries import sql
from orderlake.queries.incremental import WITH_UPDATES
from orderlake.queries.marts import WITH_LINES
from orderlake.queries.shop import AS_OF, Shop, create_analytics_zone
from orderlake.queries.warehouse import WAREHOUSE_ROWS, build_and_publish_warehouse
from orderlake.schemas import SOURCE_TABLES
from orderlake.workspace import create_output_folder


def validate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the five raw tables and the number of orders with no matching customer."""
    return quality.run_source_checks(Shop(spark, data_dir).raw_tables())


_ROW_COUNTS = [
    f"SELECT '{name}_rows' AS check_name, count(*) AS observed FROM raw_{name}"
    for name in SOURCE_TABLES
]
SOURCE_CHECKS_SQL = f"""
    {sql.union_all(_ROW_COUNTS)}
    UNION ALL SELECT 'orphan_orders', count(*) FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
"""


def check_fact_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived fact rows with null keys, non-positive values, mismatched totals or future dates."""
    return quality.count_rule_violations(Shop(spark, data_dir).fact_archive(), AS_OF)


_VIOLATIONS = {
    "null_order_id": "order_id IS NULL",
    "null_customer_id": "customer_id IS NULL",
    "null_product_id": "product_id IS NULL",
    "null_order_date": "order_date IS NULL",
    "bad_quantity": "quantity <= 0",
    "bad_unit_price": "unit_price <= 0",
    "bad_total": "total_amount <= 0",
    "mismatched_totals": "NOT abs(total_amount - quantity * unit_price) <= 0.01",
    "future_dates": f"order_date > {sql.NOW}",
}
_VIOLATION_COUNTS = {
    rule: f"count(*) FILTER ({predicate})" for rule, predicate in _VIOLATIONS.items()
}
RULE_VIOLATIONS_SQL = f"""
    SELECT count(*) AS row_count, {", ".join(f"{count} AS {rule}" for rule, count in _VIOLATION_COUNTS.items())}
    FROM fact_archive
"""


def quarantine_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return archived fact rows that violate a rule, so they can be repaired."""
    archive_df = Shop(spark, data_dir).fact_archive()
    return quarantine_violating_rows(
        archive_df, f"{create_output_folder(spark, 'quarantine')}/fact_sales", AS_OF
    )


_BROKEN_RULES = ", ".join(
    f"CASE WHEN {predicate} THEN '{rule}' END"
    for rule, predicate in _VIOLATIONS.items()
)
VIOLATING_ROWS_SQL = f"""
    SELECT *, concat_ws(',', {_BROKEN_RULES}) AS broken_rules FROM fact_archive WHERE broken_rules <> ''
"""


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most duplicated (order_id, product_id) keys in the archived fact table."""
    return quality.get_top_duplicates(
        quality.find_duplicate_keys(Shop(spark, data_dir).fact_archive())
    )


TOP_DUPLICATE_PAIRS_SQL = """
    SELECT order_id, product_id, count(*) AS dup_count FROM fact_archive GROUP BY ALL HAVING dup_count > 1
    ORDER BY dup_count DESC, order_id NULLS LAST, product_id NULLS LAST LIMIT 20
"""


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse and check row counts, fact rules, revenue totals and duplicate keys."""
    warehouse = build_and_publish_warehouse(
        Shop(spark, data_dir), quality.RECONCILED_MARTS
    )
    return check_warehouse(warehouse, create_analytics_zone(spark), AS_OF)


_WAREHOUSE_MEASURES = {
    **{f"{table}_rows": WAREHOUSE_ROWS[table] for table in quality.CHECKED_TABLES},
    **{f"{table}_total": sql.total() for table in quality.CHECKED_TABLES},
    **_VIOLATION_COUNTS,
    "duplicate_pairs": "count(*) FILTER (occurrence = 2)",
}
WAREHOUSE_CHECKS_SQL = f"""{WITH_LINES},
    measures AS (
        SELECT [{", ".join(f"CAST({measure} AS DOUBLE)" for measure in _WAREHOUSE_MEASURES.values())}] AS figures
        FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id) AS occurrence FROM lines)
    )
    SELECT unnest({list(_WAREHOUSE_MEASURES)}) AS check_name, unnest(figures) AS observed FROM measures
"""


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source and warehouse checks, then save and return a report with the status of each check."""
    shop = Shop(spark, data_dir)
    zone = create_analytics_zone(spark)
    return validate(
        shop.raw_tables(),
        build_and_publish_warehouse(shop, quality.RECONCILED_MARTS),
        zone,
        AS_OF,
    )


VALIDATION_REPORT_SQL = f"""
    WITH checks AS (
        SELECT 'source' AS layer, * FROM ({SOURCE_CHECKS_SQL})
        UNION ALL SELECT 'warehouse', * FROM ({WAREHOUSE_CHECKS_SQL})
    )
    SELECT *, CASE WHEN expected IS NULL THEN 'info' WHEN abs(observed - expected) <= 0.01 THEN 'pass'
        ELSE 'fail' END AS status
    FROM (
        SELECT *, CASE
            WHEN check_name LIKE '%_rows' OR check_name IN ('fact_sales_total', 'duplicate_pairs') THEN NULL
            WHEN check_name LIKE '%_sales_total'
                THEN (SELECT observed FROM checks WHERE check_name = 'fact_sales_total')
            ELSE 0 END AS expected
        FROM checks
    )
"""


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stale marts built from the raw tables against a fact table with the order updates applied."""
    shop = Shop(spark, data_dir)
    base_sales = shop.stored_sales()
    updated_sales = base_sales.with_orders(
        history.apply_order_updates(base_sales.orders, shop.valid_order_updates())
    )
    stale_marts = {
        "daily_sales": marts.daily_sales(base_sales.order_totals()),
        "customer_sales": marts.customer_sales(base_sales.customer_totals()),
        "product_sales": marts.product_sales(base_sales.product_totals()),
    }
    return quality.reconcile_marts(updated_sales.fact(), stale_marts)


_MART_KEYS = {
    "daily_sales": "CAST(order_date AS DATE)",
    "customer_sales": "customer_id",
    "product_sales": "product_id",
}
_MART_COMPARISONS_SQL = sql.union_all(
    f"""SELECT '{mart}' AS mart_name, {sql.total("fact")} AS fact_total, {sql.total("mart")} AS mart_total,
            {sql.total("fact - mart")} AS difference, count(*) FILTER (fact <> mart) AS differing_keys
        FROM (SELECT sum(fact) AS fact, sum(mart) AS mart FROM sides GROUP BY {key})"""
    for mart, key in _MART_KEYS.items()
)
MART_RECONCILIATION_SQL = f"""{WITH_UPDATES},
    sides AS (
        SELECT order_date, customer_id, product_id, cents AS fact, 0 AS mart FROM current_lines
        UNION ALL SELECT order_date, customer_id, product_id, 0, cents FROM lines
    )
    SELECT *, CASE WHEN differing_keys = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({_MART_COMPARISONS_SQL})
"""
