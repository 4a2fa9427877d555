"""Reports on data quality issues in the raw tables and their impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from orderlake.concurrency import run_for_each
from orderlake.operators.reshape import union_labelled
from orderlake.plans import diagnostics, quality
from orderlake.queries import sql
from orderlake.queries.cleaning import WITH_CLEAN_TABLES
from orderlake.queries.shop import AS_OF, SEED, Shop
from orderlake.schemas import FOREIGN_KEYS, KEYS, RAW_SCHEMAS, SALES_TABLES, TEXT


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned values of all four foreign keys, with a row count for each."""
    return quality.find_orphan_references(Shop(spark, data_dir).raw_tables())


ORPHAN_REFERENCES_SQL = sql.union_all(
    f"""SELECT '{table}.{KEYS[parent]}' AS reference_name, {KEYS[parent]} AS missing_id, count(*) AS row_count
        FROM raw_{table} ANTI JOIN raw_{parent} USING ({KEYS[parent]}) GROUP BY ALL"""
    for table, parent in FOREIGN_KEYS
)


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the valid items and revenue kept or dropped by the sales join, by reason."""
    shop = Shop(spark, data_dir)
    return diagnostics.summarize_join_losses(
        shop.clean("order_items"), shop.raw_tables(SALES_TABLES), AS_OF
    )


_JOIN_LOSS_CASES = " ".join(
    f"""WHEN {entity}_id NOT IN (SELECT {entity}_id FROM {layer}_{entity}s WHERE {entity}_id IS NOT NULL)
        THEN '{entity}_{reason}'"""
    for entity in ("order", "product", "customer")
    for layer, reason in (("raw", "missing"), ("clean", "rejected"))
)
JOIN_LOSSES_SQL = f"""{WITH_CLEAN_TABLES}
    SELECT outcome, count(*) AS item_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
        {sql.total(sql.cents("quantity * unit_price"))} AS total_amount
    FROM (
        SELECT *, CASE {_JOIN_LOSS_CASES} ELSE 'kept' END AS outcome
        FROM clean_order_items LEFT JOIN clean_orders USING (order_id)
    ) GROUP BY outcome
"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs with conflicting raw rows, where deduplication loses information."""
    raw_tables = Shop(spark, data_dir).raw_tables()
    conflicts = run_for_each(
        spark,
        lambda name: diagnostics.find_conflicting_duplicates(raw_tables[name]),
        raw_tables,
    )
    return union_labelled(conflicts, "table_name")


def _conflicts_sql(table: str) -> str:
    key, *value_columns = RAW_SCHEMAS[table].names
    conflict_cases = ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in value_columns
    )
    return f"""
        SELECT '{table}' AS table_name, {key} AS row_id, count(*) AS row_count,
            count(DISTINCT ({", ".join(value_columns)})) AS version_count, concat_ws(',', {conflict_cases}) AS differing_columns
        FROM raw_{table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING version_count > 1
    """


CONFLICTING_DUPLICATES_SQL = sql.union_all(map(_conflicts_sql, RAW_SCHEMAS))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: counts of null, distinct, blank and padded values, and maximum length."""
    return diagnostics.profile_columns(Shop(spark, data_dir).raw_tables())


def _profile_sql(table: str, column: StructField) -> str:
    name = column.name
    text_measures = f"""
        count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
        count(*) FILTER (trim({name}, ' ') NOT IN ('', {name})) AS padded_count,
        CAST(max(length({name})) AS INTEGER) AS max_length"""
    return f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
            {text_measures if column.dataType == TEXT else ""}
        FROM raw_{table}
    """


COLUMN_PROFILE_SQL = sql.union_all(
    _profile_sql(table, column)
    for table, schema in RAW_SCHEMAS.items()
    for column in schema
)


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in at least 0.2% of raw item rows, with counts estimated by a sketch."""
    return diagnostics.find_frequent_products(Shop(spark, data_dir).raw("order_items"))


def audit_sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 2% stratified sample of clean orders, with roughly 50 or more per status."""
    return diagnostics.sample_orders_by_status(
        Shop(spark, data_dir).clean("orders"), SEED
    )
