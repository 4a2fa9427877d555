"""Incremental table refreshes and historical reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.dates import timestamp_literal
from orderlake.jobs.publish import publish
from orderlake.jobs.refresh import OrderStore, Refresh
from orderlake.jobs.transform import write_analytics, write_mart
from orderlake.operators.dedup import first_per_key
from orderlake.plans import history, marts, quality, revenue
from orderlake.plans.sales import Sales
from orderlake.queries import sql
from orderlake.queries.cleaning import valid_orders_sql
from orderlake.queries.marts import WITH_LINES, daily_sales_sql, fact_sql, lines_sql
from orderlake.queries.shop import AS_OF, Shop, create_analytics_zone, create_warehouse
from orderlake.queries.warehouse import table_totals_sql
from orderlake.schemas import SALES_TABLES, WAREHOUSE_TABLES
from orderlake.sources.tables import store
from orderlake.workspace import materialize, create_output_folder

# WITH clause prefix that adds the `current_orders` and `current_lines` CTEs, with all updates applied.
WITH_UPDATES = f"""{WITH_LINES},
    current_orders AS (
        SELECT * EXCLUDE (update_id) FROM (FROM clean_orders UNION ALL BY NAME ({valid_orders_sql("order_updates")}))
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC NULLS LAST, update_id DESC) = 1
    ),
    current_lines AS ({lines_sql("current_orders")})
"""


def _split_into_two_batches(updates: DataFrame, cutoff: datetime) -> list[DataFrame]:
    in_first_batch = col("extracted_at") <= timestamp_literal(cutoff)
    return [updates.filter(in_first_batch), updates.filter(~in_first_batch)]


def _get_weekly_update_batches(shop: Shop) -> list[DataFrame]:
    return _split_into_two_batches(
        shop.valid_order_updates(), AS_OF + timedelta(weeks=1)
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders, upsert the first week's updates and then the rest, and return the result."""
    shop = Shop(spark, data_dir)
    order_store = OrderStore(spark, f"{create_output_folder(spark, 'current')}/orders")
    order_store.initialise(shop.clean("orders"))
    for updates in _get_weekly_update_batches(shop):
        order_store.merge(updates)
    return order_store.read()


CURRENT_ORDERS_SQL = f"{WITH_UPDATES} SELECT * FROM current_orders"


def refresh_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, refresh the lines of updated and late-arriving orders, and return the result."""
    shop = Shop(spark, data_dir)
    zone = create_analytics_zone(spark)
    clean_tables = shop.stored_clean_tables(SALES_TABLES)
    zone.table("fact_sales").overwrite(Sales(**clean_tables).fact())
    Refresh(clean_tables.get, zone, ("fact_sales",)).apply_order_updates(
        shop.valid_order_updates()
    )
    return zone.read("fact_sales")


REFRESHED_FACT_SALES_SQL = WITH_UPDATES + fact_sql("current_lines")


def refresh_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily mart, recompute the days affected by updates, and flag those whose totals changed."""
    shop = Shop(spark, data_dir)
    zone = create_analytics_zone(spark)
    clean_tables = shop.stored_clean_tables(SALES_TABLES)
    write_mart(
        "daily_sales", marts.daily_sales(Sales(**clean_tables).order_totals()), zone
    )
    refresh = Refresh(clean_tables.get, zone, ("daily_sales",))
    refresh.apply_order_updates(shop.valid_order_updates())
    return refresh.daily_sales()


REFRESHED_DAILY_SALES_SQL = f"""{WITH_UPDATES}
    SELECT now.*, (now.total_orders, now.total_quantity, now.total_sales)
        IS DISTINCT FROM (earlier.total_orders, earlier.total_quantity, earlier.total_sales) AS restated
    FROM ({daily_sales_sql("current_lines")}) AS now
    LEFT JOIN ({daily_sales_sql("lines")}) AS earlier USING ("year", "month", "day")
"""


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight tables, apply the weekly batches of order updates, and publish the result.

    Return each published table's totals and the number of rows added and removed by the refresh.
    """
    shop = Shop(spark, data_dir)
    zone = create_analytics_zone(spark)
    warehouse = create_warehouse(spark)
    clean_tables = shop.stored_clean_tables(SALES_TABLES)
    write_analytics(Sales(**clean_tables), zone)
    old_digests = materialize(
        quality.compute_row_digests(
            {name: zone.read(name) for name in WAREHOUSE_TABLES}
        ),
        "as_built",
    )
    for updates in _get_weekly_update_batches(shop):
        Refresh(clean_tables.get, zone).apply_order_updates(updates)
    publish(zone, warehouse)
    published = {name: warehouse.table(name) for name in warehouse.table_names()}
    changes = quality.count_changed_rows(
        old_digests, quality.compute_row_digests(published)
    )
    return (
        quality.compute_table_totals(published)
        .join(changes, "table_name", "left")
        .fillna(0, changes.columns[1:])
    )


_UNITS_REVENUE = "sum(quantity), sum(cents)"
_ORDERS_UNITS_REVENUE = f"count(DISTINCT order_id), {_UNITS_REVENUE}"
# Grouping key and measures of each mart, as SQL expressions over the sales lines.
_TABLE_CONTENTS = {
    "daily_sales": f"CAST(order_date AS DATE), {_ORDERS_UNITS_REVENUE}",
    "monthly_sales": f"date_trunc('month', order_date), {_ORDERS_UNITS_REVENUE}",
    "yearly_sales": f"year(order_date), {_ORDERS_UNITS_REVENUE}",
    "customer_sales": f"customer_id, {_ORDERS_UNITS_REVENUE}",
    "product_sales": f"product_id, {_UNITS_REVENUE}",
    "sales_by_country": f"country, {_UNITS_REVENUE}",
    "sales_by_category": f"category, {_UNITS_REVENUE}",
}


def _changed_rows_sql(table: str) -> str:
    old_sql, new_sql = (
        (
            fact_sql(source)
            if table == "fact_sales"
            else f"SELECT {_TABLE_CONTENTS[table]} FROM {source} GROUP BY 1"
        )
        for source in ("lines", "current_lines")
    )
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM ({new_sql} EXCEPT ALL {old_sql})) AS added_rows,
        (SELECT count(*) FROM ({old_sql} EXCEPT ALL {new_sql})) AS removed_rows"""


REFRESHED_TABLE_TOTALS_SQL = f"""{WITH_UPDATES}
    SELECT * FROM ({table_totals_sql("current_lines")})
        JOIN ({sql.union_all(map(_changed_rows_sql, WAREHOUSE_TABLES))}) USING (table_name)
"""


def refresh_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales using each customer's earliest known country, apply later versions, and return the fact table."""
    shop = Shop(spark, data_dir)
    zone = create_analytics_zone(spark)
    mart_names = ("sales_by_country", "customer_sales")
    versions = shop.customer_versions()
    clean_tables = shop.stored_clean_tables(SALES_TABLES)
    first_versions = first_per_key(
        history.get_country_versions(versions),
        ["customer_id"],
        history.COUNTRY_VERSION_COLUMNS,
    )
    first_versions = materialize(first_versions, "first_versions")
    clean_tables["customers"] = materialize(
        history.apply_country_updates(clean_tables["customers"], first_versions),
        "first_homes",
    )
    write_analytics(Sales(**clean_tables), zone, mart_names)
    for batch in _split_into_two_batches(
        versions.join(first_versions, "version_id", "left_anti"),
        AS_OF - timedelta(days=180),
    ):
        Refresh(
            clean_tables.get, zone, ("fact_sales", *mart_names)
        ).apply_customer_versions(batch)
    return zone.read("fact_sales")


MOVED_FACT_SALES_SQL = f"""{WITH_LINES},
    homes AS (
        SELECT customer_id, {sql.normalize_place_name("country")} AS home FROM customer_versions
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC, version_id DESC) = 1
    ),
    moved AS (SELECT * REPLACE (coalesce(home, country) AS country) FROM lines LEFT JOIN homes USING (customer_id))
    {fact_sql("moved")}
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean order age for each status transition in the order updates."""
    shop = Shop(spark, data_dir)
    return history.count_status_transitions(
        shop.clean("orders"), shop.valid_order_updates()
    )


STATUS_TRANSITIONS_SQL = f"""{WITH_LINES},
    seen AS (
        SELECT * FROM ({valid_orders_sql("order_updates")})
        QUALIFY row_number() OVER (PARTITION BY order_id, extracted_at ORDER BY update_id DESC) = 1
    )
    SELECT from_status, to_status, count(*) AS transition_count, avg(age) / 86400e6 AS mean_age_days
    FROM (
        SELECT seen.status AS to_status, epoch_us(extracted_at) - epoch_us(seen.order_date) AS age,
            lag(seen.status, 1, stored.status) OVER (PARTITION BY order_id ORDER BY extracted_at) AS from_status
        FROM seen LEFT JOIN clean_orders AS stored USING (order_id)
    ) WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
"""


def backfill_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly mart, combining archived and current sales."""
    shop = Shop(spark, data_dir)
    monthly_sales = revenue.monthly_sales_with_archive(
        shop.sales().order_totals(), shop.archived_lines()
    )
    return store(
        monthly_sales, f"{create_output_folder(spark, 'analytics')}/monthly_sales"
    )


ALL_TIME_MONTHLY_SALES_SQL = f"""{WITH_LINES}
    SELECT {sql.date_parts("order_date", "year", "month")}, count(DISTINCT order_id) AS total_orders,
        CAST(coalesce(sum(quantity) FILTER (quantity > 0), 0) AS BIGINT) AS total_quantity,
        {sql.total()} AS total_sales, {sql.total(where="archived")} AS archived_sales
    FROM (
        SELECT order_id, order_date, quantity, cents, false AS archived FROM lines
        UNION ALL SELECT order_id, order_date, quantity, cents, true FROM ({sql.ARCHIVED_LINES})
    ) GROUP BY ALL
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's email, country and city."""
    validity_periods = history.customer_history(
        Shop(spark, data_dir).customer_versions()
    )
    return store(
        validity_periods,
        f"{create_output_folder(spark, 'dimensions')}/customer_history",
    )


_CUSTOMER_SNAPSHOTS_SQL = f"""
    SELECT customer_id, extracted_at AS valid_from, lower({sql.trimmed("email")}) AS email,
        {sql.normalize_place_name("country")} AS country, {sql.normalize_place_name("city")} AS city
    FROM customer_versions WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY version_id DESC) = 1
"""
CUSTOMER_HISTORY_SQL = f"""
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
        valid_to IS NULL AS is_current
    FROM (
        SELECT * FROM ({_CUSTOMER_SNAPSHOTS_SQL})
        QUALIFY [email, country, city]
            IS DISTINCT FROM lag([email, country, city]) OVER (PARTITION BY customer_id ORDER BY valid_from)
    )
"""


def sales_by_country_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by customer country at order time, with the amount from customers now in another country."""
    shop = Shop(spark, data_dir)
    return history.sales_by_country_at_order_time(
        shop.sales().order_totals(), shop.customer_versions()
    )


SALES_BY_COUNTRY_AT_ORDER_TIME_SQL = f"""{WITH_LINES}
    SELECT coalesce(home.country, lines.country) AS country, count(DISTINCT order_id) AS total_orders,
        CAST(sum(quantity) AS BIGINT) AS total_quantity, {sql.total()} AS total_sales,
        {sql.total(where="home.country <> lines.country")} AS moved_sales
    FROM lines ASOF LEFT JOIN ({_CUSTOMER_SNAPSHOTS_SQL}) AS home
        ON lines.customer_id = home.customer_id AND lines.order_date >= home.valid_from
    GROUP BY 1
"""
