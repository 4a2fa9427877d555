"""Tests for batch jobs: hand-computed results, reruns, restarts and repeated refreshes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, dayofmonth

from orderlake.jobs import refresh
from orderlake.jobs.new_files import load_new_files
from orderlake.jobs.transform import write_analytics, write_mart, transform
from orderlake.plans import history, marts
from orderlake.plans.sales import Sales
from orderlake.queries import incremental
from orderlake.schemas import FACT_SCHEMA, SALES_TABLES, SOURCE_TABLES, WAREHOUSE_TABLES
from orderlake.sources.zones import AnalyticsZone
from tests.comparison import assert_same_rows, run_sql
from tests.frames import create_dataframe
from tests.stops import stopping_at_move

# Synthetic shop data with intentionally malformed rows.
FILES = {
    "customers": """
        1, Ada ,Stone,ADA@shop.example,Veloria,Giza,2022-01-15
        2,Bo,,,,,2023-01-01
        3,Cy,Reed,,Veloria,Jed,2031-01-01""",
    "products": """
        10,"Lamp, tall",Home,20.00,5
        11,Ball,,8.50,-3
        12,Gift,Home,0,1""",
    "orders": """
        100,1,2024-12-31 23:59:59.9,COMPLETED,UMT
        101,2,2025-01-01 00:00:00.0,cancelled,
        102,1,2025-01-01 10:00:00.0,pending,UMT
        103,3,2025-01-02 10:00:00.0,pending,UMT
        104,1,2025-01-02,pending,UMT""",
    "order_items": """
        1,100,10,2,19.99
        1,100,10,2,19.99
        2,100,10,1,19.99
        3,101,11,3,3.35
        4,102,11,2,5.00
        5,102,12,1,4.00
        6,103,10,1,20.00
        7,104,10,1,20.00
        8,102,10,many,20.00""",
    "payments": "1,100,cash,paid,not set,59.97",
}
EXPECTED_MARTS = {
    "daily_sales": [
        (2024, 12, 31, 1, 3, 59.97, 59.97),
        (2025, 1, 1, 2, 5, 20.05, 10.03),
    ],
    "monthly_sales": [(2024, 12, 1, 3, 59.97), (2025, 1, 2, 5, 20.05)],
    "yearly_sales": [(2024, 1, 3, 59.97), (2025, 2, 5, 20.05)],
    "customer_sales": [
        (1, "Ada Stone", "Veloria", 2, 5, 69.97),
        (2, "Bo", "Unknown", 1, 3, 10.05),
    ],
    "product_sales": [
        (10, "Lamp, tall", "Home", 3, 59.97),
        (11, "Ball", "Uncategorized", 5, 20.05),
    ],
    "sales_by_country": [("Veloria", 69.97, 5), ("Unknown", 10.05, 3)],
    "sales_by_category": [("Home", 59.97, 3), ("Uncategorized", 20.05, 5)],
}


def list_data_files(root: str, table: str = "[!_]*") -> set[Path]:
    return set(Path(root).glob(f"{table}/**/*.parquet"))


def test_merging_order_updates_is_idempotent_and_order_independent(
    spark, shop, awkward_dir, tmp_path
):
    order_store = refresh.OrderStore(spark, str(tmp_path / "orders"))
    order_store.initialise(shop.clean("orders"))
    for remainder in (1, 0, 0):
        order_store.merge(
            shop.valid_order_updates().filter(col("update_id") % 2 == remainder)
        )
    assert_same_rows(
        order_store.read(), run_sql(incremental.CURRENT_ORDERS_SQL, awkward_dir)
    )


def assert_same_tables(actual, expected, table_names) -> None:
    for name in table_names:
        assert_same_rows(actual.read(name), expected.read(name))


@pytest.mark.parametrize(
    "days", [(1, 12), (12, 1)], ids=["in order", "older updates last"]
)
def test_incremental_refresh_matches_full_rebuild_in_any_batch_order(
    spark, shop, tmp_path, days
):
    clean_tables = shop.stored_clean_tables(SALES_TABLES)
    updates_df = shop.valid_order_updates()
    refreshed_zone, rebuilt_zone = (
        AnalyticsZone(spark, str(tmp_path / name)) for name in ("refreshed", "rebuilt")
    )
    write_analytics(Sales(**clean_tables), refreshed_zone)
    job = refresh.Refresh(clean_tables.get, refreshed_zone)
    first_batch_df, second_batch_df = (
        updates_df.filter(dayofmonth("extracted_at") == day) for day in days
    )
    with stopping_at_move(6):
        job.apply_order_updates(first_batch_df)
    job.apply_order_updates(second_batch_df)

    write_analytics(
        Sales(**clean_tables).with_orders(
            history.apply_order_updates(clean_tables["orders"], updates_df)
        ),
        rebuilt_zone,
    )
    assert_same_tables(refreshed_zone, rebuilt_zone, WAREHOUSE_TABLES)


def test_daily_sales_reverted_to_original_totals_are_not_restated(
    spark, shop, awkward_dir, tmp_path
):
    clean_tables = shop.stored_clean_tables(SALES_TABLES)
    zone = AnalyticsZone(spark, str(tmp_path))
    write_mart(
        "daily_sales", marts.daily_sales(Sales(**clean_tables).order_totals()), zone
    )
    job = refresh.Refresh(clean_tables.get, zone, ("daily_sales",))
    # The first batch changes the date of the only 2024 order. The second reverts that change and is then replayed.
    for day in (1, 12, 12):
        job.apply_order_updates(
            shop.valid_order_updates().filter(dayofmonth("extracted_at") == day)
        )
    assert_same_rows(
        job.daily_sales(), run_sql(incremental.REFRESHED_DAILY_SALES_SQL, awkward_dir)
    )


def test_customer_country_updates_reassign_sales_and_ignore_stale_versions(
    spark, shop, tmp_path
):
    clean_tables = shop.stored_clean_tables(SALES_TABLES)
    mart_names = ("sales_by_country", "customer_sales")
    refreshed_zone, rebuilt_zone = (
        AnalyticsZone(spark, str(tmp_path / name)) for name in ("refreshed", "rebuilt")
    )
    write_analytics(Sales(**clean_tables), refreshed_zone, mart_names)
    for batch_filter in ("version_id >= 6", "version_id <= 6"):
        job = refresh.Refresh(
            clean_tables.get, refreshed_zone, ("fact_sales", *mart_names)
        )
        job.apply_customer_versions(shop.customer_versions().filter(batch_filter))

    country_updates_df = create_dataframe(
        spark, [(1, "UMT"), (7, "")], "customer_id long, country string"
    )
    write_analytics(
        Sales(
            **clean_tables
            | {
                "customers": history.apply_country_updates(
                    clean_tables["customers"], country_updates_df
                )
            }
        ),
        rebuilt_zone,
        mart_names,
    )
    assert_same_tables(refreshed_zone, rebuilt_zone, job.tables)
    assert not list(tmp_path.glob("refreshed/fact_sales/country=?eloria"))


def test_fact_rows_change_country_partition_without_source_orders_and_items(
    spark, shop, tmp_path
):
    clean_tables = shop.stored_clean_tables(SALES_TABLES)
    mart_names = ("sales_by_country", "customer_sales")
    refreshed_zone, rebuilt_zone = (
        AnalyticsZone(spark, str(tmp_path / name)) for name in ("refreshed", "rebuilt")
    )
    write_analytics(Sales(**clean_tables), refreshed_zone, mart_names)
    tables_without_orders = clean_tables | {
        name: clean_tables[name].limit(0) for name in ("orders", "order_items")
    }
    job = refresh.Refresh(
        tables_without_orders.get, refreshed_zone, ("fact_sales", *mart_names)
    )
    job.apply_customer_versions(shop.customer_versions())

    country_updates_df = create_dataframe(
        spark, [(1, "UMT"), (7, "")], "customer_id long, country string"
    )
    write_analytics(
        Sales(
            **clean_tables
            | {
                "customers": history.apply_country_updates(
                    clean_tables["customers"], country_updates_df
                )
            }
        ),
        rebuilt_zone,
        mart_names,
    )
    assert_same_tables(refreshed_zone, rebuilt_zone, job.tables)
