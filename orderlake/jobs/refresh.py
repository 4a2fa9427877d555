"""Incrementally refresh the stored fact table and marts, one batch at a time.

Each batch is reduced to a set of affected orders. Their lines are recomputed and replace the old lines
in the fact files that contain them, and the delta between the old and new lines is applied to each mart.
When only the country changes, lines are read from the fact table instead of repeating the joins.
All changes are committed atomically with the batch's own state, so a batch that is retried after an
interruption, or delivered twice, is applied exactly once.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from orderlake.concurrency import run_for_each, run_concurrently
from orderlake.jobs.transform import build_marts
from orderlake.operators.joins import IdSet, lookup_join
from orderlake.plans import history, marts
from orderlake.plans.history import COUNTRY_VERSION_COLUMNS, UPDATE_VERSION_COLUMNS
from orderlake.plans.sales import Sales
from orderlake.schemas import (
    CLEAN_SCHEMAS,
    FLAG,
    LONG,
    TEXT,
    TIME,
    WAREHOUSE_TABLES,
    build_schema,
    get_column_types,
)
from orderlake.sources.journal import JournalEntry
from orderlake.sources.tables import ParquetTable
from orderlake.sources.zones import AnalyticsZone
from orderlake.workspace import materialize

VERSIONED_ORDERS_SCHEMA = build_schema(
    **get_column_types(CLEAN_SCHEMAS["orders"]), extracted_at=TIME, update_id=LONG
)
VERSIONED_COUNTRIES_SCHEMA = build_schema(
    customer_id=LONG, country=TEXT, extracted_at=TIME, version_id=LONG
)
RESTATED_DAILY_SALES_SCHEMA = build_schema(
    **get_column_types(WAREHOUSE_TABLES["daily_sales"].schema), restated=FLAG
)


class OrderStore:
    """Stores the current version of every order, clustered by id so that a merge rewrites few files.

    Each row records the version of its source update, so stale updates that arrive out of order are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = ParquetTable(
            spark, path, VERSIONED_ORDERS_SCHEMA, cluster_by="order_id"
        )

    def initialise(self, clean_orders: DataFrame) -> None:
        self._table.overwrite(
            clean_orders.withColumns(
                {name: lit(None) for name in UPDATE_VERSION_COLUMNS}
            )
        )

    def merge(self, updates: DataFrame) -> None:
        with self._table.changing() as txn:
            self._table.upsert(txn, updates, "order_id", UPDATE_VERSION_COLUMNS)

    def read(self) -> DataFrame:
        """Return the orders with the `extracted_at` of their latest update, which is null if never updated."""
        return self._table.read().drop("update_id")


@dataclass(frozen=True)
class Refresh:
    """Incrementally refreshes the given `tables` of a zone. `loaded` reads the clean tables they were built from.

    The latest update applied for each key is stored alongside the first table and discarded when it is rebuilt.
    """

    loaded: Callable[[str], DataFrame]
    zone: AnalyticsZone
    tables: tuple[str, ...] = tuple(WAREHOUSE_TABLES)

    def apply_order_updates(self, updates: DataFrame) -> None:
        """Apply one batch of `history.valid_order_updates`. Batches may overlap and arrive out of order."""
        with self.changing() as txn:
            before = self.with_updates(Sales.from_tables(self.loaded))
            upserted = self._updated_orders().upsert(
                txn, updates, "order_id", UPDATE_VERSION_COLUMNS
            )
            after = before.with_orders(upserted.select(*before.orders.columns))
            self.restate(txn, upserted.select("order_id"), before, after)

    def apply_customer_versions(self, versions: DataFrame) -> None:
        """Reattribute the sales of customers whose latest version, across all batches, has a different country."""
        with self.changing() as txn:
            before = self.with_updates(Sales.from_tables(self.loaded))
            country_versions = history.get_country_versions(versions)
            upserted = self._updated_countries().upsert(
                txn, country_versions, "customer_id", COUNTRY_VERSION_COLUMNS
            )
            country_changes = upserted.join(
                before.customers, ["customer_id", "country"], "left_anti"
            )
            if "fact_sales" in self.tables:
                self._move_lines(
                    txn,
                    materialize(
                        country_changes.select("customer_id", "country"), "new_homes"
                    ),
                    before,
                )
                return
            orders = materialize(
                lookup_join(before.orders, country_changes, "customer_id", "left_semi"),
                "moved_orders",
            )
            before = before.with_orders(orders)
            after = replace(
                before,
                customers=history.apply_country_updates(before.customers, upserted),
            )
            self.restate(txn, orders.select("order_id"), before, after)

    def daily_sales(self) -> DataFrame:
        """Return the daily mart with a `restated` flag for days added or changed since the last full build."""
        return self._table("daily_sales").read().fillna({"restated": False})

    def changing(self) -> AbstractContextManager[JournalEntry]:
        return self.zone.table(self.tables[0]).changing()

    def with_updates(self, sales: Sales) -> Sales:
        """Return the clean tables merged with all updates applied so far."""
        updated_orders = self._updated_orders().read().select(*sales.orders.columns)
        orders = sales.orders.join(updated_orders, "order_id", "left_anti").unionByName(
            updated_orders
        )
        customers = history.apply_country_updates(
            sales.customers, self._updated_countries().read()
        )
        return replace(sales, orders=orders, customers=customers)

    def restate(
        self, txn: JournalEntry, order_ids: DataFrame, before: Sales, after: Sales
    ) -> None:
        """Update order lines from the `before` to the `after` state. `order_ids` must be distinct and materialised."""
        spark, ids = self.zone.spark, IdSet(order_ids)

        def build_affected_lines(sales: Sales) -> DataFrame:
            orders = materialize(ids.within(sales.orders), "affected_orders")
            affected_sales = replace(sales, order_items=ids.within(sales.order_items))
            return materialize(
                affected_sales.of_orders(orders).fact(), "affected_lines"
            )

        if "fact_sales" in self.tables:
            fact = self._table("fact_sales")
            (old_lines, files), new_lines = run_concurrently(
                spark, lambda: fact.rows_with(ids), lambda: build_affected_lines(after)
            )
            fact_writes = [lambda: fact.replace_ids(txn, ids, new_lines, files)]
        else:
            old_lines, new_lines = run_concurrently(
                spark,
                lambda: build_affected_lines(before),
                lambda: build_affected_lines(after),
            )
            fact_writes = []
        run_concurrently(
            spark,
            *fact_writes,
            lambda: self._adjust_marts(txn, old_lines, before, new_lines, after)
        )

    def _move_lines(
        self, txn: JournalEntry, country_changes: DataFrame, sales: Sales
    ) -> None:
        """Apply `country_changes` to the stored fact lines and the marts, without reading orders or order items."""
        fact = self._table("fact_sales")
        ids = IdSet(country_changes.select("customer_id"))
        old_lines, files = fact.rows_with(ids)
        new_lines = lookup_join(
            old_lines.drop("country"), country_changes, "customer_id"
        )
        affected_sales = replace(sales, customers=ids.within(sales.customers))
        run_concurrently(
            self.zone.spark,
            lambda: fact.replace_ids(txn, ids, new_lines, files),
            lambda: self._adjust_marts(
                txn, old_lines, affected_sales, new_lines, affected_sales
            ),
        )

    def _adjust_marts(
        self,
        txn: JournalEntry,
        old_lines: DataFrame,
        before: Sales,
        new_lines: DataFrame,
        after: Sales,
    ) -> None:
        """Subtract `old_lines` from the marts and add `new_lines`. Both must contain complete orders."""
        spark = self.zone.spark
        mart_names = [name for name in self.tables if name != "fact_sales"]
        removed, added = run_concurrently(
            spark,
            lambda: build_marts(old_lines, before, mart_names),
            lambda: build_marts(new_lines, after, mart_names),
        )

        def update_mart(name: str) -> None:
            table = self._table(name)
            mart_df = marts.apply_mart_delta(
                name, self.zone.read(name), removed[name], added[name]
            )
            mart_df = (
                self._flag_restated(txn, mart_df) if name == "daily_sales" else mart_df
            )
            table.rewrite(txn, marts.sort_mart(name, mart_df))

        run_for_each(spark, update_mart, mart_names)

    def _flag_restated(self, txn: JournalEntry, daily_df: DataFrame) -> DataFrame:
        mart = self.zone.table("daily_sales")
        baseline_table = mart.companion("as_built", mart.schema)
        baseline_df = baseline_table.read()
        if not baseline_df.inputFiles():
            baseline_df = mart.read()
            baseline_table.rewrite(txn, baseline_df)
        metrics = struct("total_orders", "total_quantity", "total_sales")
        joined_df = daily_df.join(
            baseline_df.select(*marts.DAY_COLUMNS, metrics.alias("as_built")),
            list(marts.DAY_COLUMNS),
            "left",
        )
        return joined_df.withColumn("restated", ~metrics.eqNullSafe(col("as_built")))

    def _table(self, name: str) -> ParquetTable:
        table = self.zone.table(name).created()
        return (
            replace(table, schema=RESTATED_DAILY_SALES_SCHEMA)
            if name == "daily_sales"
            else table
        )

    def _updated_orders(self) -> ParquetTable:
        return self.zone.table(self.tables[0]).companion(
            "orders", VERSIONED_ORDERS_SCHEMA, "order_id"
        )

    def _updated_countries(self) -> ParquetTable:
        return self.zone.table(self.tables[0]).companion(
            "countries", VERSIONED_COUNTRIES_SCHEMA, "customer_id"
        )
