"""Incremental maintenance of the daily sales mart from a stream of order items."""

from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, stack, struct, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlake.functions.money import line_cents
from orderlake.functions.text import or_default
from orderlake.operators.dedup import deduplicate_by_key
from orderlake.operators.joins import lookup_join
from orderlake.plans import cleaning, marts
from orderlake.plans.sales import additive_measures
from orderlake.schemas import (
    DATE,
    INT,
    LONG,
    NUMBER,
    RAW_SCHEMAS,
    WAREHOUSE_TABLES,
    build_schema,
    get_column_types,
)
from orderlake.sources.tables import ParquetTable
from orderlake.streaming.batch_log import BatchLog, KeyedBatchLog
from orderlake.streaming.job import StreamJob
from orderlake.streaming.slots import SLOT_COLUMN, Slots
from orderlake.workspace import cached

_ITEM_SCHEMA = RAW_SCHEMAS["order_items"]
_ITEM_CHANGES_SCHEMA = build_schema(**get_column_types(_ITEM_SCHEMA), sign=INT)
_ORDER_CHANGES_SCHEMA = build_schema(
    order_id=LONG, order_date=DATE, lines=LONG, quantity=LONG, cents=NUMBER
)
_DAILY_CHANGES_SCHEMA = build_schema(
    order_date=DATE, orders=LONG, quantity=LONG, cents=NUMBER
)
_ORDER_LOOKUP_SCHEMA = build_schema(
    order_id=LONG, order_date=DATE, **{SLOT_COLUMN: INT}
)
_PRODUCT_LOOKUP_SCHEMA = build_schema(product_id=LONG, **{SLOT_COLUMN: INT})


@dataclass(frozen=True)
class LiveDailySales(StreamJob):
    """Maintains the daily sales mart from a stream of raw items and static, cleaned lookup tables.

    As in batch cleaning, deduplication keeps the version of an item that sorts first, so a late version
    can replace or retract a line that was already counted. Each batch is therefore converted to signed
    changes at the item, order and day level in turn, and the mart is the sum of the daily changes.
    A batch reads state only from earlier batches, so retries are idempotent.

    The first run snapshots the lookup tables, sorted by slot so that each batch can skip unrelated data.
    """

    orders: DataFrame
    products: DataFrame
    customers: DataFrame

    def start(self, items_df: DataFrame) -> StreamingQuery:
        self._mart().created()
        orders_df = lookup_join(
            self.orders,
            self.customers.select("customer_id"),
            "customer_id",
            "left_semi",
        )
        self._lookup("order_id", _ORDER_LOOKUP_SCHEMA).keep(
            orders_df.withColumn("order_date", to_date("order_date"))
        )
        self._lookup("product_id", _PRODUCT_LOOKUP_SCHEMA).keep(self.products)
        return self._start(items_df, self._update)

    def result(self) -> DataFrame:
        return self._mart().read()

    def _mart(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.root}/daily_sales",
            WAREHOUSE_TABLES["daily_sales"].schema,
        )

    def _lookup(self, key_column: str, schema: StructType) -> "_Lookup":
        return _Lookup(
            ParquetTable(self.spark, f"{self.root}/lookups/{key_column}", schema),
            Slots.by_id(key_column),
        )

    def _logs(self) -> tuple[KeyedBatchLog, KeyedBatchLog, BatchLog]:
        return (
            KeyedBatchLog(
                self.spark,
                f"{self.root}/item_changes",
                _ITEM_CHANGES_SCHEMA,
                Slots.by_id("order_item_id"),
            ),
            KeyedBatchLog(
                self.spark,
                f"{self.root}/order_changes",
                _ORDER_CHANGES_SCHEMA,
                Slots.by_id("order_id"),
            ),
            BatchLog(self.spark, f"{self.root}/day_changes", _DAILY_CHANGES_SCHEMA),
        )

    def _update(self, items_df: DataFrame, batch_id: int) -> None:
        item_log, order_log, day_log = self._logs()
        with cached(deduplicate_by_key(items_df, "order_item_id")) as incoming_df:
            item_changes_df = item_log.write(
                batch_id,
                _compute_item_changes(
                    incoming_df, item_log.earlier_rows(batch_id, incoming_df)
                ),
            )
        order_changes_df = order_log.write(
            batch_id, self._order_changes(item_changes_df)
        )
        day_log.write(
            batch_id,
            _compute_daily_changes(
                order_changes_df, order_log.earlier_rows(batch_id, order_changes_df)
            ),
        )
        self._mart().overwrite(
            marts.daily_sales(day_log.read()).filter(col("total_orders") > 0)
        )

    def _order_changes(self, item_changes_df: DataFrame) -> DataFrame:
        """Return the net change in line count, quantity and revenue for each order."""
        sign = col("sign")
        valid_df = cleaning.rules_for(
            "order_items", self.as_of or datetime.now(timezone.utc)
        ).apply(item_changes_df)
        products_df = self._lookup("product_id", _PRODUCT_LOOKUP_SCHEMA).near(valid_df)
        return (
            lookup_join(valid_df, products_df, "product_id", "left_semi")
            .withColumns(
                {"cents": line_cents() * sign, "quantity": col("quantity") * sign}
            )
            .groupBy("order_id")
            .agg(F.sum(sign).alias("lines"), *additive_measures())
            .join(
                self._lookup("order_id", _ORDER_LOOKUP_SCHEMA).near(valid_df),
                "order_id",
            )
        )


class _Lookup(NamedTuple):
    table: ParquetTable
    slots: Slots

    def keep(self, df: DataFrame) -> None:
        """Write the lookup snapshot unless a previous run already completed it."""
        if not self.table.is_marked("complete"):
            self.table.overwrite(
                self.slots.laid_out(df.repartitionByRange(*self.slots.key))
            ).mark("complete")

    def near(self, keys_df: DataFrame) -> DataFrame:
        return self.slots.near(self.table.read(), keys_df)


def _compute_item_changes(incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Emit a +1 row for each item version that becomes current and a -1 row for the version it replaces."""
    value_columns = [name for name in _ITEM_SCHEMA.names if name != "order_item_id"]
    current_df = deduplicate_by_key(history_df.drop("sign"), "order_item_id")
    joined_df = incoming_df.join(
        current_df.select("order_item_id", struct(*value_columns).alias("old")),
        "order_item_id",
        "left",
    )

    def nulls_last_key(prefix: str) -> Column:
        parts = [
            part
            for name in value_columns
            for part in (isnull(prefix + name), col(prefix + name))
        ]
        return struct(
            *(part.alias(f"part_{index}") for index, part in enumerate(parts))
        )

    signed_versions = stack(lit(2), lit(1), struct(*value_columns), lit(-1), "old")
    return (
        joined_df.filter(isnull("old") | (nulls_last_key("") < nulls_last_key("old.")))
        .select("order_item_id", signed_versions.alias("sign", "item"))
        .filter(isnotnull("item"))
        .select("order_item_id", "item.*", "sign")
    )


def _compute_daily_changes(
    order_changes_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Aggregate order changes by day. An order is counted only while it has at least one line."""
    previous_lines_df = history_df.groupBy("order_id").agg(F.sum("lines").alias("had"))
    previous_lines = or_default("had", 0)
    order_count_delta = (previous_lines + col("lines") > 0).cast("int") - (
        previous_lines > 0
    ).cast("int")
    return (
        order_changes_df.join(previous_lines_df, "order_id", "left")
        .groupBy("order_date")
        .agg(F.sum(order_count_delta).alias("orders"), *additive_measures())
    )
