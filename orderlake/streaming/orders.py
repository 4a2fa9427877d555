"""Streaming order jobs: latest status per order and sessionization of each customer's orders."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.text import normalize_code, empty_as_null
from orderlake.operators.timeline import filter_multi_row_sessions
from orderlake.plans.history import UPDATE_VERSION_COLUMNS
from orderlake.schemas import (
    DATE,
    FLAG,
    INT,
    LONG,
    TEXT,
    TIME,
    build_schema,
    get_column_types,
)
from orderlake.sources.tables import ParquetTable
from orderlake.streaming.batch_log import KeyedBatchLog
from orderlake.streaming.job import StreamJob
from orderlake.streaming.slots import Slots
from orderlake.workspace import cached

_UPDATES_SCHEMA = build_schema(
    order_id=LONG, update_id=LONG, extracted_at=TIME, status=TEXT
)
_STATUS_SCHEMA = build_schema(
    **get_column_types(_UPDATES_SCHEMA),
    first_seen_at=TIME,
    update_count=LONG,
    ever_cancelled=FLAG,
    last_batch=LONG,
)
_PLACED_ORDERS_SCHEMA = build_schema(
    customer_id=LONG, order_id=LONG, order_date=TIME, day=DATE
)
_SESSION_SCHEMA = build_schema(
    customer_id=LONG, first_order_at=TIME, last_order_at=TIME, order_count=LONG
)
_SESSION_CHANGES_SCHEMA = build_schema(
    **get_column_types(_SESSION_SCHEMA), day=DATE, sign=INT
)


class LatestOrderStatus(StreamJob):
    """Maintains a table of each order's latest status, handling late and duplicate updates.

    Only previously unseen updates are merged into an order's row, so the cost of a batch
    does not depend on the length of the order's update history.
    """

    def start(self, updates_df: DataFrame) -> StreamingQuery:
        self._table().created()
        normalized_df = updates_df.filter(isnotnull("order_id")).withColumn(
            "status", normalize_code(empty_as_null("status"))
        )
        return self._start(normalized_df.select(*_UPDATES_SCHEMA.names), self._update)

    def result(self) -> DataFrame:
        return self._table().read().drop("last_batch")

    def _update(self, updates_df: DataFrame, batch_id: int) -> None:
        (update_log,) = self._logs()
        statuses_df = update_log.write_unseen(batch_id, updates_df).withColumns(
            {
                "first_seen_at": col("extracted_at"),
                "update_count": lit(1),
                "ever_cancelled": col("status") == "cancelled",
                "last_batch": lit(batch_id),
            }
        )

        def apply_updates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            # Rows tagged with this batch id were already updated by an interrupted attempt at this batch.
            applied_df = existing_df.filter(col("last_batch") == batch_id)
            return _merge_statuses(
                existing_df.unionByName(
                    incoming_df.join(applied_df, "order_id", "left_anti")
                )
            )

        self._table().merge(_merge_statuses(statuses_df), "order_id", apply_updates)

    def _logs(self) -> list[KeyedBatchLog]:
        return [
            KeyedBatchLog(
                self.spark,
                f"{self.root}/updates",
                _UPDATES_SCHEMA,
                Slots.by_id("update_id"),
            )
        ]

    def _table(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.root}/statuses", _STATUS_SCHEMA, cluster_by="order_id"
        )


def _merge_statuses(statuses_df: DataFrame) -> DataFrame:
    """Merge partial aggregates of disjoint sets of updates into one row per order."""
    merged_df = statuses_df.groupBy("order_id").agg(
        F.max(struct(*UPDATE_VERSION_COLUMNS, "status")).alias("latest"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.sum("update_count").alias("update_count"),
        bool_or("ever_cancelled").alias("ever_cancelled"),
        F.max("last_batch").alias("last_batch"),
    )
    return merged_df.select("*", "latest.*").drop("latest")


@dataclass(frozen=True)
class OrderBursts(StreamJob):
    """Groups each customer's orders into sessions in which consecutive orders are at most `gap` apart.

    Spark's session windows require a watermark, which would drop late rows, and process each customer
    in a single task. Instead, each batch retracts its customers' sessions on the days within `gap` of its
    orders and recomputes them from an order log. Orders and sessions are stored by customer and day, with
    one session row per day spanned. Isolated orders, the common case, are not stored as sessions.
    """

    gap: timedelta = timedelta(minutes=30)

    def start(self, orders_df: DataFrame) -> StreamingQuery:
        valid_df = self._with_valid_time(
            orders_df.dropna(subset=["order_id", "customer_id"]), "order_date"
        )
        return self._start(
            valid_df.withColumn("day", to_date("order_date")).to(_PLACED_ORDERS_SCHEMA),
            self._update,
        )

    def result(self) -> DataFrame:
        """Return the sessions with at least two distinct orders."""
        _, session_log = self._logs()
        return _get_current_sessions(session_log.read()).filter(col("order_count") > 1)

    def _update(self, orders_df: DataFrame, batch_id: int) -> None:
        order_log, session_log = self._logs()
        incoming_df = order_log.write(batch_id, orders_df)
        order_time = col("order_date")
        with cached(
            incoming_df.select(
                "customer_id", _days(order_time - self.gap, order_time + self.gap)
            ).distinct()
        ) as affected_days_df:
            with cached(
                _explode_by_day(
                    _get_current_sessions(
                        session_log.earlier_rows(batch_id, affected_days_df)
                    )
                )
            ) as retracted_df:
                scan_days_df = affected_days_df.union(
                    retracted_df.select(*affected_days_df.columns)
                ).distinct()
                candidates_df = _explode_by_day(
                    self._summarise(
                        order_log.earlier_rows(batch_id, scan_days_df).unionByName(
                            incoming_df
                        )
                    )
                )
                # Keep only sessions on affected days. The others are unchanged and may be incomplete in this scan.
                recomputed_df = (
                    candidates_df.join(
                        affected_days_df, affected_days_df.columns, "left_semi"
                    )
                    .select(*_SESSION_SCHEMA.names)
                    .distinct()
                )
                added_df = _explode_by_day(recomputed_df).withColumn("sign", lit(1))
                session_log.write(
                    batch_id,
                    retracted_df.withColumn("sign", lit(-1)).unionByName(added_df),
                )

    def _summarise(self, orders_df: DataFrame) -> DataFrame:
        return (
            filter_multi_row_sessions(
                orders_df, "customer_id", "order_date", self.gap, "first_order_at"
            )
            .groupBy("customer_id", "first_order_at")
            .agg(
                F.max("order_date").alias("last_order_at"),
                count_distinct("order_id").alias("order_count"),
            )
        )

    def _logs(self) -> tuple[KeyedBatchLog, KeyedBatchLog]:
        slots = Slots.by_id_and_day("customer_id", "day")
        return (
            KeyedBatchLog(
                self.spark, f"{self.root}/orders", _PLACED_ORDERS_SCHEMA, slots
            ),
            KeyedBatchLog(
                self.spark,
                f"{self.root}/session_changes",
                _SESSION_CHANGES_SCHEMA,
                slots,
            ),
        )


def _get_current_sessions(changes_df: DataFrame) -> DataFrame:
    """Return the sessions that were added and have not since been retracted."""
    return (
        changes_df.groupBy(*_SESSION_SCHEMA.names)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") > 0)
        .drop("sign")
    )


def _days(start: Column, end: Column) -> Column:
    return explode(sequence(to_date(start), to_date(end))).alias("day")


def _explode_by_day(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.select("*", _days(col("first_order_at"), col("last_order_at")))
