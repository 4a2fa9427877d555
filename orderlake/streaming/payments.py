"""Streaming payment jobs: orders not paid by their deadline and failure rates per payment method."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.bitmaps import bit_mask, word_index
from orderlake.functions.money import ratio
from orderlake.functions.text import normalize_code, empty_as_null, normalize_text
from orderlake.operators.intervals import count_following_events
from orderlake.operators.joins import lookup_join
from orderlake.operators.reshape import union_all
from orderlake.schemas import LONG, TEXT, TIME, build_schema
from orderlake.streaming.batch_log import BatchLog, KeyedBatchLog
from orderlake.streaming.job import StreamJob
from orderlake.streaming.slots import Slots
from orderlake.workspace import cached

# Order placement events have a null payment_id.
_ORDER_EVENT_SCHEMA = build_schema(order_id=LONG, time=TIME, payment_id=LONG)
_MATCH_SCHEMA = build_schema(
    order_id=LONG, order_date=TIME, paid_payments=LONG, first_paid_at=TIME
)
_PAYMENT_BITMAP_SCHEMA = build_schema(
    window_start=TIME, payment_method=TEXT, word=LONG, attempted=LONG, failed=LONG
)


@dataclass(frozen=True)
class OrderPaymentMatch(StreamJob):
    """Matches each order to the successful payments made up to `deadline` after it was placed.

    A stream-stream outer join would evict orders once the watermark passes them. Instead, both streams
    are written to one event log and each batch is matched together with logged events close to it in time,
    so either side may arrive first. An order is considered unpaid until it has a match.
    """

    deadline: timedelta = timedelta(hours=24)

    def start(self, orders_df: DataFrame, payments_df: DataFrame) -> StreamingQuery:
        paid_df = payments_df.filter(
            isnotnull("payment_id") & (normalize_text("payment_status") == "paid")
        )
        events_df = union_all(
            [
                orders_df.select("order_id", col("order_date").alias("time")),
                paid_df.select(
                    "order_id", col("payment_date").alias("time"), "payment_id"
                ),
            ]
        )
        return self._start(
            self._with_valid_time(events_df.filter(isnotnull("order_id")), "time"),
            self._match,
        )

    def result(self) -> DataFrame:
        """Return each order with the count and earliest timestamp of its on-time payments."""
        # A batch can only add payments to an order, so the highest count and earliest time across batches are correct.
        matches_by_order = self._matches().read().groupBy("order_id", "order_date")
        return matches_by_order.agg(
            F.max("paid_payments"), F.min("first_paid_at")
        ).toDF(*_MATCH_SCHEMA.names)

    def _match(self, events_df: DataFrame, batch_id: int) -> None:
        event_log = self._events()
        incoming_df = event_log.write(batch_id, events_df)
        time_ranges_df = incoming_df.groupBy("order_id").agg(
            (F.min("time") - self.deadline).alias("since"),
            (F.max("time") + self.deadline).alias("until"),
        )
        history_df = lookup_join(
            event_log.earlier_rows_near(batch_id, incoming_df),
            time_ranges_df,
            "order_id",
        )
        history_df = history_df.filter(
            col("time").between(col("since"), col("until"))
        ).select(*incoming_df.columns)
        with cached(incoming_df.union(history_df)) as candidates_df:
            orders_df = candidates_df.filter(isnull("payment_id")).select(
                "order_id", "time"
            )
            matches_df = count_following_events(
                orders_df, candidates_df.filter(isnotnull("payment_id")), self.deadline
            )
            self._matches().write(batch_id, matches_df.toDF(*_MATCH_SCHEMA.names))

    def _logs(self) -> list[BatchLog]:
        return [self._events(), self._matches()]

    def _events(self) -> KeyedBatchLog:
        return KeyedBatchLog(
            self.spark,
            f"{self.root}/events",
            _ORDER_EVENT_SCHEMA,
            Slots.by_id("order_id"),
        )

    def _matches(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/matches", _MATCH_SCHEMA)


@dataclass(frozen=True)
class PaymentFailureRates(StreamJob):
    """Counts distinct payments and failures per method over sliding windows.

    Structured Streaming does not support exact distinct counts, so each window's state is a bitmap of
    payment ids, with one row per word of 64 consecutive ids. Setting a bit is idempotent, bitmaps are
    partially aggregated before the shuffle, and a high-volume window is spread across all tasks.
    """

    window: str = "24 hours"
    slide: str = "6 hours"

    def start(self, payments_df: DataFrame) -> StreamingQuery:
        payment_mask = bit_mask("payment_id")
        bitmaps_df = (
            self._with_valid_time(
                payments_df.filter(isnotnull("payment_id")), "payment_date"
            )
            .select(
                F.window("payment_date", self.window, self.slide)["start"].alias(
                    "window_start"
                ),
                normalize_code(empty_as_null("payment_method")).alias("payment_method"),
                word_index("payment_id").alias("word"),
                payment_mask.alias("attempted"),
                when(normalize_text("payment_status") == "failed", payment_mask)
                .otherwise(0)
                .alias("failed"),
            )
            .groupBy("window_start", "payment_method", "word")
            .agg(
                bit_or("attempted").alias("attempted"), bit_or("failed").alias("failed")
            )
        )
        return self._start_stateful(
            bitmaps_df,
            lambda batch_df, batch_id: self._bitmaps().write(batch_id, batch_df),
        )

    def result(self) -> DataFrame:
        """Return the payment count, failure count and failure rate for each window and method with payments."""
        group_columns = "window_start", "payment_method"
        bitmaps_by_word = self._bitmaps().read().groupBy(*group_columns, "word")
        return (
            bitmaps_by_word.agg(
                *(
                    bit_count(bit_or(name)).alias(name)
                    for name in ("attempted", "failed")
                )
            )
            .groupBy(*group_columns)
            .agg(
                F.sum("attempted").alias("payment_count"),
                F.sum("failed").alias("failed_count"),
            )
            .withColumn(
                "failure_rate", ratio(col("failed_count"), col("payment_count"))
            )
        )

    def _logs(self) -> list[BatchLog]:
        return [self._bitmaps()]

    def _bitmaps(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/bitmaps", _PAYMENT_BITMAP_SCHEMA)
