"""Tests for streaming jobs with late-arriving data and replayed micro-batches."""

from datetime import datetime
from itertools import count

import pytest

from orderlake.queries import streams
from orderlake.queries.shop import AS_OF
from orderlake.schemas import DATE, LONG, RAW_SCHEMAS, build_schema
from orderlake.streaming import batch_log
from orderlake.streaming.batch_log import KeyedBatchLog
from orderlake.streaming.daily_sales import LiveDailySales
from orderlake.streaming.job import StreamJob
from orderlake.streaming.orders import OrderBursts
from orderlake.streaming.payments import OrderPaymentMatch, PaymentFailureRates
from orderlake.streaming.slots import Slots
from tests.comparison import assert_same_result, assert_same_rows, collect_rows, run_sql
from tests.frames import create_dataframe


class RawTableStream:
    """A Parquet streaming source for a raw table that tests can append rows to."""

    def __init__(self, spark, base_dir, table_name):
        self._spark = spark
        self._folder = base_dir / f"{table_name}_feed"
        self._schema = RAW_SCHEMAS[table_name]
        self._folder.mkdir()

    def __call__(self, *rows):
        if rows:
            create_dataframe(self._spark, list(rows), self._schema).write.mode(
                "append"
            ).parquet(str(self._folder))
        return self._spark.readStream.schema(self._schema).parquet(str(self._folder))


def at(day_and_time: str) -> datetime:
    return datetime.fromisoformat(f"2025-01-{day_and_time}")


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (streams.stream_raw_ingest, streams.INGESTED_ROWS_SQL),
        (streams.stream_daily_sales, streams.STREAMED_DAILY_SALES_SQL),
        (streams.stream_latest_orders, streams.LATEST_ORDER_STATUS_SQL),
        (streams.stream_order_payment_match, streams.TIMELY_PAYMENTS_SQL),
        (streams.stream_order_bursts, streams.ORDER_BURSTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_batch_replay_and_log_compaction_preserve_results(
    spark, awkward_dir, monkeypatch, query, definition
):
    original_start = StreamJob._start

    def start_with_replay(job, stream_df, process_batch):
        return original_start(
            job,
            stream_df,
            lambda *batch_args: [
                process_batch(*batch_args),
                process_batch(*batch_args),
            ],
        )

    monkeypatch.setattr(StreamJob, "_start", start_with_replay)
    monkeypatch.setattr(batch_log, "_BATCHES_PER_MERGE", 2)
    assert_same_result(
        query(spark, awkward_dir).toArrow(), run_sql(definition, awkward_dir)
    )


def test_late_item_updates_replace_then_retract_sales_line(spark, shop, tmp_path):
    sales = shop.stored_sales()
    items = RawTableStream(spark, tmp_path, "order_items")
    job = LiveDailySales(
        spark, str(tmp_path), sales.orders, sales.products, sales.customers
    )

    def ingest_and_collect(*rows):
        job.start(items(*rows)).awaitTermination()
        return sorted(collect_rows(job.result()))

    assert ingest_and_collect((1, 101, 10, 3, 2.0), (2, 101, 10, 1, 1.0)) == [
        (2025, 1, 1, 1, 4, 7.0, 7.0)
    ]
    assert ingest_and_collect((1, 100, 10, 1, 5.0)) == [
        (2024, 12, 31, 1, 1, 5.0, 5.0),
        (2025, 1, 1, 1, 1, 1.0, 1.0),
    ]
    assert ingest_and_collect((1, 100, 10, 0, 5.0), (2, 102, 10, 9, 9.0)) == [
        (2025, 1, 1, 1, 1, 1.0, 1.0)
    ]


def test_late_order_merges_two_sessions(spark, tmp_path):
    job = OrderBursts(spark, str(tmp_path), as_of=AS_OF)
    orders = RawTableStream(spark, tmp_path, "orders")
    order_ids = count()

    def ingest_and_collect(*order_times):
        job.start(
            orders(
                *(
                    (next(order_ids), 1, f"2025-01-{time}:00.0", None, None)
                    for time in order_times
                )
            )
        ).awaitTermination()
        return sorted(collect_rows(job.result().drop("customer_id")))

    assert ingest_and_collect("01 23:00", "02 01:00") == []
    separate_sessions = [
        (at("01 23:00"), at("01 23:30"), 2),
        (at("02 00:30"), at("02 01:00"), 2),
    ]
    assert ingest_and_collect("01 23:30", "02 00:30") == separate_sessions
    assert ingest_and_collect("02 00:00") == [(at("01 23:00"), at("02 01:00"), 5)]


def test_payments_match_orders_regardless_of_arrival_order(spark, tmp_path):
    job = OrderPaymentMatch(spark, str(tmp_path), as_of=AS_OF)
    orders = RawTableStream(spark, tmp_path, "orders")
    payments = RawTableStream(spark, tmp_path, "payments")

    job.start(
        orders(), payments((1, 7, "cash", "paid", "2025-01-02 10:00:00.0", 1.0))
    ).awaitTermination()
    order_rows = [
        (order_id, 1, "2025-01-01 10:00:00.0", None, None) for order_id in (7, 8)
    ]
    job.start(orders(*order_rows), payments()).awaitTermination()
    assert_same_rows(
        job.result().drop("order_date"), [(7, 1, at("02 10:00")), (8, 0, None)]
    )

    payment_rows = [
        (2, 7, "cash", "PAID", "2025-01-01 10:00:00.0", 1.0),
        (3, 8, "cash", "paid", "2025-01-02 10:00:00.1", 1.0),
    ]
    job.start(orders(), payments(*payment_rows)).awaitTermination()
    assert_same_rows(
        job.result().drop("order_date"), [(7, 2, at("01 10:00")), (8, 0, None)]
    )


def test_failure_rates_recover_from_uncommitted_batch(spark, tmp_path):
    job = PaymentFailureRates(spark, str(tmp_path))
    payments = RawTableStream(spark, tmp_path, "payments")

    def ingest_payments(*attempts):
        rows = [
            (payment_id, 1, "cash", status, "2025-01-01 10:00:00.0", 1.0)
            for payment_id, status in attempts
        ]
        job.start(payments(*rows)).awaitTermination()

    ingest_payments((-1, "paid"), (63, "paid"))
    ingest_payments((63, "failed"), (64, "paid"))
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    ingest_payments((63, "paid"), (0, "paid"))
    assert_same_rows(job.result().drop("window_start"), [("cash", 4, 1, 0.25)] * 4)


def count_scanned_rows(df) -> int:
    """Execute a simple filtered scan and return the number of rows decoded by the Parquet reader."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "slots",
    [Slots.by_id("id"), Slots.by_id_and_day("id", "day")],
    ids=["id", "id and day"],
)
def test_small_batch_skips_most_history_even_with_late_row(
    spark, tmp_path, monkeypatch, slots
):
    monkeypatch.setattr(batch_log, "_BATCHES_PER_MERGE", 2)
    log = KeyedBatchLog(
        spark, str(tmp_path / "log"), build_schema(id=LONG, day=DATE), slots
    )
    batch_size = 150_000

    def create_batch(start: int, end: int):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", "date_from_unix_date(int(id / 999)) AS day"
        )

    for batch_id in range(6):
        log.compact(batch_id)
        log.write(
            batch_id, create_batch(batch_id * batch_size, (batch_id + 1) * batch_size)
        )
    assert sorted(batch_dir.name for batch_dir in tmp_path.glob("log/batch=*")) == [
        "batch=3",
        "batch=4",
        "batch=5",
    ]
    assert log.read().count() == 6 * batch_size

    lookup_keys_df = create_batch(7, 8).union(
        create_batch(6 * batch_size - 100, 6 * batch_size + 100)
    )
    assert log.earlier_rows(6, lookup_keys_df).count() == 101
    assert (
        count_scanned_rows(log.earlier_rows_near(6, lookup_keys_df))
        < 6 * batch_size / 10
    )
    sparse_keys_df = create_batch(0, 6 * batch_size).filter("id % 9000 = 0")
    assert_same_rows(log.earlier_rows(6, sparse_keys_df), sparse_keys_df)
