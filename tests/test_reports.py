"""Tests for operational reports against hand-computed results. All test data is synthetic."""

from datetime import datetime

from orderlake.plans import diagnostics, history, payments, quality
from orderlake.queries.shop import AS_OF
from orderlake.schemas import (
    CLEAN_SCHEMAS,
    FACT_SCHEMA,
    LANDED_LINES_SCHEMA,
    ORDER_UPDATES_SCHEMA,
)
from tests.comparison import assert_same_rows
from tests.frames import create_dataframe

FUTURE_TIMESTAMP = datetime(2031, 1, 1)


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def create_payments_df(spark, rows):
    return create_dataframe(
        spark,
        [(payment_id, *row) for payment_id, row in enumerate(rows)],
        CLEAN_SCHEMAS["payments"],
    )


def test_duplicate_charge_is_excess_only_if_order_is_fully_paid_without_it(spark):
    paid_and_refunded = {
        1: ([100, 100], []),
        2: ([50, 50], []),
        3: ([70, 30, 30], []),
        4: ([100, 100], [100]),
        5: ([100, 100, 100], [100]),
        6: ([60, 60], []),
        7: ([70, 70, 30, 30], []),
        8: ([40, 40, 30, 30], []),
        9: ([100, 0, 0, -5, -5], []),
    }
    rows = [
        (order_id, "cash", status, day(order_id), float(amount))
        for order_id, amounts in paid_and_refunded.items()
        for status, status_amounts in zip(
            ("paid", "refunded", "failed"), (*amounts, [100, 100])
        )
        for amount in status_amounts
    ]
    items_df = create_dataframe(
        spark,
        [(order_id, order_id, 1, 4, 25.0) for order_id in paid_and_refunded],
        CLEAN_SCHEMAS["order_items"],
    )
    expected = [
        (1, 100, 2, 100),
        (3, 30, 2, 30),
        (5, 100, 3, 100),
        (7, 70, 2, 70),
        (7, 30, 2, 30),
        (8, 40, 2, 40),
    ]
    assert_same_rows(
        payments.find_double_charges(items_df, create_payments_df(spark, rows)),
        [
            (order_id, amount, count, day(order_id), 100, excess)
            for order_id, amount, count, excess in expected
        ],
    )


def test_payment_recovery_counts_paid_orders_as_recovered_and_measures_delay_from_valid_timestamps(
    spark,
):
    rows = [
        (1, "card", "failed", day(1), 10.0),
        (1, "cash", "failed", day(2), 10.0),
        (1, "cash", "paid", day(4), 10.0),
        (2, " Card", "failed", day(1), 20.0),
        (2, "card", "paid", FUTURE_TIMESTAMP, 20.0),
        (3, "card", "failed", day(1), 30.0),
        (3, "card", "paid", None, 30.0),
        (4, "card", "failed", day(5), 40.0),
        (4, "card", "paid", day(1), 40.0),
        (5, "card", "failed", None, 50.0),
        (6, "card", "failed", FUTURE_TIMESTAMP, 1.0),
        (6, None, "failed", day(9), 60.0),
        (7, None, "failed", day(9), -70.0),
        (8, "cash", "paid", day(9), 80.0),
    ]
    expected = [("card", 5, 4, 0.8, 3.0, 50.0), ("unknown", 2, 0, 0.0, None, 60.0)]
    assert_same_rows(
        payments.summarize_payment_recovery(create_payments_df(spark, rows), AS_OF),
        expected,
    )


def test_lines_count_as_redelivered_only_if_present_in_earlier_file(spark):
    files = [
        ("orders", "z", 1, "aaa"),
        ("orders", "b", 2, "aabb"),
        ("orders", "c", 2, "b"),
        ("payments", "d", 3, "a"),
    ]
    rows = [
        (0, table, file_name, day(landed_day), line)
        for table, file_name, landed_day, lines in files
        for line in lines
    ]
    actual_df = diagnostics.count_duplicate_lines_by_file(
        create_dataframe(spark, rows, LANDED_LINES_SCHEMA)
    ).drop("table_name", "landed_at")
    assert_same_rows(
        actual_df,
        [("z", 3, 0, 0.0), ("b", 4, 2, 0.5), ("c", 1, 1, 1.0), ("d", 1, 0, 0.0)],
    )


def test_find_copy_differences_classifies_mismatches_and_omits_matching_ids(spark):
    source_and_target = {
        1: (
            [("a", 1.0), ("a", 1.0), ("b", float("nan"))],
            [("b", float("nan")), ("a", 1.0), ("a", 1.0)],
        ),
        2: ([("a", 1.0)], []),
        3: ([], [("a", 1.0)]),
        4: ([("a", 1.0)], [("a ", 1.01)]),
        5: ([("a", 1.0), ("b", 1.0)], [("a", 1.0), ("b", 1.0), ("b", None)]),
        6: ([("a", 1.0), ("b", 2.0)], [("a", 1.0), ("a", 1.0)]),
        7: ([("a", 1.0)], [("a", 1.0)] * 3),
        # IDs 8 and 9 swap prices, which leaves all counts and totals for their ID range unchanged.
        8: ([("a", 1.0)], [("a", 2.0)]),
        9: ([("a", 2.0)], [("a", 1.0)]),
        12: ([(None, None)], [(None, None)]),
        None: ([("a", 1.0)], [("A", 1.0)]),
    }

    def create_side_df(side: int):
        rows = [
            (key, *row)
            for key, sides in source_and_target.items()
            for row in sides[side]
        ]
        return create_dataframe(spark, rows, "id long, name string, price double")

    expected = [
        (2, "lost", 1, 0, 1, 0, None),
        (3, "unexpected", 0, 1, 0, 1, None),
        (4, "altered", 1, 1, 1, 1, "name,price"),
        (5, "altered", 2, 3, 0, 1, "price"),
        (6, "incomplete", 2, 2, 1, 1, None),
        (7, "repeated", 1, 3, 0, 2, None),
        (8, "altered", 1, 1, 1, 1, "price"),
        (9, "altered", 1, 1, 1, 1, "price"),
        (None, "altered", 1, 1, 1, 1, None),
    ]
    assert_same_rows(
        quality.find_copy_differences(
            create_side_df(0), create_side_df(1), ids_per_range=4
        ),
        expected,
    )


def test_status_transitions_are_ordered_by_extraction_time_and_skip_duplicates(spark):
    orders_df = create_dataframe(
        spark,
        [(order_id, 1, day(1), "pending", "UMT") for order_id in (1, 2)],
        CLEAN_SCHEMAS["orders"],
    )
    status_updates = [
        (1, 1, "completed", 6),
        (2, 1, "Shipped", 2),
        (2, 1, "Shipped", 2),
        (3, 1, "shipped", 3),
    ]
    status_updates += [
        (4, 2, "cancelled", 4),
        (5, 2, "shipped", 4),
        (6, 3, "pending", 9),
    ]
    rows = [
        (
            update_id,
            order_id,
            1,
            "2025-01-01 00:00:00.0",
            status,
            "UMT",
            day(extracted_day),
        )
        for update_id, order_id, status, extracted_day in status_updates
    ]
    updates_df = history.valid_order_updates(
        create_dataframe(spark, rows, ORDER_UPDATES_SCHEMA), AS_OF
    )
    expected = [
        ("pending", "shipped", 2, 2.0),
        ("shipped", "completed", 1, 5.0),
        (None, "pending", 1, 8.0),
    ]
    assert_same_rows(history.count_status_transitions(orders_df, updates_df), expected)


def test_quarantined_fact_rows_list_all_violated_rules(spark):
    rows = [
        (1, 1, 1, day(1), 2, 5.0, 10.0),
        (2, 1, 1, day(1), 2, 5.0, 10.005),
        (3, 1, 1, day(1), None, None, None),
        (4, None, None, None, 2, 5.0, 10.0),
        (5, 1, 1, FUTURE_TIMESTAMP, 2, 5.0, 10.02),
        (None, 1, 1, day(1), 0, -5.0, 0.0),
    ]
    actual_df = quality.find_violating_rows(
        create_dataframe(
            spark, [(*row, "Home", "pending", "UMT") for row in rows], FACT_SCHEMA
        ),
        AS_OF,
    )
    expected = [
        (4, "null_customer_id,null_product_id,null_order_date"),
        (5, "mismatched_totals,future_dates"),
        (None, "null_order_id,bad_quantity,bad_unit_price,bad_total"),
    ]
    assert_same_rows(actual_df.select("order_id", "broken_rules"), expected)
