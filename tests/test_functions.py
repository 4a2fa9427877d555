"""Tests for money, date, text and seeded random column expressions."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from orderlake.functions import dates, money, text
from orderlake.functions.conditions import is_positive
from orderlake.functions.draws import RandomColumnGenerator
from orderlake.session import temporary_settings
from tests.awkward_shop import INF, NAN
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_dataframe


def evaluate(spark, expression, values, data_type):
    return [
        result
        for (result,) in collect_rows(
            create_dataframe(spark, [(v,) for v in values], f"v {data_type}").select(
                expression
            )
        )
    ]


def test_to_cents_rounds_shortest_decimal_representation_half_up(spark):
    rng = random.Random(1)
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.005,
        0.0049999,
        1e15 + 0.5,
        123456789012.345,
        0.0,
    ]
    amounts += [
        rng.randrange(-(10**digits), 10**digits) / 1000
        for digits in range(2, 16)
        for _ in range(200)
    ]
    expected = [
        (Decimal(repr(amount)) * 100).quantize(Decimal(1), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert evaluate(spark, money.to_cents(col("v")), amounts, "double") == list(
        map(float, expected)
    )


def test_to_cents_returns_null_for_non_finite_amounts(spark):
    assert (
        evaluate(spark, money.to_cents(col("v")), [NAN, INF, -INF, None], "double")
        == [None] * 4
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_amount_is_exact_regardless_of_partitioning(spark, partitions):
    cents_df = spark.range(0, 100_001, numPartitions=partitions).select(
        money.to_cents(lit(0.1)).alias("cents")
    )
    assert collect_rows(cents_df.agg(money.sum_amount())) == [(10_000.1,)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_preserves_small_values_when_total_exceeds_double_precision(
    spark, partitions
):
    cents = when(col("id") == 0, 4e18).otherwise(1.0)
    assert collect_rows(
        spark.range(0, 102_401, numPartitions=partitions).agg(money.exact_sum(cents))
    ) == [(4e18 + 102_400,)]


@pytest.mark.parametrize("amount", [9e16, 1e20, 1e40, 1e300, 1.7e308])
def test_sum_amount_includes_very_large_amounts_without_error(spark, amount):
    cents_df = spark.range(2).select(money.to_cents(lit(amount)).alias("cents"))
    assert collect_rows(cents_df.agg(money.sum_amount())) == [
        (pytest.approx(2 * amount, rel=1e-15),)
    ]


def test_line_amount_handles_small_and_very_large_prices(spark):
    lines_df = create_dataframe(
        spark,
        [(3, 3.35), (1, 1.005), (1, 1e14 + 0.25), (2, 1e300)],
        "quantity int, unit_price double",
    )
    assert collect_rows(lines_df.select(money.line_amount())) == [
        (10.05,),
        (1.01,),
        (1e14 + 0.25,),
        (2e300,),
    ]


def test_mean_amount_rounds_half_up(spark):
    mean = money.mean_amount(lit(2005), col("v"))
    assert evaluate(spark, mean, [2, 3, 0], "long") == [10.03, 6.68, None]


def test_is_positive_accepts_only_finite_values_above_zero(spark):
    values = [0.001, 0.0, -1.0, NAN, INF, None]
    assert evaluate(spark, is_positive("v"), values, "double") == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_timestamps_are_parsed_strictly_under_every_parser_policy(spark, policy):
    malformed = [
        "2023-02-29 10:00:00.0",
        "2024-01-01 24:00:00.0",
        "2024-01-01 10:00:60.0",
        "2024-01-01 10:00:00",
        "2024-01-01 10:00:00.123",
        "2024-01-01T10:00:00.0",
        " 2024-01-01 10:00:00.0",
        "2024-01-01 10:00:00.0\n",
        "0000-01-01 10:00:00.0",
        None,
    ]
    with temporary_settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        parsed = evaluate(
            spark,
            dates.parse_timestamp("v"),
            ["2024-02-29 23:59:59.9", *malformed],
            "string",
        )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59, 900_000)] + [None] * len(
        malformed
    )


def test_dates_are_parsed_strictly(spark):
    date_strings = ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-29 ", "29/02/2024"]
    assert evaluate(spark, dates.parse_date("v"), date_strings, "string") == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_normalize_code_trims_only_spaces_and_defaults_only_nulls(spark):
    values = [" PAID ", "PAYÉ\t", "\u00a0paid", "  ", None]
    assert evaluate(spark, text.normalize_code("v"), values, "string") == [
        "paid",
        "payé\t",
        "\u00a0paid",
        "",
        "unknown",
    ]


def test_random_columns_depend_on_seed_but_not_partitioning(spark):
    def generate_random_df(seed, partitions):
        return spark.range(0, 1_000, numPartitions=partitions).select(
            "id", RandomColumnGenerator(seed, "id").integer("die", 1, 6)
        )

    assert_same_rows(generate_random_df(1, 1), generate_random_df(1, 5))
    assert collect_rows(generate_random_df(1, 1)) != collect_rows(
        generate_random_df(2, 1)
    )
    assert {value for _, value in collect_rows(generate_random_df(1, 1))} == {
        1,
        2,
        3,
        4,
        5,
        6,
    }
