"""Tests for the sales cube: exact distinct order counts and bounded partition sizes."""

import re

from orderlake.plans.revenue import build_sales_cube
from tests.comparison import assert_same_rows
from tests.frames import create_dataframe
from tests.test_scaling import get_physical_plan


def test_cube_partition_count_scales_with_input_size(spark):
    def get_partition_counts(num_rows: int) -> list[str]:
        df = spark.range(num_rows).selectExpr(
            "id AS order_id", "'a' country", "'b' category", "'c' status", "1D cents"
        )
        return re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(build_sales_cube(df))
        )

    cores = spark.sparkContext.defaultParallelism
    assert (
        get_partition_counts(cores * 500_000),
        get_partition_counts(cores * 5_000_000),
    ) == ([str(2 * cores)], [str(20 * cores)])


def test_cube_counts_are_exact_for_adjacent_sparse_negative_and_null_order_ids(spark):
    order_ids = [None, -(1 << 63), -65, -64, -1, 0, 0, 1, 63, 64, (1 << 63) - 1]
    cells = [("UMT", "Home", "pending"), ("UMT", None, "pending"), ("", "Home", None)]
    rows = [(order_id, *cell, 150.0) for order_id in order_ids for cell in cells] + [
        (None, None, "Toys", "lost", 1.0)
    ]
    lines_df = create_dataframe(
        spark,
        rows,
        "order_id long, country string, category string, status string, cents double",
    )
    expected_df = spark.sql(
        """SELECT grouping_id(), country, category, status, count(*), count(DISTINCT order_id), sum(cents) / 100
        FROM {lines} GROUP BY CUBE (country, category, status)""",
        lines=lines_df,
    )
    assert_same_rows(build_sales_cube(lines_df), expected_df)
