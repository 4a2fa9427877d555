"""Revenue reports beyond the marts: trends, status mix, cross-border flows and archived history.

Window functions here run over rows already aggregated by day or month, so the date range bounds their size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    to_date,
    trim,
    when,
    year,
)

from orderlake.functions.bitmaps import bit_mask, word_index
from orderlake.functions.conditions import clamp_non_negative
from orderlake.functions.dates import calendar_columns
from orderlake.functions.money import exact_sum, ratio, sum_amount, sum_cents, to_amount
from orderlake.functions.text import or_default
from orderlake.operators.reshape import union_labelled

ORDER_STATUSES = ("completed", "shipped", "pending", "cancelled")

_QUANTILE_ACCURACY = 2_000
_CUBE_LINES_PER_TASK = 250_000


def compute_daily_trend(order_totals: DataFrame) -> DataFrame:
    """Compute revenue for every day from the first sale to the last, with a 7-day moving average and running totals."""
    day = col("day")
    next_day_with_sales = lead(day).over(Window.orderBy(day))
    series = (
        order_totals.groupBy(to_date("order_date").alias("day"))
        .agg(sum_cents().alias("cents"))
        .withColumn("until", coalesce(date_sub(next_day_with_sales, 1), day))
        .withColumn("sales_date", explode(sequence(day, "until")))
        .withColumn("cents", when(col("sales_date") == day, col("cents")).otherwise(0))
    )
    by_date = Window.orderBy("sales_date")
    week_window = by_date.rowsBetween(-6, 0)
    running_window = by_date.rowsBetween(Window.unboundedPreceding, 0)
    return series.select(
        "sales_date",
        to_amount("cents").alias("total_sales"),
        (
            to_amount(exact_sum("cents", week_window)) / count("*").over(week_window)
        ).alias("average_7_days"),
        to_amount(
            exact_sum("cents", running_window.partitionBy(year("sales_date")))
        ).alias("year_to_date_sales"),
        to_amount(exact_sum("cents", running_window)).alias("running_sales"),
    )


def compute_status_mix(order_totals: DataFrame) -> DataFrame:
    """Compute each month's revenue by order status and its cancellation rate."""
    status = col("status")
    return order_totals.groupBy(*calendar_columns("order_date", "year", "month")).agg(
        *(
            sum_amount(where=status == name).alias(f"{name}_sales")
            for name in ORDER_STATUSES
        ),
        sum_amount(where=~status.isin(*ORDER_STATUSES)).alias("other_sales"),
        ratio(count_if(status == "cancelled"), count("*")).alias("cancellation_rate"),
    )


def compute_cross_border_flows(order_totals: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by customer country and shipping country."""
    flows = order_totals.groupBy(
        "country", trim("shipping_country").alias("shipping_country")
    ).agg(
        count("*").alias("total_orders"),
        sum_amount().alias("total_sales"),
        sum_cents().alias("cents"),
    )
    country_total = exact_sum("cents", Window.partitionBy("country"))
    return flows.withColumn("country_share", ratio(col("cents"), country_total)).drop(
        "cents"
    )


def estimate_order_value_quantiles(
    order_totals: DataFrame, levels: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles for each country, using a mergeable sketch with 0.05% rank error."""
    values = percentile_approx(
        to_amount("cents"), [level / 100 for level in levels], _QUANTILE_ACCURACY
    )
    return (
        order_totals.groupBy("country")
        .agg(
            count("*").alias("order_count"),
            map_from_arrays(lit(list(levels)), values).alias("quantiles"),
        )
        .select(
            "country",
            "order_count",
            explode("quantiles").alias("percentile_level", "order_value"),
        )
        .select("country", "percentile_level", "order_count", "order_value")
    )


def monthly_sales_with_archive(
    order_totals: DataFrame, archived_lines: DataFrame
) -> DataFrame:
    """Build the monthly mart from current and archived sales, with the archived portion in `archived_sales`."""
    columns = (
        "order_id",
        "order_date",
        clamp_non_negative("quantity").alias("quantity"),
        "cents",
    )
    combined = union_labelled(
        {
            "current": order_totals.select(*columns),
            "archive": archived_lines.select(*columns),
        },
        "origin",
    )
    return combined.groupBy(*calendar_columns("order_date", "year", "month")).agg(
        count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        sum_amount().alias("total_sales"),
        sum_amount(where=col("origin") == "archive").alias("archived_sales"),
    )


def build_sales_cube(lines: DataFrame) -> DataFrame:
    """Aggregate line count, distinct orders and revenue for every grouping set of country, category and status.

    `grouping_level` has a bit set for each rolled-up dimension. Spark's built-in `cube` would shuffle eight
    copies of every row to count distinct orders. Instead, lines with adjacent order IDs are pre-aggregated
    into bitmaps and repartitioned by bitmap word, so they are expanded and deduplicated within one task. Spark
    would size those partitions by their bytes before expansion, so the partition count is based on the line count.
    """
    bits = {"country": 4, "category": 2, "status": 1}
    level = col("grouping_level")
    n_tasks = max(
        math.ceil(lines.count() / _CUBE_LINES_PER_TASK),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        lines.groupBy(*bits, word_index("order_id").alias("word"))
        .agg(
            count("*").alias("lines"),
            sum_cents().alias("cents"),
            bit_or(bit_mask("order_id")).alias("orders"),
        )
        .repartition(n_tasks, "word")
        .withColumn("grouping_level", explode(lit(list(range(1 << len(bits))))))
        .withColumns(
            {
                name: when(level.bitwiseAND(bit) == 0, col(name))
                for name, bit in bits.items()
            }
        )
        .groupBy(level, *bits, "word")
        .agg(
            F.sum("lines").alias("lines"),
            sum_cents().alias("cents"),
            bit_or("orders").alias("orders"),
        )
        .groupBy(level, *bits)
        .agg(
            F.sum("lines").alias("line_count"),
            or_default(F.sum(bit_count("orders")), 0).alias("total_orders"),
            sum_amount().alias("total_sales"),
        )
    )


def compute_category_growth(lines: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each category's monthly revenue."""
    by_month = Window.partitionBy("category").orderBy(col("year") * 12 + col("month"))

    def lag_revenue(months: int) -> Column:
        # A range frame returns the exact month or null, whereas `lag` would skip months with no sales.
        return F.max("cents").over(by_month.rangeBetween(-months, -months))

    previous_month = lag_revenue(1)
    previous_year = lag_revenue(12)
    return (
        lines.groupBy("category", *calendar_columns("order_date", "year", "month"))
        .agg(sum_cents().alias("cents"))
        .select(
            "category",
            "year",
            "month",
            to_amount("cents").alias("total_sales"),
            to_amount(previous_month).alias("previous_month_sales"),
            to_amount(previous_year).alias("previous_year_sales"),
            ratio(col("cents") - previous_month, previous_month).alias("month_growth"),
            ratio(col("cents") - previous_year, previous_year).alias("year_growth"),
        )
    )
