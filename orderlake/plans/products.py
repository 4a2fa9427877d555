"""Product reports: best sellers, discounts, price elasticity, stock cover and ABC classification."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lit,
    ln,
    stddev_pop,
    var_pop,
    when,
)

from orderlake.functions.conditions import first_matching_label
from orderlake.functions.dates import timestamp_literal
from orderlake.functions.money import (
    line_cents,
    ratio,
    sum_amount,
    sum_cents,
    to_amount,
)
from orderlake.functions.text import or_default
from orderlake.operators.dedup import top_per_key
from orderlake.operators.ranking import running_totals
from orderlake.plans.sales import Sales, additive_measures

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}

_MIN_PRICE_STDDEV = 1e-6


def get_best_sellers(sales: Sales, top_n: int = 3) -> DataFrame:
    """Return the top products by revenue for each customer country and category."""
    group_columns = "country", "category"
    totals = (
        sales.lines().groupBy(*group_columns, "product_id").agg(*additive_measures())
    )
    top_products = top_per_key(
        totals, group_columns, [desc("cents"), "product_id"], top_n, "sales_rank"
    )
    # Product names can be long, so join them after ranking instead of carrying them on every line.
    return top_products.join(
        sales.products.select("product_id", "product_name"), "product_id"
    ).select(
        *group_columns,
        "sales_rank",
        "product_id",
        "product_name",
        col("quantity").alias("total_quantity"),
        to_amount("cents").alias("total_sales"),
    )


def summarize_discounts(lines: DataFrame) -> DataFrame:
    """Compare each category's actual revenue with its value at list prices."""
    unit_price = col("unit_price")
    list_price = col("price")
    return (
        lines.withColumn("list_cents", line_cents("price"))
        .groupBy("category")
        .agg(
            count("*").alias("line_count"),
            count_if(unit_price < list_price).alias("discounted_lines"),
            count_if(unit_price > list_price).alias("marked_up_lines"),
            sum_amount("list_cents").alias("list_value"),
            sum_amount().alias("total_sales"),
            ratio(sum_cents("list_cents") - sum_cents(), sum_cents("list_cents")).alias(
                "discount_rate"
            ),
        )
    )


def compute_price_elasticity(lines: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(unit price / list price) for each category.

    The fit needs only moments, which Spark merges stably across tasks. It is null where prices do not vary.
    """
    points = lines.select(
        "category",
        (ln("unit_price") - ln("price")).alias("x"),
        ln("quantity").alias("y"),
    )
    price_varies = stddev_pop("x") >= _MIN_PRICE_STDDEV
    quantity_varies = F.min("y") < F.max("y")
    slope = when(
        price_varies,
        when(quantity_varies, covar_pop("x", "y") / var_pop("x")).otherwise(0.0),
    )
    return points.groupBy("category").agg(
        count("*").alias("line_count"),
        slope.alias("elasticity"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        when(quantity_varies, slope * covar_pop("x", "y") / var_pop("y")).alias(
            "r_squared"
        ),
    )


def compute_stock_cover(
    sales: Sales, as_of: datetime, lookback_days: int = 90
) -> DataFrame:
    """Compute each product's days of stock cover from its sales rate over the last `lookback_days` days."""
    is_recent = col("order_date") > timestamp_literal(
        as_of - timedelta(days=lookback_days)
    )
    demand = (
        sales.ordered_items()
        .groupBy("product_id")
        .agg(
            F.sum(when(is_recent, col("quantity"))).alias("recent"),
            F.max("order_date").alias("last_sold_at"),
        )
    )
    return sales.products.join(demand, "product_id", "left").select(
        "product_id",
        "category",
        "stock_quantity",
        or_default("recent", 0).alias("recent_quantity"),
        "last_sold_at",
        ratio(col("stock_quantity").cast("long") * lookback_days, col("recent")).alias(
            "days_of_cover"
        ),
    )


def assign_abc_classes(product_totals: DataFrame) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    ranked = running_totals(
        product_totals.select("product_id", "cents"),
        order=[desc("cents"), "product_id"],
        terms={"sales_rank": lit(1), "so_far": col("cents")},
    )
    prior_cents = col("so_far") - col("cents")
    total_cents = col("so_far_overall")

    def is_below_threshold(percent: int) -> Column:
        exact_result = (
            prior_cents.try_cast("decimal(30, 0)") * 100
            < total_cents.try_cast("decimal(30, 0)") * percent
        )
        return coalesce(exact_result, prior_cents < total_cents / 100 * percent)

    class_conditions = {
        name: is_below_threshold(percent) for name, percent in ABC_THRESHOLDS.items()
    }
    return ranked.select(
        "product_id",
        to_amount("cents").alias("total_sales"),
        "sales_rank",
        ratio(col("so_far"), total_cents).alias("cumulative_share"),
        first_matching_label(class_conditions, otherwise="C").alias("abc_class"),
    )
