"""Customer reports: value, loyalty, cohorts and duplicate accounts.

Orders can be heavily skewed towards one account, such as a shared guest login. Every report
therefore aggregates a customer's orders before joining or sorting by customer.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_format,
    desc,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    lower,
    percentile,
    posexplode,
    row_number,
    stack,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
    when,
)

from orderlake.functions.dates import (
    MICROS_PER_DAY,
    calendar_columns,
    timestamp_literal,
    month_number,
    month_start,
)
from orderlake.functions.money import exact_sum, ratio, sum_amount, to_amount, to_cents
from orderlake.functions.text import or_default
from orderlake.operators.graph import connected_components
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import running_totals
from orderlake.operators.timeline import with_previous
from orderlake.plans.sales import Sales
from orderlake.workspace import materialize

PLACEHOLDER_EMAIL = "none@shop.example"

_SCORE_LEVELS = 5
_SKETCH_LOG_SIZE = 14


def top_spenders(customer_sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-spending customers in the stored customer mart, with their share of total revenue."""
    spending = to_cents(col("total_spending"))
    sort_order = desc("total_spending"), "customer_id"
    return (
        customer_sales.orderBy(*sort_order)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("spending_rank"),
            "customer_id",
            "customer_name",
            "country",
            "total_orders",
            "total_spending",
            ratio(spending, customer_sales.select(exact_sum(spending)).scalar()).alias(
                "revenue_share"
            ),
        )
    )


def buying_profiles(customer_totals: DataFrame, as_of: datetime) -> DataFrame:
    """Return each buyer's days since the last order, order count and total spending."""
    return customer_totals.select(
        "customer_id",
        date_diff(timestamp_literal(as_of), "last_order_at").alias("recency_days"),
        col("orders").alias("total_orders"),
        to_amount("cents").alias("total_spending"),
    )


def rfm_scores(profiles: DataFrame) -> DataFrame:
    """Add RFM quintile scores (1 to 5) to `buying_profiles`, based on the share of buyers ranked strictly lower.

    Scores are monotonic in their metric, so each is defined by the minimum value that reaches it.
    Only those fifteen thresholds are collected to the driver, and no join back to the buyers is needed.
    """
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("total_orders"),
        "monetary_score": col("total_spending"),
    }
    profiles = materialize(profiles, "profiles")
    values = profiles.select(
        posexplode(array(*metrics.values())).alias("measure", "merit")
    )
    ranked = running_totals(
        values.groupBy("measure", "merit").count(),
        ["measure", "merit"],
        {"seen": col("count")},
    )

    # The running total spans the metrics in sequence, and each metric has one entry per buyer.
    buyer_count = call_function("div", col("seen_overall"), lit(len(metrics)))
    lower_ranked_count = col("seen") - col("count") - col("measure") * buyer_count
    score = (
        call_function("div", lower_ranked_count * _SCORE_LEVELS, buyer_count) + 1
    ).cast("int")
    thresholds = (
        ranked.groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def to_score(metric_index: int, metric: Column) -> Column:
        eligible_scores = [
            when(metric >= row.least, row.score)
            for row in thresholds
            if row.measure == metric_index
        ]
        return array_max(array(lit(1), *eligible_scores))

    return profiles.withColumns(
        {
            name: to_score(index, metric)
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def cohort_retention(sales: Sales) -> DataFrame:
    """Return active customers and revenue by signup month and months since signup."""
    customer_cohorts = sales.customers.select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    months_since_signup = month_number("sales_month") - month_number("cohort_month")
    activity = (
        lookup_join(
            _monthly_spending(sales.valued_orders()), customer_cohorts, "customer_id"
        )
        .groupBy("cohort_month", months_since_signup.alias("months_since_signup"))
        .agg(count("*").alias("active_customers"), sum_amount().alias("total_sales"))
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_signup",
        "cohort_size",
        "active_customers",
        "total_sales",
        ratio(col("active_customers"), col("cohort_size")).alias("active_share"),
    )


def _monthly_spending(orders: DataFrame) -> DataFrame:
    by_month = orders.groupBy(
        "customer_id", month_start("order_date").alias("sales_month")
    )
    return by_month.agg(exact_sum("cents").alias("cents"))


def new_and_returning(order_totals: DataFrame, archive: DataFrame) -> DataFrame:
    """Return monthly buyers and revenue, split into new (first purchase month) and returning customers.

    Archived lines count as earlier purchases but add no revenue.
    """
    history = archive.select("customer_id", "order_date").dropna()
    purchases = order_totals.select("customer_id", "order_date", "cents").unionByName(
        history, allowMissingColumns=True
    )
    first_month = F.min("sales_month").over(Window.partitionBy("customer_id"))
    is_new = col("is_new")
    return (
        _monthly_spending(purchases)
        .withColumn("is_new", col("sales_month") == first_month)
        .filter(isnotnull("cents"))
        .groupBy(*calendar_columns("sales_month", "year", "month"))
        .agg(
            count_if(is_new).alias("new_customers"),
            count_if(~is_new).alias("returning_customers"),
            sum_amount(where=is_new).alias("new_sales"),
            sum_amount(where=~is_new).alias("returning_sales"),
        )
    )


def purchase_gaps(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum gap between consecutive orders of each repeat customer.

    The median keeps a count for each distinct gap. A customer's gaps sum to at most the time span
    of the data, so the number of distinct gaps grows with the square root of that span, not with
    the order count: at most about 80,000 for ten years of timestamps at 0.1-second resolution.
    """
    order_times = orders.groupBy("customer_id", "order_date").agg(
        count("*").alias("orders")
    )
    order_times = with_previous(
        order_times, "customer_id", "order_date", "order_date", "previous_date"
    )
    gap_micros = unix_micros("order_date") - unix_micros("previous_date")
    # The first order at a timestamp gets the gap since the previous timestamp; the rest get a gap of zero.
    gaps = order_times.select(
        "customer_id",
        "order_date",
        stack(
            lit(2),
            gap_micros,
            lit(1).cast("long"),
            lit(0).cast("long"),
            col("orders") - 1,
        ).alias("gap", "orders"),
    )
    total_orders = F.sum("orders")
    return (
        gaps.filter(col("orders") > 0)
        .groupBy("customer_id")
        .agg(
            total_orders.alias("total_orders"),
            (ratio(F.sum("gap"), total_orders - 1) / MICROS_PER_DAY).alias(
                "mean_gap_days"
            ),
            (percentile("gap", 0.5, col("orders")) / MICROS_PER_DAY).alias(
                "median_gap_days"
            ),
            (F.max("gap") / MICROS_PER_DAY).alias("max_gap_days"),
            F.max("order_date").alias("last_order_at"),
        )
        .filter(col("total_orders") > 1)
    )


def without_sales(sales: Sales) -> DataFrame:
    """Return clean customers with no sales lines: they have no orders, or none with a valid line."""
    valid_lines = lookup_join(
        sales.order_items,
        sales.products.select("product_id"),
        "product_id",
        "left_semi",
    )
    orders_with_lines = (
        valid_lines.select("order_id").distinct().withColumn("has_line", lit(True))
    )
    activity = (
        sales.orders.join(orders_with_lines, "order_id", "left")
        .groupBy("customer_id")
        .agg(count("*").alias("orders"), bool_or("has_line").alias("has_line"))
    )
    return (
        sales.customers.join(activity, "customer_id", "left")
        .filter(isnull("has_line"))
        .select(
            "customer_id",
            "email",
            "country",
            "signup_date",
            or_default("orders", 0).alias("clean_order_count"),
            when(isnull("orders"), "no_orders")
            .otherwise("no_valid_lines")
            .alias("reason"),
        )
    )


def find_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts that match transitively on email, or on name, country and city.

    Each account is linked only to the lowest id with the same match key, so a key shared by n accounts
    produces n edges, not n squared. `group_id` is the lowest customer id in the group.
    """
    email = when(~col("email").isin("", PLACEHOLDER_EMAIL), array("email"))
    name_and_location = array(
        *map(lower, ("first_name", "last_name", "country", "city"))
    )
    is_known = forall(name_and_location, lambda part: ~part.isin("", "unknown"))
    accounts = materialize(
        customers.select(
            "customer_id",
            array(email, when(is_known, name_and_location)).alias("traits"),
        ),
        "accounts",
    )
    match_keys = accounts.select(
        "customer_id", explode("traits").alias("trait")
    ).filter(isnotnull("trait"))
    key_stats = match_keys.groupBy("trait").agg(
        F.min("customer_id").alias("least"), count("*").alias("accounts")
    )
    edges = lookup_join(
        match_keys, key_stats.filter(col("accounts") > 1), "trait"
    ).select("customer_id", "least")

    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = accounts.join(components, "customer_id", "left").select(
        "customer_id", coalesce("group_id", "customer_id").alias("group_id")
    )
    return lookup_join(members, group_sizes, "group_id", "left").select(
        "customer_id", "group_id", or_default("group_size", 1).alias("group_size")
    )


def estimate_distinct_buyers(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate distinct buyers per country by month, by year and overall.

    A single scan builds one sketch per month; longer periods are unions of those sketches.
    A theta sketch is exact up to 16,384 buyers, has a standard error of 0.8% above that, and gives
    the same estimate regardless of row order or duplicates.
    """
    monthly_sketches = (
        fact.filter(
            isnotnull("customer_id") & (col("order_date") <= timestamp_literal(as_of))
        )
        .groupBy("country", month_start("order_date").alias("month"))
        .agg(
            count("*").alias("lines"),
            theta_sketch_agg("customer_id", _SKETCH_LOG_SIZE).alias("buyers"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("sales_period", explode(periods))
        .groupBy("country", "sales_period")
        .agg(
            F.sum("lines").alias("line_count"),
            theta_sketch_estimate(theta_union_agg("buyers", _SKETCH_LOG_SIZE)).alias(
                "approx_buyers"
            ),
        )
    )
