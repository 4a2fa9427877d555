"""Predict repeat purchases and order cancellations.

Both models train on data before a cutoff and predict from the cutoff onwards, as they would in
production. The actual outcome is returned with each probability, so the output doubles as a backtest.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    floor,
    hour,
    log1p,
    unix_micros,
    when,
)

from orderlake.functions.dates import MICROS_PER_DAY, timestamp_literal
from orderlake.functions.money import to_amount
from orderlake.functions.text import normalize_text
from orderlake.models.logistic import fit_probability
from orderlake.workspace import materialize

_LOOKBACK_DAYS = (30, 90, 180)
_HOURS_PER_DAY_PART = 6


def predict_repeat_purchases(
    orders: DataFrame, cutoff: datetime, horizon_days: int = 90
) -> DataFrame:
    """Predict the probability that each customer with an order before `cutoff` reorders within `horizon_days`.

    The model trains on customer snapshots taken one horizon earlier, whose labels are known by the
    cutoff. The training and scoring snapshots are built in a single pass over the orders.
    """
    snapshot_times = array(
        timestamp_literal(cutoff - timedelta(days=horizon_days)),
        timestamp_literal(cutoff),
    )
    age_days = col("age")
    is_past = age_days > 0
    snapshots = (
        orders.withColumn("moment", explode(snapshot_times))
        .withColumn(
            "age", (unix_micros("moment") - unix_micros("order_date")) / MICROS_PER_DAY
        )
        .groupBy("customer_id", "moment")
        .agg(
            count_if(is_past).alias("earlier_orders"),
            F.min(when(is_past, age_days)).alias("idle_days"),
            F.max(age_days).alias("known_days"),
            *(
                count_if(is_past & (age_days < days)).alias(f"orders_in_{days}_days")
                for days in _LOOKBACK_DAYS
            ),
            bool_or(~is_past & (age_days > -horizon_days)).alias("ordered_again"),
        )
        .filter(col("earlier_orders") > 0)
    )
    snapshots = materialize(snapshots, "snapshots")

    recency_to_interval_ratio = (
        col("idle_days") * col("earlier_orders") / (col("known_days") + 1)
    )
    lookback_cols = (f"orders_in_{days}_days" for days in _LOOKBACK_DAYS)
    log_inputs = (
        "earlier_orders",
        "idle_days",
        "known_days",
        recency_to_interval_ratio,
        *lookback_cols,
    )
    features = [col("idle_days"), *map(log1p, log_inputs)]

    at_cutoff = col("moment") == timestamp_literal(cutoff)
    probability = fit_probability(
        snapshots.filter(~at_cutoff), features, col("ordered_again")
    )
    return snapshots.filter(at_cutoff).select(
        "customer_id",
        "earlier_orders",
        "ordered_again",
        probability.alias("probability"),
    )


def predict_cancellations(order_totals: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the cancellation probability of each order from `cutoff` on, using features known at order time."""
    customer_country = normalize_text("country")
    shipping_country = normalize_text("shipping_country")
    route_is_known = _is_known_country(customer_country) & _is_known_country(
        shipping_country
    )
    orders = order_totals.select(
        "order_id",
        to_amount("cents").alias("order_value"),
        (col("status") == "cancelled").alias("cancelled"),
        (col("order_date") < timestamp_literal(cutoff)).alias("is_past"),
        "quantity",
        floor(hour("order_date") / _HOURS_PER_DAY_PART).alias("day_part"),
        route_is_known.alias("route_is_known"),
        (route_is_known & (customer_country != shipping_country)).alias(
            "crosses_border"
        ),
    )
    orders = materialize(orders, "orders")

    features = [
        log1p("order_value"),
        log1p("quantity"),
        col("route_is_known"),
        col("crosses_border"),
        *(
            col("day_part") == day_part
            for day_part in range(24 // _HOURS_PER_DAY_PART - 1)
        ),
    ]
    probability = fit_probability(orders.filter("is_past"), features, col("cancelled"))
    return orders.filter(~col("is_past")).select(
        "order_id", "order_value", "cancelled", probability.alias("probability")
    )


def _is_known_country(country: Column) -> Column:
    return ~country.isin("", "unknown")
