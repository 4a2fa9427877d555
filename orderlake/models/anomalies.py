"""Detect anomalous payments and rank them for review.

Each payment is described by a few bucketed features, and the model is a histogram of each feature.
A payment's score is the sum of its features' rarity scores, each relative to the most frequent value
(Goldstein and Dengel, "Histogram-based outlier score"). The model is unsupervised, is fitted in one
pass, and can always report the feature that contributed most.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    floor,
    greatest,
    isnull,
    lit,
    ln,
    log,
    rint,
    struct,
    unix_seconds,
    when,
)

from orderlake.functions.conditions import first_matching_label
from orderlake.functions.money import (
    exact_sum,
    line_cents,
    ratio,
    sum_cents,
    to_amount,
    to_cents,
)
from orderlake.functions.text import normalize_code, or_default
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import with_rank
from orderlake.operators.reshape import union_all
from orderlake.plans.payments import has_status
from orderlake.workspace import materialize


def score_payments(
    payments: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Add `due_amount`, `anomaly_score`, `main_reason` and a 1-based `review_rank` to each cleaned payment."""
    features = _payment_features()
    features_df = _with_order_context(
        materialize(payments, "payments"), orders, items
    ).select(
        *payments.columns,
        to_amount("due").alias("due_amount"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    features_df = materialize(features_df, "payment_traits")
    rarity_scores = materialize(_rarity_scores(features_df, list(features)), "rarities")

    scored = features_df
    for name in features:
        lookup_df = (
            rarity_scores.filter(col("trait") == name)
            .select("value", "rarity")
            .toDF(name, f"{name}_rarity")
        )
        scored = lookup_join(scored, lookup_df, name)
    score = sum(col(f"{name}_rarity") for name in features)
    contributions = (
        struct(
            col(f"{name}_rarity").alias("rarity"),
            concat(lit(f"{name}: "), name).alias("reason"),
        )
        for name in features
    )
    scored = scored.select(
        *payments.columns,
        "due_amount",
        score.alias("anomaly_score"),
        when(score > 0, greatest(*contributions)["reason"]).alias("main_reason"),
    )
    return with_rank(scored, [desc("anomaly_score"), "payment_id"], "review_rank")


def _with_order_context(
    payments: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Enrich each payment with its order's date and total cents `due` and `paid`."""
    payments = payments.withColumn("cents", to_cents(col("amount")))
    sources = [
        orders.select("order_id", "order_date"),
        items.select("order_id", line_cents().alias("due")),
        payments.filter(has_status("paid")).select("order_id", "cents"),
    ]
    order_context = (
        union_all(sources)
        .groupBy("order_id")
        .agg(
            F.max("order_date").alias("order_date"),
            exact_sum("due").alias("due"),
            sum_cents().alias("paid"),
        )
    )
    return lookup_join(payments, order_context, "order_id", "left")


def _rarity_scores(features_df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Score each feature value as ln(count of the feature's most frequent value / count of this value)."""
    counts = (
        features_df.unpivot([], feature_cols, "trait", "value")
        .groupBy("trait", "value")
        .count()
    )
    max_counts = counts.groupBy("trait").agg(F.max("count").alias("commonest"))
    return lookup_join(counts, max_counts, "trait").withColumn(
        "rarity", ln(col("commonest") / col("count"))
    )


def _payment_features() -> dict[str, Column]:
    """Return the categorical payment features by name, each as a non-null string expression."""
    cents, due = col("cents"), col("due")
    delay = unix_seconds("payment_date") - unix_seconds("order_date")
    amount_issue = first_matching_label(
        {"missing": cents.isNull(), "negative": cents < 0, "zero": cents == 0}
    )
    timing_issue = first_matching_label(
        {
            "no time": isnull("payment_date"),
            "no order": isnull("order_date"),
            "before the order": delay < 0,
        }
    )
    return {
        "size": coalesce(
            amount_issue,
            _format_label("under ", _log_bucket_upper_bound(col("amount") + 1, 2)),
        ),
        "share_of_order": _percentage_bucket(cents, due),
        "order_paid": _percentage_bucket(col("paid"), due),
        "delay": coalesce(
            timing_issue,
            _format_label("under ", _log_bucket_upper_bound(delay + 1, 4), " seconds"),
        ),
        "method": normalize_code("payment_method"),
        "status": col("payment_status"),
    }


def _log_bucket_upper_bound(value: Column, base: float) -> Column:
    """Return the upper bound of the log-scale bucket containing a positive value."""
    return F.pow(float(base), floor(log(float(base), value)) + 1)


def _percentage_bucket(amount: Column, total: Column) -> Column:
    """Bucket `amount` to the nearest 10% of `total`, with a separate label for an exact match."""
    bucket_label = _format_label("about ", rint(ratio(amount, total) * 10) * 10, "%")
    return or_default(
        when((amount == total) & (total != 0), "exact").otherwise(bucket_label),
        "unknown",
    )


def _format_label(prefix: str, number: Column, suffix: str = "") -> Column:
    formatted = coalesce(number.try_cast("long").cast("string"), number.cast("string"))
    return concat(lit(prefix), formatted, lit(suffix))
