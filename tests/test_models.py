"""Tests for the ML models: accuracy on held-out data, data leakage and edge-case input."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from orderlake.concurrency import run_for_each
from orderlake.functions.dates import timestamp_literal
from orderlake.models import (
    anomalies,
    categories,
    demand,
    recommendations,
    risk,
    segments,
)
from orderlake.queries import models
from orderlake.queries.marts import WITH_LINES
from orderlake.queries.shop import SEED, Shop
from orderlake.schemas import CLEAN_SCHEMAS
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.frames import create_dataframe

# SQL for each model's non-predicted columns, which also defines the rows the model must return.
EXPECTED_COLUMNS_SQL = {
    models.customer_segments: """
        SELECT customer_id, date_diff('day', max(order_date), DATE '2025-06-30') AS recency_days,
            count(DISTINCT order_id) AS total_orders, sum(cents) / 100 AS total_spending
        FROM lines GROUP BY 1""",
    models.product_recommendations: """
        , known AS (SELECT DISTINCT customer_id, product_id FROM lines WHERE order_date < '2025-04-01')
        SELECT customer_id, unnest(generate_series(1, least(10, products - count(*)))) AS recommendation_rank
        FROM (SELECT *, count(DISTINCT product_id) OVER () AS products FROM known) GROUP BY customer_id, products""",
    models.repeat_purchase_prediction: """
        SELECT customer_id, count(*) FILTER (order_date < '2025-04-01') AS earlier_orders,
            bool_or(order_date >= '2025-04-01' AND order_date < '2025-06-30') AS ordered_again
        FROM clean_orders GROUP BY 1 HAVING earlier_orders > 0""",
    models.order_cancellation_risk: """
        SELECT order_id, sum(cents) / 100 AS order_value, status = 'cancelled' AS cancelled
        FROM lines WHERE order_date >= '2025-01-01' GROUP BY order_id, status""",
    models.category_demand_forecast: """
        SELECT category, sales_date, coalesce(sum(quantity) FILTER (day = sales_date), 0) AS actual_quantity,
            coalesce(sum(quantity) FILTER (day = DATE '2025-05-26' + ahead % 7), 0) AS naive_quantity
        FROM (
            SELECT *, CAST(order_date AS DATE) AS day, DATE '2025-06-02' + ahead AS sales_date
            FROM (SELECT category, order_date, quantity, CAST(unnest(range(28)) AS INTEGER) AS ahead FROM lines)
        ) GROUP BY 1, 2 HAVING min(day) < '2025-06-02'""",
    models.suggest_product_categories: "SELECT product_id, category FROM clean_products WHERE product_name <> ''",
    models.payment_anomaly_scores: "SELECT * FROM clean_payments",
}


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def results(spark, medium_dir, awkward_dir, empty_dir):
    runs = [
        (model, data_dir)
        for data_dir in (medium_dir, awkward_dir, empty_dir)
        for model in EXPECTED_COLUMNS_SQL
    ]
    return run_for_each(spark, lambda run: run[0](spark, run[1]).toArrow(), runs)


@pytest.fixture
def learned(results, medium_dir):
    return lambda model: results[model, medium_dir].to_pandas()


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "model", EXPECTED_COLUMNS_SQL, ids=lambda model: model.__name__
)
def test_model_returns_expected_rows_with_finite_predictions(
    request, results, model, data
):
    data_dir = request.getfixturevalue(data)
    actual = results[model, data_dir]
    expected = run_sql(f"{WITH_LINES} {EXPECTED_COLUMNS_SQL[model]}", data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    predictions_pdf = actual.to_pandas().drop(
        columns=[*expected.column_names, "due_amount"], errors="ignore"
    )
    assert np.isfinite(predictions_pdf.select_dtypes("number")).all(axis=None)


def compute_roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_are_compact_and_deterministic(spark, learned):
    buyers_pdf = learned(models.customer_segments)
    log_features = np.log1p(
        buyers_pdf[["recency_days", "total_orders", "total_spending"]]
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[buyers_pdf.index, buyers_pdf.segment].sum()
        <= 0.4 * (scaled_features.to_numpy() ** 2).sum()
    )
    repartitioned_df = spark.createDataFrame(
        buyers_pdf.drop(columns="segment")
    ).repartition(3)
    assert_same_rows(
        segments.segment_customers(repartitioned_df, SEED),
        list(buyers_pdf.itertuples(index=False, name=None)),
    )


def test_recommendations_exclude_past_purchases_and_meet_best_seller_baseline(
    learned, medium_dir
):
    query = f"{WITH_LINES} SELECT DISTINCT customer_id, product_id, order_date < '2025-04-01' FROM lines"
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for customer_id, product_id, is_train in collect_rows(run_sql(query, medium_dir)):
        (train_purchases if is_train else test_purchases)[customer_id].add(product_id)
    buyer_counts = Counter(
        product_id
        for product_ids in train_purchases.values()
        for product_id in product_ids
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )

    hits = baseline_hits = 0
    for customer_id, customer_pdf in learned(models.product_recommendations).groupby(
        "customer_id"
    ):
        recommended, purchased = (
            set(customer_pdf.product_id),
            train_purchases[customer_id],
        )
        assert (
            len(recommended) == len(customer_pdf)
            and recommended <= buyer_counts.keys()
            and not recommended & purchased
        )
        assert customer_pdf.sort_values(
            "recommendation_rank"
        ).score.is_monotonic_decreasing
        hits += bool(recommended & test_purchases[customer_id])
        baseline_candidates = [
            product_id
            for product_id in best_sellers[: len(purchased) + 10]
            if product_id not in purchased
        ]
        baseline_hits += bool(
            set(baseline_candidates[:10]) & test_purchases[customer_id]
        )
    assert hits >= baseline_hits > 0


def test_recommends_all_unpurchased_products_when_few_remain(spark):
    purchases = [(1, product_id) for product_id in range(30)] + [
        (2, 30),
        (2, 31),
        (3, 32),
        (3, 0),
    ]
    actual = collect_rows(
        recommendations.recommend(
            create_dataframe(spark, purchases, "customer_id long, product_id long")
        )
    )
    assert {
        product_id for customer_id, _, product_id, _ in actual if customer_id == 1
    } == {30, 31, 32}
    assert Counter(row[0] for row in actual) == {1: 3, 2: 10, 3: 10}


@pytest.mark.parametrize(
    ("model", "outcome", "least_area", "most_bias"),
    [
        (models.repeat_purchase_prediction, "ordered_again", 0.75, 0.10),
        (models.order_cancellation_risk, "cancelled", 0.68, 0.05),
    ],
)
def test_risk_models_meet_auc_and_calibration_thresholds(
    learned, model, outcome, least_area, most_bias
):
    predictions_pdf = learned(model)
    assert predictions_pdf.probability.between(0, 1).all()
    assert (
        compute_roc_auc(predictions_pdf[outcome], predictions_pdf.probability)
        >= least_area
    )
    assert (
        abs(predictions_pdf.probability.mean() - predictions_pdf[outcome].mean())
        <= most_bias
    )


def assert_same_predictions(
    expected_pdf: pd.DataFrame,
    actual_df: DataFrame,
    key_cols: list[str],
    prediction_col: str,
) -> None:
    expected, actual = (
        list(pdf.sort_values(key_cols)[prediction_col])
        for pdf in (expected_pdf, to_pandas(actual_df))
    )
    assert actual == pytest.approx(expected, rel=1e-5)


def test_repeat_purchase_predictions_ignore_orders_after_cutoff(
    spark, learned, medium_dir
):
    history_df = (
        Shop(spark, medium_dir)
        .clean("orders")
        .where(col("order_date") < timestamp_literal(models.LAST_QUARTER))
    )
    predictions_df = risk.predict_repeat_purchases(history_df, models.LAST_QUARTER)
    assert_same_predictions(
        learned(models.repeat_purchase_prediction),
        predictions_df,
        ["customer_id"],
        "probability",
    )


def test_cancellation_predictions_ignore_status_of_scored_orders(
    spark, learned, medium_dir
):
    masked_status = when(
        col("order_date") < timestamp_literal(models.LAST_HALF_YEAR), col("status")
    ).otherwise("cancelled")
    orders_df = (
        Shop(spark, medium_dir)
        .sales()
        .order_totals()
        .withColumn("status", masked_status)
    )
    predictions_df = risk.predict_cancellations(orders_df, models.LAST_HALF_YEAR)
    assert_same_predictions(
        learned(models.order_cancellation_risk),
        predictions_df,
        ["order_id"],
        "probability",
    )


def test_forecast_beats_seasonal_naive_baseline_and_ignores_sales_after_cutoff(
    spark, learned, medium_dir
):
    forecast_pdf = learned(models.category_demand_forecast)
    forecast_error, naive_error = (
        abs(forecast_pdf[f"{prefix}_quantity"] - forecast_pdf.actual_quantity).sum()
        for prefix in ("forecast", "naive")
    )
    assert (forecast_pdf.forecast_quantity >= 0).all() and forecast_error < naive_error

    history_df = (
        Shop(spark, medium_dir)
        .sales()
        .lines()
        .where(col("order_date") < lit(models.LAST_FOUR_WEEKS))
    )
    predictions_df = demand.forecast_demand(history_df, models.LAST_FOUR_WEEKS)
    assert_same_predictions(
        forecast_pdf, predictions_df, ["category", "sales_date"], "forecast_quantity"
    )


@pytest.mark.parametrize(
    ("data", "least_accuracy"), [("medium_dir", 0.45), ("large_dir", 0.75)]
)
def test_suggested_categories_meet_accuracy_threshold(
    request, spark, data, least_accuracy
):
    products_pdf = to_pandas(
        models.suggest_product_categories(spark, request.getfixturevalue(data))
    )
    labelled_pdf = products_pdf[~products_pdf.category.isin(["", "Uncategorized"])]
    assert set(products_pdf.suggested_category) <= set(labelled_pdf.category)
    assert products_pdf.confidence.between(0, 1).all()
    assert (
        labelled_pdf.suggested_category == labelled_pdf.category
    ).mean() >= least_accuracy


def test_suggested_categories_have_no_label_leakage(spark):
    def get_suggestions(*products):
        products_df = create_dataframe(
            spark,
            list(products),
            "product_id long, product_name string, category string",
        )
        return dict(
            collect_rows(
                categories.suggest_categories(products_df).select(
                    "product_id", "suggested_category"
                )
            )
        )

    other_products = (
        (2, "red LAMP", "Home"),
        (3, "desk lamp", "Home"),
        (4, "ball", "Toys"),
    )
    assert (
        get_suggestions((1, "Zork lamp", "Toys"), *other_products)[1]
        == get_suggestions((1, "Zork lamp", ""), *other_products)[1]
        == "Home"
    )
    assert get_suggestions((1, "Zork lamp", "Toys"), (2, "???", "Uncategorized")) == {
        1: None,
        2: "Toys",
    }


def test_injected_payment_anomalies_rank_highest(spark):
    order_date = datetime(2025, 1, 1)
    normal_payment = {
        "method": "cash",
        "status": "paid",
        "date": order_date + timedelta(minutes=5),
        "amount": 20.0,
    }
    injected_anomalies = {
        7: {"amount": 2e6},
        8: {"date": order_date - timedelta(days=1)},
        9: {"method": "barter"},
    }
    ids = range(200)
    scored_df = anomalies.score_payments(
        create_dataframe(
            spark,
            [
                (n, n, *(normal_payment | injected_anomalies.get(n, {})).values())
                for n in ids
            ],
            CLEAN_SCHEMAS["payments"],
        ),
        create_dataframe(
            spark,
            [(n, 1, order_date, "completed", "UMT") for n in ids],
            CLEAN_SCHEMAS["orders"],
        ),
        create_dataframe(
            spark, [(n, n, 1, 2, 10.0) for n in ids], CLEAN_SCHEMAS["order_items"]
        ),
    )
    ranked_pdf = to_pandas(scored_df).sort_values("review_rank")
    assert list(ranked_pdf.review_rank) == [n + 1 for n in ids]
    assert (
        list(ranked_pdf.payment_id[:3]) == [7, 8, 9]
        and (ranked_pdf.anomaly_score[3:] == 0).all()
    )
    assert list(ranked_pdf.main_reason[1:3]) == [
        "delay: before the order",
        "method: barter",
    ]


def test_extreme_payment_amount_ranks_first_without_error(spark):
    order_date, ids = datetime(2025, 1, 1), range(50)
    scored_df = anomalies.score_payments(
        create_dataframe(
            spark,
            [(n, n, "cash", "paid", order_date, 1e20 if n == 7 else 2.0) for n in ids],
            CLEAN_SCHEMAS["payments"],
        ),
        create_dataframe(
            spark,
            [(n, 1, order_date, "completed", "UMT") for n in ids],
            CLEAN_SCHEMAS["orders"],
        ),
        create_dataframe(
            spark, [(n, n, 1, 2, 1.0) for n in ids], CLEAN_SCHEMAS["order_items"]
        ),
    )
    assert_same_rows(
        scored_df.where("review_rank = 1").select("payment_id", "amount"), [(7, 1e20)]
    )
