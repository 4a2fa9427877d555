"""Segmentation, recommendations, forecasts and risk scores. Predictive models hold out the latest data for testing."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.dates import timestamp_literal
from orderlake.models import (
    anomalies,
    categories,
    demand,
    recommendations,
    risk,
    segments,
)
from orderlake.plans.customers import buying_profiles
from orderlake.queries.shop import AS_OF, SEED, Shop

LAST_HALF_YEAR = datetime(2025, 1, 1)
LAST_QUARTER = datetime(2025, 4, 1)
LAST_FOUR_WEEKS = date(2025, 6, 2)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value."""
    return segments.segment_customers(
        buying_profiles(Shop(spark, data_dir).sales().customer_totals(), AS_OF), SEED
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, training on purchases before the last quarter."""
    lines = Shop(spark, data_dir).sales().lines()
    return recommendations.recommend(
        lines.filter(col("order_date") < timestamp_literal(LAST_QUARTER))
    )


def repeat_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days, as of the start of the last quarter."""
    return risk.predict_repeat_purchases(
        Shop(spark, data_dir).clean("orders"), LAST_QUARTER
    )


def order_cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each order in the last six months, training on earlier orders."""
    return risk.predict_cancellations(
        Shop(spark, data_dir).sales().order_totals(), LAST_HALF_YEAR
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category for the last four full weeks, alongside a naive baseline and actuals."""
    return demand.forecast_demand(
        Shop(spark, data_dir).sales().lines(), LAST_FOUR_WEEKS
    )


def suggest_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each named product, training on all other product names (leave-one-out)."""
    return categories.suggest_categories(Shop(spark, data_dir).clean("products"))


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clean payments by an anomaly score based on amount, timing, method and status."""
    shop = Shop(spark, data_dir)
    return anomalies.score_payments(
        shop.clean("payments"), shop.clean("orders"), shop.clean("order_items")
    )
