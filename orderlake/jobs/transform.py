"""Main batch job: transform raw CSV folders into the clean zone, the fact table and the marts.

Each stage reads the persisted output of the previous one, so deduplication and the four-way join
each run once, and losing an executor never requires recomputing more than one stage.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import isnotnull

from orderlake.concurrency import run_for_each, run_concurrently
from orderlake.operators.counting import run_and_count_rows
from orderlake.operators.reshape import union_all
from orderlake.plans import cleaning, marts, quality
from orderlake.plans.sales import (
    Sales,
    aggregate_fact_by_customer_and_by_day,
    aggregate_fact_by_product,
)
from orderlake.schemas import MARTS, SOURCE_TABLES
from orderlake.session import tune_shuffle_partitions
from orderlake.sources.raw_zone import RawZone
from orderlake.sources.zones import AnalyticsZone, CleanZone
from orderlake.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    """Raw, clean and dropped row counts per table, the sales line count and the overall summary."""

    cleaning: list[Row]
    joined_rows: int
    summary: Row


def transform(
    spark: SparkSession,
    raw_root: str,
    clean_root: str,
    analytics_root: str,
    as_of: datetime,
    multiline: bool = False,
) -> TransformReport:
    """Rebuild the clean and analytics zones from the raw zone. See `RawZone` for `multiline`."""
    raw_zone = RawZone(spark, raw_root, multiline)
    tune_shuffle_partitions(spark, raw_zone.size())
    clean_zone = CleanZone(spark, clean_root)
    analytics_zone = AnalyticsZone(spark, analytics_root)
    raw_counts = run_for_each(
        spark,
        lambda name: write_clean_table(name, raw_zone.read(name), clean_zone, as_of),
        SOURCE_TABLES,
    )
    audits, summary_df = run_concurrently(
        spark,
        lambda: union_all(
            quality.build_table_audit(name, raw_counts[name], clean_zone.read(name))
            for name in raw_counts
        ).collect(),
        lambda: write_analytics(Sales.from_tables(clean_zone.read), analytics_zone),
    )
    report = TransformReport(
        audits,
        *run_concurrently(
            spark, analytics_zone.read("fact_sales").count, summary_df.first
        )
    )
    for audit in report.cleaning:
        log.info("%s: %d raw rows, %d clean, %d dropped", *audit)
    log.info("%d sales lines: %s", report.joined_rows, report.summary.asDict())
    return report


def write_clean_table(
    name: str, raw_df: DataFrame, zone: CleanZone, as_of: datetime
) -> int:
    """Clean and write a raw table, and return its raw row count, computed in the same scan."""
    return run_and_count_rows(
        raw_df, lambda df: zone.table(name).overwrite(cleaning.clean(name, df, as_of))
    )


def write_mart(name: str, df: DataFrame, zone: AnalyticsZone) -> None:
    zone.table(name).overwrite(marts.sort_mart(name, df))


def write_analytics(
    sales: Sales, zone: AnalyticsZone, mart_names: Collection[str] = MARTS
) -> DataFrame:
    """Write the fact table and the requested marts, and return the overall sales summary."""
    fact_df = zone.table("fact_sales").overwrite(sales.fact()).read()
    mart_dfs = build_marts(fact_df, sales, [*mart_names, "sales_summary"])
    run_for_each(
        zone.spark, lambda name: write_mart(name, mart_dfs[name], zone), mart_names
    )
    return mart_dfs["sales_summary"]


def build_marts(
    fact_df: DataFrame, sales: Sales, mart_names: Collection[str]
) -> dict[str, DataFrame]:
    """Build at least the requested marts (or `sales_summary`) from the persisted fact table.

    The fact table is scanned twice: to aggregate by product, and by order for the customer and day rollups. All
    marts derive from those two much smaller aggregates; `sales` only supplies product and customer names.
    """

    def build_product_marts() -> dict[str, DataFrame]:
        product_totals = materialize(
            aggregate_fact_by_product(fact_df), "product_totals"
        )
        enriched_df = product_totals.join(
            sales.products.select("product_id", "product_name"), "product_id"
        )
        return {
            "product_sales": marts.product_sales(enriched_df),
            "sales_by_category": marts.sales_by_category(product_totals),
        }

    def build_order_marts() -> dict[str, DataFrame]:
        totals = materialize(
            aggregate_fact_by_customer_and_by_day(fact_df), "order_totals"
        )
        customer_totals = totals.filter(isnotnull("customer_id"))
        daily_totals = totals.filter(isnotnull("order_date"))
        enriched_df = customer_totals.join(
            sales.customers.select("customer_id", "first_name", "last_name"),
            "customer_id",
        )
        return {
            "customer_sales": marts.customer_sales(enriched_df),
            "sales_by_country": marts.sales_by_country(customer_totals),
            "daily_sales": marts.daily_sales(daily_totals),
            "monthly_sales": marts.monthly_sales(daily_totals),
            "yearly_sales": marts.yearly_sales(daily_totals),
            "sales_summary": marts.sales_summary(customer_totals),
        }

    builders = {
        (
            build_product_marts
            if name in ("product_sales", "sales_by_category")
            else build_order_marts
        )
        for name in mart_names
    }
    return {
        name: df
        for mart_dfs in run_concurrently(fact_df.sparkSession, *builders)
        for name, df in mart_dfs.items()
    }
