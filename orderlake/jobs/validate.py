"""Validate the source tables and the published warehouse, and save the report."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from orderlake.plans import quality
from orderlake.sources.catalog import Warehouse
from orderlake.sources.zones import AnalyticsZone
from orderlake.workspace import materialize


def check_warehouse(
    warehouse: Warehouse, zone: AnalyticsZone, as_of: datetime
) -> DataFrame:
    """Run quality checks on the published catalog tables and save the top 20 duplicate keys to the zone."""
    tables = {name: warehouse.table(name) for name in quality.CHECKED_TABLES}
    duplicate_keys = materialize(
        quality.find_duplicate_keys(tables["fact_sales"]), "repeated_pairs"
    )
    zone.repeated_pairs().overwrite(quality.get_top_duplicates(duplicate_keys))
    return quality.run_warehouse_checks(tables, duplicate_keys, as_of)


def validate(
    source_tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    zone: AnalyticsZone,
    as_of: datetime,
) -> DataFrame:
    """Run the source and warehouse checks and overwrite the zone's report. Failed checks do not fail the job."""
    report_df = quality.validation_report(
        quality.run_source_checks(source_tables),
        check_warehouse(warehouse, zone, as_of),
        as_of,
    )
    return zone.validation_report().overwrite(report_df).read()
