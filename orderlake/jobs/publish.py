"""Publish the analytics zone as a warehouse database. No data is copied."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from orderlake.operators.reshape import union_labelled
from orderlake.schemas import WAREHOUSE_TABLES
from orderlake.sources.catalog import Warehouse
from orderlake.sources.zones import AnalyticsZone


def publish(
    zone: AnalyticsZone,
    warehouse: Warehouse,
    table_names: tuple[str, ...] = tuple(WAREHOUSE_TABLES),
) -> None:
    """Register stored tables in the catalog, replacing existing registrations."""
    warehouse.create(f"{zone.root}/_database")
    for name in table_names:
        warehouse.register(name, zone.table(name))


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the column names, partition count and row count of every table, read through the catalog."""

    def summarize_table(name: str) -> DataFrame:
        df = warehouse.table(name)
        return df.agg(
            lit(",".join(df.columns)).alias("column_names"),
            lit(warehouse.partition_count(name)).cast("long").alias("partition_count"),
            count("*").alias("row_count"),
        )

    return union_labelled(
        {name: summarize_table(name) for name in warehouse.table_names()}, "table_name"
    )
