"""Input readers and output locations for the built-in queries. Each input is a named Parquet table."""

from collections.abc import Iterable
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.plans import cleaning, history
from orderlake.plans.sales import Sales, get_booked_lines
from orderlake.session import configure, tune_shuffle_partitions
from orderlake.sources.catalog import Warehouse
from orderlake.sources.files import FileStore
from orderlake.sources.zones import AnalyticsZone, CleanZone
from orderlake.workspace import create_output_folder, create_scratch_folder

# Timestamp of the shop's main extract. Later records are treated as future-dated.
AS_OF = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)
SEED = 2025


class Shop:
    """Reads the tables under `data_dir` with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self._data_dir = data_dir
        self._files = FileStore(spark, data_dir)

    def raw(self, table: str) -> DataFrame:
        return self._read(f"raw_{table}", schemas.RAW_SCHEMAS[table])

    def raw_tables(
        self, tables: Iterable[str] = schemas.SOURCE_TABLES
    ) -> dict[str, DataFrame]:
        return {table: self.raw(table) for table in tables}

    def clean(self, table: str) -> DataFrame:
        return cleaning.clean(table, self.raw(table), AS_OF)

    def clean_tables(
        self, tables: Iterable[str] = schemas.SOURCE_TABLES
    ) -> dict[str, DataFrame]:
        """Return lazily cleaned tables, for queries that scan them once."""
        return {table: self.clean(table) for table in tables}

    def stored_clean_tables(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Clean and materialize tables, for queries that scan them more than once."""
        return CleanZone(self.spark, create_scratch_folder(self.spark, "clean")).store(
            self.clean_tables(tables)
        )

    def sales(self) -> Sales:
        return Sales(**self.clean_tables(schemas.SALES_TABLES))

    def stored_sales(self) -> Sales:
        return Sales(**self.stored_clean_tables(schemas.SALES_TABLES))

    def order_updates(self) -> DataFrame:
        return self._read("order_updates", schemas.ORDER_UPDATES_SCHEMA)

    def valid_order_updates(self) -> DataFrame:
        return history.valid_order_updates(self.order_updates(), AS_OF)

    def customer_versions(self) -> DataFrame:
        return self._read("customer_versions", schemas.CUSTOMER_VERSIONS_SCHEMA)

    def fact_archive(self) -> DataFrame:
        return self._read("fact_archive", schemas.FACT_SCHEMA)

    def archived_lines(self) -> DataFrame:
        return get_booked_lines(self.fact_archive(), AS_OF)

    def landed_lines(self) -> DataFrame:
        return self._read("landed_lines", schemas.LANDED_LINES_SCHEMA)

    def outlet(self, table: str) -> DataFrame:
        """Read a source table of the outlet, the second shop from which `landed_lines` was extracted."""
        return self._read(f"outlet_{table}", schemas.RAW_SCHEMAS[table])

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self._data_dir}/{name}.parquet"
        tune_shuffle_partitions(self.spark, self._files.size(path))
        return self.spark.read.schema(schema).parquet(path)


def create_analytics_zone(
    spark: SparkSession, rows_per_file: int = AnalyticsZone.rows_per_file
) -> AnalyticsZone:
    return AnalyticsZone(spark, create_output_folder(spark, "analytics"), rows_per_file)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with a unique database name, so a query cannot overwrite unrelated tables."""
    return Warehouse(spark, f"orderlake_{uuid4().hex[:12]}")
