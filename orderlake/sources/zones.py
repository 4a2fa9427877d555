"""The clean and analytics zones, each with one directory per Parquet table under its root."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.concurrency import run_for_each
from orderlake.schemas import (
    CLEAN_SCHEMAS,
    CLEANING_AUDIT_SCHEMA,
    LOAD_AUDIT_SCHEMA,
    DUPLICATE_PAIRS_SCHEMA,
    VALIDATION_REPORT_SCHEMA,
    WAREHOUSE_TABLES,
)
from orderlake.sources.tables import ParquetTable


@dataclass(frozen=True)
class CleanZone:
    """The five cleaned source tables."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/{name}", CLEAN_SCHEMAS[name])

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def audit(self, name: str) -> ParquetTable:
        """Return the audit table of raw, clean and dropped row counts from a table's last full load."""
        return ParquetTable(
            self.spark, f"{self.root}/_audit/{name}", CLEANING_AUDIT_SCHEMA
        )

    def store(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite the given tables concurrently and read them back."""
        return run_for_each(
            self.spark,
            lambda name: self.table(name).overwrite(tables[name]).read(),
            tables,
        )


@dataclass(frozen=True)
class AnalyticsZone:
    """The fact table, the seven data marts and their latest data quality reports."""

    spark: SparkSession
    root: str
    rows_per_file: int = ParquetTable.rows_per_file

    def table(self, name: str) -> ParquetTable:
        layout = WAREHOUSE_TABLES[name]
        path = f"{self.root}/{name}"
        return ParquetTable(
            self.spark,
            path,
            layout.schema,
            layout.partition_by,
            layout.cluster_by,
            self.rows_per_file,
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def validation_report(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.root}/validation_report", VALIDATION_REPORT_SCHEMA
        )

    def repeated_pairs(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.root}/repeated_pairs", DUPLICATE_PAIRS_SCHEMA
        )

    def load_audit(self) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/load_audit", LOAD_AUDIT_SCHEMA)
