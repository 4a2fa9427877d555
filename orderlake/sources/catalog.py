"""Register and query the warehouse's Parquet tables in the Spark catalog."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.files import FileStore
from orderlake.sources.tables import ParquetTable

# The current database is shared by all threads using a session.
_CURRENT_DATABASE_LOCK = Lock()


@dataclass(frozen=True)
class Warehouse:
    """A catalog database of external tables. With a Hive metastore, it persists across sessions."""

    spark: SparkSession
    database: str

    def create(self, location: str) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {self._uri(location)}"
        )

    def register(self, name: str, table: ParquetTable) -> None:
        """Register existing Parquet files as an external table, replacing any previous registration."""
        self.drop(name)
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {self.qualified(name)} ({table.schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {self._uri(table.path)}"
        )
        if table.partition_by:
            self.recover_partitions(name)

    def recover_partitions(self, name: str) -> None:
        """Sync catalog partitions with storage. A new partitioned table reads as empty until this runs."""
        self.spark.sql(f"REPAIR TABLE {self.qualified(name)} SYNC PARTITIONS")

    def drop(self, name: str) -> None:
        """Drop an external table, keeping its files. Reject managed tables, whose files would be deleted."""
        qualified_name = self.qualified(name)
        catalog = self.spark.catalog
        if not catalog.tableExists(qualified_name):
            return
        if catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{qualified_name} is not an external table")
        self.spark.sql(f"DROP TABLE {qualified_name}")

    def table_names(self) -> list[str]:
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.database)}"
        ).collect()
        return [table.tableName for table in tables if not table.isTemporary]

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def partition_count(self, name: str) -> int:
        """Return the table's partition count from the catalog, or zero if it is unpartitioned."""
        description = self.spark.sql(f"DESCRIBE TABLE {self.qualified(name)}").collect()
        if all(row.col_name != "# Partition Information" for row in description):
            return 0
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").count()

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run SQL, resolving unqualified table names in this database and binding `:name` parameters."""
        catalog = self.spark.catalog
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(_quote_identifier(self.database))
            try:
                return self.spark.sql(query, args=dict(parameters or {}))
            finally:
                catalog.setCurrentDatabase(previous_database)

    def qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def _uri(self, path: str) -> str:
        """Return the absolute URI as a SQL literal. A relative path would resolve against the database location."""
        absolute_uri = FileStore(self.spark, path).qualify(path)
        return "'" + absolute_uri.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid catalog name")
    return f"`{name}`"
