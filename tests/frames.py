"""Helpers for building small test DataFrames from in-memory rows."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(rows: list[tuple], schema: StructType, zoned: bool) -> pa.Table:
    """Build an Arrow table, treating naive timestamps as UTC regardless of the system time zone."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema, timestamp_utc=zoned))


def create_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        create_arrow_table(rows, spark_schema, zoned=True), spark_schema
    )
