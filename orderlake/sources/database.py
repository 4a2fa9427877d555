"""JDBC access to the relational source database."""

import logging
import math
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from tempfile import TemporaryDirectory
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

from orderlake.functions.dates import parse_date, parse_timestamp
from orderlake.schemas import CLEAN_SCHEMAS, DATE, KEYS, MONEY, TEXT, TIME
from orderlake.session import is_local

log = logging.getLogger(__name__)

URL_SETTING = "spark.orderlake.jdbc.url"
MONEY_DECIMAL_TYPE = DecimalType(10, 2)

_MAX_LOAD_ATTEMPTS = 3
_ROWS_PER_CONNECTION = 50_000


class TableStats(NamedTuple):
    rows: int
    min_id: int | None
    max_id: int | None


def cast_to_database_types(
    table: str, df: DataFrame, exact_money: bool = True
) -> DataFrame:
    """Cast columns to their database types. Values that cannot be converted become null.

    Timestamps are stored in UTC without a time zone. Monetary values are decimals with scale 2, or
    finite doubles when `exact_money` is false.
    """

    def cast_column(name: str) -> Column:
        column = col(name)
        data_type = CLEAN_SCHEMAS[table][name].dataType
        is_text = df.schema[name].dataType == TEXT
        if data_type == DATE and is_text:
            return parse_date(name)
        if data_type == TIME:
            return (parse_timestamp(name) if is_text else column).cast("timestamp_ntz")
        if data_type == MONEY:
            return (
                column.try_cast(MONEY_DECIMAL_TYPE)
                if exact_money
                else when(F.abs(column) < math.inf, column)
            )
        return column

    return df.select(
        *(cast_column(name).alias(name) for name in CLEAN_SCHEMAS[table].names)
    )


@dataclass(frozen=True)
class Database:
    """A database that holds the source tables. Executors read from and write to it directly.

    `properties` holds JDBC connection properties, such as user and password. `connections` limits
    the concurrent tasks per table to avoid overloading the server.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5_000

    def __post_init__(self):
        # Spark has no dialect for this scheme, so MariaDB would parse its quoted identifiers as string literals.
        if self.url.lower().startswith("jdbc:mariadb:"):
            raise ValueError(
                "address MariaDB as jdbc:mysql://host/database?permitMysqlScheme instead"
            )

    def load_keyed(self, table: str, df: DataFrame) -> None:
        """Recreate a table with its primary key and insert `df`, whose keys must be unique and non-null.

        A task that is lost after committing is retried and violates the primary key. The load
        then resumes with the keys that are still missing from the database.
        """
        key = KEYS[table]
        # A non-nullable expression makes Spark declare the column NOT NULL, as a primary key requires.
        self._write(
            table, df.withColumn(key, coalesce(key, lit(0))).limit(0), "overwrite"
        )
        self._execute(f"ALTER TABLE {table} ADD PRIMARY KEY ({self._quoted(key)})")
        missing_df = df
        for attempt in range(1, _MAX_LOAD_ATTEMPTS + 1):
            try:
                self._write(table, missing_df, "append")
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _MAX_LOAD_ATTEMPTS:
                    raise
                log.warning(
                    "loading %s failed; resuming with the ids that are still missing",
                    table,
                )
                missing_df = df.join(self.read(table).select(key), key, "left_anti")

    def load_unkeyed(self, table: str, df: DataFrame) -> None:
        """Recreate a table without constraints and insert each row of `df` exactly once.

        Without a key, only the row count reveals duplicates from task retries. A mismatch restarts the load.
        """
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._write(table, df, "overwrite")
            if self.stats(table).rows == expected_count:
                return
        raise RuntimeError(
            f"table {table} does not hold the {expected_count} rows that were sent"
        )

    def stats(self, table: str) -> TableStats:
        """Return the row count and ID range, computed in the database."""
        key = self._quoted(KEYS[table])
        query = f"SELECT COUNT(*) AS row_count, MIN({key}) AS min_id, MAX({key}) AS max_id FROM {table}"
        return TableStats(*self._reader().option("query", query).load().first())

    def read(self, table: str, stats: TableStats | None = None) -> DataFrame:
        """Read a full table in parallel, partitioned by ID range. Null IDs go to the first partition."""
        stats = stats or self.stats(table)
        reader = self._reader().options(
            dbtable=table, fetchsize=self.batch_size, preferTimestampNTZ=True
        )
        num_partitions = min(
            self.connections, math.ceil(stats.rows / _ROWS_PER_CONNECTION)
        )
        if num_partitions > 1 and stats.min_id is not None:
            reader = reader.options(
                partitionColumn=KEYS[table],
                lowerBound=stats.min_id,
                upperBound=stats.max_id,
                numPartitions=num_partitions,
            )
        return reader.load()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.properties)

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, mode, dict(self.properties))

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _execute(self, statement: str) -> None:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().execute(statement)


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database at `spark.orderlake.jdbc.url`, defaulting to a temporary embedded one in local mode.

    Embedded Derby ships with Spark and needs no server, but it is only accessible in-process, so
    remote executors cannot use it.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    java = spark._jvm.java
    # Derby would otherwise leave a log file in the working directory.
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    with TemporaryDirectory(prefix="orderlake-database-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/source"
        java.sql.DriverManager.getConnection(f"{url};create=true").close()
        try:
            yield Database(spark, url)
        finally:
            # Derby reports even a successful shutdown as an exception.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};shutdown=true")
