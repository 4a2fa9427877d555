"""Build, publish and query the warehouse."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, to_date

from orderlake.functions.dates import timestamp_literal
from orderlake.functions.text import or_default
from orderlake.jobs import new_files
from orderlake.jobs.full_load import FullLoad
from orderlake.jobs.publish import summarize_tables, publish
from orderlake.jobs.transform import write_analytics, transform
from orderlake.operators.joins import lookup_join
from orderlake.operators.reshape import union_labelled
from orderlake.plans import quality
from orderlake.queries import sql
from orderlake.queries.cleaning import CLEANING_AUDIT_SQL
from orderlake.queries.ingestion import PARSED_LINES_SQL, landed_files
from orderlake.queries.marts import DAILY_SALES_SQL, WITH_LINES
from orderlake.queries.shop import AS_OF, Shop, create_analytics_zone, create_warehouse
from orderlake.schemas import MARTS, RAW_SCHEMAS, SOURCE_TABLES, WAREHOUSE_TABLES
from orderlake.sources.catalog import Warehouse
from orderlake.sources.landing import land_lines
from orderlake.sources.raw_zone import RawZone
from orderlake.sources.zones import AnalyticsZone, CleanZone
from orderlake.workspace import materialize, create_output_folder


def build_and_publish_warehouse(
    shop: Shop, marts: tuple[str, ...] = MARTS
) -> Warehouse:
    """Build the fact table and the given marts from the raw tables, and publish them."""
    zone = create_analytics_zone(shop.spark)
    warehouse = create_warehouse(shop.spark)
    write_analytics(shop.sales(), zone, marts)
    publish(zone, warehouse, ("fact_sales", *marts))
    return warehouse


def _publish_archive(shop: Shop) -> Warehouse:
    """Write the archive partitioned by country and register it as `fact_sales`."""
    zone = create_analytics_zone(shop.spark)
    warehouse = create_warehouse(shop.spark)
    zone.table("fact_sales").overwrite(shop.fact_archive())
    publish(zone, warehouse, ("fact_sales",))
    return warehouse


def transform_raw_to_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw tables as CSV, run the main batch job, and return row counts and totals for its 13 tables."""
    tables = Shop(spark, data_dir).raw_tables()
    root = create_output_folder(spark, "lake")
    raw_zone = RawZone(spark, f"{root}/raw").land(tables)
    clean_zone = CleanZone(spark, f"{root}/clean")
    analytics_zone = AnalyticsZone(spark, f"{root}/analytics")
    transform(spark, raw_zone.root, clean_zone.root, analytics_zone.root, AS_OF)
    return _count_stored_rows(clean_zone, analytics_zone)


def _count_stored_rows(
    clean_zone: CleanZone, analytics_zone: AnalyticsZone
) -> DataFrame:
    counts_by_zone = {
        "clean": quality.count_table_rows(
            {name: clean_zone.read(name) for name in SOURCE_TABLES}
        ),
        "analytics": quality.compute_table_totals(
            {name: analytics_zone.read(name) for name in WAREHOUSE_TABLES}
        ),
    }
    return union_labelled(counts_by_zone, "zone")


# Row count of each warehouse table, expressed as an aggregate over the sales lines.
WAREHOUSE_ROWS = {
    "fact_sales": "count(*)",
    "daily_sales": "count(DISTINCT CAST(order_date AS DATE))",
    "monthly_sales": "count(DISTINCT date_trunc('month', order_date))",
    "yearly_sales": "count(DISTINCT year(order_date))",
    "customer_sales": "count(DISTINCT customer_id)",
    "product_sales": "count(DISTINCT product_id)",
    "sales_by_country": "count(DISTINCT country)",
    "sales_by_category": "count(DISTINCT category)",
}


def table_totals_sql(lines_table: str) -> str:
    """Return SQL for the row count, quantity and revenue of each warehouse table built from `lines_table`."""
    return sql.union_all(f"""SELECT '{table}' AS table_name, {count_expr} AS row_count,
                CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, {sql.total()} AS total_sales
            FROM {lines_table}""" for table, count_expr in WAREHOUSE_ROWS.items())


_STORED_ROW_COUNTS = [
    *(
        f"SELECT 'clean' AS zone, '{table}' AS table_name, count(*) AS row_count FROM clean_{table}"
        for table in SOURCE_TABLES
    ),
    f"SELECT 'analytics' AS zone, * FROM ({table_totals_sql('lines')})",
]
STORED_ROW_COUNTS_SQL = (
    f"{WITH_LINES} SELECT * FROM ({sql.union_all(_STORED_ROW_COUNTS)})"
)


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the fact table and marts, and return a catalog summary of each table."""
    return summarize_tables(build_and_publish_warehouse(Shop(spark, data_dir)))


_INVENTORY_SQL = sql.union_all(
    f"""SELECT '{table}' AS table_name, '{",".join(spec.schema.names)}' AS column_names,
            count(DISTINCT {spec.partition_by or "NULL"}) AS partition_count, {WAREHOUSE_ROWS[table]} AS row_count
        FROM lines""" for table, spec in WAREHOUSE_TABLES.items()
)
WAREHOUSE_INVENTORY_SQL = f"{WITH_LINES} SELECT * FROM ({_INVENTORY_SQL})"


def _run_load_with_restart(shop: Shop) -> FullLoad:
    """Run a full load of the landed files, stopping after the clean stage and then resuming."""
    clean_zone = CleanZone(shop.spark, create_output_folder(shop.spark, "clean"))
    job = FullLoad(
        landed_files(shop),
        clean_zone,
        create_analytics_zone(shop.spark),
        create_warehouse(shop.spark),
        AS_OF,
    )
    job.run(stop_after="clean")
    job.run()
    return job


def full_load_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files with a restart after the clean stage, and return the published daily sales mart."""
    return _run_load_with_restart(Shop(spark, data_dir)).warehouse.table("daily_sales")


_PARSED_AS_RAW_TABLES = ", ".join(
    f"raw_{table} AS (SELECT {', '.join(schema.names)} FROM parsed WHERE table_name = '{table}')"
    for table, schema in RAW_SCHEMAS.items()
)
LANDED_DAILY_SALES_SQL = f"""
    WITH parsed AS ({PARSED_LINES_SQL}), {_PARSED_AS_RAW_TABLES} SELECT * FROM ({DAILY_SALES_SQL})
"""


def full_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table of a restarted load: cleaning counts, joined row count and top 20 duplicate keys."""
    return _run_load_with_restart(Shop(spark, data_dir)).analytics.load_audit().read()


LOAD_AUDIT_SQL = f"""
    WITH parsed AS ({PARSED_LINES_SQL}), {_PARSED_AS_RAW_TABLES}, sold AS ({WITH_LINES} FROM lines)
    SELECT table_name, measure, CAST(NULL AS BIGINT) AS order_id, CAST(NULL AS BIGINT) AS product_id, observed
    FROM ({CLEANING_AUDIT_SQL}) UNPIVOT (observed FOR measure IN (raw_rows, clean_rows, dropped_rows))
    UNION ALL SELECT 'fact_sales', 'joined_rows', NULL, NULL, count(*) FROM sold
    UNION ALL (
        SELECT 'fact_sales', 'repeated_pair', order_id, product_id, count(*) AS observed FROM sold
        GROUP BY order_id, product_id HAVING observed > 1 ORDER BY observed DESC, order_id, product_id LIMIT 20
    )
"""

# File arrival cutoff for each incremental run. None means no cutoff.
_RUN_TIMES = (AS_OF + timedelta(minutes=30), AS_OF + timedelta(minutes=45), None)


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads as files land, and return row counts and totals for the 13 tables after each."""
    lines_df = Shop(spark, data_dir).landed_lines()
    root = create_output_folder(spark, "lake")
    raw_zone = RawZone(spark, f"{root}/raw")
    clean_zone = CleanZone(spark, f"{root}/clean")
    analytics_zone = AnalyticsZone(spark, f"{root}/analytics")
    file_keys = ["table_name", "file_name"]
    run_col = 1 + sum(
        (F.min("landed_at") > timestamp_literal(cutoff)).cast("int")
        for cutoff in _RUN_TIMES
        if cutoff
    )
    file_runs_df = materialize(
        lines_df.groupBy(*file_keys).agg(run_col.alias("run")), "file_arrivals"
    )
    counts_by_run = {}
    for run_number in range(1, len(_RUN_TIMES) + 1):
        land_lines(
            lookup_join(
                lines_df,
                file_runs_df.filter(col("run") == run_number),
                file_keys,
                "left_semi",
            ),
            raw_zone,
        )
        new_files.load_new_files(raw_zone, clean_zone, analytics_zone, AS_OF)
        counts_by_run[run_number] = materialize(
            _count_stored_rows(clean_zone, analytics_zone), "stored_sizes"
        )
    return union_labelled(counts_by_run, "run_number")


def _row_counts_after_run_sql(run_number: int, cutoff: datetime | None) -> str:
    arrival_filter = (
        f"min(landed_at) <= TIMESTAMP '{cutoff:%Y-%m-%d %H:%M:%S}'"
        if cutoff
        else "true"
    )
    return f"""
        WITH arrived AS (SELECT table_name, file_name FROM landed_lines GROUP BY 1, 2 HAVING {arrival_filter}),
            parsed AS (FROM ({PARSED_LINES_SQL}) SEMI JOIN arrived USING (table_name, file_name)),
            {_PARSED_AS_RAW_TABLES}
        SELECT {run_number} AS run_number, * FROM ({STORED_ROW_COUNTS_SQL})
    """


ROW_COUNTS_AFTER_EACH_RUN_SQL = sql.union_all(
    _row_counts_after_run_sql(*run) for run in enumerate(_RUN_TIMES, 1)
)


def compact_fact_table(
    spark: SparkSession,
    data_dir: str,
    rows_per_file: int = 50_000,
    num_batches: int = 4,
) -> DataFrame:
    """Append the archive in batches, compact the small files, and return each row with its file name."""
    archive_df = Shop(spark, data_dir).fact_archive()
    fact_table = create_analytics_zone(spark, rows_per_file).table("fact_sales")
    for batch_id in range(num_batches):
        fact_table.append(
            archive_df.filter(
                pmod(F.hash(to_date("order_date")), lit(num_batches)) == batch_id
            )
        )
    fact_table.compact()
    return fact_table.read().select("*", "_metadata.file_name")


def recover_fact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register existing country partitions in the catalog, and query the row count and total quantity of each."""
    fact_df = _publish_archive(Shop(spark, data_dir)).table("fact_sales")
    return fact_df.groupBy("country").agg(
        count("*").alias("row_count"),
        or_default(F.sum("quantity"), 0).alias("total_quantity"),
    )


PARTITION_SIZES_SQL = """
    SELECT nullif(country, '') AS country, count(*) AS row_count,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
    FROM fact_archive GROUP BY 1
"""

# Ad hoc analyst query in Spark SQL. The country filter prunes the scan to a single partition.
_MARKET_REPORT_SQL = """
    SELECT year(order_date) AS year, month(order_date) AS month, category,
        count(DISTINCT order_id) AS total_orders, count(*) AS line_count,
        CAST(sum(CAST(if(total_amount < 1e20, total_amount, 0) AS DECIMAL(28, 2))) AS DOUBLE)
            + sum(if(total_amount < 1e20, 0, total_amount)) AS total_sales
    FROM fact_sales
    WHERE country = :country AND status = :status AND order_date <= :as_of
        AND total_amount >= 0.01 AND total_amount < double('infinity')
    GROUP BY ALL
"""


def query_warehouse(
    spark: SparkSession,
    data_dir: str,
    country: str = "Veloria",
    status: str = "completed",
) -> DataFrame:
    """Publish the archive and run a SQL query for monthly sales per category, filtered by country and status."""
    warehouse = _publish_archive(Shop(spark, data_dir))
    return warehouse.sql(
        _MARKET_REPORT_SQL, {"country": country, "status": status, "as_of": AS_OF}
    )


MARKET_SALES_SQL = f"""
    SELECT {sql.date_parts("order_date", "year", "month")}, category, count(DISTINCT order_id) AS total_orders,
        count(*) AS line_count, {sql.total()} AS total_sales
    FROM ({sql.ARCHIVED_LINES}) WHERE country = 'Veloria' AND status = 'completed' GROUP BY ALL
"""
