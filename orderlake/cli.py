"""The command line: one command for each stage of the pipeline."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake import queries
from orderlake.jobs import source
from orderlake.jobs.full_load import STAGES, FullLoad
from orderlake.jobs.new_files import load_new_files
from orderlake.jobs.publish import summarize_tables, publish
from orderlake.jobs.quarantine import quarantine_rejected_rows
from orderlake.jobs.refresh import Refresh
from orderlake.jobs.transform import transform
from orderlake.jobs.validate import validate
from orderlake.operators.reshape import union_labelled
from orderlake.plans.history import valid_order_updates
from orderlake.schemas import (
    CUSTOMER_VERSIONS_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    SOURCE_TABLES,
)
from orderlake.session import build_session, tune_shuffle_partitions
from orderlake.sources.catalog import Warehouse
from orderlake.sources.database import Database
from orderlake.sources.files import create_file_stream_reader
from orderlake.sources.raw_zone import RawZone
from orderlake.sources.synthetic import Sizes
from orderlake.sources.zones import AnalyticsZone, CleanZone
from orderlake.streaming.daily_sales import LiveDailySales
from orderlake.streaming.ingest import RawIngest
from orderlake.streaming.orders import LatestOrderStatus, OrderBursts
from orderlake.streaming.payments import OrderPaymentMatch, PaymentFailureRates

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 100
_CREDENTIAL_ENV_VARS = {
    "user": "ORDERLAKE_JDBC_USER",
    "password": "ORDERLAKE_JDBC_PASSWORD",
}

# Streaming job name -> (job class, input streams, lookup tables from the clean zone).
_STREAMS = {
    "ingest": (RawIngest, ["lines"], []),
    "daily-sales": (
        LiveDailySales,
        ["order_items"],
        ["orders", "products", "customers"],
    ),
    "order-status": (LatestOrderStatus, ["order_updates"], []),
    "order-bursts": (OrderBursts, ["orders"], []),
    "payment-match": (OrderPaymentMatch, ["orders", "payments"], []),
    "payment-failures": (PaymentFailureRates, ["payments"], []),
}


def _generate(spark: SparkSession, args: Arguments) -> None:
    """Write five synthetic source tables as Parquet."""
    source.store_generated_tables(
        spark, args.tables, Sizes.for_orders(args.orders), args.seed, args.as_of
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Recreate the source tables in a database and load the generated rows."""
    tables = {name: CleanZone(spark, args.tables).read(name) for name in SOURCE_TABLES}
    for name, stats in source.load_database(
        tables, _build_database(spark, args.jdbc_url, args.connections)
    ).items():
        print(f"{name}: {stats.rows} rows")


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract the source tables from a database into the raw zone."""
    source.extract(_build_database(spark, args.jdbc_url, args.connections), args.raw)


def _manifest(spark: SparkSession, args: Arguments) -> None:
    """List the files of the raw zone with their sizes and line counts."""
    _write_or_show(
        RawZone(spark, args.raw).manifest().orderBy("table_name", "file_name"), args.out
    )


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the clean zone, the fact table and the marts from the raw zone."""
    transform(spark, args.raw, args.clean, args.analytics, args.as_of, args.multiline)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Register the fact table and the marts in the catalog."""
    warehouse = Warehouse(spark, args.database)
    publish(AnalyticsZone(spark, args.analytics), warehouse)
    _show(summarize_tables(warehouse))


def _validate(spark: SparkSession, args: Arguments) -> int:
    """Check the source and the warehouse and save the report. Exits with 1 if a check fails."""
    if args.source.startswith("jdbc:"):
        read = _build_database(spark, args.source, args.connections).read
    else:
        read = RawZone(spark, args.source, args.multiline).read
    zone = AnalyticsZone(spark, args.analytics)
    tune_shuffle_partitions(spark, zone.table("fact_sales").size())
    return _get_exit_code(
        validate(
            {name: read(name) for name in SOURCE_TABLES},
            _ensure_warehouse(spark, args),
            zone,
            args.as_of,
        )
    )


def _full_load(spark: SparkSession, args: Arguments) -> int:
    """Transform, publish and validate. Rerun with the same --as-of to resume an interrupted load."""
    raw = RawZone(spark, args.raw, args.multiline)
    analytics = AnalyticsZone(spark, args.analytics)
    load = FullLoad(
        raw,
        CleanZone(spark, args.clean),
        analytics,
        Warehouse(spark, args.database),
        args.as_of,
    )
    load.run(args.stop_after)
    return (
        _get_exit_code(analytics.validation_report().read())
        if args.stop_after == "validate"
        else 0
    )


def _load_new(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load files landed since the last run into the clean zone, the fact table and the marts."""
    raw = RawZone(spark, args.raw, args.multiline)
    zone = AnalyticsZone(spark, args.analytics)
    tune_shuffle_partitions(spark, raw.size())
    load_new_files(raw, CleanZone(spark, args.clean), zone, args.as_of)
    publish(zone, Warehouse(spark, args.database))


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Apply a batch of order updates or customer versions to the fact table and all marts."""
    if not args.updates and not args.versions:
        raise SystemExit("refresh needs --updates or --versions")
    clean = CleanZone(spark, args.clean)
    zone = AnalyticsZone(spark, args.analytics)
    tune_shuffle_partitions(spark, clean.table("order_items").size())
    refresh = Refresh(clean.read, zone)
    if args.updates:
        updates = spark.read.schema(ORDER_UPDATES_SCHEMA).parquet(args.updates)
        refresh.apply_order_updates(valid_order_updates(updates, args.as_of))
    if args.versions:
        refresh.apply_customer_versions(
            spark.read.schema(CUSTOMER_VERSIONS_SCHEMA).parquet(args.versions)
        )
    publish(zone, Warehouse(spark, args.database))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the fact table's small files into full-size files with non-overlapping order id ranges."""
    zone = AnalyticsZone(spark, args.analytics, args.rows_per_file)
    tune_shuffle_partitions(spark, zone.table("fact_sales").size())
    zone.table("fact_sales").compact()
    publish(zone, Warehouse(spark, args.database))


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Store the raw rows that cleaning drops, and count them by table and reason."""
    raw = RawZone(spark, args.raw, args.multiline)
    tune_shuffle_partitions(spark, raw.size())
    rejected = quarantine_rejected_rows(
        spark, raw.read_all(), args.quarantine, args.as_of
    )
    _show(
        union_labelled(rejected, "table_name")
        .groupBy("table_name", "reason")
        .count()
        .orderBy("table_name", "reason")
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on incoming files and show its result. Rerun with the same --state to resume."""
    raw = RawZone(spark, args.input, args.multiline)

    def read_stream(name: str) -> DataFrame:
        if name == "order_updates":
            return (
                create_file_stream_reader(spark)
                .schema(ORDER_UPDATES_SCHEMA)
                .parquet(args.input)
            )
        return raw.stream_lines() if name == "lines" else raw.stream(name)

    job_class, inputs, lookups = _STREAMS[args.job]
    if lookups and not args.lookups:
        raise SystemExit(f"{args.job} needs --lookups")
    lookup_tables = {
        name: CleanZone(spark, args.lookups).read(name) for name in lookups
    }
    job = job_class(spark, args.state, interval=args.interval, **lookup_tables)
    job.start(*map(read_stream, inputs)).awaitTermination()
    _write_or_show(job.result(), args.out)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a statement over the warehouse tables."""
    _write_or_show(_ensure_warehouse(spark, args).sql(args.statement), args.out)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a folder of Parquet tables, and show or save its result."""
    available = discover_queries()
    if args.name not in available:
        raise SystemExit(
            f"unknown query {args.name!r}; choose from: {', '.join(sorted(available))}"
        )
    _write_or_show(available[args.name](spark, args.data), args.out)


_OPTIONS = {
    "--tables": {"required": True, "help": "folder of the generated Parquet tables"},
    "--orders": {
        "type": int,
        "default": 500_000,
        "help": "number of orders; the other tables follow from it",
    },
    "--seed": {"type": int, "default": 0},
    "--jdbc-url": {
        "required": True,
        "help": f"credentials are read from {' and '.join(_CREDENTIAL_ENV_VARS.values())}",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most database connections per table",
    },
    "--source": {"required": True, "help": "a JDBC URL or the root of the raw zone"},
    "--raw": {"required": True, "help": "root of the raw zone"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted values in the raw zone may hold line breaks",
    },
    "--clean": {"required": True, "help": "root of the clean zone"},
    "--analytics": {"required": True, "help": "root of the analytics zone"},
    "--quarantine": {"required": True, "help": "folder for the rejected rows"},
    "--database": {"default": "orderlake", "help": "name of the warehouse database"},
    "--updates": {"help": "Parquet table of order updates"},
    "--versions": {"help": "Parquet table of customer versions"},
    "--rows-per-file": {"type": int, "default": AnalyticsZone.rows_per_file},
    "--stop-after": {"choices": STAGES, "default": STAGES[-1]},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it has an offset; now by default",
    },
    "--data": {"required": True, "help": "folder of the input Parquet tables"},
    "--out": {
        "help": f"new folder for the whole result as Parquet; without it, {_MAX_DISPLAY_ROWS} rows are shown"
    },
    "--input": {
        "required": True,
        "help": "root of the raw zone; for order-status, a folder of Parquet updates",
    },
    "--state": {"required": True, "help": "folder for the job's checkpoint and tables"},
    "--lookups": {"help": "root of the clean zone, for daily-sales"},
    "--interval": {
        "help": 'keep running, with a batch this often, such as "5 minutes"'
    },
    "job": {"choices": _STREAMS},
    "statement": {},
    "name": {},
}

_COMMANDS = {
    "generate": (_generate, "--tables --orders --seed --as-of"),
    "load": (_load, "--tables --jdbc-url --connections"),
    "extract": (_extract, "--jdbc-url --connections --raw"),
    "manifest": (_manifest, "--raw --out"),
    "transform": (_transform, "--raw --multiline --clean --analytics --as-of"),
    "publish": (_publish, "--analytics --database"),
    "validate": (
        _validate,
        "--source --connections --multiline --analytics --database --as-of",
    ),
    "full-load": (
        _full_load,
        "--raw --multiline --clean --analytics --database --as-of --stop-after",
    ),
    "load-new": (_load_new, "--raw --multiline --clean --analytics --database --as-of"),
    "refresh": (
        _refresh,
        "--updates --versions --clean --analytics --database --as-of",
    ),
    "compact": (_compact, "--analytics --database --rows-per-file"),
    "quarantine": (_quarantine, "--raw --multiline --quarantine --as-of"),
    "stream": (_stream, "job --input --multiline --state --lookups --interval --out"),
    "sql": (_sql, "statement --analytics --database --out"),
    "query": (_query, "name --data --out"),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, as_of=datetime.now(timezone.utc))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `orderlake.queries` that take a `data_dir` parameter, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _build_database(spark: SparkSession, url: str, max_connections: int) -> Database:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(spark, url, credentials, max_connections)


def _ensure_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    """Return the warehouse, publishing it if it is not in the catalog, as in any new session without a metastore."""
    warehouse = Warehouse(spark, args.database)
    if not spark.catalog.databaseExists(args.database):
        publish(AnalyticsZone(spark, args.analytics), warehouse)
    return warehouse


def _get_exit_code(report: DataFrame) -> int:
    _show(report.orderBy("layer", "check_name"))
    return 0 if report.filter(col("status") == "fail").isEmpty() else 1


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
