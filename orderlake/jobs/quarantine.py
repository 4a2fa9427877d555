"""Quarantine malformed lines and invalid rows, recording the reason for each."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.concurrency import run_for_each
from orderlake.plans import cleaning, diagnostics, quality
from orderlake.sources.tables import store


def quarantine_malformed_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the malformed raw lines, and return it."""
    return store(diagnostics.find_malformed_lines(lines), path)


def quarantine_rejected_rows(
    spark: SparkSession, raw_tables: Mapping[str, DataFrame], root: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Overwrite each table's directory under `root` with the raw rows rejected by cleaning, and return them."""
    return run_for_each(
        spark,
        lambda name: store(
            cleaning.rejected(name, raw_tables[name], as_of), f"{root}/{name}"
        ),
        raw_tables,
    )


def quarantine_violating_rows(fact: DataFrame, path: str, as_of: datetime) -> DataFrame:
    """Overwrite the table at `path` with copies of the fact rows that violate a data quality rule, and return it."""
    return store(quality.find_violating_rows(fact, as_of), path)
