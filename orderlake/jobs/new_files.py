"""Incremental load of newly landed files into the clean zone, the fact table and the marts."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderlake.concurrency import run_for_each, run_concurrently
from orderlake.jobs.refresh import Refresh
from orderlake.operators.dedup import deduplicate_by_key
from orderlake.operators.joins import lookup_join
from orderlake.operators.reshape import union_all
from orderlake.plans.cleaning import rules_for, nullify_empty_strings
from orderlake.plans.sales import Sales
from orderlake.schemas import (
    CLEAN_SCHEMAS,
    KEYS,
    RAW_SCHEMAS,
    SOURCE_TABLES,
    TEXT,
    build_schema,
)
from orderlake.sources.journal import JournalEntry
from orderlake.sources.raw_zone import RawZone
from orderlake.sources.tables import ParquetTable
from orderlake.sources.zones import AnalyticsZone, CleanZone
from orderlake.workspace import materialize

_LOADED_FILES_SCHEMA = build_schema(path=TEXT)


class _TableChanges(NamedTuple):
    """The ids whose deduplicated raw record has changed, and the clean rows for those that are now valid."""

    ids: DataFrame
    rows: DataFrame


def load_new_files(
    raw: RawZone, clean: CleanZone, analytics: AnalyticsZone, as_of: datetime
) -> None:
    """Update all thirteen stored tables to match a full load, reading only unprocessed files.

    An order item is included in sales once its order, product and customer have arrived. Each row is validated
    once, against the `as_of` of the run that reads it. The tables and the loaded-files log are committed atomically.
    """
    refresh = Refresh(clean.read, analytics)
    with refresh.changing() as txn:
        changes = run_for_each(
            raw.spark,
            lambda name: _merge_new_files(txn, raw, clean, name, as_of),
            SOURCE_TABLES,
        )
        changes = {
            name: table_changes
            for name, table_changes in changes.items()
            if table_changes and name != "payments"
        }
        if not changes:
            for name in refresh.tables:
                analytics.table(name).created()
            return

        def read_with_changes(name: str) -> DataFrame:
            if name not in changes:
                return clean.read(name)
            return (
                clean.read(name)
                .join(changes[name].ids, KEYS[name], "left_anti")
                .unionByName(changes[name].rows)
            )

        before, after = (
            refresh.with_updates(Sales.from_tables(read))
            for read in (clean.read, read_with_changes)
        )
        refresh.restate(
            txn,
            materialize(_affected_orders(changes, before, after), "affected"),
            before,
            after,
        )


def _merge_new_files(
    txn: JournalEntry, raw: RawZone, clean: CleanZone, name: str, as_of: datetime
) -> _TableChanges | None:
    """Merge new raw files into a clean table and return the changes, or None if there are no new files.

    Deduplication keeps the lowest-sorting record per id even if it is invalid, so those raw records are stored too.
    """
    key = KEYS[name]
    table = ParquetTable(
        raw.spark, clean.table(name).path, CLEAN_SCHEMAS[name], cluster_by=key
    )
    file_log = table.companion("files", _LOADED_FILES_SCHEMA)
    deduped_raw = table.companion("standing", RAW_SCHEMAS[name], key)
    new_files = materialize(
        raw.paths(name).join(file_log.read(), "path", "left_anti"), "new_files"
    )
    paths = new_files.toArrow()["path"].to_pylist()
    if not paths:
        return None

    incoming = materialize(
        deduplicate_by_key(nullify_empty_strings(raw.read(name, paths)), key), "arrived"
    )
    files = deduped_raw.files_with(incoming.select(key))
    existing = deduped_raw.read(files).join(incoming, key, "left_semi")
    upserts = materialize(
        deduplicate_by_key(incoming.unionByName(existing), key).exceptAll(existing),
        "winners",
    )
    table_changes = _TableChanges(
        upserts.select(key), rules_for(name, as_of).apply(upserts)
    )
    run_concurrently(
        raw.spark,
        lambda: file_log.replace_files(txn, [], new_files),
        lambda: deduped_raw.replace_keys(txn, table_changes.ids, upserts, files),
        lambda: table.replace_keys(txn, *table_changes),
    )
    return table_changes


def _affected_orders(
    changes: dict[str, _TableChanges], before: Sales, after: Sales
) -> DataFrame:
    items = (
        before.order_items.unionByName(changes["order_items"].rows)
        if "order_items" in changes
        else None
    )
    referencing_tables = {
        "order_items": items,
        "products": after.order_items,
        "customers": after.orders,
    }
    affected_ids = (
        (
            ids
            if name == "orders"
            else lookup_join(
                referencing_tables[name], ids, KEYS[name], "left_semi"
            ).select("order_id")
        )
        for name, (ids, _) in changes.items()
    )
    return union_all(affected_ids).distinct()
