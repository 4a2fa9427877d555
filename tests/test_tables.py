"""Tests for Parquet table storage, updates, and catalog registration."""

from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderlake.queries.shop import create_warehouse
from orderlake.queries.warehouse import compact_fact_table
from orderlake.schemas import LONG, TEXT, build_schema
from orderlake.sources.tables import ParquetTable
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.frames import create_dataframe
from tests.stops import stopping_at_move

SCHEMA = build_schema(id=LONG, version=LONG, country=TEXT)
ROWS = [(1, 1, "Orr/Tamm Isles"), (2, 1, "São Tervin"), (3, 1, "007"), (4, 1, None)]


@pytest.fixture
def rows(spark):
    return lambda *records: create_dataframe(spark, list(records), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    return ParquetTable(
        spark, str(tmp_path / "it's a table"), SCHEMA, "country", "id"
    ).overwrite(rows(*ROWS))


def list_partition_folders(table: ParquetTable) -> list[str]:
    return sorted(
        partition_dir.name for partition_dir in Path(table.path).glob("country=*")
    )


def files(table: ParquetTable) -> set[Path]:
    return set(Path(table.path).glob("country=*/*.parquet"))


def replace_ids(table: ParquetTable, updates_df) -> None:
    with table.changing() as change:
        table.replace_keys(change, updates_df.select("id"), updates_df)


def test_overwrite_removes_stale_partitions_and_keeps_partition_values_as_strings(
    table, rows
):
    assert_same_rows(table.read(), ROWS)
    table.overwrite(rows((5, 1, "007")))
    assert_same_rows(table.read(), [(5, 1, "007")])
    assert list_partition_folders(table) == ["country=007"]


def test_upsert_keeps_latest_version_and_preserves_other_partitions(table, rows):
    unaffected_files = set(Path(table.path).glob("country=007/*"))
    for version in (3, 2, 3):
        with table.changing() as change:
            table.upsert(
                change, rows((4, version, None), (5, version, "UMT")), "id", ["version"]
            )
    assert_same_rows(table.read(), [*ROWS[:3], (4, 3, None), (5, 3, "UMT")])
    assert set(Path(table.path).glob("country=007/*")) == unaffected_files


def test_moving_rows_between_partitions_removes_empty_partitions(table, rows):
    replace_ids(table, rows((3, 2, "São Tervin"), (1, 2, "")))
    assert_same_rows(
        table.read(),
        [(1, 2, None), (2, 1, "São Tervin"), (3, 2, "São Tervin"), (4, 1, None)],
    )
    assert len(list_partition_folders(table)) == 2


def test_update_rewrites_only_affected_files_in_partition(table, rows):
    initial_rows = [(i * 7 % 100, 1, "UMT") for i in range(100)]
    table = replace(table, rows_per_file=10).overwrite(rows(*initial_rows))
    original_files = files(table)
    replace_ids(table, rows((91, 2, "UMT"), (98, 2, "UMT")))
    assert (len(original_files), len(original_files & files(table))) == (10, 9)
    assert_same_rows(
        table.read(), [(i, 1 + (i in (91, 98)), "UMT") for i in range(100)]
    )


@pytest.mark.parametrize("move", [1, 2, 3, 4, 5])
def test_interrupted_update_is_discarded_or_recovered_from_journal(table, rows, move):
    with stopping_at_move(move):
        replace_ids(table, rows((3, 2, "UMT")))
    with table.changing():
        assert_same_rows(
            table.read(), ROWS if move == 1 else [*ROWS[:2], (3, 2, "UMT"), ROWS[3]]
        )
    assert len(list_partition_folders(table)) == 4


def test_overwrite_discards_interrupted_update(table, rows):
    with stopping_at_move(3):
        replace_ids(table, rows((3, 2, "UMT")))
    with table.overwrite(rows((9, 9, "007"))).changing():
        assert_same_rows(table.read(), [(9, 9, "007")])


def test_compaction_recovers_from_interruption_and_skips_compacted_partitions(
    table, rows
):
    table.append(rows((7, 1, "007"), (1, 1, "007")))
    unaffected_files = {
        file for file in files(table) if "country=007" not in file.parts
    }
    with stopping_at_move(3):
        table.compact()
    table.compact()
    assert_same_rows(table.read(), [*ROWS, (7, 1, "007"), (1, 1, "007")])
    assert unaffected_files < files(table) and len(files(table)) == 4


@pytest.mark.parametrize(
    ("data", "size"), [("small_dir", 100), ("awkward_dir", 2), ("empty_dir", 2)]
)
def test_compaction_limits_file_count_and_writes_non_overlapping_order_id_ranges(
    request, spark, data, size
):
    data_dir = request.getfixturevalue(data)
    compacted_df = compact_fact_table(spark, data_dir, rows_per_file=size)
    expected = run_sql(
        "SELECT * REPLACE (nullif(country, '') AS country) FROM fact_archive", data_dir
    )
    assert_same_rows(compacted_df.drop("file_name"), expected)
    file_stats = collect_rows(
        compacted_df.groupBy("country", "file_name").agg(
            count("*"), F.min("order_id"), F.max("order_id")
        )
    )
    for country in {stats[0] for stats in file_stats}:
        row_counts = [stats[2] for stats in file_stats if stats[0] == country]
        assert max(row_counts) <= size and len(row_counts) <= -(
            -2 * sum(row_counts) // size
        )
        id_ranges = sorted(
            stats[3:]
            for stats in file_stats
            if stats[0] == country and stats[3] is not None
        )
        assert all(
            previous[1] <= current[0] for previous, current in pairwise(id_ranges)
        )


def test_missing_data_file_invalidates_marker(table):
    table.mark("load")
    assert table.is_marked("load") and not table.is_marked("other")
    next(Path(table.path).glob("*/*.parquet")).unlink()
    assert not table.is_marked("load")


@pytest.fixture
def warehouse(spark, tmp_path, table):
    warehouse = create_warehouse(spark)
    warehouse.create(str(tmp_path / "database"))
    warehouse.register("facts", table)
    return warehouse


def test_reregistering_or_dropping_table_preserves_data_files(warehouse, table):
    warehouse.register("facts", table)
    assert (warehouse.table_names(), warehouse.partition_count("facts")) == (
        ["facts"],
        4,
    )
    assert_same_rows(warehouse.table("facts"), ROWS)
    warehouse.drop("facts")
    assert warehouse.table_names() == []
    assert_same_rows(table.read(), ROWS)


def test_recover_partitions_syncs_added_and_removed_partitions(warehouse, table, rows):
    table.overwrite(rows((3, 1, "007"), (5, 1, "UMT")))
    warehouse.recover_partitions("facts")
    assert warehouse.partition_count("facts") == 2
    assert_same_rows(warehouse.table("facts"), table.read())


def test_sql_binds_parameters_and_preserves_current_database(spark, warehouse):
    statement = "SELECT id FROM facts WHERE country = :country"
    assert_same_rows(warehouse.sql(statement, {"country": "Orr/Tamm Isles"}), [(1,)])
    assert_same_rows(warehouse.sql(statement, {"country": "' OR '1' = '1"}), [])
    assert spark.catalog.currentDatabase() == "default"


def test_rejects_managed_tables_and_unsafe_identifiers(warehouse, table):
    table.read().write.saveAsTable(warehouse.qualified("managed"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.register("managed", table)
    with pytest.raises(ValueError, match="not a valid catalog name"):
        warehouse.drop("facts`; --")
