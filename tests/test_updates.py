"""Tests that table updates and change detection avoid shuffling unchanged rows."""

import pytest
from pyspark.sql import functions as F

from orderlake.operators import joins
from orderlake.plans.quality import count_changed_rows, compute_row_digests
from orderlake.schemas import LONG, TEXT, build_schema
from orderlake.session import temporary_settings
from orderlake.sources.tables import ParquetTable
from tests.comparison import assert_same_rows
from tests.frames import create_dataframe
from tests.test_scaling import NO_BROADCAST_CONF, get_physical_plan

SCHEMA = build_schema(id=LONG, version=LONG, country=TEXT)
UNCHANGED_ROWS = [
    (None, 1, "UMT"),
    (-2, 1, "UMT"),
    (0, 1, None),
    (0, 1, None),
    (63, 1, "007"),
]
REPLACED_ROWS = [(-1, 1, "UMT"), (64, 1, "007"), (64, 1, None)]
NEW_ROWS = [(-1, 2, "007"), (1 << 62, 2, "UMT")]


def update(spark, base_dir) -> ParquetTable:
    table = ParquetTable(spark, str(base_dir / "table"), SCHEMA, "country", "id")
    table.overwrite(create_dataframe(spark, UNCHANGED_ROWS + REPLACED_ROWS, SCHEMA))
    with table.changing() as change:
        table.replace_keys(
            change,
            create_dataframe(spark, [(-1,), (64,), (1 << 62,)], "id long"),
            create_dataframe(spark, NEW_ROWS, SCHEMA),
        )
    return table


def test_unchanged_rows_are_copied_without_shuffle(spark, tmp_path, monkeypatch):
    plans, original_stage = [], ParquetTable._stage

    def spy_on_stage(table, change, files, df):
        plans.append(get_physical_plan(df))
        original_stage(table, change, files, df)

    monkeypatch.setattr(ParquetTable, "_stage", spy_on_stage)
    assert_same_rows(update(spark, tmp_path).read(), UNCHANGED_ROWS + NEW_ROWS)
    (copy_plan,) = (plan for plan in plans if "LeftAnti" in plan)
    assert "hashpartitioning" not in copy_plan and "Sort" not in copy_plan


def test_concurrent_file_writers_are_enabled_only_for_copying_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = {}
    original_stage = ParquetTable._stage

    def spy_on_stage(table, change, files, df):
        if files:
            writer_limits.update(
                copy=df.sparkSession.conf.get(conf_key),
                other_jobs=spark.conf.get(conf_key),
            )
        original_stage(table, change, files, df)

    monkeypatch.setattr(ParquetTable, "_stage", spy_on_stage)
    assert_same_rows(update(spark, tmp_path).read(), UNCHANGED_ROWS + NEW_ROWS)
    assert writer_limits == {"copy": "32", "other_jobs": "0"}


def test_large_id_set_skips_broadcast_and_returns_same_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_WORDS", 2)
    assert_same_rows(update(spark, tmp_path).read(), UNCHANGED_ROWS + NEW_ROWS)
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(
            joins.IdSet(spark.range(200)).within(spark.range(900))
        )


def test_change_detection_handles_duplicates_and_nulls_without_string_serialization(
    spark,
):
    def compute_digests(line_rows, place_rows):
        tables = {
            "lines": create_dataframe(spark, line_rows, "id long, a int, b int"),
            "places": create_dataframe(spark, place_rows, "name string"),
        }
        return compute_row_digests(tables)

    old_digests = compute_digests(
        [(1, 5, None), (2, 1, 1), (3, 1, 2), (3, 2, 1), (4, 1, 1), (None, 1, 1)],
        [(None,), ("UMT",)],
    )
    new_digests = compute_digests(
        [(1, None, 5), *[(2, 1, 1)] * 3, (3, 1, 1), (3, 2, 2), (4, 1, 1)],
        [("",), ("UMT",)],
    )
    change_counts_df = count_changed_rows(old_digests, new_digests)
    assert "LeftSemi" in get_physical_plan(
        change_counts_df
    ) and "md5" not in get_physical_plan(compute_row_digests({"ids": spark.range(3)}))
    assert_same_rows(change_counts_df, [("lines", 5, 4), ("places", 1, 1)])
