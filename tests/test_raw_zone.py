"""Tests for landing, reading and listing CSV files in the raw zone."""

import random

import pytest
from orderlake.plans.quality import compare_copy
from orderlake.schemas import LANDED_LINES_SCHEMA, RAW_SCHEMAS, SOURCE_TABLES
from tests.comparison import assert_same_rows
from tests.frames import create_dataframe


def test_compare_copy_detects_missing_duplicated_and_modified_rows_by_id_range(spark):
    schema = "id long, one string, other string"
    matching_rows = [(1, "a", "b"), (None, "a", "b")]
    source_df = create_dataframe(
        spark,
        [*matching_rows, (-1, "lost", ""), (10, "doubled", ""), (20, None, "shifted")],
        schema,
    )
    target_df = create_dataframe(
        spark,
        [
            *matching_rows,
            (10, "doubled", ""),
            (10, "doubled", ""),
            (20, "shifted", None),
        ],
        schema,
    )
    expected = [
        (0, 1, 1, True),
        (None, 1, 1, True),
        (-10, 1, 0, False),
        (10, 1, 2, False),
        (20, 1, 1, False),
    ]
    assert_same_rows(compare_copy(source_df, target_df, ids_per_range=10), expected)
