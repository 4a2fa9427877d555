"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Ratios and fitted values are compared with a floating-point tolerance. All other doubles must match exactly.
_UNROUNDED_COLUMN_KEYWORDS = "share rate growth days confidence lift support elasticity intercept r_squared".split()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC and NaN as a string so that NaNs compare equal."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(
        expected if isinstance(expected, list) else collect_rows(expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"


def assert_same_result(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    approx_columns = [
        f.name
        for f in actual.schema
        if f.type == pa.float64()
        and any(keyword in f.name for keyword in _UNROUNDED_COLUMN_KEYWORDS)
    ]
    exact_columns = [name for name in actual.column_names if name not in approx_columns]
    assert_same_rows(actual.select(exact_columns), expected.select(exact_columns))
    sort_keys = [(name, "ascending") for name in exact_columns]
    for name in approx_columns:
        for actual_value, expected_value in zip(
            actual.sort_by(sort_keys)[name].to_pylist(),
            expected.sort_by(sort_keys)[name].to_pylist(),
        ):
            is_close = actual_value == expected_value or (
                None not in (actual_value, expected_value)
                and math.isclose(actual_value, expected_value, abs_tol=1e-11)
            )
            assert is_close, f"{name}: {actual_value} is not {expected_value}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]
