"""DuckDB SQL fragments shared by the `*_SQL` definitions."""

from collections.abc import Iterable

from orderlake.queries.shop import AS_OF

NOW = f"TIMESTAMP '{AS_OF:%Y-%m-%d %H:%M:%S}'"


def cents(amount: str) -> str:
    """Return SQL that rounds a double's shortest decimal form half-up to integer cents (null if not finite)."""
    return (
        f"CAST(TRY_CAST(CAST({amount} AS VARCHAR) AS DECIMAL(30, 2)) * 100 AS HUGEINT)"
    )


def total(column: str = "cents", where: str = "true") -> str:
    """Return SQL that sums integer cents into a currency amount (zero if there are no values)."""
    return f"CAST(coalesce(sum({column}) FILTER ({where}), 0) AS DOUBLE) / 100"


def strict_date(expr: str) -> str:
    return _strict_cast(expr, r"\d{4}-\d\d-\d\d", "DATE")


def strict_timestamp(expr: str) -> str:
    return _strict_cast(
        expr, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d", "TIMESTAMP"
    )


def _strict_cast(expr: str, pattern: str, data_type: str) -> str:
    well_formed = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {well_formed} THEN TRY_CAST({expr} AS {data_type}) END"


def trimmed(expr: str) -> str:
    return f"trim(nullif({expr}, ''), ' ')"


def normalize_code(expr: str) -> str:
    return f"coalesce(lower({trimmed(expr)}), 'unknown')"


def normalize_place_name(expr: str) -> str:
    return f"coalesce({trimmed(expr)}, 'Unknown')"


def date_parts(expr: str, *parts: str) -> str:
    return ", ".join(f'CAST({part}({expr}) AS INTEGER) AS "{part}"' for part in parts)


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({statement})" for statement in statements)


ARCHIVED_LINES = f"""
    SELECT *, {cents("total_amount")} AS cents FROM fact_archive
    WHERE order_date <= {NOW} AND isfinite(total_amount) AND total_amount >= 0.01
"""
