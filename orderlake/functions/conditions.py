"""Predicates and labelled conditions."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, when


def is_positive(column_name: str) -> Column:
    """Check that a value is positive and finite. Spark orders NaN above every number, so `> 0` alone accepts it."""
    value = col(column_name)
    return (value > 0) & (value <= sys.float_info.max)


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with zero."""
    return greatest(value, lit(0))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none matches."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()],
        lit(otherwise)
    )
