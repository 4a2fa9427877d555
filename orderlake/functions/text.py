"""Text normalisation. Trimming removes spaces only; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, lower, nullif, trim


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null. CSV cannot distinguish the two, so rules on raw text treat them the same."""
    return nullif(text, lit(""))


def or_default(value: Column | str, default: str | int) -> Column:
    """Replace null with `default`. Strings that are empty after trimming are not null and are not replaced."""
    return coalesce(value, lit(default))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text so that comparisons ignore case and surrounding spaces."""
    return lower(trim(text))


def normalize_code(text: Column | str) -> Column:
    """Trim and lowercase a status or payment method, replacing null with "unknown"."""
    return or_default(normalize_text(text), "unknown")


def normalize_place_name(text: Column | str) -> Column:
    """Trim a country or city name, replacing null with "Unknown"."""
    return or_default(trim(text), "Unknown")


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space, skipping nulls."""
    return concat_ws(" ", first_name, last_name)


def is_blank(text: Column | str) -> Column:
    return trim(text) == ""
