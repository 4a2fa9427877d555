"""Exact, overflow-safe money arithmetic.

Tables store money as doubles, but a floating-point sum depends on summation order, and therefore
on partitioning. To avoid this, amounts are converted to whole cents and summed with `exact_sum`.
Cents are also doubles: they represent exactly any amount a table can store with cent precision,
and larger amounts with the same precision as the table.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    rint,
    shiftright,
    try_divide,
    try_mod,
    when,
)

# At or above this magnitude, adjacent doubles are more than a cent apart.
_CENT_PRECISION_LIMIT = float(1 << 46)
_CENTS_PER_CHUNK = 1024.0


def to_cents(amount: Column) -> Column:
    """Convert a double to cents, rounding its shortest decimal representation half-up. Return null if not finite.

    Casting to decimal is several times slower than floating-point rounding and only changes the
    result for very large amounts or values near half a cent, so it is used only in those cases.
    """
    scaled = amount * 100
    rounded = rint(scaled)
    use_fast_path = (F.abs(scaled) < 1e13) & (F.abs(scaled - rounded) < 0.49)
    decimal_rounded = (amount.try_cast("decimal(30, 2)") * 100).cast("double")
    return when(use_fast_path, rounded + 0.0).when(
        F.abs(amount) < math.inf, coalesce(decimal_rounded, scaled)
    )


def to_amount(cents: Column | str) -> Column:
    """Convert whole cents to a monetary amount, the double used in published tables."""
    return (col(cents) if isinstance(cents, str) else cents) / 100


def line_cents(price_column: str = "unit_price") -> Column:
    """Return the order line total in cents: quantity times `price_column`."""
    return to_cents(col("quantity") * col(price_column))


def line_amount() -> Column:
    """Return the order line total for published tables, rounded half-up to cents."""
    total = col("quantity") * col("unit_price")
    return when(
        F.abs(total) < _CENT_PRECISION_LIMIT, to_amount(to_cents(total))
    ).otherwise(total)


def exact_sum(cents: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum whole cents, or return null if there are none. Totals up to 9e18 cents are rounded only once, at the end.

    Multiples of 1,024 cents and their remainders are summed separately, so both partial sums stay exact integers.
    """
    cents = col(cents) if isinstance(cents, str) else cents
    chunked = rint(cents / _CENTS_PER_CHUNK) * _CENTS_PER_CHUNK
    chunk_sum, remainder_sum = (
        F.sum(part) if window is None else F.sum(part).over(window)
        for part in (chunked, cents - chunked)
    )
    return chunk_sum + nanvl(remainder_sum, lit(0.0))


def sum_cents(cents_column: str = "cents", where: Column | None = None) -> Column:
    """Return the exact sum of cents over the rows matching `where`, or zero if there are no values."""
    return coalesce(
        exact_sum(cents_column if where is None else when(where, col(cents_column))),
        lit(0.0),
    )


def sum_amount(cents_column: str = "cents", where: Column | None = None) -> Column:
    """Return `sum_cents` converted to a monetary amount."""
    return to_amount(sum_cents(cents_column, where))


def mean_amount(total_cents: Column, count: Column) -> Column:
    """Return the mean amount for a non-negative total, rounded half-up to cents, or null if `count` is zero.

    Subtracting the remainder first makes the division exact.
    """
    numerator = total_cents + shiftright(count, 1)
    return to_amount(try_divide(numerator - try_mod(numerator, count), count))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if `denominator` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
