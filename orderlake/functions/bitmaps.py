"""Bitmap encoding of id sets: one row per 64-bit word, with one bit for each of 64 consecutive ids."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, shiftright

_WORD_BITS = 6


def word_index(id_column: str) -> Column:
    """Return the index of the bitmap word that contains the id."""
    return shiftright(id_column, _WORD_BITS)


def bit_mask(id_column: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    bit_offset = pmod(id_column, lit(1 << _WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_offset)
