"""Integer bitsets stored as rows of 64-bit words, which allows Spark to use hash aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, shiftright

from contrail.functions import ColumnOrName


def word_index(value: ColumnOrName) -> Column:
    """Return the index of the 64-bit word that contains the integer's bit."""
    return shiftright(value, 6)


def bit_mask(value: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the integer's bit set."""
    bit_offset = pmod(value, lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_offset)
