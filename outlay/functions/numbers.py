"""Integer operations available in Spark SQL but not exposed by ``pyspark.sql.functions``."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod

WORD_BITS = 64


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient of two decimals or integers, truncated toward zero."""
    return call_function("div", dividend, divisor)


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``bit_index`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(bit_index, lit(WORD_BITS)).cast("int")
    )
