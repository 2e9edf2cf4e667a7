"""Exact monetary arithmetic. Amounts are aggregated as decimals and cast to double only for display."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, replace, trim, when
from pyspark.sql.types import DecimalType

from outlay.functions.numbers import integer_divide

COST_LIMIT = 10**12
COST_TYPE = DecimalType(17, 4)
# Enough precision for the maximum cost times the maximum 32-bit quantity.
LINE_TOTAL_TYPE = DecimalType(24, 2)

_NUMBER_BELOW_COST_LIMIT = r"^[+-]?(?=\.?\d)0*+\d{0,12}(\.\d*)?\z"


def parse_cost(text: Column) -> Column:
    """Parse a unit cost such as ``$1,234.50`` or ``-9.1``, returning null for invalid input."""
    # Two literal replacements operate on bytes, whereas translate or a regex would decode every character.
    numeric_text = trim(replace(replace(text, lit("$")), lit(",")))
    return when(
        numeric_text.rlike(_NUMBER_BELOW_COST_LIMIT), numeric_text.try_cast(COST_TYPE)
    )


def cost_from_number(number: Column) -> Column:
    """Cast a numeric column to a unit cost, returning null for non-finite or out-of-range values."""
    return when(
        (number > -COST_LIMIT) & (number < COST_LIMIT), number.try_cast(COST_TYPE)
    )


def line_total(cost: Column, quantity: Column) -> Column:
    """Return ``cost * quantity`` rounded to the nearest cent (half away from zero)."""
    return F.round(cost * quantity, 2).cast(LINE_TOTAL_TYPE)


def divide_to_cents(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded to the nearest cent (half away from zero), or null if ``count`` is zero.

    Rounding the result of Spark's decimal division or average causes double rounding, which can
    round up a value just below half a cent once a group has around ten thousand rows.
    """
    rounding_offset = when(amount < 0, -count).otherwise(count)
    return integer_divide(
        amount * 200 + rounding_offset, nullif(count, lit(0)) * 2
    ) * lit(Decimal("0.01"))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning zero if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for use in reporting tools."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
