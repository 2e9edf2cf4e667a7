"""Column expressions for extracting and filtering report years. A year of ``None`` represents undated reports."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract, substring_index

from outlay.columns import YEAR

Years = Collection[int | None]


def isin_null_safe(column: Column, values: Collection) -> Column:
    """Test membership like ``isin``, except that ``None`` in ``values`` matches null."""
    matches = column.isin([value for value in values if value is not None])
    return matches | column.isNull() if None in values else matches


def in_years(years: Years | None) -> Column:
    """Build a predicate that matches the given report years, or all rows if ``years`` is ``None``."""
    return lit(True) if years is None else isin_null_safe(col(YEAR), years)


def report_year(path: Column) -> Column:
    """Extract the year from the first four consecutive digits in the file name, or null if there is no match."""
    return regexp_extract(substring_index(path, "/", -1), r"\d{4}", 0).try_cast("int")
