"""Column expressions for parsing dates and deriving calendar periods."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    datediff,
    month,
    to_date,
    trim,
    trunc,
    try_to_date,
    when,
    year,
)

ISO_DATE = "yyyy-MM-dd"


def parse_date_as(text: Column, date_format: str) -> Column:
    """Parse a date with the given format, returning null unless the entire string matches."""
    if date_format == ISO_DATE:
        # Casting is much faster than parsing by format, but without the regex it would accept "2024-1-5" or "2024".
        return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))
    parsed_date = try_to_date(text, date_format)
    return when(~text.rlike(r"\+\d{5}") & (year(parsed_date) >= 1), parsed_date)


def parse_date(text: Column, date_formats: Sequence[str]) -> Column:
    """Parse the trimmed text as a date using the first matching format."""
    return coalesce(
        *(parse_date_as(trim(text), date_format) for date_format in date_formats)
    )


def matching_format(text: Column, date_formats: Sequence[str]) -> Column:
    """Return the format that ``parse_date`` would use for the text."""
    matches = (
        when(parse_date_as(trim(text), fmt).isNotNull(), fmt) for fmt in date_formats
    )
    return coalesce(*matches)


def month_start(date: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the month label."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index for computing month differences across years."""
    return year(date) * 12 + month(date)


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, e.g. 2024-03."""
    return F.date_format(date, "yyyy-MM")


def load_lag_days() -> Column:
    """Return the number of calendar days from the expense date to the ingestion date."""
    return datediff(to_date("ingestion_timestamp"), "date")
