"""Column expressions for parsing and normalizing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    trim,
    when,
)

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces. Tabs and other whitespace count as content."""
    return trim(text) == ""


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, returning null if it is malformed or overflows ``data_type``."""
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast(data_type))


def normalize_category(text: Column) -> Column:
    """Trim the text and capitalize each space-separated word."""
    return initcap(trim(text))


def word_set(text: Column | str) -> Column:
    """Tokenize the text into a sorted array of distinct, lowercase alphanumeric words."""
    words = regexp_extract_all(text, lit(f"[{_LETTER_OR_DIGIT}]+"), 0)
    return sort_array(array_distinct(transform(words, lambda word: lower(word))))


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and remove all non-alphanumeric characters."""
    return regexp_replace(lower(text), f"[^{_LETTER_OR_DIGIT}]+", "")
