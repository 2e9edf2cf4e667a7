"""Column expressions for inspecting CSV headers and detecting malformed lines before ingestion."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

_QUOTED = r'"[^"]*+"?'
_FIELD_AFTER_COMMA = rf',((?:[^,"]++|{_QUOTED})*+)'


def _count_occurrences(line: Column, character: str) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(character)))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(r'(?s)^".*"\z'), unquoted).otherwise(field)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line contains an unterminated quoted field."""
    return _count_occurrences(line, '"') % 2 == 1


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside quotes."""
    return _count_occurrences(regexp_replace(line, _QUOTED, ""), ",") + 1


def header_names(line: Column) -> Column:
    """Split a header into its original column names, stripping the byte-order mark and enclosing quotes."""
    prefixed_line = concat(lit(","), regexp_replace(line, "^\N{BYTE ORDER MARK}", ""))
    return transform(
        regexp_extract_all(prefixed_line, lit(_FIELD_AFTER_COMMA), 1), _unquote
    )
