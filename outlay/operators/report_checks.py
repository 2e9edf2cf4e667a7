"""Validate report files before they are loaded.

``lines`` has one row per line of a file, with columns ``file_path``, ``line_no`` and ``line_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    count_if,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    transform,
    when,
)

from outlay.functions.csv_text import field_count, has_unclosed_quote, header_names
from outlay.functions.dates import ISO_DATE, parse_date_as
from outlay.functions.text import is_blank
from outlay.scale.joins import Lookup, join_lookups
from outlay.scale.scratch import materialize

EXPECTED_COLUMNS = [
    "expenseid",
    "category",
    "items",
    "cost",
    "quantity",
    "date",
    "remarks",
    "vendor",
]
MISSPELT_QUANTITY = "quanitity"
# Candidate types for schema inference, narrowest first.
_CANDIDATE_TYPES = ["int", "bigint", "double", "date", "string"]


def check_headers(lines: DataFrame) -> DataFrame:
    """Report each file's missing and unknown header columns, quantity column spelling and data line count."""
    has_content = ~is_blank("line_text")
    files = lines.groupBy("file_path").agg(
        header_names(min_by("line_text", "line_no")).alias("names"),
        (count_if(has_content) - min_by(has_content, "line_no").cast("long")).alias(
            "data_lines"
        ),
    )
    lowercase_names = transform("names", lambda name: lower(name))
    normalized_names = transform(
        lowercase_names,
        lambda name: when(name == MISSPELT_QUANTITY, "quantity").otherwise(name),
    )
    missing_columns = array_except(lit(EXPECTED_COLUMNS), normalized_names)
    unknown_columns = F.filter(
        "names", lambda name: ~lower(name).isin(*EXPECTED_COLUMNS, MISSPELT_QUANTITY)
    )
    has_misspelling = array_contains(lowercase_names, MISSPELT_QUANTITY)
    has_correct_spelling = array_contains(lowercase_names, "quantity")
    spelling = (
        when(has_misspelling & has_correct_spelling, "both")
        .when(has_misspelling, MISSPELT_QUANTITY)
        .when(has_correct_spelling, "quantity")
    )
    return files.select(
        "file_path",
        size("names").alias("column_count"),
        array_join(missing_columns, ",").alias("missing_columns"),
        array_join(unknown_columns, ",").alias("unknown_columns"),
        spelling.otherwise("none").alias("quantity_spelling"),
        (
            (size(missing_columns) == 0)
            & (array_distinct(lowercase_names) == lowercase_names)
        ).alias("is_valid"),
        "data_lines",
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with an unclosed quote or a field count that differs from the file's header."""
    line_text = col("line_text")
    headers = materialize(
        lines.groupBy("file_path").agg(
            F.min("line_no").alias("header_no"),
            min_by(field_count(line_text), "line_no").alias("expected_fields"),
        )
    )
    lines_with_counts = lines.filter(~is_blank(line_text)).withColumn(
        "found_fields", field_count(line_text)
    )
    found = col("found_fields")
    expected = col("expected_fields")
    reason = (
        when(has_unclosed_quote(line_text), "open_quote")
        .when(found < expected, "too_few_fields")
        .when(found > expected, "too_many_fields")
    )
    return (
        join_lookups(lines_with_counts, Lookup(headers, ["file_path"], bulky_rows=True))
        .filter("line_no > header_no")
        .select(
            "file_path", "line_no", "line_text", expected, found, reason.alias("reason")
        )
        .filter(col("reason").isNotNull())
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in ``_CANDIDATE_TYPES`` of the first type that fits the untrimmed string."""
    type_index = _CANDIDATE_TYPES.index
    bigint_value = value.try_cast("bigint")
    integer_type_index = (
        when(bigint_value.try_cast("int").isNotNull(), type_index("int"))
        .when(bigint_value.isNotNull(), type_index("bigint"))
        .otherwise(type_index("double"))
    )
    # Signs, the decimal point and digits sort between these bounds, so most text skips the regex checks.
    has_non_numeric_prefix = (value < "+") | (value >= ":")
    return (
        when(has_non_numeric_prefix, type_index("string"))
        .when(value.rlike(r"^[+-]?\d++\z"), integer_type_index)
        .when(value.rlike(r"^[+-]?(?=\.?\d)\d*+\.\d*+\z"), type_index("double"))
        .when(parse_date_as(value, ISO_DATE).isNotNull(), type_index("date"))
        .otherwise(type_index("string"))
    )


def infer_column_types(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each report, in a single pass.

    The inputs are the ``headers`` and ``records`` of a ``ReportFiles``.
    """
    type_counts = (
        records.select("file", posexplode("fields").alias("index", "value"))
        .filter(col("value").isNotNull())
        .groupBy("file", "index", _narrowest_type_index(col("value")).alias("type"))
        .count()
    )
    # Numeric types can be widened, but a mix of dates and numbers must fall back to string.
    date_index = _CANDIDATE_TYPES.index("date")
    mixes_dates_and_numbers = (F.max("type") == date_index) & (
        F.min("type") < date_index
    )
    common_type = when(
        ~mixes_dates_and_numbers, get(lit(_CANDIDATE_TYPES), F.max("type"))
    ).otherwise("string")
    return (
        headers.select(
            "file", "file_path", posexplode("names").alias("index", "column_name")
        )
        .join(type_counts, ["file", "index"], "left")
        .groupBy("file_path", (col("index") + 1).alias("position"), "column_name")
        .agg(
            common_type.alias("inferred_type"),
            coalesce(F.sum("count"), lit(0)).alias("value_count"),
        )
    )
