"""Bronze-to-silver cleaning. Cleaning is row-level and requires no shuffle.

A value is unparseable when it is non-null in bronze but null after cleaning. Such values never fail
a job or cause a row to be dropped; ``get_rejected_rows`` returns the affected rows for correction.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    to_date,
    trim,
    when,
)
from pyspark.sql.types import NumericType, StringType

from outlay.columns import SILVER_COLUMNS, YEAR
from outlay.config import CleaningRules
from outlay.functions.dates import matching_format, month_label, parse_date
from outlay.functions.money import cost_from_number, line_total, parse_cost
from outlay.functions.text import is_blank, parse_integer, normalize_category

DEFAULT_RULES = CleaningRules()
REJECT_REASONS = ("bad_cost", "bad_quantity", "bad_date")
# If a table has both columns, the first non-null value takes precedence.
_QUANTITY_COLUMN_ALIASES = ("quanitity", "quantity")


def _parse_typed_columns(
    bronze: DataFrame, rules: CleaningRules
) -> dict[str, tuple[Column, Column]]:
    """Return (raw, parsed) expressions for cost, quantity and date, regardless of their input types."""
    column_names = {name.lower() for name in bronze.columns}
    quantity_columns = [
        name for name in _QUANTITY_COLUMN_ALIASES if name in column_names
    ]
    if not quantity_columns:
        raise ValueError(
            f"the rows have neither of the columns {_QUANTITY_COLUMN_ALIASES}"
        )

    def has_type(data_type: type, name: str) -> bool:
        return isinstance(bronze.select(name).schema[0].dataType, data_type)

    def parse_quantity(name: str) -> Column:
        column = col(name)
        if has_type(NumericType, name):
            return when(column.try_cast("int") == column, column.try_cast("int"))
        return parse_integer(trim(column))

    cost, date = col("cost"), col("date")
    quantity = parse_quantity(quantity_columns[-1])
    if len(quantity_columns) > 1:
        quantity = when(
            col(quantity_columns[0]).isNotNull(), parse_quantity(quantity_columns[0])
        ).otherwise(quantity)
    return {
        "cost": (
            cost,
            (
                cost_from_number(cost)
                if has_type(NumericType, "cost")
                else parse_cost(cost)
            ),
        ),
        "quantity": (
            coalesce(*(col(name).cast("string") for name in quantity_columns)),
            quantity,
        ),
        "date": (
            date,
            (
                parse_date(date, rules.date_formats)
                if has_type(StringType, "date")
                else to_date(date)
            ),
        ),
    }


def build_reject_conditions(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> dict[str, Column]:
    """Map each of ``REJECT_REASONS`` to a boolean condition on bronze rows."""
    return {
        f"bad_{name}": raw.isNotNull() & parsed.isNull()
        for name, (raw, parsed) in _parse_typed_columns(bronze, rules).items()
    }


def is_rejected(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return a condition that is true for bronze rows with an unparseable value."""
    return reduce(
        lambda acc, condition: acc | condition,
        build_reject_conditions(bronze, rules).values(),
    )


def flag_rejected_rows(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add a boolean ``rejected`` column, computed by ``is_rejected``, to the bronze rows."""
    return bronze.withColumn("rejected", is_rejected(bronze, rules))


def line_amount(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return an expression for the ``total_cost`` a bronze row would have after cleaning."""
    typed_columns = _parse_typed_columns(bronze, rules)
    return line_total(typed_columns["cost"][1], typed_columns["quantity"][1])


def clean_expenses(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each bronze row to a silver row, appending the columns listed in ``keep``.

    Input columns may be in any case and order. Cost, quantity and date may be strings or already typed.
    """
    remarks = col("remarks")
    if rules.blank_remarks_are_missing:
        remarks = when(~is_blank(remarks), remarks)
    cleaned_columns = {
        name: parsed
        for name, (_, parsed) in _parse_typed_columns(bronze, rules).items()
    } | {
        "category": normalize_category(col("category")),
        "remarks": coalesce(remarks, lit(rules.missing_remark)),
    }
    return (
        bronze.withColumns(cleaned_columns)
        .withColumn("total_cost", line_total(col("cost"), col("quantity")))
        .select(*SILVER_COLUMNS, *keep)
    )


def get_rejected_rows(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the original bronze rows that have an unparseable value, with a comma-separated ``reason``."""
    reasons = (
        when(condition, name)
        for name, condition in build_reject_conditions(bronze, rules).items()
    )
    return bronze.filter(is_rejected(bronze, rules)).withColumn(
        "reason", concat_ws(",", *reasons)
    )


def count_rejects_by_year(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the total row count and the count for each of ``REJECT_REASONS`` per report year."""
    reject_counts = (
        count_if(condition).alias(name)
        for name, condition in build_reject_conditions(bronze, rules).items()
    )
    return bronze.groupBy(YEAR).agg(count("*").alias("row_count"), *reject_counts)


def clean_and_union(
    tables: Sequence[DataFrame], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean bronze tables with differing schemas and union them into the silver schema.

    Ids stay numeric if they are numeric in every table; otherwise all are cast to string.
    """
    cleaned_tables = [clean_expenses(table, rules) for table in tables]
    if any(
        isinstance(table.schema["expenseid"].dataType, StringType)
        for table in cleaned_tables
    ):
        cleaned_tables = [
            table.withColumn("expenseid", col("expenseid").cast("string"))
            for table in cleaned_tables
        ]
    return reduce(lambda acc, table: acc.unionByName(table), cleaned_tables)


def with_numeric_ids(silver: DataFrame) -> DataFrame:
    """Parse ``expenseid`` as a bigint. Unparseable ids become null."""
    return silver.withColumn(
        "expenseid", parse_integer(trim(col("expenseid").cast("string")), "bigint")
    )


def explain_date_parsing(bronze: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return each row's raw date string with its parsed date, matched format and month under ``rules``."""
    date_text = col("date")
    return bronze.select(
        "expenseid",
        YEAR,
        date_text.alias("date_text"),
        parse_date(date_text, rules.date_formats).alias("date"),
        matching_format(date_text, rules.date_formats).alias("matched_format"),
    ).withColumn("month", month_label("date"))
