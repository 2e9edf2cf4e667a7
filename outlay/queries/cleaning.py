"""Queries that clean bronze data for the silver layer."""

import logging

from pyspark.sql import DataFrame, SparkSession

from outlay.columns import BRONZE_COLUMNS, SILVER_COLUMNS
from outlay.config import CleaningRules
from outlay.functions.dates import ISO_DATE
from outlay.functions.money import cast_decimals_to_double
from outlay.operators import cleaning
from outlay.plans import silver
from outlay.queries.inputs import BRONZE, LEGACY, create_lake_from_bronze, load
from outlay.queries.sql_parts import (
    BRONZE_FIELDS_SQL,
    SILVER_FIELDS_SQL,
    NORMALIZED_CATEGORY_SQL,
    REJECT_FLAGS_SQL,
    cleaned_sql,
    iso_date_sql,
)

log = logging.getLogger(__name__)


def silver_clean_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table from bronze, with one output row per input row.

    Parses cost, quantity and date, normalizes the category, fills missing remarks and adds the line
    total. Unparseable values become null and their rows are kept. Row counts per year are logged
    before and after cleaning.
    """
    lake = create_lake_from_bronze(spark, data_dir)
    silver.build_silver(lake)
    return cast_decimals_to_double(lake.silver().read().select(*SILVER_COLUMNS))


CLEANED_EXPENSES_SQL = (
    f"SELECT {SILVER_FIELDS_SQL} FROM {cleaned_sql('bronze_expenses')}"
)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze rows with an unparseable cost, quantity or date to the rejects table, with reasons.

    Silver stores these values as null; the rejects table preserves the raw text so it can be corrected.
    """
    return (
        silver.write_rejects(create_lake_from_bronze(spark, data_dir))
        .read()
        .select(*BRONZE_COLUMNS, "reason")
    )


REJECTED_ROWS_SQL = f"""
    SELECT {BRONZE_FIELDS_SQL},
           concat_ws(',', CASE WHEN bad_cost THEN 'bad_cost' END, CASE WHEN bad_quantity THEN 'bad_quantity' END,
                     CASE WHEN bad_date THEN 'bad_date' END) AS reason
    FROM (SELECT *, {REJECT_FLAGS_SQL} FROM bronze_expenses) WHERE bad_cost OR bad_quantity OR bad_date
"""


def silver_strict_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to silver only the report years with no parse failures.

    Returns each year's validation result and parse failure counts. A failing year does not block
    other years.
    """
    return silver.build_silver_strict(create_lake_from_bronze(spark, data_dir))


YEAR_VALIDATION_SQL = f"""
    SELECT *, bad_cost + bad_quantity + bad_date = 0 AS published,
           CASE WHEN published THEN row_count ELSE 0 END AS silver_rows
    FROM (SELECT report_year, count(*) AS row_count, count(*) FILTER (bad_cost) AS bad_cost,
                 count(*) FILTER (bad_quantity) AS bad_quantity, count(*) FILTER (bad_date) AS bad_date
          FROM (SELECT report_year, {REJECT_FLAGS_SQL} FROM bronze_expenses) GROUP BY report_year)
"""


def parse_configured_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates as ISO, falling back to ``MM/dd/yyyy``, and report which format matched each row.

    Use this to preview which dates an additional format would recover before rebuilding silver.
    """
    rules = CleaningRules(date_formats=(ISO_DATE, "MM/dd/yyyy"))
    return cleaning.explain_date_parsing(load(spark, data_dir, BRONZE), rules)


DATES_BY_FORMAT_SQL = f"""
    WITH texts AS (
        SELECT expenseid, report_year, date AS date_text, trim(date, ' ') AS bare,
               CASE WHEN bare LIKE '__/__/____' THEN bare[7:10] || '-' || bare[1:2] || '-' || bare[4:5] END AS turned
        FROM bronze_expenses),
    days AS (SELECT *, {iso_date_sql("bare")} AS iso, {iso_date_sql("turned")} AS month_first FROM texts)
    SELECT expenseid, report_year, date_text, coalesce(iso, month_first) AS date,
           CASE WHEN iso IS NOT NULL THEN 'yyyy-MM-dd'
                WHEN month_first IS NOT NULL THEN 'MM/dd/yyyy' END AS matched_format,
           strftime(coalesce(iso, month_first), '%Y-%m') AS month
    FROM days
"""


def union_years_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the legacy and current bronze tables to the silver schema and union them.

    Each is first cleaned according to its own column types, so an expense yields the same row from either.
    """
    source_dfs = {name: load(spark, data_dir, name) for name in (LEGACY, BRONZE)}
    row_counts = {name: df.count() for name, df in source_dfs.items()}
    log.info("uniting %d rows: %s", sum(row_counts.values()), row_counts)
    return cast_decimals_to_double(cleaning.clean_and_union(list(source_dfs.values())))


UNIONED_EXPENSES_SQL = f"""
    WITH legacy AS (
        SELECT * REPLACE (
            {NORMALIZED_CATEGORY_SQL} AS category, coalesce(remarks, 'N/A') AS remarks,
            CASE WHEN abs(cost) < 1e12 THEN cost::VARCHAR::DECIMAL(24, 4) END AS cost)
        FROM legacy_expenses)
    SELECT {SILVER_FIELDS_SQL} FROM (SELECT *, round(cost * quantity, 2) AS total_cost FROM legacy)
    UNION ALL {CLEANED_EXPENSES_SQL}
"""
