"""Queries that profile, verify and export stored expenses."""

from pyspark.sql import DataFrame, SparkSession

from outlay.columns import SILVER_COLUMNS, YEAR
from outlay.functions.money import cast_decimals_to_double
from outlay.operators import quality
from outlay.operators.cleaning import flag_rejected_rows
from outlay.queries.inputs import BRONZE, SILVER, create_lake_from_silver, load
from outlay.queries.sql_parts import RAW_FIELDS_SQL, SILVER_FIELDS_SQL, REJECT_FLAGS_SQL
from outlay.scale.scratch import create_scratch_folder
from outlay.sources.exports import export_by_year, read_export
from outlay.sources.tables import SAMPLE_SIZE


def verify_table_sample(
    spark: SparkSession, data_dir: str, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the row count and sample rows for each report year in the silver table.

    Serves as a post-load sanity check that also reveals missing years or unexpectedly low row counts.
    """
    silver_df = create_lake_from_silver(spark, data_dir).silver().read()
    projected_df = silver_df.select(
        YEAR, "expenseid", "items", "category", "total_cost", "date", "vendor"
    )
    return cast_decimals_to_double(quality.sample_by_year(projected_df, sample_size))


def export_yearly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver as CSV, one folder per report year, and read it back.

    The round trip is lossless: nulls stay distinct from empty strings, and whitespace, quotes and
    decimal precision are preserved.
    """
    silver_df = load(spark, data_dir, SILVER).select(*SILVER_COLUMNS)
    folder = create_scratch_folder(spark, "export")
    export_by_year(silver_df, folder)
    return cast_decimals_to_double(read_export(spark, folder, silver_df.schema))


SILVER_ROWS_SQL = f"SELECT {SILVER_FIELDS_SQL} FROM silver_expenses"


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column per report year to determine what cleaning it needs."""
    return quality.profile_columns(load(spark, data_dir, BRONZE))


COLUMN_PROFILE_SQL = f"""
    SELECT report_year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
           count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
           count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
           count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length
    FROM (SELECT report_year, expenseid::VARCHAR AS expenseid, {RAW_FIELDS_SQL} FROM bronze_expenses)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (expenseid, {RAW_FIELDS_SQL}))
    GROUP BY report_year, column_name
"""


def expense_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate expense IDs and classify them as exact copies, resent rows or conflicting records.

    All three inflate transaction counts, but only copies and resent rows are safe to drop.
    """
    return cast_decimals_to_double(
        quality.find_id_conflicts(load(spark, data_dir, SILVER))
    )


ID_CONFLICTS_SQL = """
    SELECT expenseid, count(*) AS row_count,
           count(DISTINCT row(items, category, cost, quantity, date, vendor)) AS version_count,
           count(DISTINCT ingestion_timestamp) AS load_count,
           CASE WHEN version_count > 1 THEN 'conflict' WHEN load_count > 1 THEN 'resent' ELSE 'copy' END AS kind,
           sum(total_cost)::DOUBLE AS total_spend
    FROM silver_expenses WHERE expenseid IS NOT NULL GROUP BY expenseid HAVING count(*) > 1
"""


def expense_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing ranges in the expense ID sequence.

    A gap suggests expenses that were assigned an ID but never loaded.
    """
    return quality.find_id_gaps(load(spark, data_dir, SILVER))


ID_GAPS_SQL = """
    SELECT expenseid + 1 AS gap_start, higher - 1 AS gap_end, higher - 1 - expenseid AS missing_count
    FROM (SELECT expenseid, lead(expenseid) OVER (ORDER BY expenseid) AS higher
          FROM (SELECT DISTINCT expenseid FROM silver_expenses WHERE expenseid IS NOT NULL))
    WHERE higher - 1 > expenseid
"""


def repeated_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per category and report year before and after deduplicating copies and resent rows."""
    return cast_decimals_to_double(
        quality.compute_duplicate_spend(load(spark, data_dir, SILVER))
    )


DUPLICATE_SPEND_SQL = """
    WITH lines AS (
        SELECT *, coalesce(total_cost, 0) AS amount, expenseid IS NOT NULL AND 1 < row_number() OVER (
            PARTITION BY report_year, expenseid, items, category, cost, quantity, date, vendor, total_cost) AS is_repeat
        FROM silver_expenses)
    SELECT report_year, category, sum(amount)::DOUBLE AS reported_spend, count(*) FILTER (is_repeat) AS repeated_rows,
           coalesce(sum(amount) FILTER (is_repeat), 0)::DOUBLE AS repeated_spend,
           coalesce(sum(amount) FILTER (NOT is_repeat), 0)::DOUBLE AS net_spend
    FROM lines GROUP BY report_year, category
"""


def load_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row rejection rate per load date, flagging spikes above the trailing four-week baseline."""
    return quality.compute_load_quality(
        flag_rejected_rows(load(spark, data_dir, BRONZE))
    )


LOAD_QUALITY_SQL = f"""
    WITH days AS (
        SELECT ingestion_timestamp::DATE AS load_date, count(*) AS row_count,
               count(*) FILTER (bad_cost OR bad_quantity OR bad_date) AS rejected_rows
        FROM (SELECT ingestion_timestamp, {REJECT_FLAGS_SQL} FROM bronze_expenses) GROUP BY ALL),
    shares AS (
        SELECT *, rejected_rows / row_count AS rejected_share,
               sum(rejected_rows) OVER earlier / sum(row_count) OVER earlier AS usual_share,
               row_count * usual_share + 1 AS expected
        FROM days
        WINDOW earlier AS (ORDER BY load_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
    SELECT * EXCLUDE (expected), (rejected_rows > expected + 4 * sqrt(expected)) IS TRUE AS is_alarming FROM shares
"""
