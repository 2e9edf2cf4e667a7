"""Queries that validate report files and ingest them into bronze."""

from pyspark.sql import DataFrame, SparkSession

from outlay.columns import BRONZE_COLUMNS
from outlay.operators import report_checks
from outlay.plans import bronze
from outlay.queries.inputs import (
    BRONZE,
    LATE,
    LEGACY,
    REPORT_LINES,
    stage_report_files,
    load,
)
from outlay.queries.sql_parts import BRONZE_FIELDS_SQL, SPLIT_LINES_SQL, iso_date_sql
from outlay.sources.lake import Lake
from outlay.sources.reports import ReportFiles


def bronze_ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV reports into bronze, adding the source file, report year and ingestion timestamp.

    Values are kept as strings, so type inference cannot lose data and cleaning can be rerun later.
    Logs row counts per year and returns the contents of the bronze table.
    """
    lake = Lake.scratch(spark, input_folder=stage_report_files(spark, data_dir))
    bronze.ingest_reports(lake)
    return lake.bronze().read().select(*BRONZE_COLUMNS)


def append_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all late-arriving rows to the bronze table, matching columns by name.

    Duplicates are kept because bronze records data as received. Input with a missing column is
    rejected before anything is written. The row count is logged after each write.
    """
    table = Lake.scratch(spark).bronze()
    table.overwrite(load(spark, data_dir, BRONZE))
    table.append(load(spark, data_dir, LATE))
    return table.read().select(*BRONZE_COLUMNS)


BRONZE_WITH_LATE_ROWS_SQL = f"""
    SELECT {BRONZE_FIELDS_SQL} FROM bronze_expenses UNION ALL SELECT {BRONZE_FIELDS_SQL} FROM late_expenses
"""


def overwrite_with_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a legacy table with the current data and schema. The overwrite is idempotent.

    This migrates the table without renaming it. The row count is logged after each write.
    """
    table = Lake.scratch(spark).bronze()
    for name in (LEGACY, BRONZE, BRONZE):
        table.overwrite(load(spark, data_dir, name))
    return table.read().select(*BRONZE_COLUMNS)


BRONZE_ROWS_SQL = f"SELECT {BRONZE_FIELDS_SQL} FROM bronze_expenses"


def infer_report_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each report's column types from its values to reveal schema drift.

    A single dollar sign makes a file's cost column a string, which is why bronze does not infer types.
    """
    files = ReportFiles.in_folder(spark, stage_report_files(spark, data_dir))
    return report_checks.infer_column_types(files.headers(), files.records())


INFERRED_TYPES_SQL = f"""
    WITH {SPLIT_LINES_SQL},
    columns AS (
        SELECT file_path, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS column_name
        FROM headers),
    cells AS (
        SELECT columns.*, nullif(fields[position], '') AS cell, regexp_full_match(cell, '[+-]?[0-9]+') AS whole
        FROM columns LEFT JOIN records USING (file_path))
    SELECT file_path, position, column_name,
           CASE count(cell)
               WHEN 0 THEN 'string'
               WHEN count(try_cast(cell AS INTEGER)) FILTER (whole) THEN 'int'
               WHEN count(try_cast(cell AS BIGINT)) FILTER (whole) THEN 'bigint'
               WHEN count_if(regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')) THEN 'double'
               WHEN count({iso_date_sql("cell")}) THEN 'date'
               ELSE 'string' END AS inferred_type,
           count(cell) AS value_count
    FROM cells GROUP BY file_path, position, column_name
"""


def validate_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each report's header for missing, unknown, misspelled and duplicate column names.

    A missing column would otherwise load silently as nulls. Returns one row per file.
    """
    return report_checks.check_headers(load(spark, data_dir, REPORT_LINES))


HEADER_VALIDATION_SQL = f"""
    WITH {SPLIT_LINES_SQL},
    compared AS (
        SELECT *, ['expenseid', 'category', 'items', 'cost', 'quantity', 'date', 'remarks', 'vendor'] AS expected,
               list_contains(lowered, 'quanitity') AS misspelt, list_contains(lowered, 'quantity') AS correct,
               [name FOR name IN expected
                IF NOT (list_contains(lowered, name) OR name = 'quantity' AND misspelt)] AS missing,
               [name FOR name IN names IF NOT list_contains(expected || ['quanitity'], lower(name))] AS strange
        FROM headers)
    SELECT file_path, len(names)::INTEGER AS column_count,
           coalesce(array_to_string(missing, ','), '') AS missing_columns,
           coalesce(array_to_string(strange, ','), '') AS unknown_columns,
           CASE WHEN misspelt AND correct THEN 'both' WHEN misspelt THEN 'quanitity'
                WHEN correct THEN 'quantity' ELSE 'none' END AS quantity_spelling,
           len(missing) = 0 AND list_unique(lowered) = len(lowered) AS is_valid,
           (SELECT count(*) FROM records WHERE records.file_path = compared.file_path) AS data_lines
    FROM compared
"""


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that do not match their report's header, recording the line number and reason.

    Loading them would misalign or truncate fields, so they are stored for the sender to correct.
    """
    return bronze.quarantine_lines(
        Lake.scratch(spark), load(spark, data_dir, REPORT_LINES)
    ).read()


MALFORMED_LINES_SQL = f"""
    WITH {SPLIT_LINES_SQL}
    SELECT file_path, line_no, line_text,
           len(names)::INTEGER AS expected_fields, len(fields)::INTEGER AS found_fields,
           CASE WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'open_quote'
                WHEN len(fields) < len(names) THEN 'too_few_fields'
                WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
    FROM records JOIN headers USING (file_path) WHERE reason IS NOT NULL
"""
