"""Input tables for the queries, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from outlay.scale.scratch import create_scratch_folder
from outlay.sources.lake import Lake
from outlay.sources.landing import land_reports

REPORT_LINES = "report_lines"
BRONZE = "bronze_expenses"
LATE = "late_expenses"
RESTATED = "restated_expenses"
LEGACY = "legacy_expenses"
CORRECTIONS = "expense_corrections"
SILVER = "silver_expenses"
TABLES = (REPORT_LINES, BRONZE, LATE, RESTATED, LEGACY, CORRECTIONS, SILVER)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def create_lake_from_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the bronze input table attached, for jobs that only read bronze."""
    lake = Lake.scratch(spark)
    lake.bronze().attach(table_path(data_dir, BRONZE))
    return lake


def create_lake_from_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the silver input table attached, for jobs that only read silver."""
    lake = Lake.scratch(spark)
    lake.silver().attach(table_path(data_dir, SILVER))
    return lake


def stage_report_files(spark: SparkSession, data_dir: str) -> str:
    """Write the report lines as CSV files to a scratch folder and return its path."""
    folder = create_scratch_folder(spark, "reports")
    land_reports(load(spark, data_dir, REPORT_LINES), folder)
    return folder
