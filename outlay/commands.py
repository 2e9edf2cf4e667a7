"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace

from pyspark.sql import DataFrame

from outlay.columns import SILVER_COLUMNS, YEAR
from outlay.operators.cleaning import clean_expenses
from outlay.operators.report_checks import check_headers
from outlay.plans import bronze, gold, layers, maintenance, silver, star
from outlay.plans.analyses import publish_analysis
from outlay.plans.resume import ResumableRun
from outlay.sources.exports import export_by_year
from outlay.sources.lake import Lake
from outlay.sources.reports import read_numbered_lines, read_reports
from outlay.sources.tables import Table
from outlay.streaming import jobs
from outlay.streaming.sinks import StreamingJob

PREVIEW_ROWS = 20
LAYERS = {"bronze": Lake.bronze, "silver": Lake.silver, "gold": Lake.gold}
STREAMING_JOBS = {
    "clean": jobs.clean_expenses,
    "dedupe": jobs.deduplicate_expenses,
    "corrections": jobs.apply_corrections,
    "categories": jobs.summarise_categories,
    "weeks": jobs.summarise_weeks,
    "alerts": lambda lake, df: jobs.alert_on_prices(
        lake, df, history=lake.silver().read()
    ),
}


class DataQualityError(Exception):
    """Raised when a command completes but finds data quality issues."""


def _raise_on_findings(findings: dict[str, DataFrame]) -> None:
    failed_checks = [check for check, df in findings.items() if not df.isEmpty()]
    for check in failed_checks:
        findings[check].show(PREVIEW_ROWS, truncate=100)
    if failed_checks:
        raise DataQualityError(f"found {' and '.join(failed_checks)}")


def _resolve_table(lake: Lake, args: Namespace) -> Table:
    return LAYERS[args.layer](lake, args.table)


def _run_streaming_job(job: StreamingJob, interval: str | None) -> None:
    if interval:
        job.start(interval).awaitTermination()
    else:
        job.drain()
    job.table.count()


def check_reports(lake: Lake, _: Namespace) -> None:
    """Quarantine malformed lines, and fail if any report has an invalid header or malformed lines."""
    lines_df = read_numbered_lines(lake.spark, lake.input_folder)
    quarantine = bronze.quarantine_lines(lake, lines_df)
    _raise_on_findings(
        {
            "faulty headers": check_headers(lines_df).filter("NOT is_valid"),
            "malformed lines": quarantine.read(),
        }
    )


def run_pipeline(lake: Lake, args: Namespace) -> None:
    """Run the full pipeline from raw reports through bronze and silver to all gold tables."""
    for verification in layers.run_layers(lake, args.years):
        print(f"{verification.row_count:>12,}  {verification.table}")
    gold.gold_table(lake, gold.TOP_CATEGORY).read().orderBy(YEAR, "top_category").show(
        PREVIEW_ROWS
    )
    reconcile(lake, args)


def load_bronze(lake: Lake, args: Namespace) -> None:
    """Ingest raw reports into the bronze table."""
    bronze.ingest_reports(lake, args.years)
    lake.bronze().verify()


def build_silver(lake: Lake, args: Namespace) -> None:
    """Clean the bronze table into silver, and write rows with unparseable values to the rejects table."""
    silver.write_rejects(lake, args.years).verify()
    if args.strict:
        publish_status_df = silver.build_silver_strict(lake, args.years)
        _raise_on_findings(
            {"years with unreadable cells": publish_status_df.filter("NOT published")}
        )
    else:
        silver.build_silver(lake, args.years)
    lake.silver().verify()


def publish_gold(lake: Lake, args: Namespace) -> None:
    """Publish all gold tables from silver."""
    for table in gold.publish_gold(lake, args.years):
        table.verify()


def backfill(lake: Lake, args: Namespace) -> None:
    """Run the full pipeline, checkpointing progress so an interrupted run can resume."""
    run = ResumableRun(lake, args.name)
    reports_df = (
        None
        if "bronze" in run.finished_years()
        else read_reports(lake.spark, lake.input_folder)
    )
    print(
        "finished"
        if run.advance(reports_df, args.max_steps)
        else "steps remain; run it again to continue"
    )


def load_year_reports(lake: Lake, args: Namespace) -> None:
    """Overwrite one report year in every layer with the given files, regardless of their names."""
    layers.load_named_reports(lake, args.paths, args.year)


def append_reports(lake: Lake, _: Namespace) -> None:
    """Append late-arriving reports to bronze, and refresh the affected years in silver and gold."""
    layers.append_rows(lake, read_reports(lake.spark, lake.input_folder))


def restate_reports(lake: Lake, _: Namespace) -> None:
    """Overwrite the years covered by reissued reports in every layer."""
    layers.reload_years(lake, read_reports(lake.spark, lake.input_folder))


def apply_corrections(lake: Lake, args: Namespace) -> None:
    """Merge corrections into bronze, and refresh the affected years in silver and gold."""
    layers.apply_corrections(lake, lake.spark.read.parquet(args.path))


def reconcile(lake: Lake, _: Namespace) -> None:
    """Fail if row counts or spend totals differ between layers for any report year."""
    _raise_on_findings(
        {"years that do not balance": layers.reconcile(lake).filter("NOT balanced")}
    )


def verify_table(lake: Lake, args: Namespace) -> None:
    """Show a table's row count and sample rows."""
    _resolve_table(lake, args).verify(args.rows)


def compact_table(lake: Lake, args: Namespace) -> None:
    """Compact a table's small files, including the completed batches of a streaming table."""
    maintenance.compact(_resolve_table(lake, args).repair().as_stored())


def repair_table(lake: Lake, args: Namespace) -> None:
    """Complete a write that was interrupted while swapping in new data."""
    _resolve_table(lake, args).repair().count()


def publish_views(lake: Lake, args: Namespace) -> None:
    """Create one view of a table per report year, e.g. expenses_2024."""
    for view in maintenance.publish_year_views(_resolve_table(lake, args)):
        print(view.full_name)


def publish_analyses(lake: Lake, args: Namespace) -> None:
    """Run audits, trend analyses or models on the lake, and publish each as the table gold_NAME."""
    for name in args.names:
        publish_analysis(lake, name).read().show(PREVIEW_ROWS)


def load_star(lake: Lake, args: Namespace) -> None:
    """Clean the reports and add them to the star schema as one load."""
    cleaned_df = clean_expenses(
        read_reports(lake.spark, lake.input_folder), lake.config.cleaning
    )
    star.add_load(lake, cleaned_df, args.load).count()


def watch_reports(lake: Lake, args: Namespace) -> None:
    """Append reports that have arrived since the last run to the bronze table."""
    _run_streaming_job(jobs.ingest_reports(lake), args.every)


def run_stream(lake: Lake, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that have arrived since the last run."""
    _run_streaming_job(
        STREAMING_JOBS[args.job](
            lake, jobs.read_parquet_stream(lake.spark, args.folder)
        ),
        args.every,
    )


def export_silver(lake: Lake, args: Namespace) -> None:
    """Export the silver table as CSV, one folder per report year."""
    export_by_year(lake.silver().read().select(*SILVER_COLUMNS), args.folder)
