"""Jobs that load and maintain the bronze layer, which stores raw rows as received."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from outlay.columns import YEAR
from outlay.functions.years import Years
from outlay.operators import changes
from outlay.operators.report_checks import find_malformed_lines
from outlay.scale.joins import lookup_join
from outlay.scale.scratch import materialize
from outlay.sources.lake import Lake
from outlay.sources.reports import read_reports
from outlay.sources.tables import Table, get_partition_values


@dataclass(frozen=True)
class MergeResult:
    """The report years rewritten by a merge and the table's resulting row count."""

    years: list[int | None]
    row_count: int


def ingest_reports(lake: Lake, years: Years | None = None) -> dict[int | None, int]:
    """Ingest reports from the input folder, optionally filtered to ``years``, and return row counts per year."""
    reports = read_reports(lake.spark, lake.input_folder, years)
    return lake.bronze().store(reports, years).count_by_year(years)


def quarantine_lines(lake: Lake, lines: DataFrame) -> Table:
    """Quarantine report lines that do not match their header, so that senders can fix them."""
    return lake.bronze("quarantined_lines", partition_by=()).store(
        find_malformed_lines(lines)
    )


def merge_corrections(lake: Lake, corrections: DataFrame) -> MergeResult:
    """Apply each expense's latest correction to the bronze table.

    Only report year partitions with rows removed or added are rewritten. The merge is atomic and
    idempotent.
    """
    target = lake.bronze().repair()
    id_type = target.read().schema["expenseid"].dataType
    valid = changes.filter_valid_corrections(corrections)
    latest_changes = materialize(
        changes.get_latest_changes(
            valid.withColumn("expenseid", valid["expenseid"].cast(id_type))
        )
    )

    changed_ids = latest_changes.narrowed(latest_changes.rows.select("expenseid"))
    matched_rows = lookup_join(target.read(), changed_ids, ["expenseid"], "left_semi")
    years = get_partition_values(
        matched_rows.select(YEAR).union(
            changes.upserts_to_bronze_rows(latest_changes.rows).select(YEAR)
        ),
        YEAR,
    )
    target.rewrite_partitions(
        changes.apply_changes(target.read(years), latest_changes),
        [(year,) for year in years],
    )
    return MergeResult(years, target.count())


def write_version_history(lake: Lake, corrections: DataFrame) -> Table:
    """Write every version of the corrected expenses with its validity period (SCD Type 2)."""
    return lake.bronze("expense_history", partition_by=()).store(
        changes.build_version_history(corrections)
    )


def write_latest_loads(lake: Lake, bronze: DataFrame) -> Table:
    """Write the most recently loaded row for each expense, deduplicating appended and resent loads."""
    return lake.bronze("latest_expenses").store(
        changes.deduplicate_by_latest_load(bronze)
    )
