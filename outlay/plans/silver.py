"""Jobs that clean bronze data and write the silver layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, lit

from outlay.columns import YEAR
from outlay.functions.years import Years
from outlay.operators import cleaning
from outlay.scale.concurrency import run_concurrently
from outlay.scale.joins import null_safe_join
from outlay.scale.scratch import materialize
from outlay.sources.lake import Lake
from outlay.sources.tables import Table, get_partition_values

REJECTS_TABLE = "rejected_expenses"


@dataclass(frozen=True)
class CleaningCounts:
    """Row counts per report year before and after cleaning."""

    before: dict[int | None, int]
    after: dict[int | None, int]


def write_silver(lake: Lake, years: Years | None = None) -> Table:
    """Clean bronze rows and write them to the silver table, optionally limited to ``years``."""
    return lake.silver().store(
        cleaning.clean_expenses(lake.bronze().read(years), lake.config.cleaning), years
    )


def build_silver(lake: Lake, years: Years | None = None) -> CleaningCounts:
    """Run ``write_silver`` and return the bronze and silver row counts per year."""
    tables = (lake.bronze(), write_silver(lake, years))
    return CleaningCounts(
        *run_concurrently(lake.spark, lambda table: table.count_by_year(years), tables)
    )


def write_rejects(lake: Lake, years: Years | None = None) -> Table:
    """Write bronze rows with an unparseable cost, quantity or date to the rejects table, with reasons."""
    rejected_df = cleaning.get_rejected_rows(
        lake.bronze().read(years), lake.config.cleaning
    )
    return lake.silver(REJECTS_TABLE).store(rejected_df, years)


def build_silver_strict(lake: Lake, years: Years | None = None) -> DataFrame:
    """Publish only report years with no parse failures, and return each year's validation result.

    Existing silver data is left unchanged for years that fail validation.
    """
    reject_counts_df = cleaning.count_rejects_by_year(
        lake.bronze().read(years), lake.config.cleaning
    )
    results_df = materialize(
        reject_counts_df.withColumn(
            "published", greatest(*cleaning.REJECT_REASONS) == 0
        )
    ).rows
    silver_table = write_silver(
        lake, get_partition_values(results_df.filter("published"), YEAR)
    )
    return null_safe_join(
        results_df, silver_table.read().groupBy(YEAR).count(), [YEAR], "left"
    ).select(*results_df.columns, coalesce("count", lit(0)).alias("silver_rows"))
