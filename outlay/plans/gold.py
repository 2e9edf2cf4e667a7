"""Jobs that publish the gold layer.

Silver is scanned only for the three yearly breakdowns, each reading just the columns it needs. All other
gold tables are derived from those, so republishing one report year never reads other years' expenses.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from outlay.columns import YEAR
from outlay.functions.years import Years
from outlay.operators import summaries
from outlay.operators.cleaning import clean_expenses
from outlay.scale.concurrency import run_concurrently
from outlay.scale.joins import lookup_join
from outlay.scale.scratch import Stored, materialize
from outlay.sources.lake import Lake
from outlay.sources.tables import Table

BY_CATEGORY = "gold_spend_by_category"
BY_VENDOR = "gold_spend_by_vendor"
BY_MONTH = "gold_spend_by_month"
BY_YEAR = "gold_total_spend_by_year"
TOP_CATEGORY = "gold_top_spending_category"

BY_REPORT_MONTH = "gold_spend_by_report_month"
YEARLY_SUMMARY = "gold_yearly_summary"
COMBINED_SUMMARY = "gold_combined_summary"
CATEGORY_LOADS = "gold_category_loads"
RUNNING_CATEGORY_SPEND = "gold_running_category_spend"
PROCESSED_BATCHES = "gold_absorbed_batches"

# Maps each of the five reporting tables to its spend column.
SPEND_COLUMNS = {
    BY_CATEGORY: "total_spend",
    BY_VENDOR: "total_spend_by_vendor",
    BY_MONTH: "total_spend_by_month",
    BY_YEAR: "total_spend",
    TOP_CATEGORY: "top_category_spend",
}
# These tables are fully rebuilt from the breakdowns and are too small to benefit from partitioning.
_UNPARTITIONED_TABLES = (BY_MONTH, BY_YEAR, TOP_CATEGORY, COMBINED_SUMMARY)


def gold_table(lake: Lake, name: str) -> Table:
    """Return one of this module's gold tables by name."""
    return (
        lake.gold(name, partition_by=())
        if name in _UNPARTITIONED_TABLES
        else lake.gold(name)
    )


def _publish(
    lake: Lake, outputs: Mapping[str, DataFrame], years: Years | None
) -> list[Table]:
    def write_table(name: str) -> Table:
        table = gold_table(lake, name)
        return table.store(outputs[name], years if table.partition_by else None)

    return run_concurrently(lake.spark, write_table, outputs)


def publish_breakdowns(lake: Lake, years: Years | None = None) -> list[Table]:
    """Publish each report year's spend by category, by vendor and by month."""
    silver = lake.silver().read(years)
    outputs = {
        BY_CATEGORY: summaries.aggregate_category_spend(silver),
        BY_VENDOR: summaries.aggregate_vendor_spend(silver),
        BY_REPORT_MONTH: summaries.aggregate_monthly_spend(silver),
    }
    return _publish(lake, outputs, years)


def publish_gold(
    lake: Lake, years: Years | None = None, with_summaries: bool = True
) -> list[Table]:
    """Publish the breakdowns, the month, year and top-category tables, and optionally both summaries."""
    breakdowns = publish_breakdowns(lake, years)
    categories, vendors, months = breakdowns
    outputs = {
        BY_MONTH: summaries.roll_up(months.read(), "month", SPEND_COLUMNS[BY_MONTH]),
        BY_YEAR: summaries.roll_up(categories.read(), YEAR, SPEND_COLUMNS[BY_YEAR]),
        TOP_CATEGORY: summaries.get_top_categories(categories.read()),
    }
    if with_summaries:
        outputs[YEARLY_SUMMARY] = summaries.build_yearly_summary(
            categories.read(years), vendors.read(years)
        )
        category_metrics = categories.read().select(
            YEAR, "category", *summaries.METRIC_COLUMNS
        )
        outputs[COMBINED_SUMMARY] = summaries.build_combined_summary(category_metrics)
    return breakdowns + _publish(lake, outputs, years)


def publish_yearly_summary(lake: Lake, years: Years | None = None) -> Table:
    """Publish and verify only the yearly summary, computed directly from silver."""
    silver = lake.silver().read(years)
    categories = materialize(summaries.aggregate_category_spend(silver))
    # Only the few vendors whose name matches a category are reported, so drop the rest before aggregating.
    category_names = categories.narrowed(
        categories.rows.select(YEAR, col("category").alias("vendor"))
    )
    matched_vendors = summaries.aggregate_vendor_spend(
        lookup_join(silver, category_names, [YEAR, "vendor"], "left_semi")
    )
    summary = summaries.build_yearly_summary(categories.rows, matched_vendors)
    table = gold_table(lake, YEARLY_SUMMARY).store(summary, years)
    table.verify()
    return table


def publish_combined_summary(lake: Lake) -> Table:
    """Publish and verify only the combined summary for all years, computed directly from silver."""
    lake.silver().count_by_year()
    summary = summaries.build_combined_summary(
        summaries.aggregate_category_spend(lake.silver().read())
    )
    table = gold_table(lake, COMBINED_SUMMARY).store(summary)
    table.verify()
    return table


def publish_category_loads(lake: Lake, years: Years | None = None) -> list[Table]:
    """Publish category spend with ingestion timestamps to show each year's data freshness."""
    return _publish(
        lake,
        {CATEGORY_LOADS: summaries.aggregate_category_loads(lake.silver().read(years))},
        years,
    )


def compute_table_metrics(
    lake: Lake, table_names: Sequence[str] = tuple(SPEND_COLUMNS)
) -> DataFrame:
    """Read back the published tables and return the row count and total spend of each."""
    table_metrics = (
        gold_table(lake, name)
        .read()
        .select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.sum(SPEND_COLUMNS[name]).alias("total_spend"),
        )
        for name in table_names
    )
    return reduce(lambda acc, df: acc.union(df), table_metrics)


def _is_batch_processed(lake: Lake, table: Table, batch_name: str) -> bool:
    """Check if the batch was already merged, saving ``last_batch`` values to a log before they are overwritten."""
    if not table.repair().exists():
        return False
    batch_log = lake.gold(PROCESSED_BATCHES, partition_by=())
    batch_names = table.read().selectExpr("last_batch AS batch")
    batch_log.prepare(batch_names.schema)
    batch_log.insert(batch_names.subtract(batch_log.read()))
    return not batch_log.read().filter(col("batch") == batch_name).isEmpty()


def merge_batch(
    lake: Lake, bronze_rows: DataFrame, batch_name: str, is_late: bool = False
) -> Table:
    """Incrementally merge a batch of raw rows into the running category totals, without reading earlier expenses.

    The table stores additive subtotals, so its metrics match a full rebuild. The batch name is written
    atomically with the metrics, so replaying a batch or retrying it after a failure is idempotent.
    """
    keys = (YEAR, "category")
    last_batch = lit(batch_name).alias("last_batch")
    late_rows = count_if(lit(is_late)).alias("late_rows")
    groups = clean_expenses(bronze_rows, lake.config.cleaning).groupBy(*keys)

    def merge_subtotals(existing: DataFrame, incoming: Stored) -> DataFrame:
        merge_aggs = (
            *summaries.subtotal_merge_aggs(),
            F.sum("late_rows").alias("late_rows"),
        )
        merged = (
            existing.unionByName(incoming.rows)
            .groupBy(*keys)
            .agg(*merge_aggs, last_batch)
        )
        return summaries.with_mean_cost(merged).hint("rebalance", YEAR)

    table = gold_table(lake, RUNNING_CATEGORY_SPEND)
    if not _is_batch_processed(lake, table, batch_name):
        table.upsert(
            summaries.with_mean_cost(
                groups.agg(*summaries.subtotal_aggs(), late_rows, last_batch)
            ),
            merge_subtotals,
        )
    return table
