"""Jobs that span the bronze, silver and gold layers."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, col, count, lit, size

from outlay.columns import YEAR
from outlay.functions.years import Years
from outlay.plans import gold
from outlay.plans.bronze import ingest_reports, merge_corrections
from outlay.plans.silver import REJECTS_TABLE, write_rejects, write_silver
from outlay.scale.concurrency import run_concurrently
from outlay.sources.lake import Lake
from outlay.sources.reports import ReportFiles
from outlay.sources.tables import Table, VerificationResult, get_partition_values

Publisher = Callable[[Lake, Years | None], list[Table]]


def run_layers(lake: Lake, years: Years | None = None) -> list[VerificationResult]:
    """Process the reports in the input folder through bronze, silver and gold, then verify every table.

    If ``years`` is given, only those report years are read and overwritten. The job is idempotent.
    """
    ingest_reports(lake, years)
    silver_tables = run_concurrently(
        lake.spark, lambda write: write(lake, years), (write_silver, write_rejects)
    )
    tables = [lake.bronze(), *silver_tables, *gold.publish_gold(lake, years)]
    return run_concurrently(lake.spark, Table.verify, tables)


def refresh_years(
    lake: Lake, years: Years, publish: Publisher = gold.publish_gold
) -> None:
    """Rebuild silver and gold from bronze for the given report years. Files for other years are untouched.

    Also use this to recover from a job that failed after updating bronze.
    """
    write_silver(lake, years)
    if lake.silver(REJECTS_TABLE).exists():
        write_rejects(lake, years)
    publish(lake, years)


def reload_years(
    lake: Lake, bronze_df: DataFrame, publish: Publisher = gold.publish_gold
) -> list[int | None]:
    """Overwrite the report years present in ``bronze_df`` in every layer, and return those years."""
    years = lake.bronze().replace_partitions(bronze_df)
    refresh_years(lake, years, publish)
    return years


def load_named_reports(
    lake: Lake, paths: Sequence[str], year: int, publish: Publisher = gold.publish_gold
) -> None:
    """Overwrite one report year in every layer with the reports at ``paths``, regardless of file name.

    Bronze also preserves all source columns in ``delivered``. Files for other years are untouched.
    """
    lake.bronze().store(
        ReportFiles.named(lake.spark, paths).bronze_rows(year, with_delivered=True),
        [year],
    )
    refresh_years(lake, [year], publish)


def append_rows(
    lake: Lake, bronze_df: DataFrame, publish: Publisher = gold.publish_gold
) -> list[int | None]:
    """Append late-arriving rows to bronze, then refresh and return the affected report years."""
    years = get_partition_values(bronze_df, YEAR)
    lake.bronze().append(bronze_df)
    refresh_years(lake, years, publish)
    return years


def apply_corrections(
    lake: Lake, corrections: DataFrame, publish: Publisher = gold.publish_gold
) -> list[int | None]:
    """Merge corrections into bronze, then refresh and return the affected report years."""
    years = merge_corrections(lake, corrections).years
    refresh_years(lake, years, publish)
    return years


def reconcile(lake: Lake) -> DataFrame:
    """Reconcile row counts and spend across bronze, silver and the gold breakdowns for each report year."""
    row_count = count("*")
    metric_dfs = [
        lake.bronze().read().groupBy(YEAR).agg(row_count.alias("bronze_rows")),
        lake.silver()
        .read()
        .groupBy(YEAR)
        .agg(
            row_count.alias("silver_rows"),
            (row_count - count("total_cost")).alias("unpriced_rows"),
            F.sum("total_cost").alias("silver_spend"),
        ),
    ]
    breakdowns = {
        "category": (gold.BY_CATEGORY, "total_spend"),
        "vendor": (gold.BY_VENDOR, "total_spend_by_vendor"),
        "month": (gold.BY_REPORT_MONTH, "total_spend_by_month"),
    }
    for kind, (table_name, spend_col) in breakdowns.items():
        by_year = gold.gold_table(lake, table_name).read().groupBy(YEAR)
        metric_dfs.append(
            by_year.agg(
                row_count.alias(f"{kind}_groups"),
                F.sum(spend_col).alias(f"{kind}_spend"),
            )
        )

    count_cols = [
        "bronze_rows",
        "silver_rows",
        "unpriced_rows",
        *(f"{kind}_groups" for kind in breakdowns),
    ]
    spend_cols = ["silver_spend", *(f"{kind}_spend" for kind in breakdowns)]
    spend_matches = size(array_distinct(array(*spend_cols))) == 1
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .groupBy(YEAR)
        .agg(
            *(coalesce(F.max(name), lit(0)).alias(name) for name in count_cols),
            *(F.max(name).alias(name) for name in spend_cols),
        )
        .withColumn(
            "balanced", (col("bronze_rows") == col("silver_rows")) & spend_matches
        )
    )


def compute_layer_totals(
    lake: Lake, gold_table_name: str = gold.BY_CATEGORY
) -> DataFrame:
    """Return row count and spend per layer and report year. Bronze amounts are unparsed, so its spend is null."""
    layers = {
        "bronze": (lake.bronze(), lit(None).cast("decimal(18,2)")),
        "silver": (lake.silver(), col("total_cost")),
        "gold": (gold.gold_table(lake, gold_table_name), col("total_spend")),
    }
    spend_dfs = (
        table.read().select(lit(layer).alias("layer"), YEAR, spend_col.alias("spend"))
        for layer, (table, spend_col) in layers.items()
    )
    return (
        reduce(lambda acc, df: acc.union(df), spend_dfs)
        .groupBy("layer", YEAR)
        .agg(count("*").alias("row_count"), F.sum("spend").alias("total_spend"))
    )
