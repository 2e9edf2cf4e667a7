"""Gold-layer aggregations: spend by category, vendor, month and year, and the top categories.

All rows are counted, including refunds and duplicates, and null keys form their own group. Expense rows
only go through partial aggregation, which mitigates key skew. Windows run on one row per category.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc_nulls_last,
    grouping_id,
    inline_outer,
    map_from_entries,
    rank,
    sort_array,
    struct,
    to_json,
    when,
)

from outlay.columns import YEAR
from outlay.functions.dates import month_label, month_start
from outlay.functions.money import divide_to_cents
from outlay.scale.joins import null_safe_join

METRIC_COLUMNS = ("total_spend", "transaction_count", "avg_cost_per_item")
SUBTOTAL_COLUMNS = ("total_spend", "transaction_count", "cost_sum", "cost_count")
TOP_CATEGORY_COLUMNS = ("top_category", "top_category_spend")


def subtotal_aggs() -> list[Column]:
    """Return the additive aggregates used to derive ``METRIC_COLUMNS``, so groups can be merged later."""
    aggregates = (F.sum("total_cost"), count("expenseid"), F.sum("cost"), count("cost"))
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, SUBTOTAL_COLUMNS)
    ]


def subtotal_merge_aggs() -> list[Column]:
    """Return the aggregates that sum subtotals across groups."""
    return [F.sum(name).alias(name) for name in SUBTOTAL_COLUMNS]


def with_mean_cost(subtotals: DataFrame) -> DataFrame:
    """Add the mean unit cost per line item, unweighted by quantity, to subtotal rows."""
    return subtotals.withColumn(
        "avg_cost_per_item", divide_to_cents(col("cost_sum"), col("cost_count"))
    )


def aggregate_spend_metrics(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute total spend, the count of rows with an expense ID, and mean unit cost per group."""
    return with_mean_cost(silver.groupBy(*keys).agg(*subtotal_aggs())).select(
        *keys, *METRIC_COLUMNS
    )


def total_spend(
    silver: DataFrame, keys: Sequence[Column | str], output_column: str = "total_spend"
) -> DataFrame:
    """Sum spend per group. The total is null if all of the group's amounts are null."""
    return silver.groupBy(*keys).agg(F.sum("total_cost").alias(output_column))


def aggregate_category_spend(silver: DataFrame) -> DataFrame:
    """Compute spend metrics per report year and category."""
    return aggregate_spend_metrics(silver, [YEAR, "category"])


def aggregate_vendor_spend(
    silver: DataFrame, within: Sequence[str] = (YEAR,)
) -> DataFrame:
    """Sum spend by vendor and the ``within`` columns (report year by default)."""
    return total_spend(silver, [*within, "vendor"], "total_spend_by_vendor")


def aggregate_monthly_spend(
    silver: DataFrame, within: Sequence[str] = (YEAR,)
) -> DataFrame:
    """Sum spend by expense month and the ``within`` columns, including months outside the report year."""
    totals = total_spend(
        silver, [*within, month_start("date").alias("month")], "total_spend_by_month"
    )
    return totals.withColumn("month", month_label("month"))


def roll_up(totals: DataFrame, key: str, amount_column: str) -> DataFrame:
    """Roll up existing totals to a coarser grain without rescanning the expense rows."""
    return totals.groupBy(key).agg(F.sum(amount_column).alias(amount_column))


def aggregate_category_loads(silver: DataFrame) -> DataFrame:
    """Compute row count, spend, and first and last ingestion time per report year and category."""
    return silver.groupBy(YEAR, "category").agg(
        count("*").alias("row_count"),
        F.sum("total_cost").alias("total_spend"),
        F.min("ingestion_timestamp").alias("first_loaded"),
        F.max("ingestion_timestamp").alias("last_loaded"),
    )


def rank_by_spend(categories: DataFrame, within: Sequence[str] = (YEAR,)) -> DataFrame:
    """Add ``spend_rank`` to category totals, by descending spend with nulls last. Ties share a rank."""
    spend_window = Window.partitionBy(*within).orderBy(desc_nulls_last("total_spend"))
    return categories.withColumn("spend_rank", rank().over(spend_window))


def get_top_categories(
    categories: DataFrame, within: Sequence[str] = (YEAR,)
) -> DataFrame:
    """Return all categories tied for the highest spend in each ``within`` group (report year by default)."""
    top_categories = rank_by_spend(categories, within).filter("spend_rank = 1")
    return top_categories.select(*within, "category", "total_spend").toDF(
        *within, *TOP_CATEGORY_COLUMNS
    )


def flag_top_categories(categories: DataFrame) -> DataFrame:
    """Add ``is_top`` to category totals. Rows with a null report year are never flagged."""
    is_top = (col("spend_rank") == 1) & col(YEAR).isNotNull()
    return rank_by_spend(categories).withColumn("is_top", is_top).drop("spend_rank")


def build_combined_summary(categories: DataFrame, keep_ties: bool = True) -> DataFrame:
    """Add each year's top category to its category totals.

    Ties repeat the year's rows once per top category; without ``keep_ties`` only the first by name is kept.
    A window does this in a single pass, whereas a self-join would compute the totals twice.
    """
    top_category = struct(
        col("category").alias("top_category"),
        col("total_spend").alias("top_category_spend"),
    )
    top_categories = sort_array(
        collect_list(when(col("is_top"), top_category)).over(Window.partitionBy(YEAR))
    )
    return (
        flag_top_categories(categories)
        .withColumn(
            "leaders", top_categories if keep_ties else F.slice(top_categories, 1, 1)
        )
        .select(*categories.columns, inline_outer("leaders"))
    )


def build_yearly_summary(
    categories: DataFrame, vendors: DataFrame, keep_ties: bool = True
) -> DataFrame:
    """Build the combined summary and add the yearly spend of any vendor whose name matches the category."""
    vendors_as_categories = vendors.withColumnRenamed("vendor", "category")
    return (
        build_combined_summary(categories, keep_ties)
        .join(vendors_as_categories, [YEAR, "category"], "left")
        .select(
            "category",
            *METRIC_COLUMNS,
            "total_spend_by_vendor",
            *TOP_CATEGORY_COLUMNS,
            YEAR
        )
    )


def build_summary_with_monthly_json(silver: DataFrame) -> DataFrame:
    """Return category spend per report year, with the year's overall monthly totals as a JSON object."""
    subtotals = total_spend(
        silver, [YEAR, "category", month_start("date").alias("month")], "total_cost"
    )
    # Skip null months and amounts inside collect_list. Filtering them earlier would give the
    # two uses of the subtotals different scans.
    has_month_and_spend = col("month").isNotNull() & col("total_spend").isNotNull()
    entries = sort_array(
        collect_list(
            when(has_month_and_spend, struct(month_label("month"), "total_spend"))
        )
    )
    monthly_json = to_json(map_from_entries(entries)).alias("monthly_spend")
    monthly_spend = (
        total_spend(subtotals, [YEAR, "month"]).groupBy(YEAR).agg(monthly_json)
    )
    return null_safe_join(
        total_spend(subtotals, [YEAR, "category"]), monthly_spend, [YEAR]
    )


def cube(
    silver: DataFrame, dimensions: Sequence[str] = (YEAR, "category", "vendor")
) -> DataFrame:
    """Compute spend metrics for every subset of the dimensions. ``rolled_up`` is a bitmask of the omitted ones.

    A cube multiplies its input rows, so expenses are pre-aggregated to the finest grain first.
    """
    subtotals = silver.groupBy(*dimensions).agg(*subtotal_aggs())
    cube_totals = subtotals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *subtotal_merge_aggs()
    )
    return with_mean_cost(cube_totals).select("rolled_up", *dimensions, *METRIC_COLUMNS)
