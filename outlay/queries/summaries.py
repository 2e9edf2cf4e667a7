"""Queries that aggregate silver data and publish gold tables."""

from pyspark.sql import DataFrame, SparkSession

from outlay.columns import YEAR
from outlay.functions.money import cast_decimals_to_double
from outlay.operators import summaries
from outlay.plans import gold
from outlay.queries.inputs import SILVER, create_lake_from_silver, load
from outlay.queries.sql_parts import (
    SPEND_METRICS_SQL,
    combined_summary_sql,
    ranked_categories_sql,
)


def gold_combined_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spend, transaction count and average cost by year and category, with each year's top category.

    This single table covers all years. A year's rows are repeated for each category tied for first
    place. The table is validated and returned sorted by year and category.
    """
    table = gold.publish_combined_summary(create_lake_from_silver(spark, data_dir))
    return cast_decimals_to_double(table.read()).orderBy(YEAR, "category")


COMBINED_SUMMARY_SQL = combined_summary_sql("silver_expenses")


def gold_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a summary per report year, including spend for vendors whose name matches a category.

    The table is partitioned by report year so that each year can be republished independently.
    """
    table = gold.publish_yearly_summary(create_lake_from_silver(spark, data_dir))
    return cast_decimals_to_double(table.read())


YEARLY_SUMMARY_SQL = f"""
    SELECT category, total_spend, transaction_count, avg_cost_per_item,
           (SELECT sum(total_cost)::DOUBLE FROM silver_expenses line
            WHERE line.report_year = summary.report_year AND line.vendor = summary.category) AS total_spend_by_vendor,
           top_category, top_category_spend, report_year
    FROM ({COMBINED_SUMMARY_SQL}) summary
"""


def gold_publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category, vendor, month, year and top-category tables, and return metrics for each.

    The first four must reconcile to the same total spend. Publishing is idempotent.
    """
    lake = create_lake_from_silver(spark, data_dir)
    gold.publish_gold(lake, with_summaries=False)
    return cast_decimals_to_double(gold.compute_table_metrics(lake))


GOLD_TABLE_METRICS_SQL = """
    WITH categories AS (
        SELECT report_year, sum(total_cost) AS spend FROM silver_expenses GROUP BY report_year, category)
    SELECT 'gold_spend_by_category' AS table_name, count(*) AS row_count, sum(spend)::DOUBLE AS total_spend
    FROM categories
    UNION ALL SELECT 'gold_spend_by_vendor', count(*), sum(spend)::DOUBLE
    FROM (SELECT sum(total_cost) AS spend FROM silver_expenses GROUP BY report_year, vendor)
    UNION ALL SELECT 'gold_spend_by_month', count(*), sum(spend)::DOUBLE
    FROM (SELECT sum(total_cost) AS spend FROM silver_expenses GROUP BY strftime(date, '%Y-%m'))
    UNION ALL SELECT 'gold_total_spend_by_year', count(*), sum(spend)::DOUBLE
    FROM (SELECT sum(total_cost) AS spend FROM silver_expenses GROUP BY report_year)
    UNION ALL SELECT 'gold_top_spending_category', count(*), sum(spend)::DOUBLE
    FROM (FROM categories QUALIFY rank() OVER (PARTITION BY report_year ORDER BY spend DESC NULLS LAST) = 1)
"""


def spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, transaction count and average cost per category across all report years.

    Only line items with an id count as transactions. The average is per line item, not weighted by quantity.
    """
    return cast_decimals_to_double(
        summaries.aggregate_spend_metrics(load(spark, data_dir, SILVER), ["category"])
    )


CATEGORY_SPEND_SQL = (
    f"SELECT category, {SPEND_METRICS_SQL} FROM silver_expenses GROUP BY category"
)


def spend_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, transaction count and average cost per category and report year."""
    return cast_decimals_to_double(
        summaries.aggregate_category_spend(load(spark, data_dir, SILVER))
    )


YEARLY_CATEGORY_SPEND_SQL = f"""
    SELECT report_year, category, {SPEND_METRICS_SQL} FROM silver_expenses GROUP BY report_year, category
"""


def spend_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per vendor across all report years.

    Spelling variants are treated as separate vendors; ``vendor_name_clusters`` groups them.
    """
    return cast_decimals_to_double(
        summaries.aggregate_vendor_spend(load(spark, data_dir, SILVER), within=())
    )


VENDOR_SPEND_SQL = """
    SELECT vendor, sum(total_cost)::DOUBLE AS total_spend_by_vendor FROM silver_expenses GROUP BY ALL
"""


def spend_by_vendor_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per vendor and report year."""
    return cast_decimals_to_double(
        summaries.aggregate_vendor_spend(load(spark, data_dir, SILVER))
    )


YEARLY_VENDOR_SPEND_SQL = """
    SELECT report_year, vendor, sum(total_cost)::DOUBLE AS total_spend_by_vendor
    FROM silver_expenses GROUP BY ALL
"""


def spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per calendar month across all reports, sorted by month.

    The month is derived from the expense date. Undated rows are grouped under a null month, which sorts first.
    """
    return cast_decimals_to_double(
        summaries.aggregate_monthly_spend(load(spark, data_dir, SILVER), within=())
    ).orderBy("month")


MONTH_SPEND_SQL = """
    SELECT strftime(date, '%Y-%m') AS month, sum(total_cost)::DOUBLE AS total_spend_by_month
    FROM silver_expenses GROUP BY ALL ORDER BY month NULLS FIRST
"""


def spend_by_report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, grouped and sorted by report year and month.

    Late or misdated claims keep their report year and expense month, so a report may have more than
    twelve months.
    """
    return cast_decimals_to_double(
        summaries.aggregate_monthly_spend(load(spark, data_dir, SILVER))
    ).orderBy(YEAR, "month")


REPORT_MONTH_SPEND_SQL = """
    SELECT report_year, strftime(date, '%Y-%m') AS month, sum(total_cost)::DOUBLE AS total_spend_by_month
    FROM silver_expenses GROUP BY ALL ORDER BY report_year NULLS FIRST, month NULLS FIRST
"""


def total_spend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per report year."""
    return cast_decimals_to_double(
        summaries.total_spend(load(spark, data_dir, SILVER), [YEAR])
    )


YEAR_SPEND_SQL = "SELECT report_year, sum(total_cost)::DOUBLE AS total_spend FROM silver_expenses GROUP BY ALL"


def top_category_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-spend category in each report year, including ties."""
    category_spend_df = summaries.total_spend(
        load(spark, data_dir, SILVER), [YEAR, "category"]
    )
    return cast_decimals_to_double(summaries.get_top_categories(category_spend_df))


YEARLY_TOP_CATEGORIES_SQL = f"""
    SELECT report_year, category AS top_category, total_spend AS top_category_spend
    FROM {ranked_categories_sql("silver_expenses")} WHERE spend_rank = 1
"""


def get_top_category_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-spend category across all report years, including ties."""
    category_spend_df = summaries.total_spend(
        load(spark, data_dir, SILVER), ["category"]
    )
    return cast_decimals_to_double(
        summaries.get_top_categories(category_spend_df, within=())
    )


OVERALL_TOP_CATEGORIES_SQL = """
    SELECT category AS top_category, sum(total_cost)::DOUBLE AS top_category_spend
    FROM silver_expenses GROUP BY category QUALIFY rank() OVER (ORDER BY sum(total_cost) DESC NULLS LAST) = 1
"""


def rank_categories_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by spend within each report year."""
    category_spend_df = summaries.total_spend(
        load(spark, data_dir, SILVER), [YEAR, "category"]
    )
    return cast_decimals_to_double(summaries.rank_by_spend(category_spend_df))


CATEGORY_RANKS_SQL = f"""
    SELECT report_year, category, total_spend, spend_rank FROM {ranked_categories_sql("silver_expenses")}
"""


def build_monthly_spend_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category spend per report year, with the year's monthly spend as a JSON column.

    This lets a dashboard plot a year's monthly trend from a single summary row.
    """
    return cast_decimals_to_double(
        summaries.build_summary_with_monthly_json(load(spark, data_dir, SILVER))
    )


MONTHLY_JSON_SQL = """
    WITH months AS (
        SELECT report_year, strftime(date, '%Y-%m') AS month, sum(total_cost) AS spend
        FROM silver_expenses WHERE date IS NOT NULL AND total_cost IS NOT NULL GROUP BY ALL),
    years AS (
        SELECT report_year, string_agg('"' || month || '":' || spend, ',' ORDER BY month) AS entries
        FROM months GROUP BY report_year)
    SELECT line.report_year, category, sum(total_cost)::DOUBLE AS total_spend,
           '{' || coalesce(entries, '') || '}' AS monthly_spend
    FROM silver_expenses line LEFT JOIN years ON line.report_year IS NOT DISTINCT FROM years.report_year
    GROUP BY ALL
"""


def build_spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spend cube over report year, category and vendor, including all subtotals.

    The ``rolled_up`` bitmask distinguishes subtotals from null values: 4 for year, 2 for category and 1
    for vendor.
    """
    return cast_decimals_to_double(summaries.cube(load(spark, data_dir, SILVER)))


SPEND_CUBE_SQL = f"""
    SELECT grouping(report_year, category, vendor)::INTEGER AS rolled_up, report_year, category, vendor,
           {SPEND_METRICS_SQL}
    FROM silver_expenses GROUP BY CUBE (report_year, category, vendor) HAVING count(*) > 0
"""
