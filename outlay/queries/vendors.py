"""Queries for vendor spend analysis."""

from pyspark.sql import DataFrame, SparkSession

from outlay.functions.money import cast_decimals_to_double
from outlay.operators import vendors
from outlay.queries.inputs import SILVER, load


def top_vendors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three vendors by spend per category and report year, including ties.

    Each row includes the category's total spend for comparison.
    """
    return cast_decimals_to_double(
        vendors.get_top_vendors(load(spark, data_dir, SILVER))
    )


TOP_VENDORS_SQL = """
    SELECT report_year, category, vendor, sum(total_cost)::DOUBLE AS vendor_spend,
           rank() OVER (PARTITION BY report_year, category ORDER BY sum(total_cost) DESC)::INTEGER AS spend_rank,
           (sum(sum(total_cost)) OVER (PARTITION BY report_year, category))::DOUBLE AS category_spend
    FROM silver_expenses WHERE vendor IS NOT NULL AND total_cost IS NOT NULL
    GROUP BY report_year, category, vendor QUALIFY spend_rank <= 3
"""


def vendor_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign vendors to Pareto classes: A for the top 80% of spend, B for the next 15% and C for the rest.

    Class A vendors are the best candidates for price negotiation.
    """
    return cast_decimals_to_double(
        vendors.assign_pareto_classes(load(spark, data_dir, SILVER))
    )


PARETO_CLASSES_SQL = """
    WITH ranked AS (
        SELECT vendor, sum(total_cost) AS spend, row_number() OVER by_spend AS position,
               sum(spend) OVER by_spend AS through, sum(spend) OVER () AS total
        FROM silver_expenses WHERE vendor IS NOT NULL GROUP BY vendor HAVING spend > 0
        WINDOW by_spend AS (ORDER BY spend DESC, vendor))
    SELECT vendor, spend::DOUBLE AS total_spend, position, through::DOUBLE / total::DOUBLE AS cumulative_share,
           CASE WHEN through - spend < total * 0.80 THEN 'A' WHEN through - spend < total * 0.95 THEN 'B'
                ELSE 'C' END AS spend_class
    FROM ranked
"""


def vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vendor concentration per category and report year.

    ``concentration`` is the Herfindahl-Hirschman index (sum of squared spend shares); 1 means a single vendor.
    """
    return cast_decimals_to_double(
        vendors.compute_vendor_concentration(load(spark, data_dir, SILVER))
    )


CONCENTRATION_SQL = """
    WITH shares AS (
        SELECT report_year, category, sum(total_cost) AS spend,
               spend::DOUBLE / (sum(spend) OVER (PARTITION BY report_year, category))::DOUBLE AS share
        FROM silver_expenses WHERE vendor IS NOT NULL GROUP BY report_year, category, vendor HAVING spend > 0)
    SELECT report_year, category, count(*) AS vendor_count, sum(spend)::DOUBLE AS total_spend,
           max(share) AS top_share, sum(share * share) AS concentration
    FROM shares GROUP BY report_year, category
"""


def vendor_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 30-day spend per vendor.

    There is one row per vendor and purchase date, since those are the dates a spending limit could be exceeded.
    """
    return cast_decimals_to_double(
        vendors.compute_rolling_spend(load(spark, data_dir, SILVER))
    )


ROLLING_SPEND_SQL = """
    SELECT DISTINCT vendor, date,
           coalesce(sum(total_cost) OVER (PARTITION BY vendor, date), 0)::DOUBLE AS day_spend,
           coalesce(sum(total_cost) OVER recent, 0)::DOUBLE AS spend_30d, count(*) OVER recent AS rows_30d
    FROM silver_expenses WHERE vendor IS NOT NULL AND date IS NOT NULL
    WINDOW recent AS (PARTITION BY vendor ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""


def vendor_turnover_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, retained, returning and lapsed vendor counts and new-vendor spend per report year."""
    return cast_decimals_to_double(
        vendors.compute_vendor_churn(load(spark, data_dir, SILVER))
    )


TURNOVER_SQL = """
    WITH active AS (
        SELECT report_year, vendor, sum(total_cost) AS spend
        FROM silver_expenses WHERE vendor IS NOT NULL AND report_year IS NOT NULL GROUP BY ALL),
    classed AS (
        SELECT *, report_year = min(report_year) OVER (PARTITION BY vendor) AS is_new,
               list_contains(list(report_year) OVER (PARTITION BY vendor), report_year - 1) AS is_retained
        FROM active)
    SELECT report_year, count(*) AS active_vendors, count(*) FILTER (is_new) AS new_vendors,
           count(*) FILTER (is_retained) AS retained_vendors,
           active_vendors - new_vendors - retained_vendors AS returning_vendors,
           (SELECT count(*) FROM active WHERE active.report_year = classed.report_year - 1)
               - retained_vendors AS lapsed_vendors,
           coalesce(sum(spend) FILTER (is_new), 0)::DOUBLE AS new_vendor_spend
    FROM classed GROUP BY report_year
"""
