"""Queries for spend trends over time."""

from pyspark.sql import DataFrame, SparkSession

from outlay.functions.money import cast_decimals_to_double
from outlay.operators import accruals, trends
from outlay.queries.inputs import SILVER, load


def category_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's spend with the previous report year.

    Categories present in only one of the two years are included, with zero spend in the other.
    """
    return cast_decimals_to_double(
        trends.compute_year_over_year(load(spark, data_dir, SILVER))
    )


YEAR_OVER_YEAR_SQL = """
    WITH years AS (SELECT DISTINCT report_year AS compared FROM silver_expenses),
    totals AS (
        SELECT compared, category, coalesce(sum(total_cost) FILTER (report_year = compared), 0) AS spend,
               coalesce(sum(total_cost) FILTER (report_year < compared), 0) AS earlier
        FROM years JOIN silver_expenses ON report_year BETWEEN compared - 1 AND compared
        WHERE compared - 1 IN (FROM years) GROUP BY ALL)
    SELECT compared AS report_year, category, spend::DOUBLE AS total_spend, earlier::DOUBLE AS previous_spend,
           (spend - earlier)::DOUBLE AS spend_change, spend_change / nullif(abs(previous_spend), 0) AS change_ratio
    FROM totals
"""


def category_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and year-to-date spend per category, filling missing months with zero spend."""
    return cast_decimals_to_double(
        trends.compute_year_to_date(load(spark, data_dir, SILVER))
    )


YEAR_TO_DATE_SQL = """
    WITH months AS (
        SELECT category, year(date) AS year, month_no,
               coalesce(sum(total_cost) FILTER (month(date) = month_no), 0) AS spend
        FROM (SELECT *, unnest(range(1, 13)) AS month_no FROM silver_expenses WHERE date IS NOT NULL)
        GROUP BY ALL)
    SELECT category, printf('%04d-%02d', year, month_no) AS month, spend::DOUBLE AS month_spend,
           (sum(spend) OVER calendar)::DOUBLE AS ytd_spend, (spend - lag(spend) OVER calendar)::DOUBLE AS month_change
    FROM months WINDOW calendar AS (PARTITION BY category, year ORDER BY month_no)
"""


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot spend to one row per report year and category, with one column per month.

    Undated and out-of-year spend goes into a separate column so that each row sums to its
    total.
    """
    return cast_decimals_to_double(
        trends.pivot_spend_by_month(load(spark, data_dir, SILVER))
    )


_MONTH_COLUMNS_SQL = ", ".join(
    f"(sum(total_cost) FILTER (in_year AND month(date) = {month}))::DOUBLE AS m{month:02d}"
    for month in trends.MONTHS
)
MONTH_PIVOT_SQL = f"""
    SELECT report_year, category, {_MONTH_COLUMNS_SQL},
           (sum(total_cost) FILTER (in_year IS NOT TRUE))::DOUBLE AS other_spend,
           sum(total_cost)::DOUBLE AS total_spend
    FROM (SELECT *, year(date) = report_year AS in_year FROM silver_expenses) GROUP BY report_year, category
"""


def spend_as_of_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report year's cumulative spend as of the end of each month in which its rows were loaded.

    Use this to reconcile previously reported totals with current ones.
    """
    return cast_decimals_to_double(
        trends.compute_cumulative_spend_by_load_month(load(spark, data_dir, SILVER))
    )


SPEND_AS_OF_MONTH_END_SQL = """
    WITH loads AS (
        SELECT report_year, strftime(ingestion_timestamp, '%Y-%m') AS load_month, count(*) AS rows_loaded,
               coalesce(sum(total_cost), 0) AS spend
        FROM silver_expenses GROUP BY ALL)
    SELECT report_year, load_month, rows_loaded, spend::DOUBLE AS spend_loaded,
           (sum(spend) OVER (PARTITION BY report_year ORDER BY load_month))::DOUBLE AS spend_known,
           spend_known / nullif(sum(spend) OVER (PARTITION BY report_year), 0)::DOUBLE AS share_of_final
    FROM loads
"""


def late_and_out_of_period_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise out-of-period spend and ingestion lag for each report year.

    This is the cut-off check for the year-end close.
    """
    return cast_decimals_to_double(
        trends.check_period_cutoff(load(spark, data_dir, SILVER))
    )


CUT_OFF_SQL = """
    SELECT report_year, expense_year,
           CASE sign(expense_year - report_year) WHEN -1 THEN 'earlier' WHEN 0 THEN 'same' WHEN 1 THEN 'later'
                ELSE 'unknown' END AS period,
           count(*) AS row_count, sum(total_cost)::DOUBLE AS total_spend,
           avg(lag_days) AS avg_lag_days, max(lag_days)::INTEGER AS max_lag_days
    FROM (SELECT *, year(date)::INTEGER AS expense_year, ingestion_timestamp::DATE - date AS lag_days
          FROM silver_expenses)
    GROUP BY report_year, expense_year
"""


def late_claim_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unclaimed spend per category for the last twelve months, based on historical claim lag."""
    return cast_decimals_to_double(
        accruals.estimate_late_claim_accruals(load(spark, data_dir, SILVER))
    )


ACCRUALS_SQL = """
    WITH lines AS (
        SELECT category, date_trunc('month', date) AS incurred, date_trunc('month', ingestion_timestamp) AS loaded,
               total_cost
        FROM silver_expenses WHERE date IS NOT NULL AND total_cost > 0),
    loads AS (
        SELECT loaded, loaded - INTERVAL 1 MONTH = lag(loaded) OVER (ORDER BY loaded)
                       OR row_number() OVER (ORDER BY count(*) DESC, loaded DESC) = 1 AS is_regular
        FROM lines GROUP BY loaded),
    books AS (SELECT min(loaded) AS opening, max(loaded) FILTER (is_regular) AS closing FROM loads),
    aged AS (
        SELECT *, closing - to_months(age::INTEGER) AS open_month,
               incurred BETWEEN opening AND closing - INTERVAL 12 MONTH AS is_settled
        FROM lines, books, range(12) ages (age) WHERE loaded <= closing),
    summed AS (
        SELECT category, strftime(open_month, '%Y-%m') AS month,
               coalesce(sum(total_cost) FILTER (incurred = open_month), 0)::DOUBLE AS known_spend,
               (sum(total_cost) FILTER (is_settled))::DOUBLE AS settled,
               coalesce(sum(total_cost) FILTER (is_settled AND date_diff('month', incurred, loaded) <= age), 0)::DOUBLE
                   / settled AS known_share,
               date_diff('month', min(opening), min(closing)) - 11 AS settled_months
        FROM aged GROUP BY category, open_month)
    SELECT category, month, known_spend, known_share,
           (1 - known_share) * (known_spend + (1 - known_share) * settled / settled_months) AS accrual
    FROM summed
"""
