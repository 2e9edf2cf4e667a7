"""Price analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from outlay.functions.money import cast_decimals_to_double
from outlay.operators import prices
from outlay.queries.inputs import SILVER, load
from outlay.queries.sql_parts import divide_to_cents_sql


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year spend change into price and volume indices.

    Only items purchased in both years are included.
    """
    return cast_decimals_to_double(
        prices.compute_price_volume_index(load(spark, data_dir, SILVER))
    )


PRICE_INDEX_SQL = """
    WITH bought AS (
        SELECT report_year, category, items, sum(quantity) AS units, sum(total_cost) AS spend
        FROM silver_expenses WHERE quantity > 0 AND total_cost > 0 GROUP BY ALL)
    SELECT later.report_year, later.category, count(*) AS matched_items,
           sum(earlier.spend)::DOUBLE AS previous_spend, sum(later.spend)::DOUBLE AS total_spend,
           sum(later.spend / later.units * earlier.units) / previous_spend AS price_index,
           total_spend / sum(later.spend / later.units * earlier.units) AS volume_index
    FROM bought later JOIN bought earlier
      ON later.report_year = earlier.report_year + 1 AND later.items = earlier.items
     AND later.category IS NOT DISTINCT FROM earlier.category
    GROUP BY later.report_year, later.category
"""


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in an item's price since the previous purchase from the same vendor."""
    return cast_decimals_to_double(
        prices.find_price_changes(load(spark, data_dir, SILVER))
    )


PRICE_CHANGES_SQL = """
    SELECT vendor, items, date, min(cost)::DOUBLE AS price, lag(date) OVER history AS previous_date,
           (lag(min(cost)) OVER history)::DOUBLE AS previous_price, price / previous_price AS price_ratio
    FROM silver_expenses WHERE vendor IS NOT NULL AND items IS NOT NULL AND date IS NOT NULL AND cost > 0
    GROUP BY vendor, items, date
    WINDOW history AS (PARTITION BY vendor, items ORDER BY date)
    QUALIFY min(cost) <> lag(min(cost)) OVER history
"""


def cheapest_vendor_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest vendor per item and report year, and the potential savings from using only that vendor.

    A vendor's price is its total spend divided by total quantity, so larger orders carry more weight.
    """
    return cast_decimals_to_double(
        prices.find_cheapest_vendors(load(spark, data_dir, SILVER))
    )


CHEAPEST_VENDORS_SQL = f"""
    WITH offers AS (
        SELECT report_year, items, vendor, sum(quantity)::BIGINT AS units, sum(total_cost) AS spend,
               ({divide_to_cents_sql("spend", "units")})::DECIMAL(19, 2) AS price
        FROM silver_expenses WHERE vendor IS NOT NULL AND items IS NOT NULL AND quantity > 0 AND total_cost > 0
        GROUP BY report_year, items, vendor)
    SELECT report_year, items, count(*) AS vendor_count, first(vendor ORDER BY price, vendor) AS best_vendor,
           min(price)::DOUBLE AS best_price, sum(units)::BIGINT AS total_quantity, sum(spend)::DOUBLE AS total_spend,
           greatest(sum(spend) - min(price) * total_quantity, 0)::DOUBLE AS saving
    FROM offers GROUP BY report_year, items HAVING count(*) >= 2
"""


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions: the same vendor, item and unit cost in three or more consecutive months.

    Returns one row per run of consecutive months, so forgotten subscriptions can be found and cancelled.
    """
    return cast_decimals_to_double(
        prices.find_subscriptions(load(spark, data_dir, SILVER))
    )


SUBSCRIPTIONS_SQL = """
    WITH charges AS (
        SELECT *, year(date) * 12 + month(date) AS month_no,
               month_no - dense_rank() OVER (PARTITION BY vendor, items, cost ORDER BY month_no) AS run
        FROM silver_expenses WHERE vendor IS NOT NULL AND items IS NOT NULL AND date IS NOT NULL AND cost > 0)
    SELECT vendor, items, cost::DOUBLE AS cost, strftime(min(date), '%Y-%m') AS first_month,
           strftime(max(date), '%Y-%m') AS last_month, count(DISTINCT month_no)::INTEGER AS month_count,
           count(*) AS row_count, sum(total_cost)::DOUBLE AS total_spend
    FROM charges GROUP BY vendor, items, charges.cost, run HAVING month_count >= 3
"""
