"""Queries that flag expenses for audit review."""

from pyspark.sql import DataFrame, SparkSession

from outlay.functions.money import cast_decimals_to_double
from outlay.operators import audit, claims, refunds
from outlay.queries.inputs import SILVER, load


def largest_expenses_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest line items per report year.

    The remaining columns break ties, so the result is deterministic.
    """
    return cast_decimals_to_double(
        audit.get_largest_expenses(load(spark, data_dir, SILVER))
    )


LARGEST_EXPENSES_SQL = """
    SELECT report_year,
           row_number() OVER (PARTITION BY report_year
                              ORDER BY total_cost DESC, expenseid, date, vendor, items, category)::INTEGER AS position,
           expenseid, date, vendor, items, category, total_cost::DOUBLE AS total_cost
    FROM silver_expenses WHERE total_cost IS NOT NULL QUALIFY position <= 10
"""


def category_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 of line amounts per category and report year.

    The mean, which a few very large amounts can skew, is included for comparison.
    """
    return cast_decimals_to_double(
        audit.compute_amount_percentiles(load(spark, data_dir, SILVER))
    )


AMOUNT_PERCENTILES_SQL = """
    SELECT report_year, category, count(*) AS line_count, sum(total_cost)::DOUBLE / count(*) AS mean_spend,
           quantile_cont(total_cost::DOUBLE, 0.5) AS p50, quantile_cont(total_cost::DOUBLE, 0.9) AS p90,
           quantile_cont(total_cost::DOUBLE, 0.99) AS p99, max(total_cost)::DOUBLE AS max_spend
    FROM silver_expenses WHERE total_cost IS NOT NULL GROUP BY report_year, category
"""


def item_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit costs over five times or under a fifth of the item's median, such as misplaced decimal points."""
    return cast_decimals_to_double(
        audit.find_cost_outliers(load(spark, data_dir, SILVER))
    )


COST_OUTLIERS_SQL = """
    WITH priced AS (FROM silver_expenses WHERE items IS NOT NULL AND cost > 0),
    medians AS (
        SELECT items, median(cost::DECIMAL(20, 5)) AS middle FROM priced GROUP BY items HAVING count(*) >= 10)
    SELECT expenseid, items, vendor, date, cost::DOUBLE AS cost, middle::DOUBLE AS median_cost,
           cost::DOUBLE / middle::DOUBLE AS cost_ratio,
           CASE WHEN cost > middle THEN 'high' ELSE 'low' END AS direction
    FROM priced JOIN medians USING (items) WHERE cost > middle * 5 OR cost::DECIMAL(20, 5) * 5 < middle
"""


def first_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's first-digit distribution with Benford's law to screen for fabricated amounts."""
    return audit.compute_first_digit_distribution(load(spark, data_dir, SILVER))


FIRST_DIGITS_SQL = """
    WITH amounts AS (
        SELECT category, regexp_extract(total_cost::VARCHAR, '[1-9]')::INTEGER AS first_digit,
               unnest(range(1, 10))::INTEGER AS digit
        FROM silver_expenses WHERE total_cost > 0)
    SELECT category, digit, count(*) FILTER (first_digit = digit) AS observed_count,
           observed_count / count(*) AS observed_share, log10(1 + 1 / digit) AS expected_share
    FROM amounts GROUP BY category, digit
"""


def audit_sample_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monetary unit sample of 100 points per report year, weighted by expense amount.

    Any expense worth at least 1% of its year's spend is always selected.
    """
    return cast_decimals_to_double(
        audit.sample_by_monetary_unit(load(spark, data_dir, SILVER))
    )


MONETARY_UNIT_SAMPLE_SQL = """
    WITH expenses AS (
        SELECT report_year, expenseid, sum(total_cost) AS amount,
               sum(amount) OVER (PARTITION BY report_year ORDER BY expenseid) AS through,
               sum(amount) OVER (PARTITION BY report_year) AS total
        FROM silver_expenses WHERE expenseid IS NOT NULL AND total_cost > 0 GROUP BY report_year, expenseid),
    points AS (SELECT *, total * (2 * unnest(range(1, 101)) - 1)::INTEGER AS point_times_200 FROM expenses)
    SELECT report_year, expenseid, amount::DOUBLE AS amount, through::DOUBLE AS cumulative_amount,
           count(*)::INTEGER AS hits
    FROM points WHERE (through - amount) * 200 < point_times_200 AND point_times_200 <= through * 200
    GROUP BY ALL
"""


def duplicate_claim_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of expense IDs with the same vendor, item and amount within three days.

    Each pair is a potential duplicate claim.
    """
    return cast_decimals_to_double(
        claims.find_duplicate_claim_pairs(load(spark, data_dir, SILVER))
    )


MATCHING_CLAIMS_SQL = """
    SELECT one.expenseid AS first_id, other.expenseid AS second_id,
           min(abs(one.date - other.date))::INTEGER AS days_apart, max(total_cost)::DOUBLE AS amount
    FROM silver_expenses one JOIN silver_expenses other USING (vendor, items, total_cost)
    WHERE one.expenseid < other.expenseid AND total_cost > 0 AND abs(one.date - other.date) <= 3
    GROUP BY ALL
"""


def duplicate_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suspected duplicate claims into connected components, so each group is reviewed once."""
    return claims.cluster_duplicate_claims(load(spark, data_dir, SILVER))


CLAIM_CASES_SQL = f"""
    WITH RECURSIVE pairs AS ({MATCHING_CLAIMS_SQL}),
    links AS (SELECT first_id AS here, second_id AS there FROM pairs UNION SELECT second_id, first_id FROM pairs),
    reach AS (
        SELECT here AS expenseid, here AS reached FROM links
        UNION SELECT expenseid, there FROM reach JOIN links ON reached = here)
    SELECT expenseid, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY expenseid
"""


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day purchases split into multiple claims, each below the $1,000 approval limit."""
    return cast_decimals_to_double(
        audit.find_split_purchases(load(spark, data_dir, SILVER))
    )


SPLIT_PURCHASES_SQL = """
    WITH expenses AS (
        SELECT DISTINCT ON (vendor, items, date, expenseid) * FROM silver_expenses
        WHERE vendor IS NOT NULL AND items IS NOT NULL AND date IS NOT NULL AND expenseid IS NOT NULL AND total_cost > 0
        ORDER BY total_cost DESC)
    SELECT vendor, items, date, count(*) AS expense_count, min(expenseid) AS first_id,
           max(total_cost)::DOUBLE AS largest_amount, sum(total_cost)::DOUBLE AS total_spend
    FROM expenses WHERE total_cost < 1000 GROUP BY vendor, items, date HAVING sum(total_cost) >= 1000
"""


def match_refunds_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to earlier purchases with the same vendor and item, in LIFO order.

    Rows with no purchase represent unmatched refund amounts.
    """
    return cast_decimals_to_double(refunds.match_refunds(load(spark, data_dir, SILVER)))


REFUNDED_PURCHASES_SQL = """
    WITH entries AS (
        SELECT vendor, items, date, expenseid, sum(total_cost) AS value,
               row_number() OVER so_far AS place, sum(sum(total_cost)) OVER so_far AS level
        FROM (SELECT vendor, items, date, expenseid, total_cost FROM silver_expenses) WHERE COLUMNS(*) IS NOT NULL
        GROUP BY vendor, items, date, expenseid HAVING value <> 0
        WINDOW so_far AS (PARTITION BY vendor, items ORDER BY date, sum(total_cost) < 0, expenseid)),
    looking_back AS (
        SELECT vendor, items, refund.expenseid AS refund_id, refund.date AS refund_date, -refund.value AS refunded,
               earlier.expenseid AS purchase_id, earlier.date AS purchase_date,
               min(earlier.level) OVER (PARTITION BY vendor, items, refund.place ORDER BY earlier.place DESC)
                   - greatest(earlier.level - earlier.value, refund.level) AS amount
        FROM (FROM entries WHERE value < 0) refund
        LEFT JOIN (SELECT * RENAME (vendor AS seller, items AS sold) FROM entries) earlier
            ON (seller, sold) = (vendor, items) AND earlier.place < refund.place)
    SELECT * EXCLUDE (refunded) REPLACE (amount::DOUBLE AS amount) FROM looking_back WHERE amount > 0
    UNION ALL BY NAME
    SELECT vendor, items, refund_id, refund_date, (refunded - sum(greatest(amount, 0)))::DOUBLE AS amount
    FROM looking_back GROUP BY vendor, items, refund_id, refund_date, refunded
    HAVING refunded > sum(greatest(looking_back.amount, 0))
"""
