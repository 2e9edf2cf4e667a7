"""Queries that replay whole tables through the streaming jobs, restarting between input batches."""

from pyspark.sql import DataFrame, SparkSession

from outlay.columns import BATCH, BRONZE_COLUMNS, SILVER_COLUMNS, YEAR
from outlay.functions.money import cast_decimals_to_double
from outlay.operators.prices import ALERT_COLUMNS
from outlay.operators.summaries import METRIC_COLUMNS
from outlay.queries.inputs import BRONZE, CORRECTIONS, LATE, REPORT_LINES, SILVER, load
from outlay.queries.sql_parts import (
    RAW_FIELDS_SQL,
    SILVER_FIELDS_SQL,
    REJECT_FLAGS_SQL,
    DEDUPLICATED_CORRECTIONS_SQL,
    divide_to_cents_sql,
    cleaned_sql,
    ranked_categories_sql,
)
from outlay.sources.lake import Lake
from outlay.streaming import jobs
from outlay.streaming.replay import Feed, replay


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each report file into the bronze table exactly once as it arrives.

    The result matches a batch load of the same files, except for the ingestion timestamps.
    """
    feed = Feed.of_reports(load(spark, data_dir, REPORT_LINES))
    job = jobs.ingest_reports(Lake.scratch(spark, input_folder=feed.inbox))
    return replay(job, feed).select(*BRONZE_COLUMNS)


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze rows into silver as they arrive, copying rows that fail to parse to the rejects table."""
    feed = Feed.of_rows(load(spark, data_dir, BRONZE))
    job = jobs.clean_expenses(Lake.scratch(spark), feed.stream())
    return cast_decimals_to_double(
        replay(job, feed).select(*SILVER_COLUMNS, "rejected")
    )


FLAGGED_CLEANED_EXPENSES_SQL = f"""
    SELECT {SILVER_FIELDS_SQL}, bad_cost OR bad_quantity OR bad_date AS rejected
    FROM {cleaned_sql(f"(SELECT *, {REJECT_FLAGS_SQL} FROM bronze_expenses)")}
"""


def stream_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update category spend and each year's top category as silver rows arrive.

    A category's ``is_top`` flag is cleared in the same micro-batch in which it loses the top rank.
    """
    feed = Feed.of_rows(
        load(spark, data_dir, SILVER).select(
            YEAR, "category", "expenseid", "cost", "total_cost"
        )
    )
    job = jobs.summarise_categories(Lake.scratch(spark), feed.stream())
    return cast_decimals_to_double(
        replay(job, feed).select(YEAR, "category", *METRIC_COLUMNS, "is_top")
    )


FLAGGED_TOP_CATEGORIES_SQL = f"""
    SELECT * EXCLUDE (spend_rank), spend_rank = 1 AND report_year IS NOT NULL AS is_top
    FROM {ranked_categories_sql("silver_expenses")}
"""


def stream_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly spend per category, updating past weeks with late-arriving expenses."""
    feed = Feed.of_rows(
        load(spark, data_dir, SILVER).select(
            "date", "category", "total_cost", "ingestion_timestamp"
        )
    )
    return cast_decimals_to_double(
        replay(jobs.summarise_weeks(Lake.scratch(spark), feed.stream()), feed).drop(
            "calendar_year"
        )
    )


WEEKLY_SPEND_SQL = """
    SELECT date - (isodow(date) - 1)::INTEGER AS week_start, category, count(*) AS row_count,
           sum(total_cost)::DOUBLE AS total_spend,
           count(*) FILTER (ingestion_timestamp::DATE - date > 30) AS late_rows
    FROM silver_expenses WHERE date IS NOT NULL GROUP BY ALL
"""


def stream_dedupe_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate expenses across the bronze and late-arriving streams.

    Duplicates match on ID and all raw fields, regardless of arrival time. Rows with a null ID are always kept.
    """
    bronze_feed, late_feed = (
        Feed.of_rows(load(spark, data_dir, input_name)) for input_name in (BRONZE, LATE)
    )
    job = jobs.deduplicate_expenses(
        Lake.scratch(spark), bronze_feed.stream().unionByName(late_feed.stream())
    )
    return replay(job, bronze_feed, late_feed).drop(BATCH)


DISTINCT_EXPENSES_SQL = f"""
    WITH arrived AS (
        SELECT expenseid, {RAW_FIELDS_SQL} FROM (FROM bronze_expenses UNION ALL BY NAME FROM late_expenses))
    SELECT DISTINCT * FROM arrived WHERE expenseid IS NOT NULL
    UNION ALL SELECT * FROM arrived WHERE expenseid IS NULL
"""


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each corrected expense, handling out-of-order corrections.

    Deleted expenses are kept as tombstones so that an older upsert cannot restore them.
    """
    feed = Feed.of_rows(load(spark, data_dir, CORRECTIONS))
    return replay(
        jobs.apply_corrections(Lake.scratch(spark), feed.stream()), feed
    ).drop("bucket")


LATEST_CORRECTIONS_SQL = f"""
    WITH winners AS {DEDUPLICATED_CORRECTIONS_SQL}
    SELECT expenseid, change_id, changed_at, false AS is_deleted, {RAW_FIELDS_SQL}, report_year
    FROM winners WHERE change_type = 'upsert'
    UNION ALL BY NAME
    SELECT expenseid, change_id, changed_at, true AS is_deleted FROM winners WHERE change_type = 'delete'
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each incoming expense whose unit cost exceeds 1.5 times the item's prior-year mean.

    The baselines are computed before the stream starts, so alerts do not depend on arrival order.
    """
    silver_df = load(spark, data_dir, SILVER).select(*ALERT_COLUMNS)
    feed = Feed.of_rows(silver_df)
    job = jobs.alert_on_prices(Lake.scratch(spark), feed.stream(), history=silver_df)
    return cast_decimals_to_double(replay(job, feed).drop(BATCH))


PRICE_ALERTS_SQL = f"""
    WITH baselines AS (
        SELECT items, report_year + 1 AS report_year, {divide_to_cents_sql("sum(cost)", "count(*)")} AS baseline
        FROM silver_expenses WHERE cost > 0 GROUP BY ALL)
    SELECT expenseid, report_year, items, vendor, date, cost::DOUBLE AS cost, baseline::DOUBLE AS baseline_cost
    FROM silver_expenses JOIN baselines USING (items, report_year) WHERE cost > baseline * 1.5
"""
