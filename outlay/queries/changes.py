"""Queries for corrections, restatements and duplicate loads."""

from pyspark.sql import DataFrame, SparkSession

from outlay.columns import BRONZE_COLUMNS, YEAR
from outlay.functions.money import cast_decimals_to_double
from outlay.functions.years import in_years
from outlay.operators import changes
from outlay.plans import bronze, gold, layers
from outlay.queries.inputs import BRONZE, CORRECTIONS, LATE, RESTATED, load
from outlay.queries.sql_parts import (
    BRONZE_FIELDS_SQL,
    PARSED_COST_SQL,
    PARSED_QUANTITY_SQL,
    RAW_FIELDS_SQL,
    VALID_CORRECTIONS_SQL,
    DEDUPLICATED_CORRECTIONS_SQL,
    cleaned_sql,
)
from outlay.sources.lake import Lake
from outlay.sources.tables import get_partition_values


def merge_expense_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes from the corrections feed to bronze, keyed by expense ID.

    The latest correction for each expense takes precedence regardless of feed order, so reports do not
    need to be reissued.
    """
    lake = Lake.scratch(spark)
    lake.bronze().overwrite(load(spark, data_dir, BRONZE))
    bronze.merge_corrections(lake, load(spark, data_dir, CORRECTIONS))
    return lake.bronze().read().select(*BRONZE_COLUMNS)


CORRECTED_BRONZE_SQL = f"""
    WITH winners AS {DEDUPLICATED_CORRECTIONS_SQL}
    SELECT {BRONZE_FIELDS_SQL} FROM bronze_expenses ANTI JOIN winners USING (expenseid)
    UNION ALL
    SELECT expenseid, {RAW_FIELDS_SQL}, 'corrections', report_year, changed_at
    FROM winners WHERE change_type = 'upsert'
"""


def expense_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of the corrected expenses with its validity period (SCD Type 2).

    This supports point-in-time lookups for audits.
    """
    return bronze.write_version_history(
        Lake.scratch(spark), load(spark, data_dir, CORRECTIONS)
    ).read()


VERSION_HISTORY_SQL = f"""
    SELECT expenseid, (count(*) FILTER (change_type = 'upsert') OVER history)::INTEGER AS version, change_id,
           changed_at AS valid_from, lead(changed_at) OVER history AS valid_to, valid_to IS NULL AS is_current,
           category, cost, quanitity, vendor
    FROM {VALID_CORRECTIONS_SQL}
    WINDOW history AS (PARTITION BY expenseid ORDER BY changed_at, change_id)
    QUALIFY change_type = 'upsert'
"""


def dedupe_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze and late-arriving rows, keeping the most recently ingested row per expense.

    This removes duplicates caused by redelivered loads. ``copies`` is the expense's row count before
    deduplication.
    """
    combined_df = load(spark, data_dir, BRONZE).unionByName(load(spark, data_dir, LATE))
    return (
        bronze.write_latest_loads(Lake.scratch(spark), combined_df)
        .read()
        .select(*BRONZE_COLUMNS, "copies")
    )


LATEST_LOADS_SQL = f"""
    SELECT {BRONZE_FIELDS_SQL}, greatest(count(expenseid) OVER (PARTITION BY expenseid), 1) AS copies
    FROM (FROM bronze_expenses UNION ALL BY NAME FROM late_expenses)
    QUALIFY expenseid IS NULL OR 1 = row_number() OVER (
        PARTITION BY expenseid
        ORDER BY ingestion_timestamp DESC, category NULLS FIRST, items NULLS FIRST, cost NULLS FIRST,
                 quanitity NULLS FIRST, date NULLS FIRST, remarks NULLS FIRST, vendor NULLS FIRST,
                 source_file, report_year NULLS FIRST)
"""


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expenses that restated reports would add, remove or change, with the impact on spend.

    Nothing is written, so a restatement can be approved before it is loaded.
    """
    restated_df = load(spark, data_dir, RESTATED)
    current_df = load(spark, data_dir, BRONZE).filter(
        in_years(get_partition_values(restated_df, YEAR))
    )
    return cast_decimals_to_double(changes.compare_reports(current_df, restated_df))


RESTATEMENT_DIFF_SQL = f"""
    WITH sides AS (
        SELECT *, 1 AS side FROM restated_expenses UNION ALL BY NAME
        SELECT *, -1 AS side FROM bronze_expenses old
        SEMI JOIN restated_expenses new ON old.report_year IS NOT DISTINCT FROM new.report_year),
    lines AS (
        SELECT report_year, expenseid, side, [{RAW_FIELDS_SQL}] AS content,
               round({PARSED_COST_SQL} * {PARSED_QUANTITY_SQL}, 2) AS amount
        FROM sides)
    SELECT report_year, expenseid,
           CASE WHEN min(side) = 1 THEN 'added' WHEN max(side) = -1 THEN 'removed' ELSE 'changed' END AS status,
           count(*) FILTER (side = -1) AS old_rows, count(*) FILTER (side = 1) AS new_rows,
           coalesce(sum(amount * side), 0)::DOUBLE AS spend_change
    FROM lines GROUP BY report_year, expenseid
    HAVING list_sort(list(content) FILTER (side = -1)) IS DISTINCT FROM list_sort(list(content) FILTER (side = 1))
"""


def propagate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the corrections feed through bronze and silver to the gold category spend table."""
    lake = Lake.scratch(spark)
    layers.reload_years(
        lake, load(spark, data_dir, BRONZE), gold.publish_category_loads
    )
    layers.apply_corrections(
        lake, load(spark, data_dir, CORRECTIONS), gold.publish_category_loads
    )
    category_df = gold.gold_table(lake, gold.CATEGORY_LOADS).read()
    return cast_decimals_to_double(
        category_df.select(YEAR, "category", "row_count", "total_spend", "last_loaded")
    )


CORRECTED_CATEGORY_SPEND_SQL = f"""
    SELECT report_year, category, count(*) AS row_count, sum(total_cost)::DOUBLE AS total_spend,
           max(ingestion_timestamp) AS last_loaded
    FROM {cleaned_sql(f"({CORRECTED_BRONZE_SQL})")} GROUP BY report_year, category
"""
