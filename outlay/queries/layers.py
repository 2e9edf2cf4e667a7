"""Queries that run, resume, reload and reconcile the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col, count

from outlay.columns import DELIVERED, YEAR
from outlay.functions.money import cast_decimals_to_double
from outlay.functions.years import in_years, report_year
from outlay.operators.summaries import METRIC_COLUMNS, total_spend
from outlay.plans import gold, layers, silver
from outlay.plans.resume import ResumableRun
from outlay.queries.inputs import (
    BRONZE,
    LATE,
    RESTATED,
    create_lake_from_bronze,
    stage_report_files,
    load,
)
from outlay.queries.sql_parts import (
    BRONZE_LATE_UNION_SQL,
    REPORTS_WITH_FIELD_COUNTS_SQL,
    SPEND_METRICS_SQL,
    LOADED_REPORTS_SQL,
    cleaned_sql,
    combined_summary_sql,
)
from outlay.sources.lake import Lake
from outlay.sources.landing import list_landed_reports
from outlay.sources.reports import read_reports
from outlay.sources.tables import get_partition_values

OVERRIDE_YEAR = 2024


def run_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV reports to gold tables and return the combined summary.

    Each layer is built from the previous layer's stored output, and every table is verified. Rerunning
    overwrites the previous results.
    """
    lake = Lake.scratch(spark, input_folder=stage_report_files(spark, data_dir))
    layers.run_layers(lake)
    return cast_decimals_to_double(gold.gold_table(lake, gold.COMBINED_SUMMARY).read())


SUMMARY_OF_REPORTS_SQL = combined_summary_sql(cleaned_sql(f"({LOADED_REPORTS_SQL})"))


def load_named_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dated reports, then reload one year from explicit paths that include the undated reports.

    Returns metrics for each stored report. ``value_count`` counts non-null values across all of the
    report's source columns, which bronze retains for reports loaded by explicit path.
    """
    lake = Lake.scratch(spark)
    folder = stage_report_files(spark, data_dir)
    landed_df = list_landed_reports(spark, folder).withColumn(
        YEAR, report_year(col("landed_path"))
    )
    dated_df = read_reports(
        spark, folder, get_partition_values(landed_df.dropna(), YEAR)
    )
    layers.reload_years(lake, dated_df, gold.publish_category_loads)
    paths = [
        row["path"]
        for row in landed_df.filter(in_years([OVERRIDE_YEAR, None])).collect()
    ]
    layers.load_named_reports(lake, paths, OVERRIDE_YEAR, gold.publish_category_loads)

    report_keys = [YEAR, "source_file"]
    value_count = F.sum(array_size(array_compact(f"{DELIVERED}.value"))).alias(
        "value_count"
    )
    counts_df = (
        lake.bronze()
        .read()
        .groupBy(*report_keys)
        .agg(count("*").alias("row_count"), value_count)
    )
    loads_by_year = gold.gold_table(lake, gold.CATEGORY_LOADS).read().groupBy(YEAR)
    return cast_decimals_to_double(
        counts_df.join(
            total_spend(lake.silver().read(), report_keys, "total_spend"),
            report_keys,
            "left",
        ).join(
            loads_by_year.agg(F.sum("total_spend").alias("year_spend")), YEAR, "left"
        )
    )


STORED_REPORTS_SQL = f"""
    WITH stated AS (
        SELECT coalesce(report_year, {OVERRIDE_YEAR}) AS report_year, source_file, filled_fields, total_cost
        FROM {cleaned_sql(f"({REPORTS_WITH_FIELD_COUNTS_SQL})")})
    SELECT report_year, source_file, count(*) AS row_count,
           (sum(filled_fields) FILTER (report_year = {OVERRIDE_YEAR}))::BIGINT AS value_count,
           sum(total_cost)::DOUBLE AS total_spend,
           (sum(sum(total_cost)) OVER (PARTITION BY report_year))::DOUBLE AS year_spend
    FROM stated GROUP BY report_year, source_file
"""


def resume_layers_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after one silver year, resume it from stored state, and return totals per layer.

    The resumed run shares only the lake with the first run and does not rewrite completed years.
    """
    lake = Lake.scratch(spark)
    ResumableRun(lake, "backfill", gold.publish_category_loads).advance(
        load(spark, data_dir, BRONZE), max_steps=1
    )
    ResumableRun(lake, "backfill", gold.publish_category_loads).advance()
    return cast_decimals_to_double(
        layers.compute_layer_totals(lake, gold.CATEGORY_LOADS)
    )


LAYER_TOTALS_SQL = f"""
    WITH silver AS {cleaned_sql("bronze_expenses")}
    SELECT 'bronze' AS layer, report_year, count(*) AS row_count, NULL::DOUBLE AS total_spend
    FROM bronze_expenses GROUP BY report_year
    UNION ALL SELECT 'silver', report_year, count(*), sum(total_cost)::DOUBLE FROM silver GROUP BY report_year
    UNION ALL SELECT 'gold', report_year, count(*), sum(spend)::DOUBLE
    FROM (SELECT report_year, sum(total_cost) AS spend FROM silver GROUP BY report_year, category)
    GROUP BY report_year
"""


def reload_restated_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the restated report years in every layer, leaving the other years untouched.

    Each restated year is replaced in full. The load timestamps in the result show which version each
    year comes from.
    """
    lake = Lake.scratch(spark)
    for input_name in (BRONZE, RESTATED):
        layers.reload_years(
            lake, load(spark, data_dir, input_name), gold.publish_category_loads
        )
    loads_df = gold.gold_table(lake, gold.CATEGORY_LOADS).read()
    return cast_decimals_to_double(loads_df.select(YEAR, *loads_df.drop(YEAR).columns))


_RESTATED_BRONZE_SQL = """(
    FROM restated_expenses UNION ALL BY NAME
    FROM bronze_expenses old ANTI JOIN restated_expenses new ON old.report_year IS NOT DISTINCT FROM new.report_year)"""
RESTATED_CATEGORY_LOADS_SQL = f"""
    SELECT report_year, category, count(*) AS row_count, sum(total_cost)::DOUBLE AS total_spend,
           min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded
    FROM {cleaned_sql(_RESTATED_BRONZE_SQL)} GROUP BY report_year, category
"""


def refresh_gold_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge late-arriving rows into category spend.

    The refresh reads only the late rows, but the result matches a full rebuild. Applying a batch is
    idempotent.
    """
    lake = Lake.scratch(spark)
    gold.merge_batch(lake, load(spark, data_dir, BRONZE), batch_name=BRONZE)
    table = gold.merge_batch(
        lake, load(spark, data_dir, LATE), batch_name=LATE, is_late=True
    )
    return cast_decimals_to_double(
        table.read().select(YEAR, "category", *METRIC_COLUMNS, "late_rows")
    )


REFRESHED_CATEGORY_SPEND_SQL = f"""
    SELECT report_year, category, {SPEND_METRICS_SQL}, count(*) FILTER (is_late) AS late_rows
    FROM {cleaned_sql(BRONZE_LATE_UNION_SQL)} GROUP BY report_year, category
"""


def reconcile_layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and spend per report year from bronze to the gold breakdowns.

    Each metric is read from the stored table it describes, so a stale table is reported as not
    ``balanced``.
    """
    lake = create_lake_from_bronze(spark, data_dir)
    silver.write_silver(lake)
    gold.publish_breakdowns(lake)
    return cast_decimals_to_double(layers.reconcile(lake))


RECONCILIATION_SQL = f"""
    SELECT report_year, count(*) AS bronze_rows, count(*) AS silver_rows,
           count(*) - count(total_cost) AS unpriced_rows,
           count(DISTINCT [category]) AS category_groups, count(DISTINCT [vendor]) AS vendor_groups,
           count(DISTINCT [strftime(date, '%Y-%m')]) AS month_groups,
           sum(total_cost)::DOUBLE AS silver_spend, silver_spend AS category_spend,
           silver_spend AS vendor_spend, silver_spend AS month_spend, true AS balanced
    FROM {cleaned_sql("bronze_expenses")} GROUP BY report_year
"""
