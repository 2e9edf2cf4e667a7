"""Table maintenance queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from outlay.columns import BRONZE_COLUMNS
from outlay.functions.money import cast_decimals_to_double
from outlay.plans import maintenance
from outlay.queries.inputs import BRONZE, LATE, SILVER, load
from outlay.queries.sql_parts import BRONZE_FIELDS_SQL
from outlay.sources.lake import Lake


def compact_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files created by appending late-arriving data to bronze, preserving all rows."""
    table = Lake.scratch(spark).bronze()
    for input_name in (BRONZE, LATE):
        table.insert(load(spark, data_dir, input_name))
    maintenance.compact(table)
    return table.read().select(*BRONZE_COLUMNS)


COMPACTED_ROWS_SQL = f"SELECT {BRONZE_FIELDS_SQL} FROM (FROM bronze_expenses UNION ALL BY NAME FROM late_expenses)"


def publish_year_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a silver view per report year, e.g. ``expenses_2024``, and return each view's row count and spend."""
    silver_table = Lake.scratch(spark).silver().store(load(spark, data_dir, SILVER))

    def with_view_name(name: str, df: DataFrame) -> DataFrame:
        return df.withColumn("view_name", lit(name))

    view_dfs = (
        with_view_name(view.name, view.read())
        for view in maintenance.publish_year_views(silver_table)
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df),
        view_dfs,
        with_view_name("", silver_table.read().limit(0)),
    )
    aggregations = (
        count("*").alias("row_count"),
        F.sum("total_cost").alias("total_spend"),
    )
    return cast_decimals_to_double(union_df.groupBy("view_name").agg(*aggregations))


YEAR_VIEW_METRICS_SQL = """
    SELECT 'expenses_' || coalesce(replace(report_year::VARCHAR, '-', 'minus_'), 'undated') AS view_name,
           count(*) AS row_count, sum(total_cost)::DOUBLE AS total_spend
    FROM silver_expenses GROUP BY ALL
"""
