"""Query that builds the star schema incrementally from two loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outlay.functions.money import cast_decimals_to_double
from outlay.operators.cleaning import clean_expenses
from outlay.plans import star
from outlay.queries.inputs import BRONZE, LATE, load
from outlay.queries.sql_parts import BRONZE_LATE_UNION_SQL, cleaned_sql
from outlay.scale.joins import null_safe_join
from outlay.scale.scratch import materialize
from outlay.sources.lake import Lake


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load initial and then late-arriving expenses into the star schema; return metrics per dimension member.

    ``first_key`` is a member's surrogate key after the first load, included to show that keys stay stable.
    """
    lake = Lake.scratch(spark)
    star.add_load(lake, clean_expenses(load(spark, data_dir, BRONZE)), load_no=1)
    initial_keys_df = materialize(
        star.read_dimension_members(lake).selectExpr(
            "dimension", "member", "member_key AS first_key"
        )
    ).rows
    star.add_load(lake, clean_expenses(load(spark, data_dir, LATE)), load_no=2)
    members_df = null_safe_join(
        star.compute_member_metrics(lake),
        initial_keys_df,
        ["dimension", "member"],
        "left",
    )
    is_new = (col(star.LOAD_NO_COLUMN) == 2).alias("is_new")
    output_columns = (
        "dimension",
        "member",
        "member_key",
        "first_key",
        is_new,
        "fact_rows",
        "total_spend",
    )
    return cast_decimals_to_double(members_df.select(*output_columns))


DIMENSION_MEMBERS_SQL = f"""
    WITH stacked AS (
        SELECT unnest(['category', 'vendor', 'items', 'date']) AS dimension,
               unnest([category, vendor, items, date::VARCHAR]) AS member, is_late, total_cost
        FROM {cleaned_sql(BRONZE_LATE_UNION_SQL)}),
    members AS (
        SELECT dimension, member, bool_and(is_late) AS is_new, count(*) AS fact_rows,
               sum(total_cost)::DOUBLE AS total_spend,
               row_number() OVER (ORDER BY bool_and(is_late), dimension, member NULLS FIRST) AS member_key
        FROM stacked GROUP BY dimension, member)
    SELECT dimension, member, member_key, if(is_new, NULL, member_key) AS first_key, is_new, fact_rows, total_spend
    FROM members
"""
