"""Expense star schema for reporting tools: one fact table and four dimensions with stable surrogate keys.

Each load appends new dimension members, then writes its facts to load-specific partitions.
Both steps are idempotent, so a failed load can safely be retried.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    quarter,
    struct,
    year,
)

from outlay.columns import SILVER_COLUMNS, YEAR
from outlay.functions.dates import month_label
from outlay.scale.concurrency import run_concurrently
from outlay.scale.joins import Lookup, join_lookups, null_safe_join
from outlay.scale.ordering import ordered_scan
from outlay.scale.scratch import Stored, materialize, measure, scratch_scope
from outlay.sources.lake import Lake
from outlay.sources.tables import Table

DIMENSIONS = ("category", "vendor", "items", "date")
LOAD_NO_COLUMN = "load_no"


def dimension_table(lake: Lake, dimension: str) -> Table:
    """Return a dimension table: one row per distinct value, including null, with its key and first load number."""
    return lake.gold(f"dim_{dimension}", partition_by=())


def fact_table(lake: Lake) -> Table:
    """Return the fact table: one row per expense, with keys such as ``vendor_key`` replacing dimension values."""
    return lake.gold("fact_expenses", partition_by=(YEAR, LOAD_NO_COLUMN))


def _unpivot_dimensions(**templates: str) -> Column:
    """Unpivot to one row per ``dimension``, substituting the dimension name for ``{}`` in each SQL template."""
    structs = (
        struct(
            lit(name).alias("dimension"),
            *(expr(sql.format(name)).alias(alias) for alias, sql in templates.items()),
        )
        for name in DIMENSIONS
    )
    return inline(array(*structs))


def _build_dimension_rows(members_df: DataFrame, dimension: str) -> DataFrame:
    dim_df = members_df.filter(col("dimension") == dimension).withColumnRenamed(
        "member_key", f"{dimension}_key"
    )
    if dimension != "date":
        return dim_df.select(
            f"{dimension}_key", col("member").alias(dimension), LOAD_NO_COLUMN
        )
    date = col("member").cast("date")
    calendar_cols = {
        "date": date,
        "year": year(date),
        "quarter": quarter(date),
        "month": month_label(date),
    }
    return dim_df.withColumns(calendar_cols).select(
        "date_key", *calendar_cols, LOAD_NO_COLUMN
    )


def read_dimension_members(lake: Lake) -> DataFrame:
    """Read all dimension members as ``dimension``, ``member`` (a string), ``member_key`` and ``load_no``."""
    dim_dfs = (
        dimension_table(lake, name)
        .read()
        .selectExpr(
            f"'{name}' AS dimension",
            f"string({name}) AS member",
            f"{name}_key AS member_key",
            LOAD_NO_COLUMN,
        )
        for name in DIMENSIONS
    )
    return reduce(lambda acc, df: acc.union(df), dim_dfs)


def _extend_dimensions(lake: Lake, silver_df: DataFrame, load_no: int) -> list[Stored]:
    """Insert new members, assigning keys in sort order after the current maximum, and return the full dimensions."""
    incoming_df = silver_df.select(_unpivot_dimensions(member="string({})")).distinct()
    incoming_df = incoming_df.withColumns(
        {"member_key": lit(1).cast("long"), LOAD_NO_COLUMN: lit(load_no)}
    )
    for name in DIMENSIONS:
        dimension_table(lake, name).prepare(
            _build_dimension_rows(incoming_df, name).schema
        )
    existing_df = read_dimension_members(lake)
    max_key = existing_df.agg(F.max("member_key")).first()[0] or 0
    new_df = null_safe_join(
        incoming_df, existing_df, ["dimension", "member"], "left_anti"
    )
    keyed_df = ordered_scan(new_df, [], ["dimension", "member"], sums=["member_key"])
    keyed_df = materialize(
        keyed_df.withColumn("member_key", col("running_member_key") + max_key)
    ).rows

    def insert_members(name: str) -> Stored:
        dimension_table(lake, name).insert(_build_dimension_rows(keyed_df, name))
        return measure(dimension_table(lake, name).read().select(name, f"{name}_key"))

    return run_concurrently(lake.spark, insert_members, DIMENSIONS)


def add_load(lake: Lake, silver_df: DataFrame, load_no: int) -> Table:
    """Load silver rows under ``load_no`` and return the fact table. Files from other loads are untouched."""
    with scratch_scope():
        dimensions = _extend_dimensions(lake, silver_df, load_no)
        lookups = (
            Lookup(table, [name], bulky_rows=True)
            for name, table in zip(DIMENSIONS, dimensions)
        )
        facts_df = join_lookups(silver_df.select(*SILVER_COLUMNS), *lookups).drop(
            *DIMENSIONS
        )
        fact_table(lake).replace_partitions(
            facts_df.withColumn(LOAD_NO_COLUMN, lit(load_no))
        )
    return fact_table(lake)


def compute_member_metrics(lake: Lake) -> DataFrame:
    """Return each member from ``read_dimension_members`` with its fact row count and total spend."""
    metrics_df = (
        fact_table(lake)
        .read()
        .select("total_cost", _unpivot_dimensions(member_key="{}_key"))
        .groupBy("dimension", "member_key")
        .agg(count("*").alias("fact_rows"), F.sum("total_cost").alias("total_spend"))
    )
    return (
        read_dimension_members(lake)
        .join(metrics_df, ["dimension", "member_key"], "left")
        .fillna(0, "fact_rows")
    )
