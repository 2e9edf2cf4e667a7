"""Spend trends. Windows run on aggregates, so their size is bounded by the number of periods or categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    make_date,
    map_from_entries,
    struct,
    to_date,
    trunc,
    try_add,
    try_divide,
    try_element_at,
    when,
    year,
)

from outlay.columns import YEAR
from outlay.functions.dates import load_lag_days, month_label, month_start
from outlay.functions.money import sum_or_zero
from outlay.operators.summaries import total_spend

MONTHS = range(1, 13)


def compute_year_over_year(silver: DataFrame) -> DataFrame:
    """Compare each category's spend with the previous report year, where that year has data.

    A category missing from one of the two years is treated as having zero spend in that year.
    """
    year_window = Window.partitionBy(YEAR)
    is_current = col("years_ahead") == 0
    change = col("total_spend") - col("previous_spend")
    return (
        total_spend(silver.filter(col(YEAR).isNotNull()), [YEAR, "category"], "spend")
        .withColumn("years_ahead", explode(lit([0, 1])))
        .groupBy(try_add(YEAR, "years_ahead").alias(YEAR), "category")
        .agg(
            sum_or_zero(when(is_current, col("spend"))).alias("total_spend"),
            sum_or_zero(when(~is_current, col("spend"))).alias("previous_spend"),
            bool_or(is_current).alias("in_year"),
            bool_or(~is_current).alias("in_year_before"),
        )
        .withColumn(
            "comparable",
            bool_or("in_year").over(year_window)
            & bool_or("in_year_before").over(year_window),
        )
        .filter("comparable")
        .select(
            YEAR,
            "category",
            "total_spend",
            "previous_spend",
            change.alias("spend_change"),
            try_divide(
                change.cast("double"), F.abs("previous_spend").cast("double")
            ).alias("change_ratio"),
        )
    )


def compute_year_to_date(silver: DataFrame) -> DataFrame:
    """Return monthly spend, year-to-date spend and monthly change, with 12 rows per category and calendar year."""
    ytd_window = Window.partitionBy("category", "year").orderBy("month_no")
    dated_expenses = silver.filter(col("date").isNotNull())
    return (
        total_spend(dated_expenses, ["category", month_start("date").alias("month")])
        .groupBy("category", year("month").alias("year"))
        .agg(
            map_from_entries(
                collect_list(struct(F.month("month"), "total_spend"))
            ).alias("by_month")
        )
        .withColumn("month_no", explode(lit(list(MONTHS))))
        .withColumn(
            "month_spend", coalesce(try_element_at("by_month", "month_no"), lit(0))
        )
        .select(
            "category",
            month_label(make_date("year", "month_no", lit(1))).alias("month"),
            "month_spend",
            F.sum("month_spend").over(ytd_window).alias("ytd_spend"),
            (col("month_spend") - lag("month_spend").over(ytd_window)).alias(
                "month_change"
            ),
        )
    )


def pivot_spend_by_month(silver: DataFrame) -> DataFrame:
    """Pivot category spend into one column per month of the report year; other dates go to ``other_spend``."""
    month_no = when(year("date") == col(YEAR), F.month("date")).otherwise(0)
    column_names = {month: f"m{month:02d}" for month in MONTHS} | {0: "other_spend"}
    pivot_aggs = (
        F.sum(when(col("month_no") == month, col("spend"))).alias(name)
        for month, name in column_names.items()
    )
    return (
        total_spend(silver, [YEAR, "category", month_no.alias("month_no")], "spend")
        .groupBy(YEAR, "category")
        .agg(*pivot_aggs, F.sum("spend").alias("total_spend"))
    )


def compute_cumulative_spend_by_load_month(silver: DataFrame) -> DataFrame:
    """Compute each report year's cumulative spend by ingestion month."""
    year_window = Window.partitionBy(YEAR)
    running_total = F.sum("spend_loaded").over(year_window.orderBy("loaded"))
    final_total = F.sum("spend_loaded").over(year_window)
    return (
        silver.groupBy(
            YEAR, month_start(to_date("ingestion_timestamp")).alias("loaded")
        )
        .agg(
            count("*").alias("rows_loaded"),
            sum_or_zero("total_cost").alias("spend_loaded"),
        )
        .select(
            YEAR,
            month_label("loaded").alias("load_month"),
            "rows_loaded",
            "spend_loaded",
            running_total.alias("spend_known"),
            try_divide(running_total.cast("double"), final_total.cast("double")).alias(
                "share_of_final"
            ),
        )
    )


def check_period_cutoff(silver: DataFrame) -> DataFrame:
    """Summarize row count, spend and ingestion lag by report year and the calendar year of the expense."""
    expense_year = col("expense_year")
    report_year = col(YEAR)
    period = (
        when(expense_year < report_year, "earlier")
        .when(expense_year == report_year, "same")
        .when(expense_year > report_year, "later")
        .otherwise("unknown")
    )
    metrics = {
        "row_count": count("*"),
        "total_spend": F.sum("total_cost"),
        "avg_lag_days": avg(load_lag_days()),
        "max_lag_days": F.max(load_lag_days()),
    }
    return (
        silver.groupBy(YEAR, year("date").alias("expense_year"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(YEAR, "expense_year", period.alias("period"), *metrics)
    )


def aggregate_weekly_spend(silver: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Aggregate row count, spend and late claims per category and week (starting Monday). Supports streaming."""
    return (
        silver.filter(col("date").isNotNull())
        .groupBy(trunc("date", "week").alias("week_start"), "category")
        .agg(
            count("*").alias("row_count"),
            F.sum("total_cost").alias("total_spend"),
            count_if(load_lag_days() > late_after_days).alias("late_rows"),
        )
    )
