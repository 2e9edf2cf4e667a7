"""Vendor spend analysis. Vendor cardinality grows with the data, so no task holds all of a group's vendors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_add,
    unix_date,
    when,
)

from outlay.columns import YEAR
from outlay.functions.money import sum_or_zero
from outlay.operators.summaries import total_spend
from outlay.scale.joins import null_safe_join
from outlay.scale.ordering import ordered_scan

_CATEGORY_YEAR_KEYS = (YEAR, "category")


def _drop_null_vendors(silver: DataFrame) -> DataFrame:
    return silver.filter(col("vendor").isNotNull())


def get_top_vendors(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` vendors by spend per category and report year, including ties."""
    priced_expenses = _drop_null_vendors(silver).filter(col("total_cost").isNotNull())
    vendors = total_spend(
        priced_expenses, [*_CATEGORY_YEAR_KEYS, "vendor"], "vendor_spend"
    )
    # Spark applies the rank limit to each input partition before the window shuffle.
    rank = F.rank().over(
        Window.partitionBy(*_CATEGORY_YEAR_KEYS).orderBy(desc("vendor_spend"))
    )
    top_vendors = vendors.withColumn("spend_rank", rank).filter(
        col("spend_rank") <= top_n
    )
    categories = vendors.groupBy(*_CATEGORY_YEAR_KEYS).agg(
        F.sum("vendor_spend").alias("category_spend")
    )
    return null_safe_join(top_vendors, categories, _CATEGORY_YEAR_KEYS)


def assign_pareto_classes(
    silver: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank vendors with positive spend, highest first, and assign ABC classes by preceding cumulative share."""
    vendors = total_spend(_drop_null_vendors(silver), ["vendor"]).filter(
        "total_spend > 0"
    )
    ranked = ordered_scan(
        vendors.withColumn("vendors", lit(1)),
        groups=[],
        order=[desc("total_spend"), "vendor"],
        sums=["vendors", "total_spend"],
    )
    running_total = col("running_total_spend")
    grand_total = col("group_total_spend")
    scaled_prior_total = (running_total - col("total_spend")) * 100
    spend_class = (
        when(scaled_prior_total < grand_total * a_percent, "A")
        .when(scaled_prior_total < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "vendor",
        "total_spend",
        col("running_vendors").alias("position"),
        (running_total.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        spend_class.alias("spend_class"),
    )


def compute_vendor_concentration(silver: DataFrame) -> DataFrame:
    """Compute the top vendor's share of spend and the Herfindahl index per category and report year."""
    spend = col("spend").cast("double")
    total = F.sum("spend").cast("double")
    return (
        total_spend(
            _drop_null_vendors(silver), [*_CATEGORY_YEAR_KEYS, "vendor"], "spend"
        )
        .filter("spend > 0")
        .groupBy(*_CATEGORY_YEAR_KEYS)
        .agg(
            count("*").alias("vendor_count"),
            F.sum("spend").alias("total_spend"),
            (F.max(spend) / total).alias("top_share"),
            (F.sum(spend * spend) / (total * total)).alias("concentration"),
        )
    )


def compute_rolling_spend(silver: DataFrame, days: int = 30) -> DataFrame:
    """Compute each vendor's spend and row count over the trailing ``days``, for each date it has expenses."""
    trailing_window = (
        Window.partitionBy("vendor")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return (
        silver.filter("vendor IS NOT NULL AND date IS NOT NULL")
        .groupBy("vendor", "date")
        .agg(sum_or_zero("total_cost").alias("day_spend"), count("*").alias("day_rows"))
        .select(
            "vendor",
            "date",
            "day_spend",
            F.sum("day_spend").over(trailing_window).alias(f"spend_{days}d"),
            F.sum("day_rows").over(trailing_window).alias(f"rows_{days}d"),
        )
    )


def compute_vendor_churn(silver: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed vendors for each report year with active vendors."""
    vendor_window = Window.partitionBy("vendor").orderBy(YEAR)
    year = col(YEAR)
    next_year = try_add(YEAR, lit(1))
    prev_active_year = lag(YEAR).over(vendor_window)
    next_active_year = lead(YEAR).over(vendor_window)
    active_status = (
        when(prev_active_year.isNull(), "new")
        .when(prev_active_year + 1 == year, "retained")
        .otherwise("returning")
    )
    lapsed_status = when(~next_active_year.eqNullSafe(next_year), "lapsed")
    events = array(
        struct(year.alias(YEAR), active_status.alias("status")),
        struct(next_year.alias(YEAR), lapsed_status.alias("status")),
    )
    status = col("status")
    statuses = ("new", "retained", "returning", "lapsed")
    return (
        total_spend(
            _drop_null_vendors(silver).filter(year.isNotNull()), ["vendor", YEAR]
        )
        .withColumn("events", events)
        .select(inline("events"), "total_spend")
        .groupBy(YEAR)
        .agg(
            count_if(status != "lapsed").alias("active_vendors"),
            *(count_if(status == name).alias(f"{name}_vendors") for name in statuses),
            sum_or_zero(when(status == "new", col("total_spend"))).alias(
                "new_vendor_spend"
            ),
        )
        .filter("active_vendors > 0")
    )
