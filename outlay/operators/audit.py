"""Audit checks and sampling that flag expenses for review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log10,
    ltrim,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    substring,
    try_element_at,
    when,
)

from outlay.columns import YEAR
from outlay.functions.numbers import integer_divide
from outlay.operators.summaries import total_spend
from outlay.scale.joins import broadcast_join_by_year, lookup_join, null_safe_join
from outlay.scale.ordering import compute_exact_distribution, ordered_scan
from outlay.scale.scratch import materialize

_ID_BLOCK_BITS = 8


def _get_top_n_candidates(df: DataFrame, count: int) -> DataFrame:
    """Prefilter to the rows that could be among the ``count`` largest of their year, without sorting.

    Each year's amounts are hashed into ``count`` buckets. If none is empty, at least ``count`` rows are at
    or above the smallest bucket maximum, so rows below that threshold can be dropped.
    """
    thresholds = (
        df.groupBy(YEAR, pmod(F.hash("total_cost"), lit(count)))
        .agg(F.max("total_cost").alias("greatest"))
        .groupBy(YEAR)
        .agg(when(F.count("*") == count, F.min("greatest")).alias("floor"))
    )
    return broadcast_join_by_year(df, thresholds).filter(
        "floor IS NULL OR total_cost >= floor"
    )


def get_largest_expenses(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` largest expense lines per report year, breaking ties deterministically."""
    detail_columns = ("expenseid", "date", "vendor", "items", "category")
    # If many rows tie, Spark still limits each input partition before the window's shuffle.
    rank_window = Window.partitionBy(YEAR).orderBy(
        desc("total_cost"), *map(asc_nulls_last, detail_columns)
    )
    return (
        _get_top_n_candidates(silver.filter(col("total_cost").isNotNull()), count)
        .select(
            YEAR,
            row_number().over(rank_window).alias("position"),
            *detail_columns,
            "total_cost",
        )
        .filter(col("position") <= count)
    )


def compute_amount_percentiles(silver: DataFrame) -> DataFrame:
    """Compute the exact percentiles, mean and maximum of line amounts per category and report year."""
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    return compute_exact_distribution(
        silver, [YEAR, "category"], "total_cost", percentiles
    ).select(
        YEAR,
        "category",
        col("row_count").alias("line_count"),
        (col("total").cast("double") / col("row_count")).alias("mean_spend"),
        *percentiles,
        col("greatest").alias("max_spend"),
    )


def find_cost_outliers(
    silver: DataFrame, factor: int = 5, min_purchases: int = 10
) -> DataFrame:
    """Return rows whose unit cost is more than ``factor`` times above or below their item's exact median."""
    purchases = silver.filter("items IS NOT NULL AND cost > 0").select(
        "expenseid", "items", "vendor", "date", "cost"
    )
    medians = materialize(
        compute_exact_distribution(purchases, ["items"], "cost", {"median_cost": 50})
        .filter(col("row_count") >= min_purchases)
        .select("items", "median_cost")
    )
    cost, median = col("cost"), col("median_cost")
    return (
        lookup_join(purchases, medians, ["items"])
        .withColumn("cost_ratio", cost.cast("double") / median.cast("double"))
        .withColumn(
            "direction",
            when(cost > median * factor, "high").when(cost * factor < median, "low"),
        )
        .filter(col("direction").isNotNull())
    )


def compute_first_digit_distribution(silver: DataFrame) -> DataFrame:
    """Compare the leading-digit frequencies of each category's amounts with Benford's law."""
    first_digit = substring(
        ltrim(col("total_cost").cast("string"), lit("0.")), 1, 1
    ).cast("int")
    observed_count = coalesce(try_element_at("by_digit", "digit"), lit(0))
    return (
        silver.filter("total_cost > 0")
        .groupBy("category", first_digit.alias("digit"))
        .count()
        .groupBy("category")
        .agg(
            map_from_entries(collect_list(struct("digit", "count"))).alias("by_digit"),
            F.sum("count").alias("row_count"),
        )
        .withColumn("digit", explode(sequence(lit(1), lit(9))))
        .select(
            "category",
            "digit",
            observed_count.alias("observed_count"),
            (observed_count / col("row_count")).alias("observed_share"),
            log10(1 + 1 / col("digit")).alias("expected_share"),
        )
    )


def find_split_purchases(silver: DataFrame, approval_limit: int = 1000) -> DataFrame:
    """Find expenses with the same vendor, item and date that are each below the limit but together reach it.

    Expenses loaded more than once are deduplicated, keeping the largest amount.
    """
    purchase_keys = ("vendor", "items", "date")
    return (
        silver.dropna(subset=[*purchase_keys, "expenseid"])
        .filter("total_cost > 0")
        .groupBy(*purchase_keys, "expenseid")
        .agg(F.max("total_cost").alias("amount"))
        .filter(col("amount") < approval_limit)
        .groupBy(*purchase_keys)
        .agg(
            F.count("*").alias("expense_count"),
            F.min("expenseid").alias("first_id"),
            F.max("amount").alias("largest_amount"),
            F.sum("amount").alias("total_spend"),
        )
        .filter(col("total_spend") >= approval_limit)
    )


def sample_by_monetary_unit(silver: DataFrame, points: int = 100) -> DataFrame:
    """Draw a deterministic sample of each report year's expenses, in proportion to their amounts.

    Amounts are accumulated in id order. The year's total is split into ``points`` equal sampling
    intervals, and the expense covering each midpoint is selected. Sampling points are first located
    in blocks of adjacent ids, so only the expenses in the selected blocks need sorting.
    """

    def count_hits(cumulative_amount: Column) -> Column:
        total = col("group_amount")
        bounds = (cumulative_amount - col("amount"), cumulative_amount)
        hits_at_start, hits_at_end = (
            integer_divide(bound * (2 * points) + total, total * 2) for bound in bounds
        )
        return (hits_at_end - hits_at_start).cast("int")

    expenses = silver.filter("expenseid IS NOT NULL AND total_cost > 0").select(
        YEAR,
        shiftright("expenseid", _ID_BLOCK_BITS).alias("block"),
        "expenseid",
        "total_cost",
    )
    sampled_blocks = (
        ordered_scan(
            total_spend(expenses, [YEAR, "block"], "amount"),
            [YEAR],
            ["block"],
            sums=["amount"],
        )
        .filter(count_hits(col("running_amount")) > 0)
        .selectExpr(
            YEAR, "block", "running_amount - amount AS before_block", "group_amount"
        )
    )
    running_total = col("before_block") + F.sum("amount").over(
        Window.partitionBy(YEAR, "block").orderBy("expenseid")
    )
    # Safe to broadcast: at most one block is selected per sampling point and report year.
    candidates = null_safe_join(expenses, broadcast(sampled_blocks), [YEAR, "block"])
    return (
        total_spend(candidates, [*sampled_blocks.columns, "expenseid"], "amount")
        .withColumn("cumulative_amount", running_total)
        .select(
            YEAR,
            "expenseid",
            "amount",
            "cumulative_amount",
            count_hits(col("cumulative_amount")).alias("hits"),
        )
        .filter("hits > 0")
    )
