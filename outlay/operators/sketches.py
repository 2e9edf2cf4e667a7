"""Approximate aggregations using fixed-size, mergeable sketches. Data is scanned once; only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from outlay.columns import YEAR

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Indexed by grouping id, whose bits indicate whether year and category are rolled up.
_GROUPING_LEVELS = ["year_category", "year", "category", "all"]


def build_vendor_sketches(silver: DataFrame) -> DataFrame:
    """Build a HyperLogLog vendor sketch and a row count per report year and category."""
    # Hash the vendor first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("vendor"), _REGISTER_BITS)
    return (
        silver.filter(col("vendor").isNotNull())
        .groupBy(YEAR, "category")
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_vendors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vendor counts per year and category, per year, per category and overall."""
    return (
        sketches.cube(YEAR, "category")
        .agg(
            get(lit(_GROUPING_LEVELS), grouping_id().cast("int")).alias("level"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_vendors"),
        )
        .select("level", YEAR, "category", "row_count", "distinct_vendors")
    )


def estimate_amount_quantiles(
    silver: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate line amount percentiles per report year, with a relative rank error of at most 1/accuracy."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(col("total_cost").cast("double"), fractions, accuracy)
    return (
        silver.filter(col("total_cost").isNotNull())
        .groupBy(YEAR)
        .agg(count("*").alias("line_count"), quantiles.alias("amount"))
        .withColumn("pct", lit(list(percentiles)))
        .select(YEAR, "line_count", inline(arrays_zip("pct", "amount")))
        .select(YEAR, "pct", "line_count", "amount")
    )


def estimate_frequent_vendors(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all vendors with at least ``share`` of a report year's rows, and none with less than half that share.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count, so 20/share
    counters keep every estimate within ``share / 5``. A threshold of ``0.75 * share`` therefore meets both bounds.
    """
    top_vendors = call_function(
        "approx_top_k", col("vendor"), lit(round(2 / share)), lit(round(20 / share))
    )
    return (
        silver.filter(col("vendor").isNotNull())
        .groupBy(YEAR)
        .agg(count("*").alias("year_rows"), top_vendors.alias("leaders"))
        .select(YEAR, "year_rows", inline("leaders").alias("vendor", "estimated_rows"))
        .filter(col("estimated_rows") >= col("year_rows") * (0.75 * share))
        .select(YEAR, "vendor", "year_rows", "estimated_rows")
    )
