"""Approximate queries backed by fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import sketches
from outlay.queries.inputs import SILVER, load
from outlay.sources.lake import Lake


def approx_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a vendor sketch per year and category, and estimate distinct vendors at four aggregation levels.

    Distinct counts are not additive, but sketches are mergeable, so rollups do not rescan the expenses.
    """
    table = Lake.scratch(spark).gold("gold_vendor_sketches")
    table.overwrite(sketches.build_vendor_sketches(load(spark, data_dir, SILVER)))
    return sketches.estimate_distinct_vendors(table.read())


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount percentiles per report year, for setting approval thresholds."""
    return sketches.estimate_amount_quantiles(load(spark, data_dir, SILVER))


def approx_frequent_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which vendors account for at least 1% of a report year's rows, without counting every vendor."""
    return sketches.estimate_frequent_vendors(load(spark, data_dir, SILVER))
