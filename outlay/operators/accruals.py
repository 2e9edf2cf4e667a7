"""Month-end accruals for spend that has been incurred but not yet claimed."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    format_string,
    lit,
    sequence,
    when,
)

from outlay.functions.dates import month_index
from outlay.functions.money import sum_or_zero
from outlay.functions.numbers import integer_divide
from outlay.scale.scratch import materialize

OPEN_MONTHS = 12


def _get_last_regular_load_month(rows_per_month: Mapping[int, int]) -> int:
    """Return the latest load month that directly follows another, or the highest-volume month if that is later.

    This ignores isolated outlier timestamps.
    """
    consecutive_months = [
        month for month in rows_per_month if month - 1 in rows_per_month
    ]
    peak_month = max(
        rows_per_month, key=lambda month: (rows_per_month[month], month), default=0
    )
    return max([peak_month, *consecutive_months])


def estimate_late_claim_accruals(
    silver: DataFrame, closing: date | None = None, open_months: int = OPEN_MONTHS
) -> DataFrame:
    """Estimate unclaimed spend per category and open month, using loads up to the month of ``closing``.

    The closing month defaults to the last regular load month. Settled months, from the first load up to the
    open period, determine ``known_share``: the share of a category's spend typically loaded by each age,
    regardless of how late the rest arrives. A month's expected final spend is its known spend plus the
    unreported share of an average month, and ``accrual`` is the unreported share of that total (Benktander's
    method), so months with no claims also get an accrual. Refunds are excluded, and claims loaded before
    their expense month count as known at age zero. The accrual is null if no share can be estimated.
    """
    claims_triangle = materialize(
        silver.filter("date IS NOT NULL AND total_cost > 0")
        .groupBy(
            "category",
            month_index("date").alias("month"),
            month_index("ingestion_timestamp").alias("loaded"),
        )
        .agg(F.sum("total_cost").alias("spend"), count("*").alias("rows"))
    ).rows
    rows_per_month = dict(
        claims_triangle.groupBy("loaded").sum("rows").dropna().collect()
    )
    closing_month = (
        closing.year * 12 + closing.month
        if closing
        else _get_last_regular_load_month(rows_per_month)
    )
    settled_months = range(
        min(rows_per_month, default=closing_month), closing_month - open_months + 1
    )

    month = col("month")
    spend = col("spend")
    age = col("age")
    is_settled = month.between(settled_months.start, settled_months.stop - 1)
    known_share = col("settled_by_then") / col("settled")
    expected_spend = col("known_spend") + (1 - known_share) * col("settled") / max(
        len(settled_months), 1
    )
    label = format_string(
        "%04d-%02d",
        integer_divide(closing_month - age - 1, lit(12)),
        (closing_month - age - 1) % 12 + 1,
    )
    return (
        claims_triangle.filter(col("loaded") <= closing_month)
        .withColumn("age", explode(sequence(lit(0), lit(open_months - 1))))
        .groupBy("category", "age")
        .agg(
            sum_or_zero(when(month == closing_month - age, spend)).alias("known_spend"),
            sum_or_zero(when(is_settled & (col("loaded") - month <= age), spend)).alias(
                "settled_by_then"
            ),
            F.sum(when(is_settled, spend)).cast("double").alias("settled"),
        )
        .select(
            "category",
            label.alias("month"),
            "known_spend",
            known_share.alias("known_share"),
            ((1 - known_share) * expected_spend).alias("accrual"),
        )
    )
