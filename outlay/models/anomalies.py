"""Anomaly scoring for expenses, used to rank an audit queue.

The score is the sum of five surprisals, each a negative log-likelihood ratio that is zero for a typical row:

- ``item`` and ``vendor``: the category is rarer for this item or vendor than it is overall.
- ``price`` and ``quantity``: the value deviates from the item's baseline on a log scale.
- ``timing``: the load lag is much longer or shorter than the category's baseline.

Item and vendor statistics are leave-one-out, so a row cannot mask its own anomaly. Estimates for
sparse items and vendors are shrunk toward category statistics. Missing values contribute zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from outlay.columns import YEAR
from outlay.functions.dates import load_lag_days
from outlay.scale.joins import Lookup, join_lookups
from outlay.scale.scratch import materialize

OUTPUT_COLUMNS = (
    "expenseid",
    YEAR,
    "date",
    "category",
    "vendor",
    "items",
    "cost",
    "quantity",
    "total_cost",
)
# Weight of the category-level prior, as a pseudo-count added to an item's or vendor's row count.
PRIOR_ROWS = 1
# A heavy-tailed Student's t distribution keeps a single outlier from dominating the other signals.
DEGREES_OF_FREEDOM = 4
# Variance floor, equivalent to a standard deviation of about ten percent.
MIN_VARIANCE = 0.01

_ITEM_MEASURES = ("log_cost", "log_quantity")
_POWERS = (0, 1, 2)


def _moment_terms(measure: str) -> dict[int, Column]:
    """Return a row's contribution to a measure's count, sum and sum of squares."""
    value = col(measure)
    return dict(zip(_POWERS, (when(value.isNotNull(), 1.0), value, value * value)))


def _moments(measures: tuple[str, ...]) -> dict[str, Column]:
    """Build aggregate expressions for the count, sum and sum of squares of each measure."""
    return {
        f"{name}_{power}": zeroifnull(F.sum(term))
        for name in measures
        for power, term in _moment_terms(name).items()
    }


def _category_baseline(measure: str) -> tuple[Column, Column]:
    count, total, sum_sq = (col(f"category_{measure}_{power}") for power in _POWERS)
    mean = try_divide(total, count)
    return mean, try_divide(sum_sq, count) - mean**2


def _item_baseline(measure: str) -> tuple[Column, Column]:
    count, total, sum_sq = (
        col(f"item_{measure}_{power}") - term
        for power, term in _moment_terms(measure).items()
    )
    prior_mean, prior_variance = _category_baseline(measure)
    centered_sum_sq = sum_sq - zeroifnull(try_divide(total**2, count))
    weight = count + PRIOR_ROWS
    return (total + PRIOR_ROWS * prior_mean) / weight, (
        centered_sum_sq + PRIOR_ROWS * prior_variance
    ) / weight


def _distance_surprisal(measure: str, baseline: tuple[Column, Column]) -> Column:
    mean, variance = baseline
    z_squared = (col(measure) - mean) ** 2 / greatest(variance, lit(MIN_VARIANCE))
    return zeroifnull(
        log1p(z_squared / DEGREES_OF_FREEDOM) * ((DEGREES_OF_FREEDOM + 1) / 2)
    )


def _category_surprisal(dimension: str) -> Column:
    prior = col("category_share")
    share = (col(f"{dimension}_rows_here") - 1 + PRIOR_ROWS * prior) / (
        col(f"{dimension}_rows") - 1 + PRIOR_ROWS
    )
    return greatest(when(col("category").isNotNull(), log(prior / share)), lit(0.0))


def _with_baselines(df: DataFrame) -> DataFrame:
    """Join item, vendor and category statistics to each row. Window partitions hold only one row per category."""
    moments = _moments((*_ITEM_MEASURES, "log_lag"))
    item_window = Window.partitionBy("items")
    vendor_window = Window.partitionBy("vendor")
    item_stats = materialize(
        df.groupBy("items", "category")
        .agg(
            F.count("*").alias("item_rows_here"),
            *(moment.alias(name) for name, moment in moments.items()),
        )
        .withColumns(
            {
                f"item_{name}": F.sum(name).over(item_window)
                for name in _moments(_ITEM_MEASURES)
            }
        )
        .withColumn("item_rows", F.sum("item_rows_here").over(item_window)),
        all_rows=F.sum("item_rows_here"),
    )
    category_stats = materialize(
        item_stats.rows.groupBy("category").agg(
            (F.sum("item_rows_here") / (item_stats.metrics["all_rows"] or 1)).alias(
                "category_share"
            ),
            *(F.sum(name).alias(f"category_{name}") for name in moments),
        )
    )
    vendor_stats = materialize(
        df.filter(col("vendor").isNotNull())
        .groupBy("vendor", "category")
        .agg(F.count("*").alias("vendor_rows_here"))
        .withColumn("vendor_rows", F.sum("vendor_rows_here").over(vendor_window))
    )
    return join_lookups(
        df,
        Lookup(vendor_stats, ["vendor", "category"], "left"),
        Lookup(
            item_stats.narrowed(item_stats.rows.drop(*moments)), ["items", "category"]
        ),
        Lookup(category_stats, ["category"]),
    )


def score_anomalies(silver: DataFrame) -> DataFrame:
    """Return each row's five surprisals, their sum as ``anomaly_score``, and the top signal as ``main_signal``."""
    features_df = silver.select(
        *OUTPUT_COLUMNS,
        log(F.abs("cost")).alias("log_cost"),
        log(F.abs(col("quantity").cast("double"))).alias("log_quantity"),
        asinh(load_lag_days()).alias("log_lag"),
    )
    surprisals = {
        "item": when(col("items").isNotNull(), _category_surprisal("item")).otherwise(
            0.0
        ),
        "vendor": _category_surprisal("vendor"),
        "price": _distance_surprisal("log_cost", _item_baseline("log_cost")),
        "quantity": _distance_surprisal("log_quantity", _item_baseline("log_quantity")),
        "timing": _distance_surprisal("log_lag", _category_baseline("log_lag")),
    }
    scores = {signal: col(f"{signal}_surprise") for signal in surprisals}
    max_score = greatest(*scores.values())
    return (
        _with_baselines(features_df)
        .select(
            *OUTPUT_COLUMNS,
            *(
                surprisal.alias(f"{signal}_surprise")
                for signal, surprisal in surprisals.items()
            ),
        )
        .withColumn("anomaly_score", sum(scores.values()))
        .withColumn(
            "main_signal",
            coalesce(
                *(when(score == max_score, name) for name, score in scores.items())
            ),
        )
    )
