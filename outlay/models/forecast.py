"""Forecast monthly spend per category from trend and seasonality.

A category's yearly level blends its own trend with its share of the overall trend, with more weight on
its own as its row count grows. Seasonality is estimated from row counts, which are robust to single large
expenses, to the extent that they vary more than expected by chance. Expense amounts contribute to the
extent that their pattern recurs across years. All years are used, with recent ones weighted most.
Everything after the first aggregation operates on one row per category and month.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    make_date,
    month,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
    year,
    zeroifnull,
)

from outlay.columns import YEAR
from outlay.functions.dates import month_label
from outlay.scale.scratch import materialize

# The weight of a year relative to the one after it.
YEAR_DECAY = 0.6
# Pseudo-count for a zero-slope prior, which shrinks trends estimated from few rows.
FLAT_TREND_ROWS = 100
# Row count at which a category's own trend and the overall trend have equal weight.
OWN_TREND_ROWS = 20_000
# Chi-square of the monthly row counts at which seasonality gets half weight; chance alone gives about 11.
SEASON_CHI_SQUARE = 20
# Typical deviation in log row count from the same month of other years, after adding a pseudo-count to both.
USUAL_LOG_DEVIATION = 0.6
DEVIATION_PRIOR_ROWS = 30


@dataclass(frozen=True)
class Forecast:
    """Monthly forecasts, with the total absolute backtest error of the model and of a seasonal naive baseline."""

    rows: DataFrame
    backtest_error: float
    naive_error: float


def _dampen_outliers(history: DataFrame) -> DataFrame:
    """Shrink each month toward its median relative volume across years, more strongly for larger deviations.

    This suppresses one-off load spikes but preserves recurring peaks. A synthetic flat year breaks ties.
    """
    row_count = col("rows")
    expected = col("expected_rows")
    ratios = collect_list(row_count / col("usual_rows")).over(
        Window.partitionBy("target", "category", "month_no")
    )
    ranked = sort_array(array_append(ratios, 1.0))
    median = (
        get(ranked, floor((size(ranked) - 1) / 2))
        + get(ranked, floor(size(ranked) / 2))
    ) / 2
    deviation = (
        log((row_count + DEVIATION_PRIOR_ROWS) / (expected + DEVIATION_PRIOR_ROWS))
        / USUAL_LOG_DEVIATION
    )
    weight = exp(-deviation * deviation)
    return (
        history.withColumn(
            "usual_rows",
            F.median(row_count).over(Window.partitionBy("target", "category", "year")),
        )
        .withColumn("expected_rows", median * col("usual_rows"))
        .withColumns(
            {
                name: col(name) * (weight + (1 - weight) * expected / row_count)
                for name in ("rows", "spend")
            }
        )
    )


def _project_trend(
    yearly: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Extrapolate each series to its target year using its weighted mean annual change.

    Each change is weighted by recency and by the smaller row count of its two years.
    """
    window = Window.partitionBy(*keys).orderBy("year")
    annual_change = (col("spend") - lag("spend").over(window)) / (
        col("year") - lag("year").over(window)
    )
    support = least("rows", lag("rows", default=0).over(window)) * col("weight")
    slope = zeroifnull(F.sum(col("step") * col("support"))) / (
        F.sum("support") + FLAT_TREND_ROWS
    )

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            F.sum(value * col("weight") * col("rows")),
            F.sum(col("weight") * col("rows")),
        )

    projected_spend = weighted_mean(col("spend")) + slope * weighted_mean(
        col("target") - col("year")
    )
    with_changes = yearly.withColumns({"step": annual_change, "support": support})
    return with_changes.groupBy(*keys).agg(
        greatest(projected_spend, lit(0)).alias(output_column)
    )


def _monthly_stats(history: DataFrame) -> DataFrame:
    """Aggregate each calendar month across years. ``excess`` is the spend not explained by its row count."""
    year_window = Window.partitionBy("target", "category", "year")
    spend, excess = col("spend"), col("excess")
    return (
        history.withColumn("year_spend", F.sum(spend).over(year_window))
        .withColumn(
            "excess",
            spend - col("year_spend") * col("rows") / F.sum("rows").over(year_window),
        )
        .groupBy("target", "category", "month_no")
        .agg(
            *(F.sum(name).alias(name) for name in ("rows", "spend", "excess")),
            F.sum(excess * excess).alias("squared_excess"),
            F.sum(spend * col("year_spend")).alias("squared_spend"),
        )
    )


def _seasonal_share() -> Column:
    """Estimate a month's share of annual spend from the statistics of all twelve months."""

    def window_sum(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy("target", "category"))

    chi_square = 12 * window_sum(col("rows") ** 2) / window_sum("rows") - window_sum(
        "rows"
    )
    seasonal_weight = chi_square**2 / (chi_square**2 + SEASON_CHI_SQUARE**2)
    count_share = (
        seasonal_weight * zeroifnull("rows") / window_sum("rows")
        + (1 - seasonal_weight) / 12
    )
    # Zero if excess spend is uncorrelated across years, and one if it is proportional to the yearly totals.
    recurrence = try_divide(
        1 - try_divide(window_sum("squared_excess"), window_sum(col("excess") ** 2)),
        1 - try_divide(window_sum("squared_spend"), window_sum("spend") ** 2),
    )
    recurring_share = least(greatest(recurrence, lit(0)), lit(1)) ** 2
    amount_adjustment = recurring_share * try_divide(
        "excess", window_sum(F.abs("spend"))
    )
    return greatest(count_share + zeroifnull(amount_adjustment), lit(0))


def _forecast_yearly_levels(history: DataFrame) -> DataFrame:
    """Forecast total spend for each category and target year."""
    yearly = history.groupBy("target", "category", "year", "weight").agg(
        greatest(F.sum("spend").cast("double"), lit(0)).alias("spend"),
        F.sum("rows").alias("rows"),
    )
    overall = yearly.groupBy("target", "year", "weight").agg(
        F.sum("spend").alias("spend"), F.sum("rows").alias("rows")
    )
    share = try_divide(
        "weighted_spend", F.sum("weighted_spend").over(Window.partitionBy("target"))
    )
    category_weight = col("history_rows") / (col("history_rows") + OWN_TREND_ROWS)
    level = category_weight * col("own") + (1 - category_weight) * coalesce(
        share, lit(0)
    ) * col("overall")
    return (
        yearly.groupBy("target", "category")
        .agg(
            F.sum(col("spend") * col("weight")).alias("weighted_spend"),
            F.sum("rows").alias("history_rows"),
        )
        .join(
            _project_trend(yearly, ["target", "category"], "own"),
            ["target", "category"],
        )
        .join(_project_trend(overall, ["target"], "overall"), "target")
        .select("target", "category", level.alias("level"))
    )


def forecast_spend(silver: DataFrame, backtest_year: int) -> Forecast:
    """Forecast ``backtest_year`` and the year after, each from the years before it.

    Only rows dated within their report year are used, and only categories seen before the backtest are forecast.
    """
    monthly = materialize(
        silver.filter("category IS NOT NULL AND total_cost IS NOT NULL")
        .filter(year("date") == col(YEAR))
        .groupBy("category", col(YEAR).alias("year"), month("date").alias("month_no"))
        .agg(F.sum("total_cost").alias("spend"), count("*").alias("rows"))
    ).rows
    target_years = explode(lit([backtest_year, backtest_year + 1]))
    age = F.max("year").over(Window.partitionBy("target")) - col("year")
    training_df = monthly.withColumn("target", target_years).filter("year < target")
    history = materialize(
        _dampen_outliers(training_df.withColumn("weight", F.pow(lit(YEAR_DECAY), age)))
    ).rows
    actuals = monthly.groupBy("category", "month_no").agg(
        F.sum(when(col("year") == backtest_year, col("spend"))).alias("actual"),
        F.sum(when(col("year") == backtest_year - 1, col("spend"))).alias(
            "year_before"
        ),
    )
    result = materialize(
        monthly.filter(col("year") < backtest_year)
        .select("category")
        .distinct()
        .withColumn("target", target_years)
        .withColumn("month_no", explode(sequence(lit(1), lit(12))))
        .join(_forecast_yearly_levels(history), ["target", "category"], "left")
        .join(_monthly_stats(history), ["target", "category", "month_no"], "left")
        .join(actuals, ["category", "month_no"], "left")
        .select(
            "category",
            month_label(make_date("target", "month_no", lit(1))).alias("month"),
            when(col("target") == backtest_year, zeroifnull("actual")).alias(
                "actual_spend"
            ),
            zeroifnull(col("level") * _seasonal_share()).alias("forecast_spend"),
            zeroifnull("year_before").alias("year_before"),
        ),
        backtest_error=F.sum(F.abs(col("forecast_spend") - col("actual_spend"))),
        naive_error=F.sum(F.abs(col("year_before") - col("actual_spend"))).cast(
            "double"
        ),
    )
    return Forecast(
        result.rows.drop("year_before"),
        **{name: error or 0.0 for name, error in result.metrics.items()},
    )
