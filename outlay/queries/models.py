"""Queries that fit models on silver data. Predictive models are evaluated on holdout report years."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outlay.columns import YEAR
from outlay.functions.money import cast_decimals_to_double
from outlay.models.anomalies import score_anomalies
from outlay.models.categories import CategoryModel, accuracy, is_labelled
from outlay.models.forecast import forecast_spend
from outlay.models.price_levels import price_levels
from outlay.models.segments import segment_vendors
from outlay.models.unit_costs import CostModel, mean_absolute_log_error
from outlay.queries.inputs import SILVER, load
from outlay.scale.scratch import materialize
from outlay.sources.lake import Lake

log = logging.getLogger(__name__)

FIRST_HOLDOUT_YEAR = 2025


def predict_expense_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabelled expenses and for expenses in the holdout years.

    The model is trained only on earlier years, and its holdout accuracy is logged.
    """
    silver_df = load(spark, data_dir, SILVER).select(
        "expenseid", YEAR, "items", "vendor", "category"
    )
    model = CategoryModel.fit(silver_df.filter(col(YEAR) < FIRST_HOLDOUT_YEAR))
    predictions_df = model.predict(
        silver_df.filter(~is_labelled() | (col(YEAR) >= FIRST_HOLDOUT_YEAR))
    )
    scored = materialize(predictions_df, accuracy=accuracy())
    log.info("category accuracy on the held-out years: %s", scored.metrics["accuracy"])
    return scored.rows


def predict_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict unit costs for expenses with a null cost and for expenses in the holdout years.

    Spend totals ignore null costs; this estimates the missing values. The model is trained only on
    earlier years, and its holdout error is logged.
    """
    silver_df = load(spark, data_dir, SILVER).select(
        "expenseid", YEAR, "items", "category", "vendor", "date", "cost"
    )
    model = CostModel.fit(silver_df.filter(col(YEAR) < FIRST_HOLDOUT_YEAR))
    predictions_df = model.predict(
        silver_df.filter(col("cost").isNull() | (col(YEAR) >= FIRST_HOLDOUT_YEAR))
    )
    scored = materialize(predictions_df, error=mean_absolute_log_error())
    log.info(
        "mean absolute log error of costs on the held-out years: %s",
        scored.metrics["error"],
    )
    return cast_decimals_to_double(scored.rows)


def forecast_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly spend per category for the last full year (as a backtest) and the following year.

    The backtest error is logged alongside that of a seasonal naive baseline, which repeats the prior year.
    """
    forecast = forecast_spend(load(spark, data_dir, SILVER), FIRST_HOLDOUT_YEAR)
    log.info(
        "backtest error %.2f; repeating the year before: %.2f",
        forecast.backtest_error,
        forecast.naive_error,
    )
    return cast_decimals_to_double(forecast.rows)


def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into eight segments by category mix and store the centroids.

    A vendor's distance from its centroid measures how atypical it is for its segment.
    """
    segmentation = segment_vendors(load(spark, data_dir, SILVER))
    Lake.scratch(spark).gold("gold_vendor_segment_centres", partition_by=()).overwrite(
        segmentation.centres
    )
    return cast_decimals_to_double(segmentation.vendors)


def vendor_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's price effect and each item's vendor-neutral log price.

    Mean prices would be confounded by each vendor's item mix. A vendor effect of 0.1 means prices about
    10% higher.
    """
    return price_levels(load(spark, data_dir, SILVER))


def expense_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a combined anomaly score for each expense from its category, vendor, item, amount and timing.

    The highest scores should be reviewed first; ``main_signal`` identifies the main contributor.
    """
    return cast_decimals_to_double(score_anomalies(load(spark, data_dir, SILVER)))
