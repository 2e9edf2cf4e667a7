"""Registry of the analyses that can be run on a lake. Each is published as the gold table ``gold_<name>``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, year

from outlay.columns import YEAR
from outlay.models.anomalies import score_anomalies
from outlay.models.categories import CategoryModel, is_labelled
from outlay.models.forecast import forecast_spend
from outlay.models.price_levels import price_levels
from outlay.models.segments import segment_vendors
from outlay.models.unit_costs import CostModel
from outlay.operators import (
    audit,
    claims,
    prices,
    quality,
    refunds,
    sketches,
    spellings,
    summaries,
    trends,
    vendors,
)
from outlay.operators.accruals import estimate_late_claim_accruals
from outlay.operators.cleaning import flag_rejected_rows, with_numeric_ids
from outlay.scale.scratch import scratch_scope
from outlay.sources.lake import Lake
from outlay.sources.tables import Table


def _read_silver(lake: Lake) -> DataFrame:
    return lake.silver().read()


def _read_silver_with_numeric_ids(lake: Lake) -> DataFrame:
    return with_numeric_ids(_read_silver(lake))


def _read_bronze(lake: Lake) -> DataFrame:
    return lake.bronze().read()


def _read_bronze_with_reject_flag(lake: Lake) -> DataFrame:
    return flag_rejected_rows(_read_bronze(lake), lake.config.cleaning)


@dataclass(frozen=True)
class Analysis:
    """A named operator, a description of its output, and the function that reads its input from the lake."""

    name: str
    operator: Callable[[DataFrame], DataFrame]
    purpose: str
    rows_of: Callable[[Lake], DataFrame] = _read_silver


def _rank_categories(silver: DataFrame) -> DataFrame:
    return summaries.rank_by_spend(summaries.aggregate_category_spend(silver))


def _estimate_distinct_vendors(silver: DataFrame) -> DataFrame:
    return sketches.estimate_distinct_vendors(sketches.build_vendor_sketches(silver))


def _predict_missing_categories(silver: DataFrame) -> DataFrame:
    return CategoryModel.fit(silver).predict(silver.filter(~is_labelled()))


def _predict_missing_costs(silver: DataFrame) -> DataFrame:
    return CostModel.fit(silver).predict(silver.filter(col("cost").isNull()))


def _forecast_spend(silver: DataFrame) -> DataFrame:
    december_expenses = silver.filter(
        (year("date") == col(YEAR)) & (month("date") == 12)
    )
    (last_full_year,) = december_expenses.agg(F.max(YEAR)).first()
    if last_full_year is None:
        raise ValueError(
            "a forecast needs a report that reaches the December of its year"
        )
    return forecast_spend(silver, backtest_year=last_full_year).rows


def _segment_vendors(silver: DataFrame) -> DataFrame:
    return segment_vendors(silver).vendors


_DATA_QUALITY_ANALYSES = (
    Analysis(
        "bronze_column_profile",
        quality.profile_columns,
        "nulls, blanks and padding in each raw column",
        _read_bronze,
    ),
    Analysis(
        "load_quality_trend",
        quality.compute_load_quality,
        "unreadable rows per load day, with alarms",
        _read_bronze_with_reject_flag,
    ),
    Analysis(
        "expense_id_conflicts",
        quality.find_id_conflicts,
        "ids that were copied, resent or reused",
    ),
    Analysis(
        "expense_id_gaps",
        quality.find_id_gaps,
        "ranges missing from the expense numbers",
        _read_silver_with_numeric_ids,
    ),
    Analysis(
        "repeated_spend_by_category",
        quality.compute_duplicate_spend,
        "spend overstated by copies and resent rows",
    ),
    Analysis(
        "category_spelling_fixes",
        spellings.suggest_category_spellings,
        "the common spelling of each category",
    ),
    Analysis(
        "vendor_name_clusters",
        spellings.cluster_vendor_names,
        "the spellings of each vendor under one name",
    ),
    Analysis(
        "similar_item_descriptions",
        spellings.find_similar_items,
        "items described in nearly the same words",
    ),
)
_REPORTING_ANALYSES = (
    Analysis(
        "category_spend_rank",
        _rank_categories,
        "categories ranked by spend within each year",
    ),
    Analysis(
        "monthly_spend_json",
        summaries.build_summary_with_monthly_json,
        "category spend beside the year's months as JSON",
    ),
    Analysis(
        "spend_cube", summaries.cube, "all subtotals by year, category and vendor"
    ),
    Analysis(
        "category_year_over_year",
        trends.compute_year_over_year,
        "category spend against the year before",
    ),
    Analysis(
        "category_year_to_date",
        trends.compute_year_to_date,
        "monthly and running spend per category",
    ),
    Analysis(
        "category_month_pivot",
        trends.pivot_spend_by_month,
        "categories down, months across",
    ),
    Analysis(
        "category_spend_percentiles",
        audit.compute_amount_percentiles,
        "exact median and tail of line amounts",
    ),
    Analysis(
        "approx_spend_quantiles",
        sketches.estimate_amount_quantiles,
        "cheap estimates of each year's percentiles",
    ),
    Analysis(
        "spend_as_of_month_end",
        trends.compute_cumulative_spend_by_load_month,
        "how each year's total grew with its loads",
    ),
    Analysis(
        "late_and_out_of_period_spend",
        trends.check_period_cutoff,
        "spend dated outside its report year",
    ),
    Analysis(
        "late_claim_accruals",
        estimate_late_claim_accruals,
        "spend of recent months that is still to be claimed",
    ),
)
_VENDOR_AND_PRICE_ANALYSES = (
    Analysis(
        "top_vendors_per_category",
        vendors.get_top_vendors,
        "the three leading vendors of each category",
    ),
    Analysis(
        "vendor_pareto",
        vendors.assign_pareto_classes,
        "the vendors behind 80 and 95 percent of spend",
    ),
    Analysis(
        "vendor_concentration",
        vendors.compute_vendor_concentration,
        "how much each category depends on few vendors",
    ),
    Analysis(
        "vendor_rolling_spend",
        vendors.compute_rolling_spend,
        "each vendor's spend over the trailing thirty days",
    ),
    Analysis(
        "vendor_turnover_by_year",
        vendors.compute_vendor_churn,
        "new, retained, returning and lapsed vendors",
    ),
    Analysis(
        "approx_distinct_vendors",
        _estimate_distinct_vendors,
        "estimated numbers of vendors by year and category",
    ),
    Analysis(
        "approx_frequent_vendors",
        sketches.estimate_frequent_vendors,
        "vendors with one percent of a year's lines",
    ),
    Analysis(
        "category_price_index",
        prices.compute_price_volume_index,
        "yearly change split into price and volume",
    ),
    Analysis(
        "item_price_changes",
        prices.find_price_changes,
        "each change in a vendor's price for an item",
    ),
    Analysis(
        "cheapest_vendor_savings",
        prices.find_cheapest_vendors,
        "what using the cheapest vendor would have saved",
    ),
    Analysis(
        "recurring_charges",
        prices.find_subscriptions,
        "charges repeated in three or more consecutive months",
    ),
)
_AUDIT_ANALYSES = (
    Analysis(
        "largest_expenses_per_year",
        audit.get_largest_expenses,
        "the ten largest lines of each year",
    ),
    Analysis(
        "item_cost_outliers",
        audit.find_cost_outliers,
        "unit costs five times off their item's median",
    ),
    Analysis(
        "first_digit_audit",
        audit.compute_first_digit_distribution,
        "leading digits against Benford's law",
    ),
    Analysis(
        "audit_sample_by_value",
        audit.sample_by_monetary_unit,
        "a repeatable sample by value",
        _read_silver_with_numeric_ids,
    ),
    Analysis(
        "split_purchases",
        audit.find_split_purchases,
        "purchases claimed in parts below 1,000 dollars each",
    ),
    Analysis(
        "duplicate_claim_pairs",
        claims.find_duplicate_claim_pairs,
        "equal charges under two ids within three days",
    ),
    Analysis(
        "duplicate_claim_groups",
        claims.cluster_duplicate_claims,
        "chains of such claims joined into cases",
    ),
    Analysis(
        "match_refunds_to_purchases",
        refunds.match_refunds,
        "the purchases behind each refund",
        _read_silver_with_numeric_ids,
    ),
    Analysis(
        "expense_anomaly_scores",
        score_anomalies,
        "how unusual each expense is, and why",
    ),
)
_MODEL_ANALYSES = (
    Analysis(
        "missing_categories",
        _predict_missing_categories,
        "a category for each uncategorised expense",
    ),
    Analysis(
        "missing_costs", _predict_missing_costs, "an estimate of each missing unit cost"
    ),
    Analysis(
        "forecast_category_spend",
        _forecast_spend,
        "monthly spend after the last full year, with a backtest",
    ),
    Analysis(
        "vendor_segments",
        _segment_vendors,
        "eight groups of vendors by their mix of categories",
    ),
    Analysis(
        "vendor_price_levels",
        price_levels,
        "how dear each vendor is for the items it sells",
    ),
)
ANALYSES = {
    analysis.name: analysis
    for analysis in _DATA_QUALITY_ANALYSES
    + _REPORTING_ANALYSES
    + _VENDOR_AND_PRICE_ANALYSES
    + _AUDIT_ANALYSES
    + _MODEL_ANALYSES
}


def publish_analysis(lake: Lake, name: str) -> Table:
    """Run one of the ``ANALYSES`` on the whole lake and overwrite its gold table."""
    analysis = ANALYSES[name]
    with scratch_scope():
        return lake.gold(f"gold_{name}", partition_by=()).store(
            analysis.operator(analysis.rows_of(lake))
        )
