"""Verify that every query with a SQL equivalent exactly matches the DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from outlay.queries import (
    audit,
    changes,
    cleaning,
    ingest,
    layers,
    maintenance,
    prices,
    quality,
    spellings,
    star,
    streams,
    summaries,
    trends,
    vendors,
)
from outlay.queries.sql_parts import LOADED_REPORTS_SQL
from tests.helpers import assert_same_rows, run_sql, collect_tuples

REFERENCE_SQL = {
    ingest.bronze_ingest_reports: LOADED_REPORTS_SQL,
    ingest.append_late_reports: ingest.BRONZE_WITH_LATE_ROWS_SQL,
    ingest.overwrite_with_new_schema: ingest.BRONZE_ROWS_SQL,
    ingest.infer_report_schemas: ingest.INFERRED_TYPES_SQL,
    ingest.validate_report_headers: ingest.HEADER_VALIDATION_SQL,
    ingest.quarantine_malformed_lines: ingest.MALFORMED_LINES_SQL,
    cleaning.silver_clean_expenses: cleaning.CLEANED_EXPENSES_SQL,
    cleaning.silver_rejects: cleaning.REJECTED_ROWS_SQL,
    cleaning.silver_strict_gate: cleaning.YEAR_VALIDATION_SQL,
    cleaning.parse_configured_date_formats: cleaning.DATES_BY_FORMAT_SQL,
    cleaning.union_years_by_name: cleaning.UNIONED_EXPENSES_SQL,
    summaries.gold_combined_summary: summaries.COMBINED_SUMMARY_SQL,
    summaries.gold_yearly_summary: summaries.YEARLY_SUMMARY_SQL,
    summaries.gold_publish_tables: summaries.GOLD_TABLE_METRICS_SQL,
    summaries.spend_by_category: summaries.CATEGORY_SPEND_SQL,
    summaries.spend_by_category_year: summaries.YEARLY_CATEGORY_SPEND_SQL,
    summaries.spend_by_vendor: summaries.VENDOR_SPEND_SQL,
    summaries.spend_by_vendor_year: summaries.YEARLY_VENDOR_SPEND_SQL,
    summaries.spend_by_month: summaries.MONTH_SPEND_SQL,
    summaries.spend_by_report_month: summaries.REPORT_MONTH_SPEND_SQL,
    summaries.total_spend_by_year: summaries.YEAR_SPEND_SQL,
    summaries.top_category_per_year: summaries.YEARLY_TOP_CATEGORIES_SQL,
    summaries.get_top_category_overall: summaries.OVERALL_TOP_CATEGORIES_SQL,
    summaries.rank_categories_by_spend: summaries.CATEGORY_RANKS_SQL,
    summaries.build_monthly_spend_json: summaries.MONTHLY_JSON_SQL,
    summaries.build_spend_cube: summaries.SPEND_CUBE_SQL,
    layers.run_all_layers: layers.SUMMARY_OF_REPORTS_SQL,
    layers.resume_layers_after_stop: layers.LAYER_TOTALS_SQL,
    layers.reload_restated_years: layers.RESTATED_CATEGORY_LOADS_SQL,
    layers.refresh_gold_incrementally: layers.REFRESHED_CATEGORY_SPEND_SQL,
    layers.reconcile_layer_totals: layers.RECONCILIATION_SQL,
    maintenance.compact_bronze_files: maintenance.COMPACTED_ROWS_SQL,
    maintenance.publish_year_views: maintenance.YEAR_VIEW_METRICS_SQL,
    changes.merge_expense_corrections: changes.CORRECTED_BRONZE_SQL,
    changes.expense_version_history: changes.VERSION_HISTORY_SQL,
    changes.dedupe_latest_load: changes.LATEST_LOADS_SQL,
    changes.restatement_diff: changes.RESTATEMENT_DIFF_SQL,
    changes.propagate_corrections: changes.CORRECTED_CATEGORY_SPEND_SQL,
    quality.export_yearly_csv: quality.SILVER_ROWS_SQL,
    quality.bronze_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.expense_id_conflicts: quality.ID_CONFLICTS_SQL,
    quality.expense_id_gaps: quality.ID_GAPS_SQL,
    quality.repeated_spend_by_category: quality.DUPLICATE_SPEND_SQL,
    quality.load_quality_trend: quality.LOAD_QUALITY_SQL,
    audit.largest_expenses_per_year: audit.LARGEST_EXPENSES_SQL,
    audit.category_spend_percentiles: audit.AMOUNT_PERCENTILES_SQL,
    audit.item_cost_outliers: audit.COST_OUTLIERS_SQL,
    audit.first_digit_audit: audit.FIRST_DIGITS_SQL,
    audit.audit_sample_by_value: audit.MONETARY_UNIT_SAMPLE_SQL,
    audit.duplicate_claim_pairs: audit.MATCHING_CLAIMS_SQL,
    audit.duplicate_claim_groups: audit.CLAIM_CASES_SQL,
    audit.split_purchases: audit.SPLIT_PURCHASES_SQL,
    trends.category_year_over_year: trends.YEAR_OVER_YEAR_SQL,
    trends.category_year_to_date: trends.YEAR_TO_DATE_SQL,
    trends.category_month_pivot: trends.MONTH_PIVOT_SQL,
    trends.spend_as_of_month_end: trends.SPEND_AS_OF_MONTH_END_SQL,
    trends.late_and_out_of_period_spend: trends.CUT_OFF_SQL,
    trends.late_claim_accruals: trends.ACCRUALS_SQL,
    vendors.top_vendors_per_category: vendors.TOP_VENDORS_SQL,
    vendors.vendor_pareto: vendors.PARETO_CLASSES_SQL,
    vendors.vendor_concentration: vendors.CONCENTRATION_SQL,
    vendors.vendor_rolling_spend: vendors.ROLLING_SPEND_SQL,
    vendors.vendor_turnover_by_year: vendors.TURNOVER_SQL,
    prices.category_price_index: prices.PRICE_INDEX_SQL,
    prices.item_price_changes: prices.PRICE_CHANGES_SQL,
    prices.cheapest_vendor_savings: prices.CHEAPEST_VENDORS_SQL,
    prices.recurring_charges: prices.SUBSCRIPTIONS_SQL,
    spellings.category_spelling_fixes: spellings.CATEGORY_SUGGESTIONS_SQL,
    spellings.vendor_name_clusters: spellings.VENDOR_CLUSTERS_SQL,
    spellings.similar_item_descriptions: spellings.SIMILAR_ITEMS_SQL,
    star.gold_star_schema: star.DIMENSION_MEMBERS_SQL,
    layers.load_named_reports: layers.STORED_REPORTS_SQL,
    audit.match_refunds_to_purchases: audit.REFUNDED_PURCHASES_SQL,
    streams.stream_silver_clean: streams.FLAGGED_CLEANED_EXPENSES_SQL,
    streams.stream_gold_summary: streams.FLAGGED_TOP_CATEGORIES_SQL,
    streams.stream_weekly_spend: streams.WEEKLY_SPEND_SQL,
    streams.stream_dedupe_expenses: streams.DISTINCT_EXPENSES_SQL,
    streams.stream_apply_corrections: streams.LATEST_CORRECTIONS_SQL,
    streams.stream_price_alerts: streams.PRICE_ALERTS_SQL,
    streams.stream_bronze_ingest: LOADED_REPORTS_SQL,
}
TIME_DEPENDENT_QUERIES = (ingest.bronze_ingest_reports, streams.stream_bronze_ingest)
SORT_KEYS = {
    summaries.gold_combined_summary: ["report_year", "category"],
    summaries.spend_by_month: ["month"],
    summaries.spend_by_report_month: ["report_year", "month"],
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future for each selected test case. Queries run concurrently because each uses few cores."""

    def run_query(query, tables):
        return query(spark, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["larger", "odd", "empty"])
def test_query_matches_reference_sql(results, data_dirs, tables, query):
    actual = results[query, tables].result()
    expected = run_sql(REFERENCE_SQL[query], data_dirs[tables])
    if query in TIME_DEPENDENT_QUERIES:
        assert actual["ingestion_timestamp"].null_count == 0
        actual = actual.drop_columns("ingestion_timestamp")

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows or tables == "empty"
    assert_same_rows(actual, expected)
    if query in SORT_KEYS:
        keys = collect_tuples(actual.select(SORT_KEYS[query]))
        assert keys == sorted(
            keys, key=lambda key: [(value is not None, value) for value in key]
        )
