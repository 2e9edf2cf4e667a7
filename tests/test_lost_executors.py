"""Test that jobs relying on partition IDs, row numbers or write-time metrics recover from lost shuffle output."""

import pytest

from outlay.queries import audit, changes, layers, spellings, streams, vendors
from tests.helpers import assert_same_rows, run_sql, run_with_shuffle_loss

REFERENCE_SQL = {
    audit.item_cost_outliers: audit.COST_OUTLIERS_SQL,
    audit.audit_sample_by_value: audit.MONETARY_UNIT_SAMPLE_SQL,
    changes.merge_expense_corrections: changes.CORRECTED_BRONZE_SQL,
    layers.run_all_layers: layers.SUMMARY_OF_REPORTS_SQL,
    spellings.vendor_name_clusters: spellings.VENDOR_CLUSTERS_SQL,
    streams.stream_dedupe_expenses: streams.DISTINCT_EXPENSES_SQL,
    vendors.vendor_pareto: vendors.PARETO_CLASSES_SQL,
}


@pytest.fixture(scope="module")
def results(spark, data_dirs):
    return run_with_shuffle_loss(spark, REFERENCE_SQL, data_dirs["odd"])


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_result_matches_reference_sql_after_shuffle_loss(results, data_dirs, query):
    assert_same_rows(
        results[query].result(), run_sql(REFERENCE_SQL[query], data_dirs["odd"])
    )
