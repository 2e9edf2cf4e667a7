"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from outlay.operators.cleaning import clean_expenses, get_rejected_rows
from outlay.queries import (
    audit,
    changes,
    estimates,
    prices,
    quality,
    spellings,
    summaries,
    trends,
    vendors,
)
from outlay.queries.inputs import BRONZE, stage_report_files, load
from outlay.sources.reports import read_reports
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    bronze_rows,
    get_physical_plan,
    override_spark_conf,
)


@pytest.fixture
def sample(data_dirs):
    return data_dirs["sample"]


def get_executed_plan(df):
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def test_ingestion_and_cleaning_do_not_shuffle(spark, sample):
    bronze_df = load(spark, sample, BRONZE)
    for df in (
        read_reports(spark, stage_report_files(spark, sample)),
        clean_expenses(bronze_df),
        get_rejected_rows(bronze_df),
    ):
        assert not re.search(r"\bExchange|Python", get_physical_plan(df))


def test_read_reports_uses_one_full_scan_and_no_sort(spark, sample):
    plan = get_executed_plan(read_reports(spark, stage_report_files(spark, sample)))
    assert len(re.findall("FileScan (text|csv)", plan)) == 1 and "Sort" not in plan


def test_read_reports_avoids_shuffle_when_file_list_moderately_exceeds_broadcast_threshold(
    spark, sample
):
    reports_dir = stage_report_files(spark, sample)
    for threshold, is_shuffled in [("1k", False), ("10b", True)]:
        with override_spark_conf(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert (
                "Exchange hashpartitioning"
                in get_physical_plan(read_reports(spark, reports_dir))
            ) == is_shuffled


@pytest.mark.parametrize(
    "query",
    [
        summaries.build_monthly_spend_json,
        summaries.build_spend_cube,
        trends.category_year_over_year,
        trends.category_year_to_date,
        vendors.top_vendors_per_category,
        vendors.vendor_turnover_by_year,
        vendors.vendor_rolling_spend,
        prices.category_price_index,
        prices.cheapest_vendor_savings,
        prices.recurring_charges,
        audit.first_digit_audit,
        quality.bronze_column_profile,
        estimates.approx_frequent_vendors,
    ],
)
def test_query_scans_once_and_partially_aggregates_before_first_shuffle(
    spark, sample, query
):
    plan = get_executed_plan(query(spark, sample))
    assert plan.count("FileScan") == 1
    assert (
        "partial_"
        in plan.split("FileScan")[0].rsplit("Exchange hashpartitioning", 1)[1]
    )


def test_recurring_charges_uses_one_shuffle(spark, sample):
    assert (
        get_executed_plan(prices.recurring_charges(spark, sample)).count("Exchange")
        == 1
    )


def test_scan_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(summaries.spend_by_vendor(spark, sample))
    assert "ReadSchema: struct<total_cost:decimal(18,2),vendor:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        audit.largest_expenses_per_year,
        vendors.top_vendors_per_category,
        quality.verify_table_sample,
    ],
)
def test_top_n_applies_window_group_limit_before_shuffle(spark, sample, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, sample))
    )


@pytest.mark.parametrize(
    "query",
    [
        audit.duplicate_claim_pairs,
        changes.restatement_diff,
        prices.recurring_charges,
        quality.expense_id_conflicts,
        quality.repeated_spend_by_category,
        spellings.category_spelling_fixes,
        spellings.similar_item_descriptions,
    ],
)
def test_large_inputs_use_equi_joins_without_broadcast(spark, sample, query):
    with override_spark_conf(spark, LARGE_DATA_SETTINGS):
        assert not re.search(
            "Broadcast|Cartesian|Python", get_physical_plan(query(spark, sample))
        )


def test_year_filter_prunes_partitions(spark, lake):
    table = lake.bronze().store(bronze_rows(spark, {}, {"report_year": 2023}))
    assert re.search(
        r"PartitionFilters: \[.*report_year.*2024",
        get_physical_plan(table.read([2024, None])),
    )
