import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from outlay.operators import summaries
from outlay.queries.inputs import SILVER, load
from outlay.queries.quality import verify_table_sample
from tests.helpers import assert_same_rows, make_silver_df, collect_tuples, values


@pytest.fixture
def silver(spark):
    return make_silver_df(
        spark,
        {"category": "Fuel", "total_cost": Decimal(30), "cost": Decimal(1)},
        {
            "category": "Fuel",
            "total_cost": Decimal(-10),
            "cost": Decimal("2.01"),
            "expenseid": None,
        },
        {
            "category": "Meals",
            "total_cost": Decimal(20),
            "vendor": "Fuel",
            "date": date(2023, 12, 31),
        },
        {"category": None, "total_cost": Decimal("0.5"), "vendor": None, "date": None},
        {"report_year": 2020, "category": "Fuel", "total_cost": None, "cost": None},
        {"report_year": None, "category": "Fuel", "vendor": "Fuel"},
    )


def test_ties_fan_out_rows_and_null_year_has_no_top_category(silver):
    category_metrics = [
        ("Fuel", 20, 1, Decimal("1.51")),
        ("Meals", 20, 1, 10),
        (None, Decimal("0.5"), 1, 10),
    ]
    assert Counter(
        collect_tuples(
            summaries.build_combined_summary(summaries.aggregate_category_spend(silver))
        )
    ) == Counter(
        [
            (2024, *metrics, top_category, 20)
            for metrics in category_metrics
            for top_category in ("Fuel", "Meals")
        ]
        + [
            (2020, "Fuel", None, 1, None, "Fuel", None),
            (None, "Fuel", 10, 1, 10, None, None),
        ]
    )


def test_dropping_ties_returns_one_row_per_year_and_category(silver):
    summary_df = summaries.build_combined_summary(
        summaries.aggregate_category_spend(silver), keep_ties=False
    )
    expected = [(2024, "Fuel")] * 3 + [(2020, "Fuel"), (None, None)]
    assert_same_rows(summary_df.select("report_year", "top_category"), expected)


def test_yearly_summary_joins_vendor_to_category_on_name_and_year(silver):
    summary_df = summaries.build_yearly_summary(
        summaries.aggregate_category_spend(silver),
        summaries.aggregate_vendor_spend(silver),
    )
    matched_df = summary_df.filter("total_spend_by_vendor IS NOT NULL")
    assert set(
        collect_tuples(
            matched_df.select("report_year", "category", "total_spend_by_vendor")
        )
    ) == {(2024, "Fuel", 20)}


def test_monthly_spend_is_compact_json_in_month_order(silver):
    json_by_year = dict(
        collect_tuples(
            summaries.build_summary_with_monthly_json(silver).select(
                "report_year", "monthly_spend"
            )
        )
    )
    assert json_by_year == {
        2024: '{"2023-12":20.00,"2024-03":20.00}',
        2020: "{}",
        None: '{"2024-03":10.00}',
    }
    assert json.loads(json_by_year[2024]) == {"2023-12": 20, "2024-03": 20}


def test_spend_aggregates_reconcile_with_silver_total(spark, data_dirs):
    silver_df = load(spark, data_dirs["odd"], SILVER)
    amounts = [
        values(silver_df, "total_cost"),
        values(summaries.aggregate_category_spend(silver_df), "total_spend"),
        values(summaries.aggregate_vendor_spend(silver_df), "total_spend_by_vendor"),
        values(summaries.aggregate_monthly_spend(silver_df), "total_spend_by_month"),
    ]
    assert len({sum(filter(None, column)) for column in amounts}) == 1


@pytest.mark.parametrize(("tables", "size"), [("sample", 5), ("odd", 3), ("empty", 5)])
def test_verification_sample_contains_source_rows_and_total_counts(
    spark, data_dirs, tables, size
):
    result = verify_table_sample(spark, data_dirs[tables], size).toArrow()
    sampled_rows = result.drop_columns(["sample_no", "row_count"])
    silver_df = load(spark, data_dirs[tables], SILVER)
    source_rows = collect_tuples(
        silver_df.withColumn(
            "total_cost", silver_df["total_cost"].cast("double")
        ).select(*sampled_rows.column_names)
    )

    assert Counter(collect_tuples(sampled_rows)) <= Counter(source_rows)
    counts_by_year = Counter(row[0] for row in source_rows)
    assert_same_rows(
        result.select(["report_year", "sample_no", "row_count"]),
        [
            (year, i + 1, count)
            for year, count in counts_by_year.items()
            for i in range(min(size, count))
        ],
    )
