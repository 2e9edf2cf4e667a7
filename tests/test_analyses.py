"""Tests for publishing all analyses from ingested CSV reports, and for individual analysis rules on synthetic rows."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from outlay import Lake
from outlay.operators import audit, prices, quality
from outlay.operators.accruals import estimate_late_claim_accruals
from outlay.operators.cleaning import flag_rejected_rows
from outlay.operators.refunds import match_refunds
from outlay.plans import bronze, silver
from outlay.plans.analyses import ANALYSES, publish_analysis
from outlay.queries.inputs import stage_report_files
from outlay.scale.concurrency import run_concurrently
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    bronze_rows,
    override_spark_conf,
    make_silver_df,
    collect_tuples,
    values,
)


def test_every_analysis_can_be_published_from_ingested_reports(spark, data_dirs):
    lake = Lake.scratch(
        spark, input_folder=stage_report_files(spark, data_dirs["larger"])
    )
    bronze.ingest_reports(lake)
    silver.write_silver(lake)
    tables = run_concurrently(spark, partial(publish_analysis, lake), ANALYSES)
    assert not any(table.read().isEmpty() for table in tables)


def test_load_quality_alerts_on_date_format_change_but_not_single_invalid_value(spark):
    def make_batch(day, invalid_count):
        base_row = {"ingestion_timestamp": datetime(2024, 3, day, 23)}
        return [base_row | {"date": "01.03.2024"}] * invalid_count + [base_row] * (
            20 - invalid_count
        )

    flagged_df = flag_rejected_rows(
        bronze_rows(spark, *make_batch(1, 0), *make_batch(2, 1), *make_batch(9, 20))
    )
    daily_quality_df = quality.compute_load_quality(flagged_df).orderBy("load_date")
    assert collect_tuples(
        daily_quality_df.select("rejected_share", "usual_share", "is_alarming")
    ) == [
        (0, None, False),
        (1 / 20, 0, False),
        (1, 1 / 40, True),
    ]


def test_duplicate_spend_counts_resubmitted_rows_but_not_reused_or_null_ids(spark):
    resubmitted_row = {
        "ingestion_timestamp": datetime(2024, 9, 1),
        "remarks": "sent again",
    }
    silver_df = make_silver_df(
        spark,
        {},
        {},
        resubmitted_row,
        {"items": "hotel"},
        {"expenseid": None},
        {"expenseid": None},
    )
    assert collect_tuples(quality.compute_duplicate_spend(silver_df)) == [
        (2024, "Travel", 60, 2, 20, 40)
    ]


def make_claim(expense_date, ingestion_lag_days, amount, category="Travel"):
    ingested_at = datetime.combine(expense_date, datetime.min.time()) + timedelta(
        ingestion_lag_days
    )
    return {
        "date": expense_date,
        "ingestion_timestamp": ingested_at,
        "total_cost": Decimal(amount),
        "category": category,
    }


def test_accruals_include_very_late_claims_cover_all_open_months_and_ignore_outlier_timestamp(
    spark,
):
    # The ten settled months total $100: $60 claimed in the same month, $20 one month late, and $20 sixteen months late.
    settled_month = date(2022, 6, 1)
    recent_month = date(2024, 3, 1)
    history = [
        make_claim(settled_month, 3, 60),
        make_claim(settled_month, 40, 20),
        make_claim(settled_month, 500, 20),
        make_claim(settled_month, 40, -20),
    ]
    rows = [
        *history,
        make_claim(recent_month, 3, 46),
        make_claim(recent_month, 3, 7, "New"),
    ]
    months_without_claims = [f"2023-{month:02d}" for month in range(4, 13)] + [
        "2024-01",
        "2024-02",
    ]
    expected = [
        ("Travel", "2024-03", 46, 0.6, 0.4 * (46 + 0.4 * 10)),
        *(("Travel", month, 0, 0.8, 0.2 * 0.2 * 10) for month in months_without_claims),
        ("New", "2024-03", 7, None, None),
        *(("New", month, 0, None, None) for month in months_without_claims),
    ]
    for outliers in ([], [make_claim(recent_month, 2200, 999)]):
        assert_same_rows(
            estimate_late_claim_accruals(make_silver_df(spark, *rows, *outliers)),
            expected,
        )
    earlier_accruals_df = estimate_late_claim_accruals(
        make_silver_df(spark, *rows), closing=date(2022, 7, 31), open_months=1
    )
    assert_same_rows(
        earlier_accruals_df, [("Travel", "2022-07", 0, 0.75, 0.25 * 0.25 * 80)]
    )


@pytest.mark.parametrize("band_entries", [3, 1000])
def test_refund_matching_is_lifo_when_group_spans_many_slices_and_bands(
    spark, band_entries
):
    rng = random.Random(4)
    amounts = [rng.choice([-9, -3, -1, 1, 2, 8]) for _ in range(300)] + [40, -500, 5]
    entries = [
        (rng.choice(["hot"] * 5 + ["a", "b", "z"]), expense_id, amount)
        for expense_id, amount in enumerate(amounts)
    ]
    purchase_stacks = defaultdict(list)
    expected_amounts = Counter()
    for items, expense_id, amount in entries:
        purchase_stacks[items] += [expense_id] * amount
        expected_amounts.update(
            (
                items,
                expense_id,
                purchase_stacks[items].pop() if purchase_stacks[items] else None,
            )
            for _ in range(-amount)
        )

    rows = (
        {
            "items": items,
            "expenseid": day,
            "date": date(2024, 1, 1) + timedelta(day),
            "total_cost": Decimal(amount),
        }
        for items, day, amount in entries
    )
    with override_spark_conf(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "9"}
    ):
        matches_df = match_refunds(make_silver_df(spark, *rows), band_entries)
        actual = collect_tuples(
            matches_df.selectExpr("items", "refund_id", "purchase_id", "int(amount)")
        )
    assert_same_rows(
        actual, [(*match_key, amount) for match_key, amount in expected_amounts.items()]
    )


def test_split_purchase_requires_distinct_expenses_below_approval_limit(spark):
    def make_expense(items, expense_id, amount):
        return {"items": items, "expenseid": expense_id, "total_cost": Decimal(amount)}

    split_rows = [make_expense("desk", 1, 60), make_expense("desk", 2, 40)]
    other_rows = [
        make_expense("copied", 3, 60),
        make_expense("copied", 3, 60),
        make_expense("approved", 4, 100),
        make_expense("approved", 5, 1),
    ]
    split_purchases_df = audit.find_split_purchases(
        make_silver_df(spark, *split_rows, *other_rows), approval_limit=100
    )
    assert collect_tuples(split_purchases_df.drop("vendor", "date")) == [
        ("desk", 2, 1, 60, 100)
    ]


def test_subscriptions_are_detected_regardless_of_start_month(spark):
    def make_charges(start_month, offsets):
        months = (2015 * 12 + start_month + offset for offset in offsets)
        return [
            {
                "items": f"{start_month} {offsets}",
                "date": date(month // 12, month % 12 + 1, 5),
            }
            for month in months
        ]

    rows = [
        row
        for start_month in range(70)
        for offsets in ((0, 1, 2), (0, 1, 3), (0, 1, 66))
        for row in make_charges(start_month, offsets)
    ]
    actual = values(prices.find_subscriptions(make_silver_df(spark, *rows)), "items")
    assert sorted(actual) == sorted(
        f"{start_month} (0, 1, 2)" for start_month in range(70)
    )


def make_monthly_rows(*months, **overrides):
    return [{"date": date.fromisoformat(f"{month}-28")} | overrides for month in months]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_subscriptions_count_duplicates_skip_nulls_and_end_at_month_gap(spark, zone):
    winter_months = ("2023-12", "2024-01", "2024-02")
    ignored_cases = [{name: None} for name in ("vendor", "items", "date", "cost")] + [
        {"cost": Decimal(0)}
    ]
    silver_df = make_silver_df(
        spark,
        *make_monthly_rows(
            *winter_months,
            *winter_months,
            "2024-04",
            "2024-05",
            "2024-06",
            "2024-07",
            "2024-09",
            items="plan",
        ),
        *make_monthly_rows("2024-03", "2024-03", "2024-04", items="Plan"),
        *make_monthly_rows("2024-03", items="plan", cost=Decimal("10.0001")),
        *make_monthly_rows("2024-05", items="plan", total_cost=None),
        *make_monthly_rows(
            "0001-01", "0001-02", "0001-03", items="", total_cost=None, expenseid=None
        ),
        *make_monthly_rows("9999-10", "9999-11", "9999-12", items=" "),
        *(
            row
            for overrides in ignored_cases
            for row in make_monthly_rows(*winter_months, **overrides)
        ),
    )
    with override_spark_conf(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.session.timeZone": zone}
    ):
        assert prices.find_subscriptions(make_silver_df(spark)).isEmpty()
        assert sorted(
            collect_tuples(
                prices.find_subscriptions(silver_df.repartition(3)).drop(
                    "vendor", "cost"
                )
            )
        ) == [
            ("", "0001-01", "0001-03", 3, 3, None),
            (" ", "9999-10", "9999-12", 3, 3, 30),
            ("plan", "2023-12", "2024-02", 3, 6, 60),
            ("plan", "2024-04", "2024-07", 4, 5, 40),
        ]


@pytest.mark.parametrize(
    "condition",
    ["first_month = '2024-01'", "last_month = '2024-04'", "month_count = 4"],
)
def test_filter_does_not_truncate_subscription_periods(spark, condition):
    silver_df = make_silver_df(
        spark, *make_monthly_rows("2024-01", "2024-02", "2024-03", "2024-04")
    )
    assert values(
        prices.find_subscriptions(silver_df).filter(condition), "row_count"
    ) == [4]


@pytest.mark.parametrize("points", [1, 7, 100])
def test_monetary_unit_sample_is_independent_of_id_spacing(spark, points):
    amounts = [1 + index**2 % 37 for index in range(150)]
    expense_by_unit = [
        index
        for index, amount in enumerate(amounts)
        for _ in range(2 * points * amount)
    ]
    expected = [
        expense_by_unit[sum(amounts) * (2 * point + 1) - 1] for point in range(points)
    ]

    for spacing in (1, 100, 2**40):
        rows = (
            {"expenseid": (n - 70) * spacing, "total_cost": Decimal(amount)}
            for n, amount in enumerate(amounts)
        )
        sample_df = audit.sample_by_monetary_unit(
            make_silver_df(spark, *rows), points
        ).select("expenseid", "hits")
        assert (
            sorted(
                expense_id // spacing + 70
                for expense_id, hits in collect_tuples(sample_df)
                for _ in range(hits)
            )
            == expected
        )
