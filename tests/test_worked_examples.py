"""Test queries against hand-calculated results, using synthetic rows that cover edge cases."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outlay.queries import (
    audit,
    changes,
    inputs,
    prices,
    quality,
    summaries,
    trends,
    vendors,
)
from tests import helpers
from tests.helpers import assert_same_rows

SCHEMAS_AND_DEFAULTS = {
    inputs.SILVER: (helpers.SILVER_SCHEMA, helpers.DEFAULT_SILVER_ROW),
    inputs.CORRECTIONS: (helpers.CORRECTIONS_SCHEMA, helpers.DEFAULT_CORRECTION),
    **dict.fromkeys(
        [inputs.BRONZE, inputs.LATE, inputs.RESTATED],
        (helpers.BRONZE_SCHEMA, helpers.DEFAULT_BRONZE_ROW),
    ),
}
DAY = date(2024, 3, 1)
RAIL = "Northline Rail"
TICKET = "rail ticket"
MARCH, APRIL, MAY = (datetime(2024, month, 4, 8) for month in (3, 4, 5))
# Maps each query to (expected rows, input rows by table name).
EXAMPLES = {}


def rows(columns, *values):
    """Build per-row overrides of the default values for the given space-separated columns."""
    return [
        dict(zip(columns.split(), value if isinstance(value, tuple) else (value,)))
        for value in values
    ]


def register_example(query, expected, **tables):
    EXAMPLES[query] = expected, tables


register_example(
    trends.category_year_over_year,
    silver_expenses=rows(
        "report_year category total_cost",
        *[(2020, "A", 7), (None, "A", 7)],
        *[(2023, "A", -20), (2023, None, 10), (2023, "Gone", 4)],
        *[(2024, "A", 10), (2024, None, 15), (2024, "New", 3), (2024, "New", None)],
    ),
    expected=[
        (2024, "A", 10.0, -20.0, 30.0, 1.5),
        (2024, None, 15.0, 10.0, 5.0, 0.5),
        (2024, "Gone", 0.0, 4.0, -4.0, -1.0),
        (2024, "New", 3.0, 0.0, 3.0, None),
    ],
)
register_example(
    trends.category_year_to_date,
    silver_expenses=rows(
        "category date total_cost",
        *[
            (None, date(2023, 1, 31), 5),
            (None, date(2023, 3, 1), 9),
            (None, date(2023, 3, 31), -2),
            ("A", None, 99),
        ],
    ),
    expected=[
        (None, "2023-01", 5.0, 5.0, None),
        (None, "2023-02", 0.0, 5.0, -5.0),
        (None, "2023-03", 7.0, 12.0, 7.0),
        (None, "2023-04", 0.0, 12.0, -7.0),
        *((None, f"2023-{month:02d}", 0.0, 12.0, 0.0) for month in range(5, 13)),
    ],
)
register_example(
    trends.category_month_pivot,
    silver_expenses=rows(
        "report_year date total_cost",
        *[
            (2024, date(2024, 1, 1), 1),
            (2024, date(2024, 12, 31), 2),
            (2024, DAY, None),
        ],
        *[(2024, date(2023, 12, 31), 4), (2024, None, 8), (None, DAY, 16)],
    ),
    expected=[
        (2024, "Travel", 1.0, *[None] * 10, 2.0, 12.0, 15.0),
        (None, "Travel", *[None] * 12, 16.0, 16.0),
    ],
)
register_example(
    trends.spend_as_of_month_end,
    silver_expenses=rows(
        "report_year ingestion_timestamp total_cost",
        *[
            (2024, datetime(2024, 3, 31, 23, 59, 59), 30),
            (2024, MARCH, None),
            (2024, datetime(2024, 6, 1), -10),
        ],
        *[(None, MARCH, 5), (None, APRIL, -5)],
    ),
    expected=[
        (2024, "2024-03", 2, 30.0, 30.0, 1.5),
        (2024, "2024-06", 1, -10.0, 20.0, 1.0),
        (None, "2024-03", 1, 5.0, 5.0, None),
        (None, "2024-04", 1, -5.0, 0.0, None),
    ],
)
register_example(
    trends.late_and_out_of_period_spend,
    silver_expenses=rows(
        "report_year date total_cost",
        *[
            (2024, DAY, 1),
            (2024, date(2024, 3, 10), 2),
            (2025, DAY, None),
            (2023, DAY, 4),
            (None, DAY, 8),
        ],
        (2024, None, 16),
    ),
    expected=[
        (2024, 2024, "same", 2, 3.0, -1.5, 3),
        (2025, 2024, "earlier", 1, None, 3.0, 3),
        (2023, 2024, "later", 1, 4.0, 3.0, 3),
        (None, 2024, "unknown", 1, 8.0, 3.0, 3),
        (2024, None, "unknown", 1, 16.0, None, None),
    ],
)
register_example(
    summaries.build_spend_cube,
    silver_expenses=rows(
        "vendor expenseid cost total_cost",
        ("A", 1, Decimal("-0.01"), 3),
        (None, None, 0, None),
    ),
    expected=[
        row
        for grouping_id, *keys in [
            (0, 2024, "Travel"),
            (2, 2024, None),
            (4, None, "Travel"),
            (6, None, None),
        ]
        for row in [
            (grouping_id, *keys, "A", 3.0, 1, -0.01),
            (grouping_id, *keys, None, None, 0, 0.0),
            (grouping_id + 1, *keys, None, 3.0, 1, -0.01),
        ]
    ],
)
register_example(
    vendors.top_vendors_per_category,
    silver_expenses=rows(
        "category vendor total_cost",
        *(
            (None, *expense)
            for expense in [
                ("a", 12),
                ("a", -3),
                ("b", 9),
                ("c", 5),
                ("d", 5),
                ("e", 4),
                (None, 99),
            ]
        ),
        ("Unpriced", "a", None),
    ),
    expected=[
        (2024, None, *ranked, 32.0)
        for ranked in [("a", 9.0, 1), ("b", 9.0, 1), ("c", 5.0, 3), ("d", 5.0, 3)]
    ],
)
register_example(
    vendors.vendor_pareto,
    silver_expenses=rows(
        "vendor total_cost",
        ("top", 60),
        ("next", 20),
        ("a", 5),
        ("Z", 5),
        ("mid", 10),
        ("even", 0),
        (None, 50),
    ),
    expected=[
        ("top", 60.0, 1, 0.6, "A"),
        ("next", 20.0, 2, 0.8, "A"),
        ("mid", 10.0, 3, 0.9, "B"),
        ("Z", 5.0, 4, 0.95, "B"),
        ("a", 5.0, 5, 1.0, "C"),
    ],
)
register_example(
    vendors.vendor_concentration,
    silver_expenses=rows(
        "report_year vendor total_cost",
        *[
            (None, "a", 40),
            (None, "a", -10),
            (None, "A", 10),
            (None, "b", 0),
            (None, None, 7),
            (2024, "a", -1),
        ],
    ),
    expected=[(None, "Travel", 2, 40.0, 0.75, 0.625)],
)
register_example(
    vendors.vendor_rolling_spend,
    silver_expenses=rows(
        "vendor report_year date total_cost",
        *[
            ("a", 2023, date(2023, 12, 31), 1),
            ("a", 2024, date(2024, 1, 29), 2),
            ("a", 2024, date(2024, 1, 29), 2),
        ],
        *[
            ("a", 2024, date(2024, 1, 30), None),
            ("a", 2024, None, 50),
            (None, 2024, DAY, 50),
        ],
    ),
    expected=[
        ("a", date(2023, 12, 31), 1.0, 1.0, 1),
        ("a", date(2024, 1, 29), 4.0, 5.0, 3),
        ("a", date(2024, 1, 30), 0.0, 4.0, 3),
    ],
)
register_example(
    vendors.vendor_turnover_by_year,
    silver_expenses=rows(
        "report_year vendor total_cost",
        *[
            (2020, "a", 1),
            (2020, "b", 2),
            (2021, "a", 4),
            (2021, "c", None),
            (2022, "b", 8),
            (2022, "d", -16),
        ],
        *[(2024, "d", 32), (2023, None, 64), (None, "e", 64)],
    ),
    expected=[
        (2020, 2, 2, 0, 0, 0, 3.0),
        (2021, 2, 1, 1, 0, 1, 0.0),
        (2022, 2, 1, 0, 1, 2, -16.0),
        (2024, 1, 0, 0, 1, 0, 0.0),
    ],
)
register_example(
    prices.category_price_index,
    silver_expenses=rows(
        "category report_year items quantity total_cost",
        *[
            (None, 2023, "pen", 10, 10),
            (None, 2024, "pen", 2, 2),
            (None, 2024, "pen", 3, 8),
        ],
        *[
            (None, 2023, "ink", 2, 30),
            (None, 2024, "ink", 6, 90),
            (None, 2024, "ink", -1, -15),
        ],
        *[
            (None, 2022, "pad", 1, 5),
            (None, 2024, "pad", 1, 5),
            ("Other", 2024, "pen", 1, 5),
        ],
    ),
    expected=[(2024, None, 2, 40.0, 100.0, 1.25, 2.0)],
)
register_example(
    prices.item_price_changes,
    silver_expenses=rows(
        "vendor date cost",
        *[
            (RAIL, date(2019, 1, 1), 4),
            (RAIL, date(2020, 1, 1), 4),
            (RAIL, date(2020, 1, 1), 9),
        ],
        *[
            (RAIL, date(2021, 1, 1), 0),
            (RAIL, DAY, 5),
            ("Other", DAY, 7),
            (None, DAY, 1),
            (None, date(2020, 1, 1), 2),
        ],
    ),
    expected=[(RAIL, TICKET, DAY, 5.0, date(2020, 1, 1), 4.0, 1.25)],
)
register_example(
    prices.cheapest_vendor_savings,
    silver_expenses=rows(
        "report_year vendor quantity total_cost",
        *[
            (None, "a", 3, 6),
            (None, "Z", 1, 1),
            (None, "Z", 1, 3),
            (None, "dear", 1, 9),
            (None, "refund", -1, -1),
        ],
        *[
            (2024, "a", 8, 1),
            (2024, "b", 16, 2),
            (2023, "alone", 1, 5),
            (2023, None, 1, 1),
        ],
    ),
    expected=[
        (None, TICKET, 3, "Z", 2.0, 6, 19.0, 7.0),
        (2024, TICKET, 2, "a", 0.13, 24, 3.0, 0.0),
    ],
)
register_example(
    audit.largest_expenses_per_year,
    silver_expenses=rows(
        "report_year expenseid total_cost",
        *[(2024, 9, 50)] * 8,
        *[
            (2024, None, 7),
            (2024, 3, 7),
            (2024, 2, 7),
            (2024, 1, 6),
            (None, 1, -1),
            (None, 2, None),
        ],
    ),
    expected=[
        (year, position, expenseid, DAY, RAIL, TICKET, "Travel", amount)
        for year, position, expenseid, amount in [
            *((2024, position, 9, 50.0) for position in range(1, 9)),
            *[(2024, 9, 2, 7.0), (2024, 10, 3, 7.0), (None, 1, 1, -1.0)],
        ]
    ],
)
register_example(
    audit.item_cost_outliers,
    silver_expenses=[
        *rows(
            "cost", Decimal("1.9999"), 2, 9, 9, 9, 11, 11, 11, 50, Decimal("50.0001")
        ),
        *rows(
            "items cost", *[("nine rows", 1)] * 8, ("nine rows", 99), ("nine rows", 0)
        ),
    ],
    expected=[
        (1, TICKET, RAIL, DAY, 1.9999, 10.0, 0.19999, "low"),
        (1, TICKET, RAIL, DAY, 50.0001, 10.0, 5.00001, "high"),
    ],
)
register_example(
    audit.first_digit_audit,
    silver_expenses=rows(
        "category total_cost",
        (None, Decimal("0.07")),
        (None, 1000),
        (None, 1),
        (None, Decimal("999.99")),
        ("A", -5),
    ),
    expected=[
        (None, digit, count, count / 4, math.log10(1 + 1 / digit))
        for digit, count in enumerate([2, 0, 0, 0, 0, 0, 1, 0, 1], 1)
    ],
)
register_example(
    quality.expense_id_gaps,
    silver_expenses=rows("expenseid", 64, -2, 0, 0, None, 1, 63, 2**40),
    expected=[(-1, -1, 1), (2, 62, 61), (65, 2**40 - 1, 2**40 - 65)],
)
register_example(
    quality.expense_id_conflicts,
    silver_expenses=rows(
        "expenseid vendor remarks ingestion_timestamp total_cost",
        *[
            (1, None, "a", MARCH, None),
            (1, None, "b", MARCH, None),
            (2, "v", "a", MARCH, 1),
            (2, "v", "a", APRIL, 1),
        ],
        *[
            (3, "v", "a", MARCH, 1),
            (3, "V", "a", APRIL, None),
            (3, None, "a", APRIL, 2),
            (4, "v", "a", MARCH, 1),
        ],
        *[(None, "v", "a", MARCH, 1)] * 2,
    ),
    expected=[
        (1, 2, 1, 1, "copy", None),
        (2, 2, 1, 2, "resent", 2.0),
        (3, 3, 3, 2, "conflict", 3.0),
    ],
)
register_example(
    quality.bronze_column_profile,
    bronze_expenses=rows(
        "report_year expenseid category items remarks",
        *[
            (None, -12, "", "é", None),
            (None, None, "   ", "e\N{COMBINING ACUTE ACCENT}", None),
        ],
        *[(None, 5, " a", "👍👍👍", None), (None, 5, "\t", "É ", None)],
    ),
    expected=[
        (None, "expenseid", 4, 1, 0, 0, 2, 3),
        (None, "category", 4, 0, 2, 1, 4, 3),
        (None, "items", 4, 0, 0, 1, 4, 3),
        (None, "remarks", 4, 4, 0, 0, 0, None),
        *(
            (None, name, 4, 0, 0, 0, 1, size)
            for name, size in dict(cost=2, quanitity=1, date=10, vendor=14).items()
        ),
    ],
)
register_example(
    changes.restatement_diff,
    bronze_expenses=[
        *rows(
            "expenseid cost",
            (1, None),
            (2, "10"),
            (3, "10"),
            (3, "10"),
            (4, "7"),
            (None, "TBD"),
        ),
        {"report_year": 2023},
    ],
    restated_expenses=[
        {
            "expenseid": 1,
            "cost": None,
            "ingestion_timestamp": MAY,
            "source_file": "again.csv",
        },
        *rows("expenseid cost", (2, "$10"), (3, "10"), (5, "2"), (None, "4")),
    ],
    expected=[
        (2024, 2, "changed", 1, 1, 0.0),
        (2024, 3, "changed", 2, 1, -10.0),
        (2024, 4, "removed", 1, 0, -7.0),
        (2024, 5, "added", 0, 1, 2.0),
        (2024, None, "changed", 1, 1, 4.0),
    ],
)
register_example(
    changes.dedupe_latest_load,
    bronze_expenses=rows(
        "expenseid category ingestion_timestamp",
        (1, "A", MARCH),
        (2, "a", MAY),
        (None, "A", MAY),
    ),
    late_expenses=rows(
        "expenseid category ingestion_timestamp",
        (1, "b", MAY),
        (1, "Z", MAY),
        (2, None, MAY),
        (None, "A", MAY),
    ),
    expected=[
        (
            key,
            category,
            TICKET,
            "10",
            "1",
            "2024-03-01",
            "approved",
            RAIL,
            "ExpenseReport_2024.csv",
            2024,
            MAY,
            copies,
        )
        for key, category, copies in [
            (1, "Z", 3),
            (2, None, 2),
            (None, "A", 1),
            (None, "A", 1),
        ]
    ],
)
register_example(
    changes.expense_version_history,
    expense_corrections=rows(
        "expenseid change_id changed_at change_type",
        *[
            (1, 2, MAY, "upsert"),
            (1, 9, MARCH, "upsert"),
            (1, 9, MARCH, "upsert"),
            (1, 8, MARCH, "upsert"),
        ],
        *[
            (1, 5, APRIL, "delete"),
            (1, 6, MAY, "DELETE"),
            (None, 7, MAY, "upsert"),
            (2, 1, MAY, "delete"),
        ],
    ),
    expected=[
        (1, *version, "Travel", "10", "1", RAIL)
        for version in [
            (1, 8, MARCH, MARCH, False),
            (2, 9, MARCH, APRIL, False),
            (3, 2, MAY, None, True),
        ]
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future for each query's result. Queries run concurrently since each uses few cores."""

    def run_query(query, data_dir):
        for table_name, row_overrides in EXAMPLES[query][1].items():
            schema, default_row = SCHEMAS_AND_DEFAULTS[table_name]
            table = pa.Table.from_pylist(
                [default_row | row for row in row_overrides], schema
            )
            pq.write_table(table, inputs.table_path(data_dir, table_name))
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            query: pool.submit(
                run_query, query, str(tmp_path_factory.mktemp("example"))
            )
            for query in EXAMPLES
        }


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(results, query):
    assert_same_rows(results[query].result(), EXAMPLES[query][0])
