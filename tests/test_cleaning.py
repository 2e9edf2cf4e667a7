import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, to_date

from outlay.columns import SILVER_COLUMNS
from outlay.config import CleaningRules
from outlay.functions.money import divide_to_cents
from outlay.operators.cleaning import (
    clean_and_union,
    clean_expenses,
    get_rejected_rows,
    with_numeric_ids,
)
from tests.helpers import (
    bronze_rows,
    override_spark_conf,
    make_df_from_columns,
    collect_tuples,
    values,
)

# The malformed values are synthetic.
CLEANING_CASES = {
    ("cost", "cost"): {
        "$1,234.50": Decimal("1234.5"),
        " -$9.10 ": Decimal("-9.1"),
        "20": 20,
        "-0.00005": Decimal("-0.0001"),
        "999999999999.99995": 10**12,
        **dict.fromkeys(
            ["1000000000000", "(5.00)", "$", "", "NaN", "1e3", "5\n", "1 000", None]
        ),
    },
    ("quanitity", "quantity"): {
        "+2": 2,
        " 3 ": 3,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "1.5", "1.0", "two", "\t1", "", None]),
    },
    ("date", "date"): {
        " 2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-1-5",
                "2024",
                "2024-01-05 10:00",
                "01/05/2024",
                "",
                None,
            ]
        ),
    },
    ("category", "category"): {
        "  office SUPPLIES ": "Office Supplies",
        "off-SITE  events": "Off-site  Events",
        "\ttravel": "\ttravel",
        "ÉTUDES": "Études",
        "  ": "",
        None: None,
    },
    ("remarks", "remarks"): {None: "N/A", "": "", "  ": "  ", "null": "null"},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("raw", "cleaned"), CLEANING_CASES)
def test_values_are_parsed_or_set_to_null(spark, raw, cleaned, ansi):
    cases = CLEANING_CASES[raw, cleaned]
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        silver_df = clean_expenses(bronze_rows(spark, *({raw: text} for text in cases)))
        assert dict(zip(cases, values(silver_df, cleaned))) == cases


def parse_cost_reference(text):
    numeric_text = text.replace("$", "").replace(",", "").strip(" ")
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", numeric_text)
        or abs(Decimal(numeric_text)) >= 10**12
    ):
        return None
    return Decimal(numeric_text).quantize(Decimal("0.0001"), ROUND_HALF_UP)


@given(
    st.lists(
        st.tuples(
            st.text("0014599.,$- ", max_size=16), st.integers(-(2**31), 2**31 - 1)
        ),
        min_size=60,
    )
)
@examples(max_examples=8, deadline=None, database=None, derandomize=True)
def test_cost_and_line_total_match_decimal_arithmetic(spark, lines):
    bronze_df = bronze_rows(
        spark, *({"cost": text, "quanitity": str(quantity)} for text, quantity in lines)
    )
    parsed_lines = [(parse_cost_reference(text), quantity) for text, quantity in lines]
    assert collect_tuples(clean_expenses(bronze_df).select("cost", "total_cost")) == [
        (
            cost,
            (
                None
                if cost is None
                else (cost * quantity).quantize(Decimal("0.01"), ROUND_HALF_UP)
            ),
        )
        for cost, quantity in parsed_lines
    ]


def test_divide_to_cents_avoids_double_rounding(spark):
    cases = [
        ("1004999.9999", 10**6),
        ("1005000", 10**6),
        ("-1005000", 10**6),
        ("-0.0049", 1),
        ("2", 3),
        ("0", 7),
    ]
    df = make_df_from_columns(
        spark,
        amount=pa.array(
            [Decimal(amount) for amount, _ in cases] + [None], pa.decimal128(38, 4)
        ),
        lines=[count for _, count in cases] + [0],
    )
    exact_cents = [Fraction(amount) * 100 / count for amount, count in cases]
    expected = [
        Decimal(int(cents + Fraction(1 if cents > 0 else -1, 2))) / 100
        for cents in exact_cents
    ]
    assert values(df, divide_to_cents(col("amount"), col("lines"))) == [*expected, None]


def test_cleaning_ignores_column_case_and_order(spark):
    bronze_df = bronze_rows(spark, {})
    uppercase_df = bronze_df.select(
        *(col(name).alias(name.upper()) for name in reversed(bronze_df.columns))
    )
    assert clean_expenses(uppercase_df).columns == list(SILVER_COLUMNS)
    assert clean_expenses(uppercase_df).collect() == clean_expenses(bronze_df).collect()


def test_quantity_falls_back_to_correctly_spelled_column(spark):
    bronze_df = bronze_rows(
        spark, {"quanitity": "2"}, {"quanitity": None}, {"quanitity": "two"}
    )
    bronze_df = bronze_df.withColumn("Quantity", lit(5))
    assert values(clean_expenses(bronze_df), "quantity") == [2, 5, None]
    assert values(clean_expenses(bronze_df.drop("quanitity")), "quantity") == [5, 5, 5]


def test_missing_column_raises_error(spark):
    with pytest.raises(ValueError, match="quantity"):
        clean_expenses(bronze_rows(spark, {}).drop("quanitity"))
    with pytest.raises(AnalysisException, match="vendor"):
        clean_expenses(bronze_rows(spark, {}).drop("vendor"))


def test_rules_add_date_formats_and_treat_blank_remarks_as_missing(spark):
    rules = CleaningRules(
        ("dd/MM/yyyy", "MM/dd/yyyy"), missing_remark="-", blank_remarks_are_missing=True
    )
    bronze_df = bronze_rows(
        spark,
        {"date": "01/05/2024", "remarks": " "},
        {"date": "01/13/2024"},
        {"date": "01/05/+02024"},
    )
    assert collect_tuples(
        clean_expenses(bronze_df, rules).select("date", "remarks")
    ) == [
        (date(2024, 5, 1), "-"),
        (date(2024, 1, 13), "approved"),
        (None, "approved"),
    ]
    assert values(get_rejected_rows(bronze_df, rules), "date") == ["01/05/+02024"]


def test_only_non_null_invalid_values_are_rejected(spark):
    bronze_df = bronze_rows(
        spark,
        {},
        dict.fromkeys(["cost", "quanitity", "date"]),
        {"cost": "$", "quanitity": " ", "date": "soon"},
    )
    assert values(get_rejected_rows(bronze_df), "reason") == [
        "bad_cost,bad_quantity,bad_date"
    ]


def test_cleaning_is_consistent_across_input_types(spark):
    string_df = bronze_rows(
        spark, {"cost": "3.455", "quanitity": "3"}, {"quanitity": "1.5"}
    )
    typed_df = string_df.withColumns(
        {name: col(name).cast("double") for name in ("cost", "quanitity")}
    )
    unioned_rows = clean_and_union(
        [string_df, typed_df.withColumn("date", to_date("date"))]
    ).collect()
    assert unioned_rows[:2] == unioned_rows[2:]
    assert [row["total_cost"] for row in unioned_rows[:2]] == [Decimal("10.37"), None]


def test_union_supports_mixed_string_and_numeric_ids(spark):
    numeric_df = bronze_rows(spark, {"expenseid": 7})
    unioned_df = clean_and_union(
        [numeric_df, numeric_df.withColumn("expenseid", lit("E-8"))]
    )
    assert values(unioned_df, "expenseid") == ["7", "E-8"]
    assert values(with_numeric_ids(unioned_df), "expenseid") == [7, None]
