"""Test the models against simple baselines on holdout years and against their defining equations."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest

from outlay.files import exists
from outlay.models.anomalies import score_anomalies
from outlay.models.categories import CategoryModel
from outlay.models.forecast import forecast_spend
from outlay.models.price_levels import price_levels
from outlay.models.segments import segment_vendors
from outlay.models.unit_costs import CostModel
from outlay.queries import models
from outlay.queries.inputs import SILVER, load, table_path
from outlay.scale.joins import hot_key_salts
from outlay.scale.scratch import materialize
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    override_spark_conf,
    make_silver_df,
    collect_tuples,
    values,
)

NULL = "<null>"


def query_silver(condition, data_dir):
    double_casts = "cost::DOUBLE AS cost, total_cost::DOUBLE AS total_cost"
    return run_sql(
        f"SELECT * REPLACE ({double_casts}) FROM silver_expenses WHERE {condition}",
        data_dir,
    )


def write_modified_latest_year(spark, data_dir, output_dir, column, value):
    silver_df = load(spark, data_dir, SILVER)
    override_expr = (
        f"CASE WHEN report_year >= 2025 THEN {value} ELSE {column} END AS {column}"
    )
    silver_df.selectExpr(*silver_df.drop(column).columns, override_expr).write.parquet(
        table_path(output_dir, SILVER)
    )
    return str(output_dir)


def get_most_common_label(labels):
    return labels.mode().min()


@pytest.mark.parametrize("tables", ["sample", "larger", "odd"])
def test_category_predictions(spark, data_dirs, tables):
    result = models.predict_expense_category(spark, data_dirs[tables]).toArrow()
    actual_inputs = result.drop_columns("predicted_category")
    expected_inputs = query_silver(
        "coalesce(category, '') = '' OR report_year >= 2025", data_dirs[tables]
    )
    assert_same_rows(actual_inputs, expected_inputs.select(actual_inputs.column_names))

    train_pdf = query_silver(
        "category <> '' AND report_year < 2025", data_dirs[tables]
    ).to_pandas()
    result_pdf = result.to_pandas()
    assert set(result_pdf.predicted_category) <= set(train_pdf.category)
    assert (
        result_pdf.groupby(["items", "vendor"], dropna=False)
        .predicted_category.nunique()
        .max()
        == 1
    )
    # The "odd" dataset is randomly generated, so it has no signal to learn.
    if tables != "odd":
        labelled_pdf = result_pdf[result_pdf.category.fillna("") != ""]
        baseline = labelled_pdf["items"].map(
            train_pdf.groupby("items").category.agg(get_most_common_label)
        )
        baseline = baseline.fillna(get_most_common_label(train_pdf.category))
        assert (labelled_pdf.predicted_category == labelled_pdf.category).sum() > (
            baseline == labelled_pdf.category
        ).sum()


@pytest.mark.parametrize("tables", ["sample", "larger", "odd"])
def test_unit_cost_predictions(spark, data_dirs, tables):
    result = models.predict_unit_cost(spark, data_dirs[tables]).toArrow()
    actual_inputs = result.drop_columns("predicted_cost")
    expected_inputs = query_silver(
        "cost IS NULL OR report_year >= 2025", data_dirs[tables]
    )
    assert_same_rows(actual_inputs, expected_inputs.select(actual_inputs.column_names))

    result_pdf = result.to_pandas()
    assert (
        np.isfinite(result_pdf.predicted_cost) & (result_pdf.predicted_cost > 0)
    ).all()
    if tables != "odd":
        train_pdf = query_silver(
            "cost > 0 AND report_year < 2025", data_dirs[tables]
        ).to_pandas()
        log_costs = np.log(train_pdf.cost)
        priced_pdf = result_pdf[result_pdf.cost > 0]
        baseline = priced_pdf.category.fillna(NULL).map(
            log_costs.groupby(train_pdf.category.fillna(NULL)).mean()
        )
        baseline_error = (
            (baseline.fillna(log_costs.mean()) - np.log(priced_pdf.cost)).abs().mean()
        )
        assert (
            np.log(priced_pdf.predicted_cost / priced_pdf.cost).abs().mean()
            <= 0.85 * baseline_error
        )


@pytest.mark.parametrize(
    ("query", "column", "value"),
    [
        (models.predict_expense_category, "category", "'Leaked'"),
        (models.predict_unit_cost, "cost", "777"),
    ],
)
def test_holdout_labels_do_not_leak_into_model(
    spark, data_dirs, tmp_path, query, column, value
):
    input_dirs = (
        data_dirs["sample"],
        write_modified_latest_year(spark, data_dirs["sample"], tmp_path, column, value),
    )
    assert_same_rows(
        *(query(spark, input_dir).drop(column) for input_dir in input_dirs)
    )


@pytest.mark.parametrize(
    "query",
    [
        models.predict_expense_category,
        models.predict_unit_cost,
        models.expense_anomaly_scores,
    ],
)
def test_model_too_large_to_broadcast_gives_same_results(spark, data_dirs, query):
    broadcast_result = collect_tuples(query(spark, data_dirs["odd"]))
    with override_spark_conf(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(query(spark, data_dirs["odd"]), broadcast_result)


def test_classifies_unseen_item_by_tokens_and_generic_item_by_vendor(spark):
    category_profiles = {"Fuel": ("diesel", "Pump"), "Meals": ("lunch", "Kettle")}
    train_rows = [
        {"category": category, "items": item, "vendor": vendor}
        for category, (specific_item, vendor) in category_profiles.items()
        for item in (specific_item, "service fee")
    ]
    model = CategoryModel.fit(make_silver_df(spark, *train_rows * 20, train_rows[0]))
    expected = {
        ("Team LUNCH", None): "Meals",
        ("service fee", "Kettle"): "Meals",
        ("unheard of", "Nobody"): "Fuel",
    }
    predictions_df = model.predict(
        make_silver_df(
            spark, *({"items": item, "vendor": vendor} for item, vendor in expected)
        )
    )
    assert {
        (row.items, row.vendor): row.predicted_category
        for row in predictions_df.collect()
    } == expected


def test_generic_item_cost_follows_category_and_price_trend(spark):
    prices = {"Fuel": 2, "Legal": 500}
    train_rows = [
        {
            "items": "fee",
            "category": category,
            "date": date(2020 + year_offset, 6, 1),
            "cost": price * Decimal("1.1") ** year_offset,
        }
        for category, price in prices.items()
        for year_offset in range(4)
    ]
    test_df = make_silver_df(
        spark,
        *(
            {"items": "fee", "category": category, "date": date(2024, 6, 1)}
            for category in prices
        ),
    )
    predictions_df = CostModel.fit(make_silver_df(spark, *train_rows * 25)).predict(
        test_df
    )
    expected = {category: price * 1.1**4 for category, price in prices.items()}
    assert dict(
        collect_tuples(predictions_df.select("category", "predicted_cost"))
    ) == pytest.approx(expected, rel=0.02)


def test_price_trend_is_damped_smoothly(spark):
    train_rows = [
        {
            "date": date(2019 + year_offset, 6, 1),
            "cost": 100 * Decimal("1.1") ** year_offset,
        }
        for year_offset in range(3)
    ]
    test_df = make_silver_df(
        spark, *({"date": date(year, 6, 1)} for year in range(2021, 2040))
    )
    predictions_df = (
        CostModel.fit(make_silver_df(spark, *train_rows * 25))
        .predict(test_df)
        .orderBy("date")
    )
    log_growth = np.diff(np.log(values(predictions_df, "predicted_cost")))
    assert (
        log_growth[0] == pytest.approx(np.log(1.1), rel=0.05)
        and (log_growth > 0).all()
        and (np.diff(log_growth) < 0).all()
    )


def test_models_fit_on_single_row(spark):
    train_df = make_silver_df(spark, {"items": None, "vendor": None, "date": None})
    test_df = make_silver_df(spark, {"category": None, "date": date(9999, 1, 1)})
    assert values(
        CategoryModel.fit(train_df).predict(test_df), "predicted_category"
    ) == ["Travel"]
    assert values(CostModel.fit(train_df).predict(test_df), "predicted_cost") == [
        pytest.approx(10)
    ]


def test_predictions_are_null_without_training_rows(spark):
    invalid_df = make_silver_df(spark, {"category": "", "cost": Decimal(-1)})
    assert values(
        CategoryModel.fit(invalid_df).predict(invalid_df), "predicted_category"
    ) == [None]
    assert values(CostModel.fit(invalid_df).predict(invalid_df), "predicted_cost") == [
        None
    ]


@pytest.mark.parametrize("tables", ["sample", "larger", "odd"])
def test_forecast(spark, data_dirs, tables):
    monthly_spend_sql = """
        SELECT category, strftime(date, '%Y-%m'), sum(total_cost)::DOUBLE FROM silver_expenses
        WHERE category IS NOT NULL AND total_cost IS NOT NULL AND year(date) = report_year GROUP BY ALL"""
    spend = {
        (category, month): amount
        for category, month, amount in collect_tuples(
            run_sql(monthly_spend_sql, data_dirs[tables])
        )
    }
    forecast = forecast_spend(load(spark, data_dirs[tables], SILVER), 2025)
    rows = collect_tuples(
        forecast.rows.selectExpr(
            "category", "month", "double(actual_spend)", "forecast_spend"
        )
    )

    months = [f"{year}-{month:02d}" for year in (2025, 2026) for month in range(1, 13)]
    train_categories = {category for category, month in spend if month < "2025"}
    actuals = [
        (*key, spend.get(key, 0.0) if key[1] < "2026" else None)
        for key in product(train_categories, months)
    ]
    assert_same_rows([row[:3] for row in rows], actuals)
    assert all(0 <= predicted < np.inf for *_, predicted in rows)
    backtest_rows = [row for row in rows if row[2] is not None]
    backtest_error = sum(
        abs(predicted - actual) for *_, actual, predicted in backtest_rows
    )
    naive_error = sum(
        abs(spend.get((category, "2024" + month[4:]), 0) - actual)
        for category, month, actual, _ in backtest_rows
    )
    assert (forecast.backtest_error, forecast.naive_error) == pytest.approx(
        (backtest_error, naive_error)
    )
    assert backtest_error < naive_error or tables == "odd"


def test_forecast_ignores_one_off_volume_spike(spark):
    baseline_rows = [
        {"report_year": year, "date": date(year, month, 9)}
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    forecast = forecast_spend(
        make_silver_df(spark, *baseline_rows * 10, *[baseline_rows[-1]] * 500),
        backtest_year=2025,
    )
    assert values(forecast.rows, "forecast_spend") == pytest.approx([100] * 24)


@pytest.mark.parametrize(("more_rows", "larger_amounts"), [(10, 1), (1, 10)])
def test_forecast_treats_recurring_peak_as_seasonality(
    spark, more_rows, larger_amounts
):
    def make_month_rows(year, month):
        row_multiplier, amount_multiplier = (
            (more_rows, larger_amounts) if month == 12 else (1, 1)
        )
        amount = Decimal(100 + 5 * (year - 2021)) * amount_multiplier
        return (
            [{"report_year": year, "date": date(year, month, 9), "total_cost": amount}]
            * 20
            * row_multiplier
        )

    rows = (
        row
        for year in range(2021, 2026)
        for month in range(1, 13)
        for row in make_month_rows(year, month)
    )
    forecast = forecast_spend(make_silver_df(spark, *rows), backtest_year=2025)
    assert forecast.backtest_error < forecast.naive_error == 2100
    assert values(forecast.rows.where("month = '2025-12'"), "forecast_spend") == [
        pytest.approx(24_000, rel=0.02)
    ]


def test_long_inactive_category_still_has_forecast(spark):
    old_expense = {"category": "Fax", "report_year": 2016, "date": date(2016, 3, 1)}
    forecast = forecast_spend(
        make_silver_df(spark, old_expense, {}), backtest_year=2025
    )
    assert min(values(forecast.rows, "forecast_spend")) > 0


def test_backtest_year_does_not_leak_into_its_forecast(spark, data_dirs, tmp_path):
    input_dirs = (
        data_dirs["sample"],
        write_modified_latest_year(
            spark, data_dirs["sample"], tmp_path, "total_cost", "1"
        ),
    )
    forecasts = (
        models.forecast_category_spend(spark, input_dir) for input_dir in input_dirs
    )
    assert_same_rows(
        *(df.where("month < '2026'").drop("actual_spend") for df in forecasts)
    )


@pytest.mark.parametrize("tables", ["sample", "larger", "odd"])
def test_vendor_segments(spark, data_dirs, tables):
    silver_pdf = query_silver(
        "vendor IS NOT NULL AND category IS NOT NULL AND total_cost > 0",
        data_dirs[tables],
    ).to_pandas()
    spend = silver_pdf.pivot_table(
        "total_cost", "vendor", "category", "sum", fill_value=0
    )
    result_pdf = (
        models.vendor_segments(spark, data_dirs[tables])
        .toArrow()
        .to_pandas()
        .set_index("vendor")
        .sort_index()
    )
    assert list(result_pdf.index) == list(spend.index)
    assert list(result_pdf.total_spend) == pytest.approx(list(spend.sum(axis=1)))
    assert set(result_pdf.segment) == set(range(8))

    profiles = spend.div(spend.sum(axis=1), axis=0)
    centroids = profiles.groupby(result_pdf.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(result_pdf)), result_pdf.segment]
    assert list(result_pdf.distance) == pytest.approx(
        list(assigned_distances), abs=1e-6
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_vendors_differing_only_in_rare_categories_get_separate_segments(spark):
    common_rows = [
        {"vendor": str(vendor), "category": f"common {n}"}
        for vendor in range(8)
        for n in range(256)
    ]
    rare_rows = [
        {"vendor": str(vendor), "category": f"own {vendor}", "total_cost": Decimal(70)}
        for vendor in range(8)
    ]
    assert sorted(
        values(
            segment_vendors(make_silver_df(spark, *common_rows, *rare_rows)).vendors,
            "segment",
        )
    ) == list(range(8))


def test_segmentation_raises_on_low_explained_variance(spark):
    unrelated_vendors_df = make_silver_df(
        spark,
        *({"vendor": str(number), "category": str(number)} for number in range(12)),
    )
    with pytest.raises(ArithmeticError, match="20%"):
        segment_vendors(unrelated_vendors_df, segment_count=2)


def test_centroids_and_distances_include_rare_categories(spark):
    spend = {"a": {"Fuel": 9, "Rare": 1}, "b": {"Fuel": 10}, "c": {"Meals": 10}}
    rows = [
        {"vendor": vendor, "category": category, "total_cost": Decimal(amount)}
        for vendor, category_spend in spend.items()
        for category, amount in category_spend.items()
    ]
    segmentation = segment_vendors(make_silver_df(spark, *rows), segment_count=2)
    assert_same_rows(
        segmentation.centres.drop("segment"),
        [(2, "Fuel", 0.95), (2, "Rare", 0.05), (1, "Meals", 1.0)],
    )
    distances = dict(collect_tuples(segmentation.vendors.select("vendor", "distance")))
    assert distances == pytest.approx(
        {"a": 0.005**0.5, "b": 0.005**0.5, "c": 0}, abs=1e-6
    )


@pytest.mark.parametrize("mixes", [[(1, 2), (3, 6)], [(1, 2), (3, 6), (5, 0), (0, 1)]])
def test_small_input_gets_one_segment_per_distinct_profile(spark, mixes):
    rows = [
        {
            "vendor": str(vendor),
            "category": category,
            "total_cost": Decimal(amount_tenths) / 10,
        }
        for vendor, category_spend in enumerate(mixes)
        for category, amount_tenths in zip("AB", category_spend)
    ]
    segmentation = segment_vendors(make_silver_df(spark, *rows))
    segments = dict(collect_tuples(segmentation.vendors.select("vendor", "segment")))
    assert segments["0"] == segments["1"]
    assert len(set(segments.values())) == len(mixes) - 1
    centroid_df = segmentation.centres.where(f"segment = {segments['0']}").drop(
        "segment"
    )
    assert_same_rows(centroid_df, [(2, "A", 1 / 3), (2, "B", 2 / 3)])


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_price_levels_satisfy_item_and_vendor_equations(spark, data_dirs, tables):
    silver_pdf = query_silver(
        "vendor IS NOT NULL AND items IS NOT NULL AND cost > 0", data_dirs[tables]
    ).to_pandas()
    pairs = (
        np.log(silver_pdf.cost)
        .groupby([silver_pdf.vendor, silver_pdf["items"]])
        .mean()
        .reset_index()
    )
    result_pdf = (
        models.vendor_price_levels(spark, data_dirs[tables]).toArrow().to_pandas()
    )
    vendors, items = (
        result_pdf[result_pdf.kind == kind].set_index("name").sort_index()
        for kind in ("vendor", "item")
    )

    residuals_by_item = (pairs.cost - pairs.vendor.map(vendors.effect)).groupby(
        pairs["items"]
    )
    residuals_by_vendor = (pairs.cost - pairs["items"].map(items.effect)).groupby(
        pairs.vendor
    )
    assert dict(items.pair_count) == dict(residuals_by_item.size())
    assert dict(vendors.pair_count) == dict(residuals_by_vendor.size())
    assert list(items.effect) == pytest.approx(
        list(residuals_by_item.mean()), abs=0.001
    )
    assert list(vendors.effect) == pytest.approx(
        list(residuals_by_vendor.sum() / (residuals_by_vendor.size() + 1)), abs=0.001
    )


def test_price_level_iterations_do_not_rescan_or_reshuffle_pairs_or_leak_files(
    spark, monkeypatch
):
    rng, scans, iterations = random.Random(5), [], []
    rows = [
        {
            "vendor": rng.choice("aaabcde"),
            "items": rng.choice("uvwxyzzz"),
            "cost": Decimal(rng.randint(1, 99)),
        }
        for _ in range(25)
    ]
    broadcast_result = collect_tuples(price_levels(make_silver_df(spark, *rows)))

    def materialize_and_record(df, **metrics):
        materialized = materialize(df, **metrics)
        if "curvature" in metrics:
            iterations.append(
                (len(scans), get_physical_plan(df), materialized.rows.inputFiles()[0])
            )
        return materialized

    monkeypatch.setattr(
        "outlay.models.price_levels.materialize", materialize_and_record
    )
    monkeypatch.setattr(
        "outlay.scale.joins.hot_key_salts",
        lambda *args: scans.append(1) or hot_key_salts(*args),
    )
    with override_spark_conf(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(price_levels(make_silver_df(spark, *rows)), broadcast_result)
    scan_counts, plans, files = zip(*iterations)
    assert len(iterations) > 2 and len(set(scan_counts)) == 1
    assert all(
        len(re.findall(r"_salt.*ENSURE_REQUIREMENTS", plan)) == 2 for plan in plans
    )
    assert [exists(spark, file) for file in files] == [False] * (
        len(iterations) - 1
    ) + [True]


def test_price_levels_raises_when_not_converged(spark, data_dirs):
    with pytest.raises(ArithmeticError):
        price_levels(load(spark, data_dirs["sample"], SILVER), max_steps=1)


def test_injected_anomalies_rank_highest_with_expected_signal(spark):
    rng = random.Random(7)
    category_profiles = {
        "Travel": ("ticket", "Northline", 80),
        "Meals": ("lunch", "Kettle", 12),
        "Fuel": ("diesel", "Pump", 50),
    }

    def make_normal_row(category):
        item, vendor, price = category_profiles[category]
        return {
            "expenseid": 0,
            "category": category,
            "items": item,
            "vendor": vendor,
            "cost": Decimal(round(price * rng.uniform(85, 115))) / 100,
            "quantity": rng.randint(1, 3),
            "ingestion_timestamp": datetime(2024, 3, 3) + timedelta(rng.randint(0, 9)),
        }

    anomaly_overrides = {
        "price": {"cost": Decimal(8000)},
        "quantity": {"quantity": 500},
        "timing": {"date": date(1970, 1, 1)},
        "vendor": {"vendor": "Kettle"},
        "item": {"items": "diesel", "cost": Decimal(50)},
    }
    rows = [
        make_normal_row(category) for category in category_profiles for _ in range(300)
    ]
    rows += [
        make_normal_row("Travel") | override | {"expenseid": expenseid}
        for expenseid, override in enumerate(anomaly_overrides.values(), 1)
    ]
    rows += [
        make_normal_row("Travel")
        | {"items": "new kind of ticket", "vendor": "New Rail"}
    ]
    top_anomalies = (
        score_anomalies(make_silver_df(spark, *rows))
        .toArrow()
        .to_pandas()
        .nlargest(len(anomaly_overrides), "anomaly_score")
    )
    assert dict(zip(top_anomalies.expenseid, top_anomalies.main_signal)) == dict(
        enumerate(anomaly_overrides, 1)
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_every_row_gets_finite_anomaly_score(spark, data_dirs, tables):
    result = models.expense_anomaly_scores(spark, data_dirs[tables]).toArrow()
    silver = query_silver("true", data_dirs[tables])
    shared_columns = [
        name for name in result.column_names if name in silver.column_names
    ]
    assert_same_rows(result.select(shared_columns), silver.select(shared_columns))
    result_pdf = result.to_pandas()
    assert (
        np.isfinite(result_pdf.anomaly_score)
        & (result_pdf.anomaly_score >= 0)
        & pd.notna(result_pdf.main_signal)
    ).all()


@pytest.mark.parametrize(
    "query",
    [
        models.predict_expense_category,
        models.predict_unit_cost,
        models.forecast_category_spend,
        models.vendor_segments,
        models.vendor_price_levels,
        models.expense_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).collect() == []
