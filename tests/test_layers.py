from datetime import datetime

import pytest

from outlay import Lake
from outlay.operators import summaries
from outlay.operators.cleaning import clean_expenses
from outlay.plans import bronze, gold, layers, silver, star
from outlay.plans.resume import ResumableRun
from outlay.sources import tables as stored_tables
from tests.helpers import (
    assert_same_rows,
    bronze_rows,
    make_corrections_df,
    list_files_by_year,
    fail_on_nth_call,
    collect_tuples,
    values,
    write_report,
)


@pytest.fixture
def rows(spark):
    return bronze_rows(
        spark,
        {"expenseid": 1, "report_year": 2023, "date": "2024-03-01"},
        {"expenseid": 2, "category": "meals", "cost": "$7"},
        {"expenseid": 2, "category": "meals", "cost": "$7"},
        {"expenseid": None, "cost": "TBD"},
        {"expenseid": 3, "report_year": None, "category": None},
    )


def test_pipeline_can_be_rerun_in_full_or_for_one_year(spark, tmp_path):
    write_report(
        tmp_path,
        "ExpenseReport_2024.csv",
        "1,travel,ticket,$5,2,2024-12-01,,A",
        "2,meals,tea,TBD,1,,,B",
    )
    write_report(tmp_path, "ExpenseReport_2025.csv", "3,fuel,diesel,$4,1,2024-12-30,,C")
    lake = Lake.scratch(spark, input_folder=str(tmp_path))
    first_counts, second_counts = (
        {result.table: result.row_count for result in layers.run_layers(lake)}
        for _ in range(2)
    )
    assert first_counts == second_counts
    assert len(first_counts) == 11
    expense_tables = (lake.bronze(), lake.silver(), lake.silver(silver.REJECTS_TABLE))
    assert [first_counts[table.full_name] for table in expense_tables] == [3, 3, 1]

    partitioned_tables = [
        lake.bronze(),
        lake.silver(),
        *(
            gold.gold_table(lake, name)
            for name in (gold.BY_VENDOR, gold.YEARLY_SUMMARY)
        ),
    ]
    files_before = [list_files_by_year(table)[2024] for table in partitioned_tables]
    write_report(tmp_path, "ExpenseReport_2025.csv", "3,rent,desk,$90,1,2024-12-30,,C")
    layers.run_layers(lake, years=[2025])

    assert [
        list_files_by_year(table)[2024] for table in partitioned_tables
    ] == files_before
    assert sorted(collect_tuples(gold.gold_table(lake, gold.TOP_CATEGORY).read())) == [
        (2024, "Travel", 10),
        (2025, "Rent", 90),
    ]
    assert set(collect_tuples(gold.gold_table(lake, gold.BY_MONTH).read())) == {
        ("2024-12", 100),
        (None, None),
    }
    assert values(layers.reconcile(lake), "balanced") == [True, True]


def test_reload_overwrites_only_restated_years(spark, lake, rows):
    layers.reload_years(lake, rows, gold.publish_category_loads)
    tables = [lake.bronze(), lake.silver(), gold.gold_table(lake, gold.CATEGORY_LOADS)]
    files_before = [list_files_by_year(table)[2023] for table in tables]
    restated_df = bronze_rows(
        spark,
        *({"category": "rent", "report_year": year} for year in (2024, None, 2026))
    )
    for _ in range(2):
        assert layers.reload_years(lake, restated_df, gold.publish_category_loads) == [
            2024,
            2026,
            None,
        ]

    assert [list_files_by_year(table)[2023] for table in tables] == files_before
    assert_same_rows(
        tables[2].read().select("report_year", "category", "row_count"),
        [(2023, "Travel", 1), (2024, "Rent", 1), (2026, "Rent", 1), (None, "Rent", 1)],
    )


def test_reloading_corrected_year_clears_its_rejects(spark, lake, rows):
    lake.bronze().store(rows)
    rejects = silver.write_rejects(lake)
    assert rejects.count() == 1
    layers.reload_years(lake, bronze_rows(spark, {}), gold.publish_category_loads)
    assert rejects.count() == 0


def test_reconciliation_detects_missing_rows_and_stale_gold(spark, lake, rows):
    layers.reload_years(lake, rows, gold.publish_breakdowns)
    lake.bronze().append(bronze_rows(spark, {"report_year": None}))
    lake.silver().store(
        clean_expenses(bronze_rows(spark, {"report_year": 2023, "cost": "11"})),
        years=[2023],
    )
    balanced_by_year = dict(
        collect_tuples(layers.reconcile(lake).select("report_year", "balanced"))
    )
    assert balanced_by_year == {2023: False, 2024: True, None: False}

    layers.refresh_years(lake, [2023, None], gold.publish_breakdowns)
    assert all(values(layers.reconcile(lake), "balanced"))


def test_appended_rows_propagate_to_gold_without_rewriting_other_years(
    spark, lake, rows
):
    layers.reload_years(lake, rows, gold.publish_category_loads)
    files_before = list_files_by_year(lake.silver())[2024]
    assert layers.append_rows(
        lake, bronze_rows(spark, {"report_year": 2023}), gold.publish_category_loads
    ) == [2023]
    assert values(
        gold.gold_table(lake, gold.CATEGORY_LOADS).read([2023]), "total_spend"
    ) == [20]
    assert list_files_by_year(lake.silver())[2024] == files_before


def test_year_emptied_by_correction_is_dropped_from_all_layers(spark, lake, rows):
    layers.reload_years(lake, rows, gold.publish_category_loads)
    corrections_df = make_corrections_df(spark, {"expenseid": 1, "report_year": 2025})
    assert layers.apply_corrections(
        lake, corrections_df, gold.publish_category_loads
    ) == [2023, 2025]
    assert set(
        values(layers.compute_layer_totals(lake, gold.CATEGORY_LOADS), "report_year")
    ) == {2024, 2025, None}


def test_strict_mode_skips_years_that_fail_validation(lake, rows):
    lake.bronze().store(rows)
    validation_df = silver.build_silver_strict(lake)
    assert dict(collect_tuples(validation_df.select("report_year", "published"))) == {
        2023: True,
        2024: False,
        None: True,
    }
    assert lake.silver().count_by_year() == {2023: 1, None: 1}


def make_backfill_run(lake, publish=gold.publish_category_loads):
    return ResumableRun(lake, "backfill", publish)


def assert_finished(lake):
    assert set(
        collect_tuples(layers.compute_layer_totals(lake, gold.CATEGORY_LOADS))
    ) == {
        *(
            ("bronze", year, count, None)
            for year, count in [(2023, 1), (2024, 3), (None, 1)]
        ),
        *(
            ("silver", *totals)
            for totals in [(2023, 1, 10), (2024, 3, 14), (None, 1, 10)]
        ),
        *(
            ("gold", *totals)
            for totals in [(2023, 1, 10), (2024, 2, 14), (None, 1, 10)]
        ),
    }


@pytest.mark.parametrize("steps", [0, 1, 3, 4])
def test_interrupted_run_resumes_without_rewriting_files(lake, rows, steps):
    tables = [lake.bronze(), lake.silver(), gold.gold_table(lake, gold.CATEGORY_LOADS)]

    def list_data_files():
        return {
            path
            for table in tables
            if table.exists()
            for year_files in list_files_by_year(table).values()
            for path in year_files
        }

    assert not make_backfill_run(lake).advance(rows, max_steps=steps)
    files_before = list_data_files()
    assert files_before
    assert make_backfill_run(lake).advance()
    assert files_before < list_data_files()
    assert_finished(lake)


def test_resume_rewrites_partial_year_and_next_restart_is_noop(lake, rows):
    make_backfill_run(lake).advance(rows, max_steps=1)
    lake.silver().append(clean_expenses(rows.filter("expenseid = 2")))
    assert make_backfill_run(lake).advance()
    assert_finished(lake)

    state_before = (
        list_files_by_year(lake.silver()),
        make_backfill_run(lake).finished_years(),
    )
    assert make_backfill_run(lake, publish=None).advance(rows)
    assert (
        list_files_by_year(lake.silver()),
        make_backfill_run(lake).finished_years(),
    ) == state_before


def test_resume_retries_step_that_failed_after_writing(lake, rows):
    def publish_then_fail(*args):
        gold.publish_category_loads(*args)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        make_backfill_run(lake, publish_then_fail).advance(rows)
    assert "gold" not in make_backfill_run(lake).finished_years()
    assert make_backfill_run(lake).advance()
    assert_finished(lake)


def test_run_requires_input_until_bronze_is_complete(lake, rows):
    lake.bronze().store(rows.limit(1))
    with pytest.raises(ValueError, match="needs its input"):
        make_backfill_run(lake).advance()


def test_merge_batch_is_idempotent_and_preserves_other_years(spark, lake, rows):
    late_df = bronze_rows(
        spark,
        {"category": "meals", "cost": "0.01"},
        {"report_year": None, "category": None},
        {"category": "new"},
    )
    table = gold.merge_batch(lake, rows, "first")
    files_before = list_files_by_year(table)[2023]
    # The first attempt commits one year and then fails.
    with fail_on_nth_call(stored_tables, "move", 2):
        gold.merge_batch(lake, late_df, "late", is_late=True)
    for _ in range(2):
        gold.merge_batch(lake, late_df, "late", is_late=True)
    gold.merge_batch(lake, rows, "first")

    expected_df = summaries.aggregate_category_spend(
        clean_expenses(rows.union(late_df))
    )
    assert_same_rows(table.read().select(*expected_df.columns), expected_df)
    assert sum(values(table.read(), "late_rows")) == 3
    assert list_files_by_year(table)[2023] == files_before


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_merge_corrections_is_idempotent_and_rewrites_only_affected_years(
    spark, lake, rows, id_type
):
    table = lake.bronze().store(
        rows.withColumn("expenseid", rows["expenseid"].cast(id_type))
    )
    files_before = list_files_by_year(table)[2023]
    corrections_df = make_corrections_df(
        spark,
        {
            "change_id": 1,
            "expenseid": 2,
            "report_year": 2025,
            "cost": "8",
            "changed_at": datetime(2026, 4, 1),
        },
        {"change_id": 2, "expenseid": 2, "change_type": "delete"},
        {"change_id": 3, "expenseid": 3},
        {"change_id": 4, "expenseid": 3, "change_type": "delete"},
        {"change_id": 5, "expenseid": 1, "change_type": "DELETE"},
        {"change_id": 6, "expenseid": None, "change_type": "delete"},
    )
    assert [
        bronze.merge_corrections(lake, corrections_df).row_count for _ in range(2)
    ] == [3, 3]
    assert_same_rows(
        table.read().selectExpr("int(expenseid)", "report_year", "cost"),
        [(1, 2023, "10"), (None, 2024, "TBD"), (2, 2025, "8")],
    )
    assert list_files_by_year(table)[2023] == files_before


def test_star_schema_load_is_idempotent_and_preserves_existing_keys_and_files(
    spark, lake, rows
):
    fact_table = star.add_load(lake, clean_expenses(rows), load_no=1)
    existing_members = set(collect_tuples(star.read_dimension_members(lake)))
    files_before = set(fact_table.read().inputFiles())
    late_df = clean_expenses(
        bronze_rows(spark, {"vendor": "Aardvark Air"}, {"vendor": None})
    )
    with fail_on_nth_call(stored_tables.Table, "replace_partitions", 1):
        star.add_load(lake, late_df, load_no=2)
    first_result, second_result = (
        collect_tuples(star.add_load(lake, late_df, load_no=2).read()) for _ in range(2)
    )

    assert_same_rows(first_result, second_result)
    assert len(first_result) == 7 and files_before < set(fact_table.read().inputFiles())
    new_members = [
        ("vendor", None, len(existing_members) + 1, 2),
        ("vendor", "Aardvark Air", len(existing_members) + 2, 2),
    ]
    assert_same_rows(
        star.read_dimension_members(lake), [*existing_members, *new_members]
    )
