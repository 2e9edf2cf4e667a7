from datetime import date

import pytest

from outlay.cli import main
from outlay.plans import gold
from tests.helpers import (
    bronze_rows,
    make_corrections_df,
    list_files_by_year,
    clear_catalog,
    collect_tuples,
    values,
    write_report,
)


@pytest.fixture
def outlay(lake):
    config = lake.config
    options = [
        *(
            "--bronze-schema",
            config.bronze_schema,
            "--silver-schema",
            config.silver_schema,
        ),
        *("--gold-schema", config.gold_schema, "--location", config.location),
    ]
    return lambda *args: main([*map(str, args), *options], lake.spark)


@pytest.fixture
def reports(tmp_path):
    write_report(
        tmp_path,
        "raw/ExpenseReport_2024.csv",
        "1,travel,ticket,$5,2,01/05/2024,,Northline",
    )
    write_report(tmp_path, "raw/ExpenseReport_undated.csv", "2,meals,tea,1,1,,,Kettle")
    return tmp_path / "raw"


def read_yearly_spend(lake):
    return dict(collect_tuples(gold.gold_table(lake, gold.BY_YEAR).read()))


def test_run_and_export(outlay, lake, reports, tmp_path, capsys):
    assert outlay("run", reports, "--date-format", "MM/dd/yyyy") == 0
    assert "Travel" in capsys.readouterr().out
    assert set(values(lake.silver().read(), "date")) == {date(2024, 1, 5), None}
    assert outlay("export", tmp_path / "out") == 0
    assert len(list(tmp_path.glob("out/report_year=*"))) == 2


def test_layer_commands_report_failures_in_exit_code(outlay, lake, reports):
    assert outlay("bronze", reports) == 0
    assert outlay("silver", "--strict") == 1
    assert lake.silver().count_by_year() == {None: 1}
    assert outlay("gold", "--years", "undated") == 0
    assert outlay("reconcile") == 1


def test_check_fails_on_malformed_line(outlay, reports, capsys):
    assert outlay("check", reports) == 0
    write_report(reports, "ExpenseReport_2025.csv", "3,cut short")
    assert outlay("check", reports) == 1
    assert "too_few_fields" in capsys.readouterr().out


def test_watched_reports_can_be_cleaned_in_batch(outlay, lake, reports):
    assert [outlay("watch", reports), outlay("watch", reports), outlay("silver")] == [
        0,
        0,
        0,
    ]
    assert lake.silver().count_by_year() == {2024: 1, None: 1}


def test_backfill_resumes_in_new_session(outlay, lake, reports, capsys):
    assert outlay("backfill", reports, "--name", "history", "--max-steps", 1) == 0
    assert "steps remain" in capsys.readouterr().out
    clear_catalog(lake)
    assert outlay("backfill", reports, "--name", "history") == 0
    assert "finished" in capsys.readouterr().out
    assert read_yearly_spend(lake) == {2024: 10, None: 1}


def test_restatements_late_reports_and_corrections_propagate_to_gold(
    spark, outlay, lake, reports, tmp_path
):
    assert outlay("restate", reports) == 0
    late_report = write_report(
        tmp_path, "late/ExpenseReport_2024.csv", "3,fuel,diesel,$4,1,,,Pump"
    )
    assert outlay("append", late_report.parent) == 0
    assert read_yearly_spend(lake) == {2024: 14, None: 1}

    make_corrections_df(spark, {"expenseid": 3, "cost": "$40"}).write.parquet(
        str(tmp_path / "feed")
    )
    assert outlay("correct", tmp_path / "feed") == 0
    assert read_yearly_spend(lake) == {2024: 50, None: 1}


def test_load_overwrites_given_year_and_preserves_source_columns(
    spark, outlay, lake, reports, tmp_path
):
    assert outlay("restate", reports) == 0
    files_before = [
        list_files_by_year(table)[None] for table in (lake.bronze(), lake.silver())
    ]
    first_report = write_report(
        tmp_path,
        "expenses_q1.csv",
        "7,$4,2,Apollo",
        header="ExpenseID,Cost,Quantity,Project",
    )
    second_report = write_report(
        tmp_path, "export 1999.txt", "8,fuel,diesel,$3,1,,,Pump"
    )
    assert [
        outlay("load", first_report, second_report, "--year", 2024) for _ in range(2)
    ] == [0, 0]
    assert read_yearly_spend(lake) == {2024: 11, None: 1}
    assert [
        list_files_by_year(table)[None] for table in (lake.bronze(), lake.silver())
    ] == files_before

    clear_catalog(lake)
    make_corrections_df(spark, {"expenseid": 8, "cost": "$40"}).write.parquet(
        str(tmp_path / "feed")
    )
    assert [
        outlay("correct", tmp_path / "feed"),
        outlay("append", reports),
        outlay("repair", "bronze"),
    ] == [0, 0, 0]
    assert read_yearly_spend(lake) == {2024: 58, None: 2}
    (source_fields,) = values(
        lake.bronze().read([2024]).filter("source_file = 'expenses_q1.csv'"),
        "delivered",
    )
    assert source_fields == [
        ("ExpenseID", "7"),
        ("Cost", "$4"),
        ("Quantity", "2"),
        ("Project", "Apollo"),
    ]


def test_maintenance_commands_work_on_streaming_sink_table(
    spark, outlay, lake, tmp_path, caplog
):
    bronze_rows(spark, {}, {"expenseid": 2}).repartition(2).write.parquet(
        str(tmp_path / "inbox")
    )
    for command in (
        ["stream", "clean", tmp_path / "inbox"],
        ["compact", "silver"],
        ["views", "silver"],
    ):
        assert outlay(*command) == 0
    assert len(lake.silver().read().inputFiles()) == 1

    assert outlay("verify", "silver", "expenses_2024", "--rows", 1) == 0
    assert "`expenses_2024` holds 2 rows" in caplog.text
    assert caplog.text.count("sample:") == 1


def test_help_lists_analyses(capsys):
    with pytest.raises(SystemExit):
        main(["analyse", "--help"])
    assert "vendor_pareto" in capsys.readouterr().out
