from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from outlay import Lake
from outlay.plans.maintenance import compact, publish_year_views
from outlay.sources import tables
from outlay.sources.exports import export_by_year, read_export
from outlay.sources.tables import SchemaMismatchError, Table, IncompleteWriteError
from tests.helpers import (
    assert_same_rows,
    bronze_rows,
    list_files_by_year,
    clear_catalog,
    fail_on_nth_call,
    override_spark_conf,
    make_silver_df,
    collect_tuples,
    values,
)


@pytest.fixture
def rows(spark):
    return bronze_rows(
        spark, *({"report_year": year} for year in (2023, 2024, 2024, None))
    )


@pytest.fixture
def table(lake, rows):
    return lake.bronze().store(rows)


def test_overwrite_replaces_rows_and_schema(spark, table, rows):
    new_schema_df = rows.filter("report_year = 2023").select(
        lit(1.5).alias("cost"), "report_year"
    )
    with override_spark_conf(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert [table.overwrite(new_schema_df), table.overwrite(new_schema_df)] == [
            1,
            1,
        ]
    assert_same_rows(table.read(), [(1.5, 2023)])


def test_overwrite_with_same_schema_removes_stale_partitions(table, rows):
    assert table.overwrite(rows.filter("report_year = 2024")) == 2
    assert table.count_by_year() == {2024: 2}
    assert [table.overwrite(rows.limit(0)), table.count()] == [0, 0]


@pytest.mark.parametrize(
    "partition_by", [("report_year",), ()], ids=["partitioned", "whole"]
)
@pytest.mark.parametrize("column", ["cost", "new_column"])
def test_failed_overwrite_preserves_existing_rows(
    spark, lake, rows, partition_by, column
):
    table = lake.bronze(partition_by=partition_by).store(rows)
    original_dtypes = table.read().dtypes
    failing_expr = when(
        col("report_year").isNull(), raise_error("disk full")
    ).otherwise("1")
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(rows.repartition(3).withColumn(column, failing_expr))
    assert_same_rows(table.read().select(*rows.columns), rows)

    clear_catalog(lake)
    Lake.open(spark, lake.config)
    assert table.read().dtypes == original_dtypes
    assert_same_rows(table.read().select(*rows.columns), rows)
    assert (
        values(table.store(rows.withColumn(column, lit("1"))).read(), column)
        == ["1"] * 4
    )


def test_repair_completes_overwrite_interrupted_between_drop_and_rename(
    spark, lake, table, rows
):
    with fail_on_nth_call(Table, "_rename_to", 2):
        table.overwrite(table.read().drop("vendor").filter("report_year = 2024"))
    clear_catalog(lake)
    Lake.open(spark, lake.config)
    with pytest.raises(IncompleteWriteError):
        table.read()
    assert (
        table.repair().count_by_year() == {2024: 2}
        and "vendor" not in table.read().columns
    )


@pytest.mark.parametrize("is_new_session", [False, True])
def test_upsert_interrupted_during_partition_swap_loses_no_rows(
    spark, lake, table, rows, is_new_session
):
    with fail_on_nth_call(tables, "move", 2):
        table.upsert(
            rows, lambda existing_df, changes: existing_df.unionByName(changes.rows)
        )
    assert spark.table(table.full_name).count() < 4
    if is_new_session:
        clear_catalog(lake)
        Lake.open(spark, lake.config)
    with pytest.raises(IncompleteWriteError):
        table.read()
    table.insert(rows)
    assert_same_rows(table.read().select(*rows.columns), collect_tuples(rows) * 3)


def test_append_matches_columns_by_name(table, rows):
    assert table.append(rows.select(*reversed(rows.columns))) == 8
    assert_same_rows(table.read().select(*rows.columns), rows.union(rows))


def test_append_rejects_schema_mismatch_without_modifying_table(table, rows):
    files_before = list_files_by_year(table)
    with pytest.raises(SchemaMismatchError, match="lack the columns .'vendor'"):
        table.append(rows.drop("vendor"))
    with pytest.raises(SchemaMismatchError, match="unknown columns .'unit'"):
        table.append(rows.withColumn("unit", lit(1)))
    assert list_files_by_year(table) == files_before


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_partition_overwrite_does_not_rewrite_other_years(spark, rows, table_format):
    table = Lake.scratch(spark, table_format=table_format).bronze().store(rows)
    files_before = list_files_by_year(table)
    table.store(
        bronze_rows(spark, {"expenseid": 9}, {"report_year": 2023, "expenseid": 9}),
        years=[2024],
    )
    files_after = list_files_by_year(table)

    assert values(table.read([2024]), "expenseid") == [9]
    assert (files_after[2023], files_after[None]) == (
        files_before[2023],
        files_before[None],
    )
    assert all(path.endswith(table_format) for path in files_after[2024])


def test_partition_overwrite_clears_selected_years_with_no_input_rows(table, rows):
    table.store(rows.filter("report_year = 2023"), years=[2023, None, 1999])
    assert table.count_by_year() == {2023: 1, 2024: 2}


def test_partition_overwrite_rejects_unpartitioned_table(lake, rows):
    lake.bronze(partition_by=()).overwrite(rows)
    with pytest.raises(SchemaMismatchError, match="partitioned by"):
        lake.bronze().store(rows, years=[2024])
    assert lake.bronze().count() == 4


def test_lake_without_location_uses_catalog_managed_storage(spark, lake, rows):
    table = Lake(spark, replace(lake.config, location=None)).bronze().store(rows)
    table.store(rows.filter("report_year = 2023"), years=[2023, None])
    assert table.count_by_year() == {2023: 1, 2024: 2}
    assert table.overwrite(rows.limit(1)) == 1


@pytest.mark.parametrize("kept", [[2024, None], [None], []])
def test_reopening_lake_restores_table_schema_and_rows(spark, lake, table, rows, kept):
    table.store(rows.limit(0), years={2023, 2024} - set(kept))
    original_dtypes = table.read().dtypes
    original_rows = collect_tuples(table.read())
    clear_catalog(lake)

    reopened_table = Lake.open(spark, lake.config).bronze()
    assert reopened_table.read().dtypes == original_dtypes
    assert_same_rows(reopened_table.read(), original_rows)
    assert reopened_table.store(rows, years=[2023]).count() == len(original_rows) + 1
    assert reopened_table.store(rows).count() == 4

    reopened_table.overwrite(rows.drop("remarks").limit(1))
    clear_catalog(lake)
    assert_same_rows(
        Lake.open(spark, lake.config).bronze().read().select("expenseid"), [(1,)]
    )


def test_files_not_registered_in_catalog_are_never_overwritten(
    spark, lake, table, rows
):
    clear_catalog(lake)
    for write in (table.overwrite, table.append):
        with pytest.raises(FileExistsError, match="Lake.open"):
            write(rows.drop("vendor").limit(1))
    assert_same_rows(
        Lake.open(spark, lake.config).bronze().read().select(*rows.columns), rows
    )


def test_attached_table_discovers_partitions_and_rejects_rewrites(lake, rows, tmp_path):
    rows.write.parquet(str(tmp_path), "append", partitionBy="report_year")
    assert lake.silver().attach(str(tmp_path)).count_by_year() == {
        2023: 1,
        2024: 2,
        None: 1,
    }
    with pytest.raises(PermissionError):
        lake.silver().rewrite_partitions(rows)


def test_rewrite_partitions_handles_special_characters_in_location(
    spark, lake, rows, tmp_path
):
    table = (
        Lake(spark, replace(lake.config, location=str(tmp_path / "a lake 100%")))
        .bronze()
        .store(rows)
    )
    table.rewrite_partitions(table.read([2024]).limit(1), emptied=[(None,), (1999,)])
    assert table.count_by_year() == {2023: 1, 2024: 1}


def test_compaction_merges_only_small_files_and_preserves_rows(spark, lake, rows):
    table = lake.bronze().store(rows.coalesce(1))
    table.insert(bronze_rows(spark, {}, {"report_year": None}))
    original_rows = collect_tuples(table.read())
    files_before = list_files_by_year(table)

    assert compact(table, small_file_bytes=100) == []
    assert [compact(table), compact(table)] == [[2024, None], []]
    assert_same_rows(table.read(), original_rows)
    assert {len(files) for files in list_files_by_year(table).values()} == {1}
    assert list_files_by_year(table)[2023] == files_before[2023]


def test_compaction_merges_small_files_in_partition_with_large_file(spark, lake):
    def make_hashes_df(num_rows, num_files):
        return spark.range(num_rows, numPartitions=num_files).selectExpr(
            "sha1(string(id)) AS text", "2024 AS report_year"
        )

    table = lake.bronze().store(make_hashes_df(20_000, num_files=1))
    table.insert(make_hashes_df(20, num_files=20))
    assert compact(table, small_file_bytes=10_000) == [2024]
    assert (len(table.read().inputFiles()), table.count()) == (1, 20_020)


def test_year_views_reflect_base_table_changes(table, rows):
    views = {view.name: view for view in publish_year_views(table)}
    assert list(views) == ["expenses_2023", "expenses_2024", "expenses_undated"]
    table.overwrite(rows.union(rows).drop("remarks"))
    assert [view.count() for view in views.values()] == [2, 4, 2]


def test_verify_returns_total_row_count_and_sample(table):
    verification = table.verify(sample_size=3)
    assert (verification.row_count, len(verification.sample)) == (4, 3)


def test_export_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings that CSV writers and readers tend to alter.
    edge_case_strings = [
        None,
        "",
        "null",
        "N/A",
        "\\N",
        " a ",
        "\t",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a,b",
        "#",
        "\n",
        "a\rb\r\n",
    ]
    edge_case_strings += ["\N{BYTE ORDER MARK}é👍", "\0", 'x,"' * 30_000]
    boundary_rows = [
        {
            "cost": Decimal("-999999999999.9999"),
            "date": date(1, 1, 1),
            "report_year": None,
        },
        {
            "cost": Decimal("0.0001"),
            "ingestion_timestamp": datetime(2024, 3, 10, 2, 30, 0, 1),
        },
    ]
    silver_df = make_silver_df(
        spark,
        *(
            {"items": text, "vendor": text, "expenseid": None}
            for text in edge_case_strings
        ),
        *boundary_rows,
    )
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        export_by_year(silver_df, str(tmp_path))
        assert_same_rows(read_export(spark, str(tmp_path), silver_df.schema), silver_df)


def test_export_overwrites_previous_export(spark, tmp_path):
    export_by_year(make_silver_df(spark, {"report_year": 2023}, {}), str(tmp_path))
    second_df = make_silver_df(spark, {"expenseid": 2})
    export_by_year(second_df, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == [
        "report_year=2024"
    ]
    assert_same_rows(read_export(spark, str(tmp_path), second_df.schema), second_df)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "budget.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_by_year(make_silver_df(spark, {}), str(tmp_path))
    assert (tmp_path / "budget.txt").read_text() == "keep"


def test_export_does_not_overwrite_table_partitioned_by_year(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    silver_df = make_silver_df(spark, {})
    silver_df.write.parquet(table_dir, partitionBy="report_year")
    with pytest.raises(FileExistsError):
        export_by_year(silver_df, table_dir)
    assert spark.read.parquet(table_dir).count() == 1
