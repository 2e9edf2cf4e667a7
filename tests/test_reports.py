"""Tests for reading CSV reports from disk. The malformed lines are synthetic test data."""

import gzip
import zlib
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from outlay.columns import BRONZE_COLUMNS, RAW_COLUMNS
from outlay.operators.cleaning import clean_expenses
from outlay.operators.report_checks import (
    check_headers,
    infer_column_types,
    find_malformed_lines,
)
from outlay.queries import ingest, streams
from outlay.queries.inputs import REPORT_LINES, table_path
from outlay.queries.layers import run_all_layers
from outlay.scale.concurrency import run_concurrently
from outlay.sources.landing import land_reports
from outlay.sources.reports import (
    ReportFiles,
    read_numbered_lines,
    read_reports,
    read_typed_report,
)
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    HEADER,
    LINES_SCHEMA,
    assert_same_rows,
    make_df,
    override_spark_conf,
    collect_tuples,
    values,
    write_report,
)

LINE = "1,Travel,ticket,$5,2,2024-03-01,ok,Northline"
CELLS = tuple(LINE.split(","))
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "900"}


def make_lines_df(spark, *lines, path="raw/ExpenseReport_2024.csv"):
    rows = [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, LINES_SCHEMA, reversed(rows))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_report(
        tmp_path,
        "a/ExpenseReport_2024.csv",
        LINE,
        header="\N{BYTE ORDER MARK}" + HEADER,
        line_end="\r\n",
    )
    reordered_header = (
        "VENDOR,Extra,remarks,Date,Quantity,Cost,Items,Category,ExpenseID,Cost"
    )
    reordered_line = "Northline,x,ok,2024-03-01,2,$5,ticket,Travel,1,9"
    write_report(
        tmp_path,
        "unit_1999/b +%20[x]_2025.CSV",
        reordered_line,
        header=reordered_header,
    )
    write_report(tmp_path, "ExpenseReport_2022.csv/part-00000.csv", LINE)
    (tmp_path / "undated.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{LINE}".encode())
    )
    write_report(tmp_path, "ExpenseReport_2026.csv")
    for ignored_file in ("notes_2024.txt", "ExpenseReport_2022.csv.bak", "part-list"):
        write_report(tmp_path, ignored_file, LINE)

    assert_same_rows(
        read_reports(spark, str(tmp_path)).drop("ingestion_timestamp"),
        [
            (*CELLS, "ExpenseReport_2024.csv", 2024),
            (*CELLS, "b +%20[x]_2025.CSV", 2025),
            (*CELLS, "ExpenseReport_2022.csv", 2022),
            (*CELLS, "undated.csv.gz", None),
        ],
    )
    assert set(
        values(
            read_reports(spark, str(tmp_path), years=[1999, 2022, None]), "report_year"
        )
    ) == {2022, None}


def test_no_report_is_skipped_silently(spark, tmp_path, caplog):
    content = f"{HEADER}\n{LINE}".encode()
    (tmp_path / "a.csv.zst").write_bytes(pa.compress(content, "zstd", asbytes=True))
    (tmp_path / "b.csv.deflate").write_bytes(zlib.compress(content))
    write_report(tmp_path, "c.csv.bak", LINE)
    assert sorted(values(read_reports(spark, str(tmp_path)), "source_file")) == [
        "a.csv.zst",
        "b.csv.deflate",
    ]
    assert "c.csv.bak" in caplog.text
    (tmp_path / "d.csv.zip").write_bytes(b"PK")
    with pytest.raises(ValueError, match="d.csv.zip"):
        read_reports(spark, str(tmp_path))
    with pytest.raises(ValueError, match="_e.csv"):
        ReportFiles.named(spark, [str(write_report(tmp_path, "_e.csv", LINE))])


def test_blank_first_line_is_treated_as_header(spark, tmp_path):
    lines_df = make_lines_df(spark, "", HEADER, LINE)
    land_reports(lines_df, str(tmp_path))
    assert (
        collect_tuples(read_reports(spark, str(tmp_path)).select(*RAW_COLUMNS))
        == [(None,) * 8] * 2
    )
    assert values(check_headers(lines_df), "data_lines") == [2]


def test_reading_header_does_not_scan_entire_file(spark, tmp_path):
    # The gzip file is truncated near the end, so any full scan fails.
    (tmp_path / "r.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, *[LINE] * 2_000_000]).encode(), 1)[:-100]
    )
    files = ReportFiles.in_folder(spark, str(tmp_path))
    assert values(files.headers(), "names") == [HEADER.split(",")]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.records().count()


def test_raw_field_values_are_preserved(spark, tmp_path):
    expected_by_line = {
        '1," a, ""b"" ",back\\': ("1", ' a, "b" ', "back\\"),
        '#2,"",  ': ("#2", None, "  "),
        "3": ("3", None, None),
        "4,null,x,surplus": ("4", "null", "x"),
        ",,": (None, None, None),
        "\t": ("\t", None, None),
        "ExpenseID,Items,Remarks": ("ExpenseID", "Items", "Remarks"),
    }
    write_report(
        tmp_path,
        "r.csv",
        *expected_by_line,
        "",
        "   ",
        *expected_by_line,
        header="ExpenseID,Items,Remarks",
    )
    bronze_df = read_reports(spark, str(tmp_path))
    assert_same_rows(
        bronze_df.select("expenseid", "items", "remarks"),
        list(expected_by_line.values()) * 2,
    )


@pytest.mark.parametrize(
    "conditions", [SMALL_SPLIT_SETTINGS, SMALL_SPLIT_SETTINGS | LARGE_DATA_SETTINGS]
)
def test_header_and_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, conditions
):
    lines = [f"vendor {i},{i}" for i in range(400)]
    write_report(tmp_path, "big.csv", *lines, header="Vendor,ExpenseID")
    with override_spark_conf(spark, conditions):
        assert sorted(
            map(int, values(read_reports(spark, str(tmp_path)), "expenseid"))
        ) == list(range(400))
        numbered_df = read_numbered_lines(spark, str(tmp_path)).select(
            "line_no", "line_text"
        )
        assert sorted(collect_tuples(numbered_df)) == list(
            enumerate(["Vendor,ExpenseID", *lines], 1)
        )


def test_ingestion_timestamp_is_utc_and_constant_across_rows_and_actions(
    spark, tmp_path
):
    for year in (2024, 2025):
        write_report(tmp_path, f"r{year}.csv", LINE)
    started_at = datetime.now(UTC).replace(tzinfo=None)
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        bronze_df = read_reports(spark, str(tmp_path))
        (ingested_at,) = set(
            values(bronze_df, "ingestion_timestamp")
            + values(bronze_df, "ingestion_timestamp")
        )
    assert started_at <= ingested_at <= datetime.now(UTC).replace(tzinfo=None)


def test_file_added_after_listing_is_excluded_from_current_load(spark, tmp_path):
    write_report(tmp_path, "first.csv", LINE)
    files = ReportFiles.in_folder(spark, str(tmp_path))
    write_report(tmp_path, "second.csv", LINE)
    assert values(files.bronze_rows(), "source_file") == ["first.csv"]


def test_files_outside_year_filter_are_not_opened(spark, tmp_path):
    write_report(tmp_path, "ExpenseReport_2024.csv", LINE)
    (tmp_path / "ExpenseReport_2023.csv.gz").write_bytes(b"no archive")
    assert read_reports(spark, str(tmp_path), years=[2024, None]).count() == 1


def test_inferred_type_fits_all_column_values(spark, tmp_path):
    expected_types = {
        ("1", "-2147483648"): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9" * 20): "double",
        ("+1", ".5"): "double",
        ("2024-02-29", ""): "date",
        **dict.fromkeys(
            [("2024-02-29", "1"), ("1", " 2"), ("1", "$2"), ("1", "."), ("", "")],
            "string",
        ),
    }
    write_report(
        tmp_path,
        "r.csv",
        *map(",".join, zip(*expected_types)),
        header=",".join("c" * len(expected_types)),
    )
    files = ReportFiles.in_folder(spark, str(tmp_path))
    inferred_df = infer_column_types(files.headers(), files.records()).orderBy(
        "position"
    )
    assert values(inferred_df, "inferred_type") == list(expected_types.values())


def test_empty_directory_returns_empty_dataframe(spark, tmp_path):
    bronze_df = read_reports(spark, str(tmp_path))
    assert (bronze_df.columns, bronze_df.count()) == (list(BRONZE_COLUMNS), 0)


def test_cleaning_supports_reports_with_inferred_schema(spark, tmp_path):
    path = str(
        write_report(
            tmp_path,
            "ExpenseReport_2024.csv",
            "1,travel,ticket,3.455,3,2024-03-01,,Northline",
        )
    )
    typed_df = read_typed_report(spark, path)
    assert {("Cost", "double"), ("Quanitity", "int"), ("Date", "date")} <= set(
        typed_df.dtypes
    )
    cleaned_df = clean_expenses(typed_df).select(
        "category", "total_cost", "date", "remarks", "source_file", "report_year"
    )
    assert collect_tuples(cleaned_df) == [
        (
            "Travel",
            Decimal("10.37"),
            date(2024, 3, 1),
            "N/A",
            "ExpenseReport_2024.csv",
            2024,
        )
    ]
    assert values(read_typed_report(spark, path, year=2030), "report_year") == [2030]


def test_landing_preserves_line_content_and_order(spark, tmp_path):
    lines = [HEADER, ' 1,"é, ""x""" ', "", *(f"{i},z" for i in range(300))]
    land_reports(make_lines_df(spark, *lines).repartition(3), str(tmp_path))
    (part_file,) = tmp_path.glob("report=*/*/part-*")
    assert part_file.read_text(encoding="utf-8").splitlines() == lines


def test_landing_splits_large_report_into_part_files_with_headers(spark, tmp_path):
    land_reports(
        make_lines_df(spark, HEADER, *[LINE] * 24), str(tmp_path), lines_per_part=10
    )
    assert [
        part_file.read_text().splitlines()[0]
        for part_file in tmp_path.glob("report=*/*/part-*")
    ] == [HEADER] * 3
    bronze_df = read_reports(spark, str(tmp_path)).select(*RAW_COLUMNS, "source_file")
    assert collect_tuples(bronze_df) == [(*CELLS, "ExpenseReport_2024.csv")] * 24


def test_landing_and_ingestion_handle_long_and_special_character_paths(spark, tmp_path):
    paths = [
        "raw/Отдел закупок и снабжения/ExpenseReport_2024.csv",
        "r" * 291 + "_2023.csv",
        "a%20b*/_{x}\n0007",
    ]
    for path in paths:
        make_lines_df(spark, HEADER, LINE, path=path).write.parquet(
            table_path(tmp_path, REPORT_LINES), "append"
        )
    queries = (
        ingest.bronze_ingest_reports,
        streams.stream_bronze_ingest,
        ingest.infer_report_schemas,
        run_all_layers,
    )
    batch_df, streamed_df, types_df, summary_df = run_concurrently(
        spark, lambda query: query(spark, str(tmp_path)), queries
    )
    expected = [
        (*CELLS, path.rpartition("/")[2], year)
        for path, year in zip(paths, (2024, 2023, 7))
    ]
    for bronze_df in (batch_df, streamed_df):
        assert_same_rows(bronze_df.drop("ingestion_timestamp"), expected)
    assert set(values(types_df, "file_path")) == set(paths)
    assert sorted(values(summary_df, "report_year")) == [7, 2023, 2024]


def test_malformed_lines_report_first_matching_reason(spark):
    lines_df = make_lines_df(
        spark,
        "a,b,c",
        '1,"x,y",3',
        '1,"x,3',
        "1,2",
        "1,2",
        '1,"",3,4',
        "  ",
        ",,",
        '1,2,3"',
    )
    assert sorted(
        collect_tuples(
            find_malformed_lines(lines_df).select("line_no", "found_fields", "reason")
        )
    ) == [
        (3, 2, "open_quote"),
        (4, 2, "too_few_fields"),
        (5, 2, "too_few_fields"),
        (6, 4, "too_many_fields"),
        (9, 3, "open_quote"),
    ]


def test_header_validation_flags_missing_unexpected_and_duplicate_columns(spark):
    lines_df = make_lines_df(
        spark, '"Vendor", Date,"Cost, net",QUANITITY,ExpenseID', "1", " "
    )
    assert collect_tuples(check_headers(lines_df).drop("file_path")) == [
        (
            5,
            "category,items,cost,date,remarks",
            " Date,Cost, net",
            "quanitity",
            False,
            1,
        )
    ]
    assert values(
        check_headers(make_lines_df(spark, HEADER + ",Quantity")), "is_valid"
    ) == [True]
    assert values(
        check_headers(make_lines_df(spark, HEADER + ",COST")), "is_valid"
    ) == [False]
