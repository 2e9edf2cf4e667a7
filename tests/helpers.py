"""Helpers for building test DataFrames and comparing results."""

import io
import math
import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from outlay.queries.inputs import TABLES, table_path

RAW_FIELDS = [
    (name, pa.string())
    for name in ("category", "items", "cost", "quanitity", "date", "remarks", "vendor")
]
LINEAGE_FIELDS = [
    ("source_file", pa.string()),
    ("report_year", pa.int32()),
    ("ingestion_timestamp", pa.timestamp("us")),
]
BRONZE_SCHEMA = pa.schema([("expenseid", pa.int64()), *RAW_FIELDS, *LINEAGE_FIELDS])
SILVER_SCHEMA = pa.schema(
    [
        ("expenseid", pa.int64()),
        ("items", pa.string()),
        ("category", pa.string()),
        ("cost", pa.decimal128(16, 4)),
        ("quantity", pa.int32()),
        ("total_cost", pa.decimal128(18, 2)),
        ("date", pa.date32()),
        ("remarks", pa.string()),
        ("vendor", pa.string()),
        *LINEAGE_FIELDS,
    ]
)
CORRECTIONS_SCHEMA = pa.schema(
    [
        ("change_id", pa.int64()),
        ("changed_at", pa.timestamp("us")),
        ("change_type", pa.string()),
        ("expenseid", pa.int64()),
        *RAW_FIELDS,
        ("report_year", pa.int32()),
    ]
)
LINES_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("line_no", pa.int64()), ("line_text", pa.string())]
)

HEADER = "ExpenseID,Category,Items,Cost,Quanitity,Date,Remarks,Vendor"
# All names and amounts in the tests, including these, are synthetic.
DEFAULT_BRONZE_ROW = {
    "expenseid": 1,
    "category": "Travel",
    "items": "rail ticket",
    "cost": "10",
    "quanitity": "1",
    "date": "2024-03-01",
    "remarks": "approved",
    "vendor": "Northline Rail",
    "source_file": "ExpenseReport_2024.csv",
    "report_year": 2024,
    "ingestion_timestamp": datetime(2024, 3, 4, 8),
}
DEFAULT_SILVER_ROW = DEFAULT_BRONZE_ROW | {
    "cost": Decimal(10),
    "quantity": 1,
    "total_cost": Decimal(10),
    "date": date(2024, 3, 1),
}
DEFAULT_CORRECTION = DEFAULT_BRONZE_ROW | {
    "change_id": 1,
    "changed_at": datetime(2026, 3, 1),
    "change_type": "upsert",
}


def make_df(spark, schema, rows):
    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema), spark_schema)


def make_df_from_columns(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def bronze_rows(spark, *overrides):
    """Build a bronze DataFrame with one row per dict of overrides to the default row."""
    return make_df(
        spark, BRONZE_SCHEMA, (DEFAULT_BRONZE_ROW | override for override in overrides)
    )


def make_silver_df(spark, *overrides):
    return make_df(
        spark, SILVER_SCHEMA, (DEFAULT_SILVER_ROW | override for override in overrides)
    )


def make_corrections_df(spark, *overrides):
    return make_df(
        spark,
        CORRECTIONS_SCHEMA,
        (DEFAULT_CORRECTION | override for override in overrides),
    )


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def collect_tuples(table):
    """Return the rows of an Arrow table or a DataFrame as a list of tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _row_sort_key(row):
    return [repr(cell) for cell in row if not isinstance(cell, float)], [
        c for c in row if isinstance(c, float)
    ]


def _sort_rows(rows):
    return sorted(
        rows if isinstance(rows, list) else collect_tuples(rows), key=_row_sort_key
    )


def _is_close(one, other):
    both_floats = isinstance(one, float) and isinstance(other, float)
    return (
        math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
        if both_floats
        else one == other
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(statement, data_dir, tables=TABLES):
    """Run a DuckDB statement against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in tables:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def write_report(folder, name, *lines, header=HEADER, line_end="\n"):
    path = Path(folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(line_end.join([header, *lines, ""]).encode())
    return path


def list_files_by_year(table):
    """Return the data file paths for each report year. File names change on every rewrite."""
    files_by_year = {}
    for year, path in (
        table.read().select("report_year", "_metadata.file_path").distinct().collect()
    ):
        files_by_year.setdefault(year, set()).add(path)
    return files_by_year


def clear_catalog(lake):
    """Drop the lake's schemas and tables but keep its files, simulating a new session without a metastore."""
    config = lake.config
    with TemporaryDirectory() as backup_dir:
        shutil.copytree(config.location, backup_dir, dirs_exist_ok=True)
        for schema in (config.bronze_schema, config.silver_schema, config.gold_schema):
            lake.spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
        shutil.copytree(backup_dir, config.location, dirs_exist_ok=True)


@contextmanager
def override_spark_conf(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def fail_on_nth_call(target, name, n):
    """Inject a failure in place of a function's nth call (1-based) and assert that the block raises it."""
    original = getattr(target, name)
    call_counter = count(1)

    def call_or_fail(*args):
        if next(call_counter) == n:
            raise ConnectionError("killed")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="killed"
    ):
        patch.setattr(target, name, call_or_fail)
        yield


# Force large-data query plans on small inputs by disabling auto-broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_with_shuffle_loss(
    spark, queries, data_dir, max_losses=20, interval_seconds=1.5
):
    """Run the queries while repeatedly marking all shuffle output as lost. Return a future per query."""
    spark_env = spark.sparkContext._jsc.sc().env()
    with override_spark_conf(spark, LARGE_DATA_SETTINGS), ThreadPoolExecutor(
        len(queries)
    ) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
        for _ in range(max_losses):
            if wait(futures.values(), timeout=interval_seconds).not_done:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
    return futures


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
