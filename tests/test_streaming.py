from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from outlay import Lake
from outlay.operators.changes import filter_valid_corrections
from outlay.plans.maintenance import compact
from outlay.plans.silver import REJECTS_TABLE
from outlay.scale.scratch import materialize
from outlay.sources import tables
from outlay.sources.tables import Table
from outlay.streaming import jobs, sinks
from tests.helpers import (
    assert_same_rows,
    bronze_rows,
    make_corrections_df,
    fail_on_nth_call,
    get_physical_plan,
    make_silver_df,
    collect_tuples,
    values,
    write_report,
)


@pytest.fixture
def failing_once(monkeypatch):
    """Return a runner that fails a job between writing and committing a micro-batch, then restarts it."""

    def fail_after_write(write):
        def wrapper(*args):
            write(*args)
            raise ConnectionError("lost after the write")

        return wrapper

    def run(job_factory):
        with monkeypatch.context() as patch:
            for method_name in (
                "overwrite",
                "replace_partitions",
                "rewrite_partitions",
            ):
                patch.setattr(
                    Table, method_name, fail_after_write(getattr(Table, method_name))
                )
            with pytest.raises(StreamingQueryException, match="lost after the write"):
                job_factory().drain()
        job_factory().drain()

    return run


@pytest.fixture
def through(spark, lake, tmp_path, failing_once):
    """Return a runner that streams two batches, rebuilding the job per run and failing once on the second batch."""

    def run(job_factory, first_df, second_df, **options):
        def build_job():
            return job_factory(
                lake,
                spark.readStream.schema(first_df.schema).parquet(str(tmp_path)),
                **options,
            )

        first_df.write.parquet(str(tmp_path), mode="append")
        initial_job = build_job()
        initial_job.drain()
        second_df.write.parquet(str(tmp_path), mode="append")
        failing_once(build_job)
        return initial_job.table.read()

    return run


def test_each_report_file_is_ingested_exactly_once(spark, tmp_path, failing_once):
    lake = Lake.scratch(spark, input_folder=str(tmp_path))
    write_report(tmp_path, "a/ExpenseReport_2024.csv", "1", "1")
    jobs.ingest_reports(lake).drain()
    write_report(
        tmp_path,
        "b {x}*/ExpenseReport_2024.csv",
        "Northline,2",
        header="Vendor,ExpenseID",
    )
    failing_once(lambda: jobs.ingest_reports(lake))
    jobs.ingest_reports(lake).drain()
    assert_same_rows(
        lake.bronze().read().select("expenseid", "vendor"),
        [("1", None), ("1", None), ("2", "Northline")],
    )


def test_stream_with_missing_checkpoint_fails_instead_of_duplicating_rows(
    spark, tmp_path
):
    reports_dir = Path(tmp_path, "reports")
    lake = Lake.scratch(spark, input_folder=str(reports_dir))
    for year in (2024, 2025):
        write_report(reports_dir, f"ExpenseReport_{year}.csv", "1")
    jobs.ingest_reports(lake, files_per_batch=1).drain()

    job = jobs.ingest_reports(lake)
    job.writer.option("checkpointLocation", str(tmp_path / "another checkpoint"))
    with pytest.raises(StreamingQueryException, match="checkpoint does not know"):
        job.drain()
    assert lake.bronze().count() == 2


def test_cleaning_writes_silver_and_rejects_exactly_once(spark, lake, through):
    first_df = bronze_rows(spark, {}, {"cost": "TBD"})
    second_df = bronze_rows(spark, {}, {"date": "soon"})
    silver_df = through(jobs.clean_expenses, first_df, second_df)
    assert sorted(values(silver_df, "rejected")) == [False, False, True, True]
    assert_same_rows(
        lake.silver(REJECTS_TABLE).read().select("cost", "date", "reason"),
        [("TBD", "2024-03-01", "bad_cost"), ("10", "soon", "bad_date")],
    )


def test_top_category_flag_updates_when_ranking_changes(spark, through):
    first_df = make_silver_df(spark, {"total_cost": Decimal(15)}, {"category": None})
    summary_df = through(
        jobs.summarise_categories, first_df, make_silver_df(spark, {"category": None})
    )
    assert set(
        collect_tuples(summary_df.select("category", "total_spend", "is_top"))
    ) == {("Travel", 15, False), (None, 20, True)}


def test_late_arriving_claim_updates_historical_week(spark, through):
    late_claim = {"date": date(2020, 1, 5), "category": None}
    first_df = make_silver_df(spark, late_claim, {"date": date(2019, 12, 2)}, {})
    assert_same_rows(
        through(
            jobs.summarise_weeks, first_df, make_silver_df(spark, late_claim)
        ).select("week_start", "row_count", "late_rows"),
        [
            (date(2019, 12, 30), 2, 2),
            (date(2019, 12, 2), 1, 1),
            (date(2024, 2, 26), 1, 0),
        ],
    )


def test_duplicates_are_dropped_across_restarts(spark, lake, through):
    first_df = bronze_rows(
        spark, {"vendor": None}, {"vendor": None}, {"expenseid": None}
    )
    second_df = bronze_rows(
        spark,
        {"vendor": None, "report_year": 2025},
        *[{"cost": "11"}] * 2,
        {"expenseid": None},
    )
    deduplicated_df = through(jobs.deduplicate_expenses, first_df, second_df)
    assert_same_rows(
        deduplicated_df.select("expenseid", "cost"),
        [(1, "10"), (1, "11"), (None, "10"), (None, "10")],
    )
    state_df = spark.read.format("statestore").load(
        lake.checkpoint_for(lake.bronze("distinct_expenses"))
    )
    state_entries = [
        (expenseid, len(digest), *value)
        for (expenseid, digest), value, _ in state_df.collect()
    ]
    assert sorted(state_entries) == [(1, 32, 2), (1, 32, 3)]


def test_committed_batches_are_compacted_and_replay_stays_idempotent(
    spark, lake, tmp_path, monkeypatch
):
    def stage_batch_and_build_job(expense_id):
        batch_df = bronze_rows(
            spark,
            *({"expenseid": expense_id, "report_year": year} for year in (2024, None)),
        )
        batch_df.coalesce(1).write.parquet(str(tmp_path), "append")
        return jobs.clean_expenses(
            lake, jobs.read_parquet_stream(spark, str(tmp_path), files_per_batch=1)
        )

    *_, job = map(stage_batch_and_build_job, range(4))
    job.drain()
    assert len(job.table.partitions()) == len(job.table.read().inputFiles()) == 8
    assert compact(job.table) == [2024, None]
    assert set(job.table.partitions()) == {(2024, 2), (None, 2), (2024, 3), (None, 3)}
    assert len(job.table.read().inputFiles()) == 4

    monkeypatch.setattr(sinks, "BATCHES_BETWEEN_COMPACTIONS", 4)
    with fail_on_nth_call(tables, "move", 2):
        stage_batch_and_build_job(4).drain()
    stage_batch_and_build_job(5).drain()
    assert sorted(values(job.table.read(), "expenseid")) == sorted([*range(6)] * 2)
    assert {batch_id for _, batch_id in job.table.partitions()} == {3, 4, 5}


def test_corrections_recover_from_crash_during_state_swap(spark, lake, tmp_path):
    def stage_batch_and_build_job(*ids):
        make_corrections_df(
            spark, *({"change_id": n, "expenseid": n} for n in ids)
        ).write.parquet(str(tmp_path), "append")
        return jobs.apply_corrections(
            lake, jobs.read_parquet_stream(spark, str(tmp_path)), ids_per_range=100
        )

    stage_batch_and_build_job(1, 101).drain()
    with fail_on_nth_call(tables, "move", 1):
        stage_batch_and_build_job(2, 102).drain()
    (job := stage_batch_and_build_job(3)).drain()
    assert sorted(values(job.table.read(), "expenseid")) == [1, 2, 3, 101, 102]


def test_correction_batch_shuffles_only_changed_ids(spark):
    changes_df = filter_valid_corrections(
        make_corrections_df(spark, {}, {"expenseid": 2})
    ).withColumn("bucket", lit(0))
    merged_df = jobs.merge_latest_changes(
        materialize(changes_df).rows, materialize(changes_df.filter("expenseid = 2"))
    )
    passthrough_plan, _, shuffled_plan = get_physical_plan(merged_df).partition(
        "Exchange hashpartitioning"
    )
    assert (
        "BroadcastHashJoin" in passthrough_plan
        and "LeftAnti" in passthrough_plan
        and "LeftAnti" not in shuffled_plan
    )
    assert "LeftSemi" in shuffled_plan.rpartition("Exchange hashpartitioning")[2]


def test_only_newer_upsert_restores_deleted_expense(spark, through):
    deletes_df = make_corrections_df(
        spark,
        *({"change_id": n, "expenseid": n, "change_type": "delete"} for n in (1, 2, 3)),
    )
    upserts_df = make_corrections_df(
        spark,
        {"change_id": 8, "expenseid": 1, "changed_at": datetime(2026, 2, 1)},
        {"change_id": 9, "expenseid": 2},
    )
    state_df = through(jobs.apply_corrections, deletes_df, upserts_df, buckets=2)
    assert_same_rows(
        state_df.select("expenseid", "is_deleted", "cost"),
        [(1, True, None), (2, False, "10"), (3, True, None)],
    )


def test_corrections_support_string_ids(spark, through):
    def make_string_id_correction(overrides):
        return make_corrections_df(spark, overrides).withColumn("expenseid", lit("E-8"))

    state_df = through(
        jobs.apply_corrections,
        make_string_id_correction({}),
        make_string_id_correction({"change_id": 2, "cost": "11"}),
    )
    assert collect_tuples(state_df.select("expenseid", "cost")) == [("E-8", "11")]


def test_batch_rewrites_only_affected_id_ranges_and_cleans_up_temp_files(
    spark, lake, tmp_path
):
    def apply_and_get_state_files(*ids):
        make_corrections_df(
            spark, *({"change_id": n, "expenseid": n} for n in ids)
        ).write.parquet(str(tmp_path), "append")
        job = jobs.apply_corrections(
            lake, jobs.read_parquet_stream(spark, str(tmp_path)), ids_per_range=100
        )
        job.drain()
        return dict(
            collect_tuples(job.table.read().select("expenseid", "_metadata.file_path"))
        )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_dirs = set(checkpoint_dir.iterdir())
    files_before = apply_and_get_state_files(1, 101)
    files_after = apply_and_get_state_files(102)
    assert files_after[1] == files_before[1]
    assert (
        files_after[101] != files_before[101]
        and Path(files_after[101]).parent == Path(files_after[102]).parent
    )
    assert set(checkpoint_dir.iterdir()) == initial_dirs


def test_price_alerts_require_prior_year_baseline_and_increase_over_50_percent(
    spark, through
):
    history_df = make_silver_df(spark, {"report_year": 2023})
    first_df = make_silver_df(
        spark, {"cost": Decimal(15)}, {"cost": Decimal("15.0001")}
    )
    second_df = make_silver_df(
        spark, *[{"cost": Decimal(99)}] * 2, {"cost": Decimal(98), "report_year": 2025}
    )
    alerts_df = through(jobs.alert_on_prices, first_df, second_df, history=history_df)
    assert sorted(values(alerts_df, "cost")) == [Decimal("15.0001"), 99, 99]
