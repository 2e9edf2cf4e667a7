"""Structured Streaming jobs. Each returns a ``StreamingJob``, which the caller starts with any trigger.

No job sets a watermark, so late-arriving expense claims are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from outlay.columns import BATCH, EXPENSE_FIELDS, RAW_COLUMNS, RAW_BRONZE_SCHEMA
from outlay.functions.numbers import integer_divide
from outlay.operators import changes, cleaning, prices, summaries, trends
from outlay.plans.silver import REJECTS_TABLE
from outlay.scale.concurrency import run_concurrently
from outlay.scale.joins import Lookup, join_lookups, null_safe_join
from outlay.scale.scratch import Stored, materialize
from outlay.sources.lake import Lake
from outlay.sources.reports import REPORT_READ_OPTIONS, ReportFiles, escape_glob_path
from outlay.streaming.sinks import (
    BY_YEAR_AND_BATCH,
    StreamingJob,
    append_batch,
    add_batch_field,
    compact_periodically,
)

FILES_PER_BATCH = 10_000
STATE_BUCKETS = 4096
IDS_PER_RANGE = 2**20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_parquet_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a folder, inferring the schema from the existing files."""
    reader = spark.readStream.schema(spark.read.parquet(folder).schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def ingest_reports(lake: Lake, files_per_batch: int = FILES_PER_BATCH) -> StreamingJob:
    """Append new reports from the input folder to the bronze table, parsing each with its own header."""
    bronze = lake.bronze(partition_by=BY_YEAR_AND_BATCH)
    bronze.prepare(add_batch_field(StructType.fromDDL(RAW_BRONZE_SCHEMA)))

    def write_batch(paths_df: DataFrame, batch_id: int) -> None:
        reports = ReportFiles(
            lake.spark, [path for (path,) in paths_df.collect()], [lake.input_folder]
        )
        append_batch(bronze, reports.bronze_rows(), batch_id)

    # The stream contains only the paths of new files, at most ``files_per_batch`` per micro-batch.
    reader = lake.spark.readStream.options(
        **REPORT_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    path_stream = reader.load(
        lake.input_folder, "binaryFile", _BINARY_FILE_SCHEMA
    ).select(escape_glob_path(col("path")))
    return StreamingJob.writing(lake, bronze, path_stream, write_batch)


def clean_expenses(lake: Lake, bronze: DataFrame) -> StreamingJob:
    """Append cleaned rows to silver with a ``rejected`` flag, and raw rejected rows to the rejects table."""
    rules = lake.config.cleaning

    def build_silver(df: DataFrame) -> DataFrame:
        return cleaning.clean_expenses(
            cleaning.flag_rejected_rows(df, rules), rules, keep=["rejected"]
        )

    def build_rejects(df: DataFrame) -> DataFrame:
        return cleaning.get_rejected_rows(df, rules)

    silver = lake.silver(partition_by=BY_YEAR_AND_BATCH)
    transforms = {
        silver: build_silver,
        lake.silver(REJECTS_TABLE, BY_YEAR_AND_BATCH): build_rejects,
    }
    for table, transform in transforms.items():
        table.prepare(add_batch_field(transform(bronze).schema))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda table: append_batch(table, transforms[table](batch_df), batch_id),
            transforms,
        )

    return StreamingJob.writing(lake, silver, bronze, write_batch)


def summarise_categories(lake: Lake, silver: DataFrame) -> StreamingJob:
    """Maintain the category aggregates and ``is_top`` flags for each report year.

    The state holds one row per year and category, and each batch rewrites the small output table from it.
    """
    totals_df = summaries.aggregate_category_spend(silver)
    summary_table = lake.gold("gold_live_category_summary")
    summary_table.prepare(summaries.flag_top_categories(totals_df).schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        summary_table.replace_partitions(summaries.flag_top_categories(batch_df))

    return StreamingJob.writing(lake, summary_table, totals_df, write_batch, "complete")


def summarise_weeks(lake: Lake, silver: DataFrame) -> StreamingJob:
    """Maintain weekly spend per category. Each batch upserts only the weeks it affects."""
    totals_df = trends.aggregate_weekly_spend(silver).withColumn(
        "calendar_year", year("week_start")
    )
    weekly_table = lake.gold("gold_weekly_spend", partition_by=("calendar_year",))
    weekly_table.prepare(totals_df.schema)

    def merge_updates(existing_df: DataFrame, updates: Stored) -> DataFrame:
        unchanged_df = null_safe_join(
            existing_df, updates.rows, ["week_start", "category"], "left_anti"
        )
        return unchanged_df.unionByName(updates.rows).hint("rebalance", "calendar_year")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        weekly_table.upsert(batch_df, merge_updates)

    return StreamingJob.writing(lake, weekly_table, totals_df, write_batch, "update")


def deduplicate_expenses(lake: Lake, bronze: DataFrame) -> StreamingJob:
    """Append each distinct expense once, however late its duplicates arrive. Rows with a null id are all kept.

    The state holds only an id, a SHA-256 digest and a count per distinct expense, not its text. Use the
    RocksDB state store for large streams.
    """
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle, so a hot key does not
    # skew one task. An expense is new if its count in this batch equals its cumulative count.
    digest = unhex(sha2(to_json(struct(*EXPENSE_FIELDS)), 256)).alias("digest")
    hashed_df = bronze.select(*RAW_COLUMNS, digest)
    has_id = col("expenseid").isNotNull()
    counts_df = (
        hashed_df.filter(has_id)
        .groupBy("expenseid", "digest")
        .agg(count("*").alias("ever_seen"))
    )
    output_table = lake.bronze("distinct_expenses", partition_by=(BATCH,))
    output_table.prepare(add_batch_field(hashed_df.drop("digest").schema))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Null-id rows are salted by position, so they group only with nearby rows, then exploded to their original count.
        output_count = when(
            has_id, (col("copies") == col("ever_seen")).cast("int")
        ).otherwise(col("copies"))
        deduplicated_df = (
            batch_df.withColumn(
                "origin", when(~has_id, shiftright(monotonically_increasing_id(), 16))
            )
            .groupBy("expenseid", "digest", "origin")
            .agg(
                count_if(isnull("ever_seen")).alias("copies"),
                *(
                    first(name, ignorenulls=True).alias(name)
                    for name in ("ever_seen", *EXPENSE_FIELDS)
                ),
            )
            .select(
                *RAW_COLUMNS, explode(array_repeat(lit(0), output_count.cast("int")))
            )
        )
        append_batch(output_table, deduplicated_df.select(*RAW_COLUMNS), batch_id)

    return StreamingJob.writing(
        lake,
        output_table,
        hashed_df.unionByName(counts_df, allowMissingColumns=True),
        write_batch,
        "update",
    )


def merge_latest_changes(existing_df: DataFrame, updates: Stored) -> DataFrame:
    """Merge updates into the existing changes, keeping the latest per id. Unmatched rows are not shuffled."""
    updated_ids = updates.narrowed(updates.rows.select("expenseid"))
    matched_df = join_lookups(
        existing_df, Lookup(updated_ids, ["expenseid"], "left_semi", bulky_rows=True)
    )
    unmatched_df = join_lookups(
        existing_df, Lookup(updated_ids, ["expenseid"], "left_anti", bulky_rows=True)
    )
    return unmatched_df.unionByName(
        changes.get_latest_changes(matched_df.unionByName(updates.rows)).hint(
            "rebalance", "bucket"
        )
    )


def apply_corrections(
    lake: Lake,
    corrections: DataFrame,
    buckets: int = STATE_BUCKETS,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingJob:
    """Maintain the latest change per expense. Deletes remain as tombstones so older upserts cannot undo them.

    Contiguous id ranges are assigned round-robin to the table's ``buckets``. A batch rewrites only
    the buckets containing its ids, so correcting recent expenses touches few of them. ``buckets``
    and ``ids_per_range`` must not change once the table holds rows.
    """
    numeric_id = coalesce(col("expenseid").try_cast("bigint"), xxhash64("expenseid"))
    id_range = integer_divide(numeric_id, lit(ids_per_range))
    valid_df = changes.filter_valid_corrections(corrections).withColumn(
        "bucket", pmod(id_range, lit(buckets)).cast("int")
    )
    state_table = lake.bronze("correction_state", partition_by=("bucket",))
    state_table.prepare(valid_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.upsert(changes.get_latest_changes(batch_df), merge_latest_changes)
        compact_periodically(state_table, batch_id)

    return StreamingJob.writing(lake, state_table, valid_df, write_batch)


def alert_on_prices(lake: Lake, silver: DataFrame, history: DataFrame) -> StreamingJob:
    """Append an alert for each row whose cost far exceeds its item's baseline from the previous report year.

    The baselines are computed from ``history`` once, before the stream starts.
    """
    baselines = materialize(prices.compute_cost_baselines(history))
    alerts_table = lake.gold("gold_price_alerts", partition_by=(BATCH,))
    alerts_table.prepare(
        add_batch_field(
            prices.generate_price_alerts(history.limit(0), baselines).schema
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            alerts_table, prices.generate_price_alerts(batch_df, baselines), batch_id
        )

    return StreamingJob.writing(
        lake, alerts_table, silver.select(*prices.ALERT_COLUMNS), write_batch
    )
