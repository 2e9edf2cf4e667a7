"""Maintenance jobs for partitioned tables."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit, when

from outlay.columns import BATCH, YEAR
from outlay.functions.years import isin_null_safe
from outlay.scale.joins import null_safe_join
from outlay.scale.scratch import materialize, scratch_scope
from outlay.sources.tables import Table, get_partition_values

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 4 * 2**20
COMPACTED_BATCH_BYTES = 2**30


def _get_partition_sizes(table: Table, small_file_bytes: int) -> DataFrame:
    file_size = col("file_size")
    return (
        table.read()
        .select(*table.partition_by, "_metadata.file_name", "_metadata.file_size")
        .distinct()
        .groupBy(*table.partition_by)
        .agg(
            count_if(file_size < small_file_bytes).alias("small_files"),
            F.sum(file_size).alias("bytes"),
        )
    )


def _assign_compaction_targets(
    sizes_df: DataFrame, table: Table, target_batch_bytes: int
) -> DataFrame:
    """Add each partition's target batch, if any, as ``folded_into``. Skip the latest batch, which may be replayed."""
    latest_batch = max((partition[-1] for partition in table.partitions()), default=0)
    eligible_batch = when(
        (col(BATCH) < latest_batch) & (col("bytes") < target_batch_bytes), col(BATCH)
    )
    parent_window = Window.partitionBy(*table.partition_by[:-1])
    should_merge = eligible_batch.isNotNull() & (
        count(eligible_batch).over(parent_window) > 1
    )
    return sizes_df.withColumn(
        "folded_into", when(should_merge, F.max(eligible_batch).over(parent_window))
    )


def compact(
    table: Table,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_batch_bytes: int = COMPACTED_BATCH_BYTES,
) -> list[int | None]:
    """Compact small files left by appends, and return the rewritten top-level partition values (e.g. years).

    Any partition with multiple small files qualifies, even if it also has large ones. For streaming tables,
    each year's completed batches are also merged into one partition until it reaches ``target_batch_bytes``.
    Output file size follows ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so a large year is still
    written in parallel.
    """
    if not table.partition_by:
        raise ValueError(
            f"{table.full_name} has no partitions and is rewritten whole by its job"
        )
    partition_cols = table.partition_by
    is_streaming = table.partition_by[-1] == BATCH
    sizes_df = _get_partition_sizes(table.repair(), small_file_bytes)
    sizes_df = (
        _assign_compaction_targets(sizes_df, table, target_batch_bytes)
        if is_streaming
        else sizes_df.withColumn("folded_into", lit(None))
    )
    with scratch_scope():
        eligible_df = sizes_df.filter("small_files > 1 OR folded_into IS NOT NULL")
        eligible_df = materialize(
            eligible_df.select(*partition_cols, col("folded_into").cast("long"))
        ).rows
        if partitions := [
            tuple(row) for row in eligible_df.select(*partition_cols).collect()
        ]:
            df = table.read()
            for name, values in zip(partition_cols, zip(*partitions)):
                df = df.filter(isin_null_safe(col(name), set(values)))
            df = null_safe_join(df, broadcast(eligible_df), partition_cols)
            if is_streaming:
                df = df.withColumn(BATCH, coalesce("folded_into", BATCH))
            table.rewrite_partitions(
                df.drop("folded_into").hint("rebalance", *partition_cols),
                emptied=partitions,
            )
        compacted_values = get_partition_values(eligible_df, partition_cols[0])
    log.info(
        "%s: compacted %s %s", table.full_name, partition_cols[0], compacted_values
    )
    return compacted_values


def publish_year_views(table: Table) -> list[Table]:
    """Create a view for each report year, such as ``expenses_2024``, without copying data."""
    return [table.year_view(year) for year in get_partition_values(table.read(), YEAR)]
