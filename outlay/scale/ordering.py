"""Running sums, lead values and percentiles over groups of any size.

A standard window processes each group in a single task. Here rows are range-partitioned evenly,
regardless of group boundaries. Windows run within each partition, and groups that span partitions
are adjusted using per-partition subtotals.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from outlay.scale.joins import null_safe_join, get_shuffle_partitions
from outlay.scale.scratch import materialize


def _scan_partitions(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str],
    leads: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy("_slice", *groups).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scanned_df = (
        df.repartitionByRange(*groups, *order)
        .withColumn("_slice", spark_partition_id())
        # The windows require a shuffle on _slice. Hash partitioning would send several ranges to the same task.
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
        .select(
            "*",
            (row_number().over(window) == 1).alias("_opens_piece"),
            *(
                F.sum(name).over(running_window).alias(f"running_{name}")
                for name in sums
            ),
            *(F.sum(name).over(full_window).alias(f"group_{name}") for name in sums),
            *(lead(name).over(window).alias(f"next_{name}") for name in leads),
        )
    )
    # Range boundaries are sampled, so materialize the result to give both consumers the same partitioning.
    return materialize(scanned_df).rows


def _compute_partition_offsets(
    scanned_df: DataFrame,
    groups: Sequence[str],
    sums: Sequence[str],
    leads: Sequence[str],
) -> DataFrame:
    """Compute cross-partition adjustments for each partition's first and last group (up to two rows each)."""
    group_summary = struct(*groups, *(f"group_{name}" for name in sums), *leads)
    window = Window.partitionBy(*groups).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        scanned_df.filter("_opens_piece")
        .groupBy("_slice")
        .agg(
            array_distinct(array(F.min(group_summary), F.max(group_summary))).alias(
                "ends"
            )
        )
        .select("_slice", inline("ends"))
        .select(
            "_slice",
            *groups,
            *(
                F.sum(f"group_{name}").over(preceding_window).alias(f"_before_{name}")
                for name in sums
            ),
            *(
                F.sum(f"group_{name}").over(full_window).alias(f"_whole_{name}")
                for name in sums
            ),
            *(lead(name).over(window).alias(f"_after_{name}") for name in leads),
        )
    )


def ordered_scan(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str] = (),
    leads: Sequence[str] = (),
) -> DataFrame:
    """Compute running sums and lead values per group. The ``order`` key must be unique within each group.

    Adds ``running_x`` (inclusive running sum) and ``group_x`` (group total) for each column ``x`` in
    ``sums``, and ``next_x`` for each column in ``leads``. Those columns must not contain nulls.
    """
    scanned_df = _scan_partitions(df, groups, order, sums, leads)
    offsets_df = broadcast(_compute_partition_offsets(scanned_df, groups, sums, leads))
    adjusted_columns = {}
    for name in sums:
        adjusted_columns[f"running_{name}"] = col(f"running_{name}") + coalesce(
            f"_before_{name}", lit(0)
        )
        adjusted_columns[f"group_{name}"] = coalesce(f"_whole_{name}", f"group_{name}")
    for name in leads:
        adjusted_columns[f"next_{name}"] = coalesce(f"next_{name}", f"_after_{name}")
    return null_safe_join(scanned_df, offsets_df, ["_slice", *groups], "left").select(
        *df.columns,
        *(
            column.cast(scanned_df.schema[name].dataType).alias(name)
            for name, column in adjusted_columns.items()
        ),
    )


def compute_exact_distribution(
    df: DataFrame, groups: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``row_count``, ``total``, ``greatest`` and exact percentiles of each group's non-null values.

    ``percentiles`` maps output column names to integer percentages. Percentiles are linearly interpolated
    using decimal arithmetic. Rows are pre-aggregated by value, so only distinct values are sorted.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*groups, value_col)
        .agg(count("*").alias("copies"))
    )
    frequency = col("copies")
    running_count = col("running_copies")

    def compute_weight(percent: int) -> Column:
        """Return a distinct value's interpolation weight in hundredths; non-positive if it does not contribute."""
        position = (col("group_copies") - 1) * percent
        return least(
            lit(100),
            position - (running_count - frequency - 1) * 100,
            running_count * 100 - position,
        )

    def compute_percentile(percent: int) -> Column:
        weight = when(
            compute_weight(percent) > 0,
            compute_weight(percent).cast("decimal(3,0)") * lit(Decimal("0.01")),
        )
        return F.sum(weight * col(value_col))

    return (
        ordered_scan(counts_df, groups, [value_col], sums=["copies"])
        .groupBy(*groups)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(col(value_col) * frequency).alias("total"),
            F.max(value_col).alias("greatest"),
            *(
                compute_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )
