"""Skew-resistant joins. Join keys are null-safe: a null key matches another null key."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from outlay.columns import YEAR
from outlay.scale.scratch import Stored, materialize

TILE_ROWS = 2_000
MAX_WIDE_ROW_BROADCAST_BYTES = 256 * 2**20
_WIDE_ROW_BROADCAST_FACTOR = 100
_STRIPES = 100
_HASH_TABLE_BYTES = 64 * 2**20
# Maximum number of counters supported by Spark's frequent-items sketch.
_MAX_SKETCH_SIZE = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_join_by_year(rows: DataFrame, yearly_df: DataFrame) -> DataFrame:
    """Join on report year. ``yearly_df`` has one row per year, so it is always small enough to broadcast."""
    return null_safe_join(rows, broadcast(yearly_df), [YEAR])


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per key, and its join type: inner, left, left_semi or left_anti.

    Set ``bulky_rows`` when the input rows are far more expensive to shuffle than the lookup table, such
    as when joining lines to their file list. This raises the broadcast threshold.
    """

    table: Stored
    keys: Sequence[str]
    how: str = "inner"
    bulky_rows: bool = False

    def fits_broadcast(self) -> bool:
        """Return whether the measured size is within the broadcast threshold, adjusted for ``bulky_rows``."""
        threshold = _get_broadcast_threshold(self.table.rows.sparkSession)
        if self.bulky_rows:
            threshold = max(
                threshold,
                min(
                    threshold * _WIDE_ROW_BROADCAST_FACTOR, MAX_WIDE_ROW_BROADCAST_BYTES
                ),
            )
        return self.table.byte_size <= threshold


def hot_key_salts(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[Column | None]:
    """Return a per-key salt count expression for each set of key columns, or None if it has no hot keys.

    A key is hot if its rows exceed half an average shuffle partition, so there are fewer than two hot keys
    per partition. Sketches are built per stripe (group of input partitions) so no single task merges them all.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    sketch_size = lit(min(max(16 * num_partitions, 10_000), _MAX_SKETCH_SIZE))

    def find_frequent_keys(keys: Sequence[str]) -> Column:
        sketch = call_function(
            "approx_top_k", xxhash64(*keys), sketch_size, sketch_size
        )
        return F.filter(
            sketch, lambda entry: entry["count"] * 8 * num_partitions > F.count("*")
        )

    stripes = rows.groupBy(spark_partition_id() % _STRIPES).agg(
        F.count("*"), array(*map(find_frequent_keys, key_sets))
    )
    total_rows, key_counts = 0, [Counter() for _ in key_sets]
    for _, stripe_rows, frequent_keys in stripes.collect():
        total_rows += stripe_rows
        for counter, entries in zip(key_counts, frequent_keys):
            counter.update(dict(entries))

    def build_salt_count(keys: Sequence[str], counter: Counter) -> Column | None:
        hashes_by_salt_count = defaultdict(list)
        for key_hash, count in counter.items():
            if (skew_ratio := count * 2 * num_partitions / total_rows) > 1:
                hashes_by_salt_count[
                    min(num_partitions, 2 ** math.ceil(math.log2(2 * skew_ratio)))
                ].append(key_hash)
        cases = [
            when(xxhash64(*keys).isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ]
        return coalesce(*cases, lit(1)) if cases else None

    return list(map(build_salt_count, key_sets, key_counts))


def _choose_shuffle_join_hint(table: Stored) -> str:
    """Choose the join hint for a table that is too large to broadcast.

    Without a hint, Spark estimates size from the compressed files and might still broadcast. A shuffle
    hash join avoids sorting the other side, but must hold a partition of the table in memory.
    """
    num_partitions = get_shuffle_partitions(table.rows.sparkSession)
    return (
        "shuffle_hash"
        if table.byte_size <= num_partitions * _HASH_TABLE_BYTES
        else "merge"
    )


def _shuffle_join_lookup(
    rows: DataFrame, lookup: Lookup, salt_count: Column | None
) -> DataFrame:
    lookup_df, keys = lookup.table.rows, lookup.keys
    if salt_count is not None:
        # Salt by input partition id to spread out exact duplicates. Lookup rows are replicated for every salt.
        rows = rows.withColumn("_salt", col("_origin") % salt_count)
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        keys = [*keys, "_salt"]
    return null_safe_join(
        rows, lookup_df.hint(_choose_shuffle_join_hint(lookup.table)), keys, lookup.how
    ).drop("_salt")


def join_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join a large DataFrame to several lookup tables. All join keys must already be present in ``rows``.

    A table is broadcast if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``.
    For the others, a single scan of the key columns detects hot keys. Each hot key is then salted in
    proportion to its row count, and its lookup rows are replicated for every salt.
    """
    broadcast_lookups, shuffle_lookups = [], []
    for lookup in lookups:
        (broadcast_lookups if lookup.fits_broadcast() else shuffle_lookups).append(
            lookup
        )
    # Run the shuffle joins first, before the broadcast joins widen the rows.
    if shuffle_lookups:
        salt_counts = hot_key_salts(rows, [lookup.keys for lookup in shuffle_lookups])
        rows = rows.withColumn("_origin", spark_partition_id())
        for lookup, salt_count in zip(shuffle_lookups, salt_counts):
            rows = _shuffle_join_lookup(rows, lookup, salt_count)
        rows = rows.drop("_origin")
    for lookup in broadcast_lookups:
        rows = null_safe_join(
            rows, broadcast(lookup.table.rows), lookup.keys, lookup.how
        )
    return rows


def lookup_join(
    rows: DataFrame, table: Stored, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a single lookup table using ``join_lookups``."""
    return join_lookups(rows, Lookup(table, keys, how))


@contextmanager
def reusable_lookup_join(
    rows: DataFrame, key: str, size_bound: Stored
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeatedly joining ``rows`` to different lookup tables on a non-null key.

    The tables must be no larger than ``size_bound``. If that is too large to broadcast, ``rows`` is
    salted, repartitioned and cached once, so each join shuffles only its lookup table.
    """
    if Lookup(size_bound, [key]).fits_broadcast():
        yield lambda table: rows.join(broadcast(table), key)
        return
    (salt_count,) = hot_key_salts(rows, [[key]])
    salt_count, keys = lit(1) if salt_count is None else salt_count, [key, "_salt"]
    salted_df = rows.withColumn("_salt", pmod(F.hash(*rows.columns), salt_count))
    cached_df = salted_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    ).persist()

    def join_table(table: DataFrame) -> DataFrame:
        replicated_df = table.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        return cached_df.join(
            replicated_df.hint(_choose_shuffle_join_hint(size_bound)), keys
        ).drop("_salt")

    try:
        cached_df.count()
        yield join_table
    finally:
        cached_df.unpersist()


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join where a key may have many distinct rows on both sides.

    A hot key's matches are split into tiles of about ``tile_rows`` by ``tile_rows``, which are
    joined independently so that no single task processes the whole key. Both inputs are read twice.
    """
    keys_df = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    hot_keys = materialize(
        keys_df.groupBy(*keys)
        .agg(
            ceil(count_if("_is_left") / tile_rows).alias("_left_tiles"),
            ceil(count_if(~col("_is_left")) / tile_rows).alias("_right_tiles"),
        )
        .filter(col("_left_tiles") * col("_right_tiles") > 1)
    )
    if not hot_keys.row_count:
        return null_safe_join(left, right, keys)

    tile_keys = [*keys, "_left_tile", "_right_tile"]

    def partition_by_tile(
        rows: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        num_tiles, num_other_tiles = (
            coalesce(f"_{side}_tiles", lit(1)) for side in (this_side, other_side)
        )
        return (
            lookup_join(rows, hot_keys, keys, "left").select(
                *rows.columns,
                pmod(xxhash64(*rows.columns), num_tiles).alias(f"_{this_side}_tile"),
                explode(sequence(lit(0), num_other_tiles - 1)).alias(
                    f"_{other_side}_tile"
                ),
            )
            # An explicit partition count stops AQE from coalescing partitions that are small only before the join.
            .repartition(get_shuffle_partitions(rows.sparkSession), *tile_keys)
        )

    joined_df = null_safe_join(
        partition_by_tile(left, "left", "right"),
        partition_by_tile(right, "right", "left"),
        tile_keys,
    )
    return joined_df.drop("_left_tile", "_right_tile")
