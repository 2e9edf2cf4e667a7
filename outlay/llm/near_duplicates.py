"""Group near-duplicate documents as connected components of SimHash fingerprints within a small Hamming distance.

The top levels of a vantage-point tree, built from a bounded sample, partition the distinct fingerprints into
shards. Each fingerprint has one primary shard and is replicated to the later shards that its search radius
overlaps, so every near pair is compared in the primary shard of one of the two. Each shard searches its own
tree and emits only enough edges to keep its groups connected. The sample affects load balance, never the result.

Triangle-inequality pruning weakens as a tree gets deeper, so a forest is used above ``tree_points``
fingerprints: near pairs agree on some blocks of bits, and each value of those blocks has its own shards. A very
large near-duplicate cluster can still skew a shard, which is then split into tiles that each fit in a task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from outlay.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    filter_by_row_keys,
    sample_by_hash,
)
from outlay.llm.vantage_trees import ShardClusterer, VantageTree
from outlay.llm.workers import map_partitions, map_texts
from outlay.scale.components import connected_components
from outlay.scale.joins import lookup_join, get_shuffle_partitions
from outlay.scale.scratch import Stored, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_SAMPLE_POINTS = 2**15
_VOTE_BATCH_SIZE = 255
_EDGE_SCHEMA = "source long, target long"


@dataclass(frozen=True)
class ShardingConfig:
    """The approximate number of shards per tree, and the maximum fingerprints per tree and per task."""

    shards_per_tree: int = 32
    tree_points: int = 2**19
    task_points: int = 2**19


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the text's XXH64 shingle hashes, including duplicates.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` is a
    single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    # Each 64-bit addition updates eight one-byte counters at once, each holding up to 255 votes.
    bits = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .view(np.uint64)
        .reshape(-1, 8)
    )
    votes = (
        np.add.reduceat(bits, np.arange(0, len(hashes), _VOTE_BATCH_SIZE))
        .view(np.uint8)
        .sum(axis=0)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2, bitorder="little"), "little", signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``fingerprint`` (a signed long) for each input row."""

    def fingerprint_batch(texts: pa.StringArray) -> dict[str, pa.Array]:
        fingerprints = [
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return {"fingerprint": pa.array(fingerprints, pa.int64())}

    return map_texts(select_keyed_texts(docs), fingerprint_batch, "fingerprint long")


def agreement_masks(num_bits: int, max_distance: int) -> list[int]:
    """Return masks of ``num_bits`` bits such that fingerprints within ``max_distance`` agree under at least one.

    By the pigeonhole principle, at least k of ``max_distance + k`` disjoint blocks contain no differing bit.
    """
    if num_bits <= 0:
        return [0]
    for blocks_per_mask in range(1, num_bits + 1):
        width = -(-num_bits // blocks_per_mask)
        if (max_distance + blocks_per_mask) * width <= 64:
            blocks = [
                (2**width - 1) << (block * width)
                for block in range(max_distance + blocks_per_mask)
            ]
            return [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
    return agreement_masks(num_bits - 1, max_distance)


def _route_to_shards(
    fingerprints: Stored, max_distance: int, sharding: ShardingConfig
) -> DataFrame:
    """Return one row per distinct fingerprint and assigned ``shard``, with ``visits`` true for replicas."""
    mask_bits = math.ceil(
        math.log2(max(fingerprints.row_count / sharding.tree_points, 1))
    )
    masks = agreement_masks(mask_bits, max_distance)
    points = fingerprints.rows.select("fingerprint")
    sample_df = sample_by_hash(
        points, "fingerprint", _SAMPLE_POINTS, fingerprints.row_count
    )
    sample = sample_df.toArrow()[0].to_numpy().view(np.uint64)
    # Splits are uneven, so leaves average about two thirds of the maximum leaf size.
    routing_tree = VantageTree(
        sample, math.ceil(1.5 * len(sample) / sharding.shards_per_tree)
    )

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch["fingerprint"].to_numpy()
            primary_leaf = np.empty(len(signed), np.int64)
            for leaf, indices in routing_tree.route(signed.view(np.uint64), 0):
                primary_leaf[indices] = leaf
            for leaf, indices in routing_tree.route(
                signed.view(np.uint64), max_distance
            ):
                indices = indices[primary_leaf[indices] <= leaf]
                yield pa.record_batch(
                    {
                        "fingerprint": signed[indices],
                        "leaf": np.full(len(indices), leaf),
                        "visits": primary_leaf[indices] < leaf,
                    }
                )

    signed_masks = lit(np.array(masks, np.uint64).view(np.int64).tolist()).cast(
        "array<long>"
    )
    # A hash collision only merges two shards into one search, so no pairs are lost.
    shard = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")), "leaf")
    return (
        map_partitions(
            points, route_batches, "fingerprint long, leaf long, visits boolean"
        )
        .withColumn("mask", explode(signed_masks))
        .select(shard.alias("shard"), "visits", "fingerprint")
    )


def split_skewed_shards(routed: DataFrame, task_points: int) -> DataFrame:
    """Hash-partition each ``shard`` with over ``task_points`` primary fingerprints into tiles that become new shards.

    Primaries are replicated (``visits``) to the tiles after their own and existing replicas to every tile, so
    the same pairs are compared.
    """
    tile_counts = (
        routed.filter("NOT visits")
        .groupBy("shard")
        .agg(ceil(count("*") / task_points).alias("tiles"))
    )
    num_tiles = coalesce("tiles", lit(1))
    return (
        lookup_join(
            routed, materialize(tile_counts.filter("tiles > 1")), ["shard"], "left"
        )
        .withColumn(
            "home", when(~col("visits"), pmod(xxhash64("fingerprint"), num_tiles))
        )
        .withColumn("tile", explode(sequence(zeroifnull("home"), num_tiles - 1)))
        .selectExpr(
            "xxhash64(shard, tile) AS shard",
            "NOT tile <=> home AS visits",
            "fingerprint",
        )
    )


def _iter_shard_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    """Yield runs of fingerprints with the same shard and replica flag from sorted batches."""
    for batch in filter(len, batches):
        shards, is_replica, points = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        starts = np.flatnonzero(
            np.append(
                True, (shards[1:] != shards[:-1]) | (is_replica[1:] != is_replica[:-1])
            )
        )
        for start, run in zip(starts, np.split(points.view(np.uint64), starts[1:])):
            yield (shards[start], is_replica[start]), run


def find_spanning_edges(
    fingerprints: Stored, max_distance: int, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return edges (``source``, ``target``) that connect distinct fingerprints exactly as all near pairs would."""

    def to_edge_batch(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"source": sources.view(np.int64), "target": targets.view(np.int64)}
        )

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, clusterer = None, None
        for (shard, is_replica), runs in groupby(
            _iter_shard_runs(batches), lambda run: run[0]
        ):
            if not is_replica:
                current_shard, clusterer = shard, ShardClusterer(
                    np.concatenate([points for _, points in runs]), max_distance
                )
                yield to_edge_batch(*clusterer.own_links())
            elif shard == current_shard:
                yield from (
                    to_edge_batch(*clusterer.links_from(replicas))
                    for _, replicas in runs
                )

    routed = _route_to_shards(fingerprints, max_distance, sharding)
    if fingerprints.row_count > sharding.task_points:
        routed = split_skewed_shards(routed, sharding.task_points)
    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    shards = routed.repartition(get_shuffle_partitions(routed.sparkSession), "shard")
    return map_partitions(
        shards.sortWithinPartitions("shard", "visits"), search_shards, _EDGE_SCHEMA
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, sharding: ShardingConfig
) -> DataFrame:
    """Return each row's key and fingerprint with ``leader``, the key of its group's representative (smallest id)."""
    fingerprinted = materialize(compute_fingerprints(docs, shingle_words)).rows
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY)
    fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("leader"), count("*").alias("copies")
        )
    )
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance, sharding)
    )
    components = components.narrowed(components.rows.toDF("fingerprint", "component"))
    # Only duplicated or connected fingerprints can have another row as their representative, and most are neither.
    grouped = materialize(
        lookup_join(fingerprints.rows, components, ["fingerprint"], "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            coalesce("component", "fingerprint").alias("component"),
            "leader.*",
        )
    )
    representatives = grouped.rows.groupBy("component").agg(
        F.min(struct("lacks_id", *ROW_KEY)).alias("leader")
    )
    assignments = lookup_join(
        grouped.rows.select("fingerprint", "component"),
        grouped.narrowed(representatives),
        ["component"],
    )
    joined = lookup_join(
        fingerprinted,
        grouped.narrowed(assignments.drop("component")),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("leader", coalesce("leader", sort_key))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for each input row.

    Null, empty and blank texts have fingerprint zero and are grouped like any others. Duplicate rows and null
    ids pass through; a group's id is null only if all its ids are. Other columns are ignored, and empty input
    gives an empty result. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    assignments = _with_representatives(docs, shingle_words, max_distance, sharding)
    return assignments.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Keep exactly one document per group, the one with the smallest id, preserving all columns.

    Ties on id are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    is_representative = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("text_hash") == col("leader.text_hash")
    )
    duplicates = materialize(
        _with_representatives(docs, shingle_words, max_distance, sharding)
        .groupBy(*ROW_KEY, is_representative.alias("leads"))
        .count()
        .filter("NOT leads OR count > 1"),
        repeated_leaders=count_if("leads"),
    )
    unique_docs = filter_by_row_keys(
        docs, duplicates.narrowed(duplicates.rows.select(*ROW_KEY)), "left_anti"
    )
    if not duplicates.metrics["repeated_leaders"]:
        return unique_docs
    tied_docs = filter_by_row_keys(
        docs,
        duplicates.narrowed(duplicates.rows.filter("leads").select(*ROW_KEY)),
        "left_semi",
    )
    return unique_docs.union(tied_docs.dropDuplicates(["doc_id", "text"]))
