"""Detect potential duplicate expense claims.

Two claims match when they have different ids, the same charge key (vendor, item and amount) and
nearby dates. Matches are rare, so a single shuffle on the charge key filters out non-matching
claims, and only the remaining candidates are joined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from outlay.scale.components import connected_components
from outlay.scale.joins import lookup_join, get_shuffle_partitions, tiled_join
from outlay.scale.scratch import Stored, materialize

MAX_DAYS_APART = 3
_CHARGE_KEYS = ("vendor", "items", "total_cost")
# Use enough hash buckets that few other claims collide with a hot charge key.
_BUCKETS_PER_PARTITION = 64


def _find_skewed_buckets(claims: DataFrame, partitions: int) -> Stored:
    """Return buckets larger than 1/8 of an average shuffle partition (always fewer than ``8 * partitions``)."""
    bucket_counts = materialize(claims.groupBy("bucket").count(), total=F.sum("count"))
    return materialize(
        bucket_counts.rows.filter(
            col("count") * 8 * partitions > bucket_counts.metrics["total"]
        ).select("bucket")
    )


def _find_adjacent_matches(claims: DataFrame, max_days: int) -> DataFrame:
    """Return distinct claims that match the previous or next claim for their charge key, ordered by day and id.

    The closest pair of claims for two ids has no other claim from either id between them. Each claim in
    the pair therefore has an adjacent row with a different id that is at least as close, so both are kept.
    """
    # Put the amount first so that most sort comparisons avoid comparing strings.
    charge_window = Window.partitionBy("total_cost", "vendor", "items").orderBy(
        "day", "expenseid"
    )
    day, expenseid = col("day"), col("expenseid")
    prev_day = lag(day).over(charge_window)
    prev_id = lag(expenseid).over(charge_window)
    next_day = lead(day).over(charge_window)
    next_id = lead(expenseid).over(charge_window)
    matches_prev = (prev_id != expenseid) & (day <= prev_day + max_days)
    matches_next = (next_id != expenseid) & (next_day <= day + max_days)
    return (
        claims.withColumn("has_match", matches_prev | matches_next)
        .filter("has_match")
        # Deduplicate: the first and last copies of a claim can both pass the filter, and are now adjacent.
        .withColumn(
            "is_repeat", prev_day.eqNullSafe(day) & prev_id.eqNullSafe(expenseid)
        )
        .filter("NOT is_repeat")
        .select(*claims.columns)
    )


def _get_candidate_claims(silver: DataFrame, max_days: int) -> DataFrame:
    """Return distinct candidate claims, including the closest match for each pair of ids per charge key.

    Skew is detected by counting rows per hash bucket of the charge key. A skewed bucket may be too
    large to sort in a single task, so all of its claims are kept as candidates.
    """
    partitions = get_shuffle_partitions(silver.sparkSession)
    claims = (
        silver.dropna(subset=["expenseid", "vendor", "items", "date"])
        .filter("total_cost > 0")
        .select(*_CHARGE_KEYS, unix_date("date").alias("day"), "expenseid")
        .withColumn(
            "bucket",
            pmod(xxhash64(*_CHARGE_KEYS), lit(_BUCKETS_PER_PARTITION * partitions)),
        )
    )
    skewed_buckets = _find_skewed_buckets(claims, partitions)
    skewed_claims = lookup_join(claims, skewed_buckets, ["bucket"], "left_semi").drop(
        "bucket"
    )
    non_skewed_claims = lookup_join(
        claims, skewed_buckets, ["bucket"], "left_anti"
    ).drop("bucket")
    # Materialize separately, or the much larger shuffle makes Spark coalesce the skewed claims into very few tasks.
    return materialize(
        _find_adjacent_matches(non_skewed_claims, max_days)
    ).rows.unionByName(materialize(skewed_claims.distinct()).rows)


def find_duplicate_claim_pairs(
    silver: DataFrame, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Return each matching pair of ids with its minimum gap in days and maximum matched amount.

    Claims are equi-joined on day, so the cost scales with the number of matches. That number is
    quadratic for hot charge keys, whereas ``cluster_duplicate_claims`` stays linear.
    """
    claims = _get_candidate_claims(silver, max_days)
    shifted_claims = claims.withColumn(
        "days_apart", explode(sequence(lit(0), lit(max_days)))
    ).select(
        *_CHARGE_KEYS,
        (col("day") + col("days_apart")).alias("day"),
        col("expenseid").alias("other_id"),
        "days_apart"
    )
    id_columns = ("expenseid", "other_id")
    return (
        tiled_join(claims, shifted_claims, [*_CHARGE_KEYS, "day"])
        .filter("expenseid > other_id OR (expenseid < other_id AND days_apart > 0)")
        .groupBy(
            least(*id_columns).alias("first_id"),
            greatest(*id_columns).alias("second_id"),
        )
        .agg(
            F.min("days_apart").alias("days_apart"), F.max("total_cost").alias("amount")
        )
    )


def _build_session_edges(claims: DataFrame, max_days: int) -> DataFrame:
    """Build an edge list with the same connectivity as the full match graph, but fewer edges than claims.

    Each charge key's days are split into sessions at gaps longer than ``max_days``. All ids in a session
    match transitively, so one edge from each id to the session's minimum id is enough.
    """
    # The windows process one row per day, regardless of how many claims a charge key has.
    day_window = Window.partitionBy(*_CHARGE_KEYS).orderBy("day")
    daily_targets = materialize(
        claims.groupBy(*_CHARGE_KEYS, "day")
        .agg(F.min("expenseid").alias("least_id"))
        .withColumn("gap", col("day") - lag("day").over(day_window))
        .withColumn("burst", count_if(col("gap") > max_days).over(day_window))
        .select(
            *_CHARGE_KEYS,
            "day",
            F.min("least_id")
            .over(Window.partitionBy(*_CHARGE_KEYS, "burst"))
            .alias("target")
        )
    )
    edges = lookup_join(claims, daily_targets, [*_CHARGE_KEYS, "day"]).selectExpr(
        "expenseid AS source", "target"
    )
    return edges.filter("source <> target")


def cluster_duplicate_claims(
    silver: DataFrame, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Assign each matched id to its cluster of transitive matches, identified by the cluster's minimum id."""
    members = connected_components(
        _build_session_edges(_get_candidate_claims(silver, max_days), max_days)
    ).rows
    clusters = materialize(
        members.groupBy("component").agg(
            F.min("node").alias("group_id"), count("*").alias("group_size")
        )
    )
    return lookup_join(members, clusters, ["component"]).selectExpr(
        "node AS expenseid", "group_id", "group_size"
    )
