"""Fuzzy matching of category, vendor and item spelling variants.

All three searches are exact. They run on distinct strings and generate candidates by matching on
signatures that similar strings are guaranteed to share, which avoids an all-pairs comparison.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    octet_length,
    row_number,
    sequence,
    sha2,
    struct,
    substr,
    when,
)

from outlay.functions.numbers import bit_mask, integer_divide
from outlay.functions.text import normalize_alphanumeric, word_set
from outlay.scale.components import connected_components
from outlay.scale.joins import lookup_join, tiled_join
from outlay.scale.scratch import materialize

_DIGEST_LENGTH = 64


def _aggregate_usage(silver: DataFrame, column: str) -> DataFrame:
    return (
        silver.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"), F.sum("total_cost").alias("total_spend"))
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _split_into_segments(texts: DataFrame, num_segments: int, slack: int) -> DataFrame:
    """Split each ``text`` into segments for every length difference and offset of up to ``slack`` characters."""

    def segment_boundary(index: Column) -> Column:
        return floor(col("length") * index / num_segments).cast("int")

    start = segment_boundary(col("piece"))
    end = segment_boundary(col("piece") + 1)
    return (
        texts.withColumn(
            "length",
            _explode_range(
                greatest(length("text") - slack, lit(0)), length("text") + slack
            ),
        )
        .withColumn("piece", _explode_range(0, num_segments - 1))
        .withColumn(
            "start", _explode_range(greatest(start - slack, lit(0)), start + slack)
        )
        .select(
            *texts.columns,
            "length",
            "piece",
            substr("text", col("start") + 1, end - start).alias("segment"),
        )
    )


def suggest_category_spellings(silver: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each category, suggest the most frequent spelling within ``max_distance`` edits, ignoring case.

    When a string is split into ``max_distance + 1`` segments, at least one is unchanged by the edits
    and shifts by at most ``max_distance`` positions (Li et al., "Pass-Join", VLDB 2011).
    """
    categories = materialize(
        _aggregate_usage(silver, "category").withColumn("text", lower("category"))
    ).rows
    join_keys = ["length", "piece", "segment"]
    probe_segments = _split_into_segments(
        categories, max_distance + 1, slack=max_distance
    ).distinct()
    candidate_segments = _split_into_segments(
        categories, max_distance + 1, slack=0
    ).selectExpr(
        *join_keys,
        "category AS suggested_category",
        "row_count AS support",
        "text AS offered_text",
    )
    return (
        tiled_join(probe_segments, candidate_segments, join_keys)
        .filter("support >= row_count")
        .withColumn("distance", levenshtein("text", "offered_text", max_distance))
        .filter("distance >= 0")
        .groupBy("category", "row_count", "total_spend")
        .agg(
            F.min(struct(-col("support"), "suggested_category", "distance")).alias(
                "best"
            )
        )
        .select(
            "category",
            "row_count",
            "total_spend",
            "best.suggested_category",
            "best.distance",
        )
    )


def _compact_text_key(text: Column) -> Column:
    """Return short strings as is and hash long ones, to avoid repeating them in each of their many signatures."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def _build_typo_edges(normalized_names: DataFrame) -> DataFrame:
    """Build graph edges that connect the keys of normalized names one edit apart.

    Each name is expanded into itself and its single-character deletion variants. Two names are one edit
    apart if one is a variant of the other, or if deleting the same position gives the same variant. A variant
    thus has at most one name per position and character, and a star graph is enough to connect them.
    """
    deletion_variant = concat(left("form", "at"), substr("form", col("at") + 2))
    deleted_position = when(col("at") < length("form"), col("at"))
    exact_match_key = F.min(when(col("at").isNull(), col("source"))).over(
        Window.partitionBy("remainder")
    )
    min_source_key = F.min("source").over(Window.partitionBy("remainder", "at"))
    return (
        normalized_names.withColumn("source", _compact_text_key(col("form")))
        .withColumn("at", _explode_range(0, length("form")))
        .select(
            "source",
            _compact_text_key(deletion_variant).alias("remainder"),
            deleted_position.alias("at"),
        )
        .withColumns(
            {
                "whole_form": exact_match_key,
                "forms": F.count("*").over(Window.partitionBy("remainder")),
            }
        )
        .filter("forms > 1")
        .select("source", coalesce("whole_form", min_source_key).alias("target"))
        .filter("source <> target")
    )


def cluster_vendor_names(silver: DataFrame, min_typo_length: int = 8) -> DataFrame:
    """Return each vendor spelling with its cluster's most frequent name, size and total spend.

    Names are normalized to letters and digits. Two match if they are equal, or if both are at least
    ``min_typo_length`` long and one edit apart. Clusters are the connected components of the matches.
    """
    vendors = materialize(
        _aggregate_usage(silver, "vendor").withColumn(
            "form", normalize_alphanumeric("vendor")
        )
    ).rows
    long_names = (
        vendors.select("form").filter(length("form") >= min_typo_length).distinct()
    )
    components = connected_components(_build_typo_edges(long_names))
    # A name without letters or digits cannot collide with a normalized name, so it can be its own cluster key.
    nodes = vendors.withColumn(
        "node", _compact_text_key(coalesce(nullif("form", lit("")), "vendor"))
    )
    members = lookup_join(nodes, components, ["node"], "left").withColumn(
        "cluster", coalesce("component", "node")
    )
    clusters = materialize(
        members.groupBy("cluster").agg(
            F.min(struct(-col("row_count"), "vendor"))["vendor"].alias(
                "canonical_vendor"
            ),
            F.count("*").alias("cluster_size"),
            F.sum("total_spend").alias("cluster_spend"),
        )
    )
    return lookup_join(members, clusters, ["cluster"]).select(
        "vendor", "row_count", "canonical_vendor", "cluster_size", "cluster_spend"
    )


def _rank_tokens_by_rarity(texts: DataFrame) -> DataFrame:
    """Return one row per ``word`` of each distinct token set, with its zero-based ``rarity_rank`` in the set.

    The set itself is reduced to its ``set_key``, its ``size`` and a ``bitmap`` in which each token sets a bit.
    """
    tokens = texts.select(
        "set_key", F.size("words").alias("size"), explode("words").alias("word")
    ).distinct()
    frequencies = materialize(
        tokens.groupBy("word").agg(F.count("*").alias("frequency"))
    )
    rarity_window = Window.partitionBy("set_key").orderBy("frequency", "word")
    full_set_window = rarity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lookup_join(tokens, frequencies, ["word"]).select(
        *tokens.columns,
        bit_or(bit_mask(F.hash("word"))).over(full_set_window).alias("bitmap"),
        (row_number().over(rarity_window) - 1).alias("rarity_rank"),
    )


def _generate_candidate_pairs(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of distinct token sets that meet the Jaccard threshold, plus a few false positives.

    Prefix filtering: the sizes of two sets determine their minimum overlap, so their rarest shared token is
    among the few rarest of both (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    The join keys are that token and the smaller set size. Pairs are then pruned if their bitmaps differ in
    more bits than the sets are allowed to differ in tokens.
    """

    def ceil_multiply(ratio: Fraction, count: Column) -> Column:
        return integer_divide(
            count * ratio.numerator + ratio.denominator - 1, lit(ratio.denominator)
        ).cast("int")

    size = col("size")
    smaller_size = col("smaller_size")
    min_overlap = ceil_multiply(threshold / (1 + threshold), size + smaller_size)
    signatures = materialize(
        _rank_tokens_by_rarity(texts)
        .filter(col("rarity_rank") <= size - ceil_multiply(threshold, size))
        .withColumn(
            "smaller_size", _explode_range(ceil_multiply(threshold, size), size)
        )
        .filter(col("rarity_rank") <= size - min_overlap)
        .drop("rarity_rank")
    ).rows
    smaller_sets = signatures.filter(smaller_size == size).selectExpr(
        "word", "smaller_size", "set_key AS other_key", "bitmap AS other_bitmap"
    )
    # Same-size sets that require full overlap could only match if they were identical.
    larger_sets = signatures.filter(min_overlap < size)
    return (
        tiled_join(larger_sets, smaller_sets, ["word", "smaller_size"])
        .filter((size > smaller_size) | (col("set_key") < col("other_key")))
        .filter(
            bit_count(col("bitmap").bitwiseXOR(col("other_bitmap")))
            <= size + smaller_size - 2 * min_overlap
        )
        .select("set_key", "other_key")
        .distinct()
    )


def find_similar_items(
    silver: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all pairs of item descriptions whose token sets have a Jaccard similarity of at least ``threshold``."""
    texts = materialize(
        silver.filter(col("items").isNotNull())
        .select("items")
        .distinct()
        .withColumn("words", word_set("items"))
        .withColumn("set_key", _compact_text_key(array_join("words", " ")))
    ).rows.filter(F.size("words") > 0)
    equal_sets = (
        texts.groupBy("set_key")
        .count()
        .filter("count > 1")
        .selectExpr("set_key", "set_key AS other_key")
    )
    candidate_pairs = materialize(
        _generate_candidate_pairs(texts, threshold).unionByName(equal_sets)
    ).rows
    other_texts = texts.toDF("other_items", "other_words", "other_key")
    intersection_size, union_size = (
        F.size(set_op("words", "other_words"))
        for set_op in (array_intersect, array_union)
    )
    item_columns = ("items", "other_items")
    return (
        tiled_join(
            tiled_join(candidate_pairs, texts, ["set_key"]), other_texts, ["other_key"]
        )
        .filter("set_key <> other_key OR items < other_items")
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            least(*item_columns),
            greatest(*item_columns),
            intersection_size / union_size,
        )
        .toDF("first_item", "second_item", "similarity")
    )
