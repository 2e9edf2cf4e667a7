"""Cluster vendors by their category spend mix using k-means.

A vendor's profile is the share of its spend in each category, stored as a sparse vector over all
categories. Only the centroids are dense.

Identical profiles are deduplicated into one weighted point, so they always share a segment and the many
single-category vendors add no clustering cost.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from outlay.operators.summaries import total_spend
from outlay.scale.joins import lookup_join
from outlay.scale.scratch import Stored, materialize

# Segments that explain less than this share of the variance between vendors would be misleading.
MIN_EXPLAINED_SHARE = 0.2
_MAX_STARTS = 10


@dataclass(frozen=True)
class Segmentation:
    """Each vendor's segment and distance to its centroid, and each centroid's positive shares per category."""

    vendors: DataFrame
    centres: DataFrame


def _build_vendor_profiles(silver: DataFrame) -> tuple[DataFrame, Stored]:
    """Return the vendor profiles and the mapping from category to vector index (``axis``).

    Each profile has ``total_spend`` and ``point``, an array of vector index (``axis``) and spend share (``own``).
    """
    purchases = silver.filter(
        "vendor IS NOT NULL AND category IS NOT NULL AND total_cost > 0"
    )
    spend = materialize(total_spend(purchases, ["vendor", "category"], "spend")).rows
    index = row_number().over(Window.orderBy("category")) - 1
    category_indices = materialize(
        spend.select("category").distinct().withColumn("axis", index)
    )
    # Use whole cents so that equal ratios give identical doubles, which dollar amounts do not guarantee.
    cents = (col("spend") * 100).cast("double").alias("cents")

    def to_share(entry: Column) -> Column:
        return struct(
            entry["axis"].alias("axis"),
            (entry["cents"] / col("total_cents")).alias("own"),
        )

    vendors = materialize(
        lookup_join(spend, category_indices, ["category"])
        .groupBy("vendor")
        .agg(
            F.sum("spend").alias("total_spend"),
            F.sum(cents).alias("total_cents"),
            sort_array(collect_list(struct("axis", cents))).alias("parts"),
        )
        .select("vendor", "total_spend", transform("parts", to_share).alias("point"))
    )
    return vendors.rows, category_indices


def _to_sparse_vector(dimensions: int) -> Column:
    """Convert ``point`` to an MLlib sparse vector. A JSON round trip is the only way to avoid a Python UDF."""
    struct_sql = f"named_struct('type', 0, 'size', {dimensions}, 'indices', point.axis, 'values', point.own)"
    vector_json = to_json(struct(expr(struct_sql).alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _explained_variance_ratio(model: KMeansModel, sizes: dict[int, int]) -> float:
    """Return the between-cluster sum of squares as a fraction of the total sum of squares."""
    centroids = np.array(model.clusterCenters())[list(sizes)]
    weights = np.array(list(sizes.values()))
    between_ss = weights @ np.sum(
        (centroids - np.average(centroids, axis=0, weights=weights)) ** 2, axis=1
    )
    return between_ss / (between_ss + model.summary.trainingCost)


def _fit_kmeans(
    vendors: DataFrame, dimensions: int, segment_count: int, min_explained_share: float
) -> Callable[[DataFrame], DataFrame]:
    """Fit k-means with no empty clusters and return a function that adds the ``segment`` column.

    K-means can converge to a poor local optimum, so it is restarted if the explained variance is too low.
    """
    points = materialize(vendors.groupBy("point").count())
    k = min(segment_count, points.row_count)
    if k < 2:
        return lambda df: df.withColumn("segment", lit(0))

    vector = _to_sparse_vector(dimensions)
    features = points.rows.withColumn("features", vector)
    for seed in range(_MAX_STARTS):
        init_mode = "random" if seed % 2 else "k-means||"
        kmeans = KMeans(
            k=k,
            weightCol="count",
            predictionCol="segment",
            initMode=init_mode,
            seed=seed,
            maxIter=100,
        )
        model = kmeans.fit(features)
        sizes = dict(
            model.transform(features).groupBy("segment").sum("count").collect()
        )
        if len(sizes) == k and (
            k == points.row_count
            or _explained_variance_ratio(model, sizes) >= min_explained_share
        ):
            return lambda df: model.transform(df.withColumn("features", vector))
    raise ArithmeticError(
        f"{_MAX_STARTS} starts found no {k} segments that explain {min_explained_share:.0%}"
    )


def _compute_centroids(shares: DataFrame) -> Stored:
    """Compute each segment's mean ``share`` per axis and its centroid's squared norm (``squared_length``)."""
    segment_window = Window.partitionBy("segment")
    return materialize(
        shares.groupBy("segment", "axis")
        .agg(F.sum("own").alias("summed"))
        # Each vendor's shares sum to one, so the segment total equals its vendor count.
        .withColumn(
            "vendor_count", F.round(F.sum("summed").over(segment_window)).cast("long")
        )
        .selectExpr("segment", "vendor_count", "axis", "summed / vendor_count AS share")
        .withColumn("squared_length", F.sum(col("share") ** 2).over(segment_window))
    )


def segment_vendors(
    silver: DataFrame,
    segment_count: int = 8,
    min_explained_share: float = MIN_EXPLAINED_SHARE,
) -> Segmentation:
    """Segment the vendors that have positive spend in any category.

    Raises ``ArithmeticError`` if the segments explain less than ``min_explained_share`` of the profiles' variance.
    """
    vendors, category_indices = _build_vendor_profiles(silver)
    assign_segments = _fit_kmeans(
        vendors, category_indices.row_count, segment_count, min_explained_share
    )
    columns = ("vendor", "total_spend", "segment")
    shares = assign_segments(vendors).select(*columns, inline("point"))
    centroids = _compute_centroids(shares)

    # ||x - c||^2 = ||c||^2 + sum(x * (x - 2c)), so only the vendor's non-zero shares are needed.
    vendor_share = col("own")
    centroid_share = col("share")
    distance = sqrt(
        greatest(
            F.max("squared_length")
            + F.sum(vendor_share * (vendor_share - 2 * centroid_share)),
            lit(0.0),
        )
    )
    return Segmentation(
        vendors=lookup_join(shares, centroids, ["segment", "axis"])
        .groupBy(*columns)
        .agg(distance.alias("distance")),
        centres=lookup_join(centroids.rows, category_indices, ["axis"]).select(
            "segment", "vendor_count", "category", "share"
        ),
    )
