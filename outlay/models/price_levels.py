"""Estimate each vendor's price level, controlling for its item mix.

The model is ``mean log cost(vendor, item) = item effect + vendor effect``, fitted by least squares
with a ridge penalty that shrinks the effects of vendors with few items toward zero. Given the vendor
effects, an item's effect is a simple mean, so only the vendor effects are unknown. They are solved by
preconditioned conjugate gradients: every vector is a table with one row per vendor, and each iteration
makes two passes over the vendor-item pairs, which use integer surrogate keys instead of names. The pairs
are partitioned once for each pass, so an iteration shuffles only the vectors.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, monotonically_increasing_id

from outlay.scale.joins import lookup_join, reusable_lookup_join
from outlay.scale.scratch import Stored, materialize

L2_PENALTY = 1

_VECTOR_COLUMNS = ("pair_count", "effect", "residual", "direction")

LinkJoinFn = Callable[[DataFrame], DataFrame]


def _with_response(
    join_on_vendor: LinkJoinFn, join_on_item: LinkJoinFn, state: DataFrame
) -> Stored:
    """Add ``response``, the product of the system matrix and ``direction``.

    This is the decrease in each vendor's residual per unit step along the search direction.
    """
    item_deltas = (
        join_on_vendor(state.select("vendor_no", "direction"))
        .groupBy("item_no")
        .agg(avg("direction"))
    )
    response = col("direction") * (col("pair_count") + L2_PENALTY) - col("absorbed")
    return materialize(
        join_on_item(item_deltas.toDF("item_no", "absorbed"))
        .unionByName(state, allowMissingColumns=True)
        .groupBy("vendor_no")
        .agg(*(F.sum(name).alias(name) for name in (*_VECTOR_COLUMNS, "absorbed")))
        .select("vendor_no", *_VECTOR_COLUMNS, response.alias("response")),
        curvature=F.sum(col("direction") * col("response")),
    )


def _solve_vendor_effects(
    join_on_vendor: LinkJoinFn,
    join_on_item: LinkJoinFn,
    vendors: Stored,
    tolerance: float,
    max_steps: int,
) -> Stored:
    """Solve for the ``effect`` of each ``vendor_no``, starting from the residuals with all effects at zero."""
    # Preconditioned residual: the gap between a vendor's effect and its optimum given the current item effects.
    correction = col("residual") / (col("pair_count") + L2_PENALTY)
    checkpoint, prev_error = vendors, float("inf")
    state = vendors.rows.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    for _ in range(max_steps):
        aggregations = (
            F.sum(col("residual") * correction),
            F.max(F.abs(correction)),
            avg(correction),
        )
        error, max_correction, mean_correction = state.agg(*aggregations).first()
        if max_correction is None or max_correction < tolerance:
            return checkpoint.narrowed(state.select("vendor_no", "effect"))

        # The effects sum to zero at the solution. Subtracting the mean correction at every step removes
        # the direction in which convergence is slowest.
        direction = (
            correction - mean_correction + col("direction") * (error / prev_error)
        )
        next_state = state.withColumn("direction", direction).select(
            "vendor_no", *_VECTOR_COLUMNS
        )
        prev_checkpoint = checkpoint
        checkpoint = _with_response(join_on_vendor, join_on_item, next_state)
        prev_error = error
        if prev_checkpoint is not vendors:
            prev_checkpoint.discard()
        step_size = error / checkpoint.metrics["curvature"]
        state = checkpoint.rows.withColumns(
            {
                "effect": col("effect") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("response"),
            }
        )
    raise ArithmeticError(
        f"vendor effects are not within {tolerance} after {max_steps} steps"
    )


def price_levels(
    silver: DataFrame, tolerance: float = 0.0009, max_steps: int = 200
) -> DataFrame:
    """Estimate vendor and item effects on log cost. A positive vendor effect means higher prices."""
    pair_count = count("*").alias("pair_count")
    row_id = monotonically_increasing_id()
    pairs = materialize(
        silver.filter("vendor IS NOT NULL AND items IS NOT NULL AND cost > 0")
        .groupBy("vendor", "items")
        .agg(avg(log("cost")).alias("log_cost"))
    ).rows
    items = materialize(
        pairs.groupBy("items")
        .agg(avg("log_cost").alias("item_mean"))
        .withColumn("item_no", row_id)
    )
    enriched_pairs = lookup_join(pairs, items, ["items"])
    residual = F.sum(col("log_cost") - col("item_mean")).alias("residual")
    vendors = materialize(
        enriched_pairs.groupBy("vendor")
        .agg(pair_count, residual)
        .withColumn("vendor_no", row_id)
    )
    links = materialize(
        lookup_join(enriched_pairs, vendors, ["vendor"]).select("vendor_no", "item_no")
    ).rows

    with (
        reusable_lookup_join(
            links, "vendor_no", vendors.narrowed(vendors.rows.drop("vendor"))
        ) as join_on_vendor,
        reusable_lookup_join(
            links, "item_no", items.narrowed(items.rows.drop("items"))
        ) as join_on_item,
    ):
        effects = _solve_vendor_effects(
            join_on_vendor, join_on_item, vendors, tolerance, max_steps
        )
    vendor_effects = lookup_join(vendors.rows, effects, ["vendor_no"]).select(
        "vendor", "pair_count", "effect"
    )
    item_effects = (
        lookup_join(pairs, vendors.narrowed(vendor_effects), ["vendor"])
        .groupBy("items")
        .agg(pair_count, avg(col("log_cost") - col("effect")).alias("effect"))
    )
    return vendor_effects.selectExpr(
        "'vendor' AS kind", "vendor AS name", "pair_count", "effect"
    ).union(item_effects.selectExpr("'item'", "items", "pair_count", "effect"))
