"""Predict the expected unit cost of a purchase.

Price differences are multiplicative, so the model sums effects on log cost, each fitted to the
residuals of the previous ones:

1. Item tokens and category. Each contributes the mean log cost of the products that have it, and a
   low-variance token ("diesel") is weighted more than a high-variance one ("premium").
2. The product, defined as an item within a category, shrunk toward the token-based estimate when it
   has few rows.
3. A yearly drift, which saturates smoothly far from the years in which a product was bought.
4. The vendor, shrunk toward zero when it has few rows.

The model consists of token, product and vendor tables, which grow with the data and are never
collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    lit,
    log,
    tanh,
    try_divide,
    var_pop,
    zeroifnull,
)

from outlay.functions.text import word_set
from outlay.scale.joins import Lookup, lookup_join, join_lookups
from outlay.scale.scratch import Stored, materialize

PRODUCT_KEYS = ("items", "category")
# Pseudo-counts that shrink the effects of rarely seen products and vendors toward zero.
PRODUCT_PRIOR_ROWS = 2
VENDOR_PRIOR_ROWS = 8
# Added to a token's sum of squared deviations, so a token seen in only one product has non-zero variance.
WORD_PRIOR_VARIANCE = 0.3
# Per-year rate at which the drift saturates. More distant dates are more likely to be wrong.
DRIFT_DAMPING = 0.1


def _tokenize_products(products: DataFrame) -> DataFrame:
    """Explode each product into one row per ``word``. All get the empty token, which captures the global mean."""
    base_tokens = array(lit(""), concat_ws("=", lit("category"), "category"))
    return products.withColumn(
        "word", explode(array_union(base_tokens, word_set(coalesce("items", lit("")))))
    )


def _damped_year_offset(year: Column) -> Column:
    """Return the offset of ``year`` from the product's mean purchase year, with large offsets damped by tanh."""
    return zeroifnull(tanh((year - col("usual_year")) * DRIFT_DAMPING) / DRIFT_DAMPING)


@dataclass(frozen=True)
class ProductPrices:
    """Per-product and per-token statistics for the model's first two effects."""

    products: Stored
    words: Stored

    @classmethod
    def fit(cls, purchases: DataFrame) -> "ProductPrices":
        """Fit on rows with the product keys, ``log_cost`` and ``year``."""
        products = materialize(
            purchases.groupBy(*PRODUCT_KEYS).agg(
                count("*").alias("rows"),
                avg("log_cost").alias("own_mean"),
                avg("year").alias("usual_year"),
            )
        )
        variance = var_pop("own_mean") + WORD_PRIOR_VARIANCE / count("*")
        token_stats = (
            avg("own_mean").alias("word_mean"),
            (variance**-2).alias("word_weight"),
        )
        return cls(
            products,
            materialize(
                _tokenize_products(products.rows).groupBy("word").agg(*token_stats)
            ),
        )

    def levels(self, products: DataFrame) -> Lookup:
        """Build a lookup of baseline log cost (``level``) and mean purchase year (``usual_year``).

        ``products`` must be distinct and may include products not seen in training.
        """
        token_estimates = (
            lookup_join(_tokenize_products(products), self.words, ["word"])
            .groupBy(*PRODUCT_KEYS)
            .agg(
                (
                    F.sum(col("word_mean") * col("word_weight")) / F.sum("word_weight")
                ).alias("vote")
            )
        )
        product_weight = col("rows") / (col("rows") + PRODUCT_PRIOR_ROWS)
        level = col("vote") + zeroifnull(
            (col("own_mean") - col("vote")) * product_weight
        )
        joined = lookup_join(token_estimates, self.products, PRODUCT_KEYS, "left")
        return Lookup(
            materialize(
                joined.select(*PRODUCT_KEYS, level.alias("level"), "usual_year")
            ),
            PRODUCT_KEYS,
            "left",
        )


@dataclass(frozen=True)
class CostModel:
    """Unit cost model combining all four effects. ``drift`` is the yearly change in log cost."""

    prices: ProductPrices
    vendors: Stored
    drift: float

    @classmethod
    def fit(cls, silver: DataFrame) -> "CostModel":
        """Fit on the rows with a positive cost."""
        purchases = silver.filter("cost > 0").select(
            *PRODUCT_KEYS,
            "vendor",
            log("cost").alias("log_cost"),
            F.year("date").alias("year")
        )
        prices = ProductPrices.fit(purchases)
        residual = col("log_cost") - col("level")
        offset = _damped_year_offset(col("year"))
        # Weight each row by the damping curve's derivative, so misdated rows have little influence on the drift.
        leverage = offset * (1 - (offset * DRIFT_DAMPING) ** 2)
        terms = {
            "excess": residual,
            "years": offset,
            "co_movement": residual * leverage,
            "squared_years": offset * leverage,
        }
        vendors = materialize(
            join_lookups(
                purchases, prices.levels(prices.products.rows.select(*PRODUCT_KEYS))
            )
            .groupBy("vendor")
            .agg(
                count("*").alias("rows"),
                *(F.sum(value).alias(name) for name, value in terms.items())
            ),
            drift=try_divide(F.sum("co_movement"), F.sum("squared_years")),
        )
        drift = vendors.metrics["drift"] or 0.0
        effect = (col("excess") - drift * col("years")) / (
            col("rows") + VENDOR_PRIOR_ROWS
        )
        return cls(
            prices,
            vendors.narrowed(
                vendors.rows.select("vendor", effect.alias("vendor_effect"))
            ),
            drift,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_cost``, based only on each row's items, category, vendor and date.

        The prediction is null only if the training data had no positive costs.
        """
        levels = self.prices.levels(df.select(*PRODUCT_KEYS).distinct())
        joined = join_lookups(df, levels, Lookup(self.vendors, ["vendor"], "left"))
        log_cost = (
            col("level")
            + self.drift * _damped_year_offset(F.year("date"))
            + zeroifnull("vendor_effect")
        )
        return joined.select(*df.columns, exp(log_cost).alias("predicted_cost"))


def mean_absolute_log_error() -> Column:
    """Return an aggregate expression for the mean of ``abs(log(predicted / actual))`` over positive costs."""
    return avg(F.abs(log("predicted_cost") - log("cost")))
