"""Predict an expense's category from its item and vendor with a decision list.

A feature (the ``clue`` column) is an exact item or vendor string, or one of its tokens. Each feature maps
to its most frequent category, with a confidence that increases with its precision and support. A row's
highest-confidence feature determines the prediction (Yarowsky, "Decision Lists for Lexical Ambiguity
Resolution", 1994). For example, "copy paper" is classified by exact match, an unseen variant of it by
its tokens, and a generic "service fee" by its vendor.

The model is a table with one row per feature. It grows with the data and is never collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from outlay.functions.text import word_set
from outlay.scale.joins import Lookup, lookup_join, join_lookups
from outlay.scale.scratch import Stored, materialize

FIELDS = ("items", "vendor")
# Number of standard errors by which a feature's observed precision is discounted.
WILSON_Z_SCORE = 1.5


def is_labelled() -> Column:
    """True for a row with a category that is neither null nor empty."""
    return col("category").isNotNull() & (col("category") != "")


def _unpivot_text_fields(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the text columns into ``field`` and ``text``, keeping ``id_columns``."""
    return df.unpivot(list(id_columns), list(FIELDS), "field", "text")


def _extract_features() -> Column:
    """Explode ``text`` into features. The empty feature is always included as a majority-class fallback."""
    tokens = word_set(coalesce("text", lit("")))
    return explode(
        array_compact(concat(array(lit(""), concat(lit("="), "text")), tokens))
    ).alias("clue")


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for ``successes / trials``."""
    margin = WILSON_Z_SCORE * sqrt(
        successes * (1 - successes / trials) + WILSON_Z_SCORE**2 / 4
    )
    return (successes + WILSON_Z_SCORE**2 / 2 - margin) / (trials + WILSON_Z_SCORE**2)


@dataclass(frozen=True)
class CategoryModel:
    """Decision list classifier for expense categories.

    ``rules`` has one row per ``field`` and ``clue``, with its ``confidence`` and predicted category (``verdict``).
    """

    rules: Stored

    @classmethod
    def fit(cls, silver: DataFrame) -> "CategoryModel":
        """Fit on the labelled rows. Rows are aggregated first, so only distinct texts are tokenized."""
        majority_category = F.min(struct(-col("rows"), "category"))["category"]
        return cls(
            materialize(
                _unpivot_text_fields(silver.filter(is_labelled()), "category")
                .groupBy("field", "text", "category")
                .count()
                .select("field", _extract_features(), "category", "count")
                .groupBy("field", "clue", "category")
                .agg(F.sum("count").alias("rows"))
                .groupBy("clue", "field")
                .agg(
                    _wilson_lower_bound(F.max("rows"), F.sum("rows")).alias(
                        "confidence"
                    ),
                    majority_category.alias("verdict"),
                )
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_category``, based only on each row's items and vendor.

        The prediction is null only if the training data had no labelled rows.
        """
        features = (
            _unpivot_text_fields(df)
            .distinct()
            .select("field", "text", _extract_features())
        )
        predictions = materialize(
            lookup_join(features, self.rules, ["field", "clue"])
            .groupBy("text", "field")
            .agg(F.max(struct("confidence", "verdict")).alias("best"))
            .select("field", "text", "best.*")
        )

        def build_field_lookup(field: str) -> Lookup:
            prediction = struct("confidence", "verdict").alias(f"by_{field}")
            field_df = predictions.rows.filter(col("field") == field).select(
                col("text").alias(field), prediction
            )
            return Lookup(predictions.narrowed(field_df), [field], "left")

        best_prediction = greatest(*(f"by_{field}" for field in FIELDS))
        joined = join_lookups(df, *map(build_field_lookup, FIELDS))
        return joined.select(
            *df.columns, best_prediction["verdict"].alias("predicted_category")
        )


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of labelled rows predicted correctly."""
    return avg(
        when(
            is_labelled(),
            col("category").eqNullSafe(col("predicted_category")).cast("int"),
        )
    )
