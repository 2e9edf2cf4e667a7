"""Data quality and completeness checks for stored expenses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    getbit,
    length,
    lit,
    pmod,
    rand,
    row_number,
    sequence,
    sqrt,
    struct,
    to_date,
    trim,
    when,
)

from outlay.columns import RAW_COLUMNS, YEAR
from outlay.functions.money import sum_or_zero
from outlay.functions.numbers import WORD_BITS, bit_mask
from outlay.functions.text import is_blank
from outlay.operators.summaries import total_spend
from outlay.scale.joins import broadcast_join_by_year, lookup_join
from outlay.scale.ordering import ordered_scan
from outlay.scale.scratch import materialize

_CONTENT_COLUMNS = ("items", "category", "cost", "quantity", "date", "vendor")


def profile_columns(
    bronze: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Compute null, blank, padded and distinct counts and the maximum length per column and report year."""
    value = col("value")
    count_conditions = {
        "row_count": lit(True),
        "null_count": value.isNull(),
        "blank_count": is_blank(value),
        "padded_count": ~is_blank(value) & (trim(value) != value),
    }
    return (
        bronze.select(YEAR, *(col(name).cast("string") for name in columns))
        .unpivot(YEAR, list(columns), "column_name", "value")
        .groupBy(YEAR, "column_name", "value")
        .count()
        .groupBy(YEAR, "column_name")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def compute_load_quality(bronze: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Compare each load date's share of ``rejected`` rows with that of the preceding ``lookback_days``.

    ``is_alarming`` flags anomalies, such as those caused by an upstream format change: a rejected count
    more than four standard deviations above the expected count, with a one-row tolerance for small loads.
    """
    daily_counts = bronze.groupBy(to_date("ingestion_timestamp").alias("day")).agg(
        count("*").alias("rows"), count_if("rejected").alias("rejected")
    )

    def sum_current_day(name: str) -> Column:
        return F.sum(when(col("days_later") == 0, col(name)))

    def sum_prior_days(name: str) -> Column:
        return F.sum(when(col("days_later") > 0, col(name)))

    expected_rejects = col("row_count") * col("usual_share") + 1
    return (
        daily_counts.withColumn(
            "days_later", explode(sequence(lit(0), lit(lookback_days)))
        )
        .groupBy(date_add("day", "days_later").alias("load_date"))
        .agg(
            sum_current_day("rows").alias("row_count"),
            sum_current_day("rejected").alias("rejected_rows"),
            (sum_current_day("rejected") / sum_current_day("rows")).alias(
                "rejected_share"
            ),
            (sum_prior_days("rejected") / sum_prior_days("rows")).alias("usual_share"),
        )
        .filter(col("row_count").isNotNull())
        .withColumn(
            "is_alarming",
            coalesce(
                col("rejected_rows") > expected_rejects + 4 * sqrt(expected_rejects),
                lit(False),
            ),
        )
    )


def _get_duplicate_id_rows(silver: DataFrame) -> DataFrame:
    """Return rows with a duplicate id. Only the id column is aggregated, to avoid shuffling wide rows."""
    rows_with_id = silver.filter(col("expenseid").isNotNull())
    duplicate_ids = materialize(
        rows_with_id.groupBy("expenseid")
        .count()
        .filter("count > 1")
        .select("expenseid")
    )
    return lookup_join(rows_with_id, duplicate_ids, ["expenseid"], "left_semi")


def compute_duplicate_spend(silver: DataFrame) -> DataFrame:
    """Compute how much copied and resent rows overstate spend per report year and category.

    Among rows with the same report year, id, content and amount, all but one count as duplicates.
    """
    duplicate_count = col("count") - 1
    duplicates = (
        _get_duplicate_id_rows(silver)
        .groupBy(YEAR, "expenseid", *_CONTENT_COLUMNS, "total_cost")
        .count()
        .select(
            YEAR,
            "category",
            duplicate_count.alias("repeats"),
            (duplicate_count * col("total_cost")).alias("overstated"),
        )
    )
    return (
        total_spend(silver, [YEAR, "category"], "reported")
        .unionByName(duplicates, allowMissingColumns=True)
        .groupBy(YEAR, "category")
        .agg(
            sum_or_zero("reported").alias("reported_spend"),
            sum_or_zero("repeats").alias("repeated_rows"),
            sum_or_zero("overstated").alias("repeated_spend"),
        )
        .withColumn("net_spend", col("reported_spend") - col("repeated_spend"))
    )


def find_id_conflicts(silver: DataFrame) -> DataFrame:
    """Classify duplicate ids as ``copy`` (same load), ``resent`` (multiple loads) or ``conflict`` (content differs)."""
    version = struct(*_CONTENT_COLUMNS)
    duplicate_kind = (
        when(col("version_count") > 1, "conflict")
        .when(col("load_count") > 1, "resent")
        .otherwise("copy")
    )
    return (
        _get_duplicate_id_rows(silver)
        .groupBy("expenseid")
        .agg(
            count("*").alias("row_count"),
            count_distinct(version).alias("version_count"),
            count_distinct("ingestion_timestamp").alias("load_count"),
            F.sum("total_cost").alias("total_spend"),
        )
        .select(
            "expenseid",
            "row_count",
            "version_count",
            "load_count",
            duplicate_kind.alias("kind"),
            "total_spend",
        )
    )


def find_id_gaps(silver: DataFrame) -> DataFrame:
    """Return the ranges of missing ids between the minimum and maximum expense id.

    Ids are packed into 64-bit bitmaps before the shuffle, a 64x reduction for sequential ids.
    """
    bitmaps = (
        silver.filter(col("expenseid").isNotNull())
        .groupBy((col("expenseid") - pmod("expenseid", lit(WORD_BITS))).alias("base"))
        .agg(
            bit_or(bit_mask(col("expenseid"))).alias("bitmap"),
            F.min("expenseid").alias("first_id"),
        )
    )
    current_id = col("base") + col("bit")
    higher_bits = expr("bitmap >>> bit >>> 1")
    # Subtracting one flips all bits up to and including the lowest set bit.
    next_id_offset = bit_count(higher_bits.bitwiseXOR(higher_bits - 1))
    next_id = when(higher_bits != 0, current_id + next_id_offset).otherwise(
        col("next_first_id")
    )
    return (
        ordered_scan(bitmaps, groups=[], order=["base"], leads=["first_id"])
        .withColumn("bit", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .filter(getbit("bitmap", "bit") == 1)
        .select(current_id.alias("lower"), next_id.alias("higher"))
        .filter("higher - 1 > lower")
        .selectExpr(
            "lower + 1 AS gap_start",
            "higher - 1 AS gap_end",
            "higher - 1 - lower AS missing_count",
        )
    )


def sample_by_year(df: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` random rows per report year, with that year's total row count."""
    detail_columns = [name for name in df.columns if name != YEAR]
    year_counts = df.groupBy(YEAR).agg(count("*").alias("row_count"))
    # Sort only the rows with the lowest random values. The probability that too few remain is below 1e-30.
    oversample_size = 10 * sample_size + 100
    return (
        broadcast_join_by_year(df.withColumn("draw", rand(seed=0)), year_counts)
        .filter(col("draw") * col("row_count") < oversample_size)
        .withColumn(
            "sample_no", row_number().over(Window.partitionBy(YEAR).orderBy("draw"))
        )
        .filter(col("sample_no") <= sample_size)
        .select(YEAR, "sample_no", "row_count", *detail_columns)
    )
