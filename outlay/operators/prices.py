"""Analyze item prices and how they change over time.

Rows are first aggregated to one per item and year, month or day. Window partition sizes are
therefore bounded by the number of periods, regardless of how often an item is purchased.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    greatest,
    lag,
    lit,
    struct,
    timestamp_seconds,
    try_add,
    unix_seconds,
)

from outlay.columns import YEAR
from outlay.functions.dates import month_label, month_index, month_start
from outlay.functions.money import divide_to_cents
from outlay.scale.joins import lookup_join
from outlay.scale.scratch import Stored

ALERT_COLUMNS = ("expenseid", YEAR, "items", "vendor", "date", "cost")

_PURCHASE_FILTER = "items IS NOT NULL AND quantity > 0 AND total_cost > 0"
_DATED_CHARGE_FILTER = (
    "vendor IS NOT NULL AND items IS NOT NULL AND date IS NOT NULL AND cost > 0"
)
_YEARLY_CHARGE_FILTER = "items IS NOT NULL AND report_year IS NOT NULL AND cost > 0"


def compute_price_volume_index(silver: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year spend change into Laspeyres price and Paasche volume indices.

    Only items purchased in the category in both years are compared.
    """
    item_window = Window.partitionBy("category", "items").orderBy(YEAR)
    unit_price = col("spend").cast("double") / col("units")
    repriced_spend = F.sum(unit_price * col("before.units"))
    return (
        silver.filter(_PURCHASE_FILTER)
        .filter(col(YEAR).isNotNull())
        .groupBy("category", "items", YEAR)
        .agg(F.sum("quantity").alias("units"), F.sum("total_cost").alias("spend"))
        .withColumn("before", lag(struct(YEAR, "units", "spend")).over(item_window))
        .filter(col("before")[YEAR] + 1 == col(YEAR))
        .groupBy(YEAR, "category")
        .agg(
            count("*").alias("matched_items"),
            F.sum("before.spend").alias("previous_spend"),
            F.sum("spend").alias("total_spend"),
            (repriced_spend / F.sum("before.spend").cast("double")).alias(
                "price_index"
            ),
            (F.sum("spend").cast("double") / repriced_spend).alias("volume_index"),
        )
    )


def find_price_changes(silver: DataFrame) -> DataFrame:
    """Return the dates on which a vendor's minimum price for an item changed from the previous purchase date."""
    price_window = Window.partitionBy("vendor", "items").orderBy("date")
    return (
        silver.filter(_DATED_CHARGE_FILTER)
        .groupBy("vendor", "items", "date")
        .agg(F.min("cost").alias("price"))
        .withColumns(
            {
                f"previous_{name}": lag(name).over(price_window)
                for name in ("date", "price")
            }
        )
        .filter("price <> previous_price")
        .withColumn(
            "price_ratio",
            col("price").cast("double") / col("previous_price").cast("double"),
        )
    )


def find_cheapest_vendors(silver: DataFrame) -> DataFrame:
    """Return the cheapest vendor per report year and multi-vendor item, and the saving from using it exclusively."""
    cheapest = F.min(struct("price", "vendor"))
    saving = col("total_spend") - col("best_price") * col("total_quantity")
    return (
        silver.filter(_PURCHASE_FILTER)
        .filter(col("vendor").isNotNull())
        .groupBy(YEAR, "items", "vendor")
        .agg(F.sum("quantity").alias("units"), F.sum("total_cost").alias("spend"))
        .withColumn("price", divide_to_cents(col("spend"), col("units")))
        .groupBy(YEAR, "items")
        .agg(
            count("*").alias("vendor_count"),
            cheapest["vendor"].alias("best_vendor"),
            cheapest["price"].alias("best_price"),
            F.sum("units").alias("total_quantity"),
            F.sum("spend").alias("total_spend"),
        )
        .filter("vendor_count >= 2")
        .withColumn("saving", greatest(saving, lit(0)))
    )


def find_subscriptions(silver: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which a vendor charged the same unit cost for the same item.

    Each run is a session window. Spark pre-aggregates by month before the shuffle and merges adjacent
    months after it, so a single shuffle is enough regardless of how often a charge occurs.
    """
    # Each month is encoded as one second, so a 1.5-second gap merges only consecutive months.
    session_window = F.session_window(
        timestamp_seconds(month_index("date")), "1.5 seconds"
    )
    # Derive all month columns from this aggregate: Spark would push a window-only filter below the session merge.
    first_month = F.min(month_start("date"))
    month_count = unix_seconds("run.end").cast("int") - month_index("first")
    return (
        silver.filter(_DATED_CHARGE_FILTER)
        # Put the cost first so that most sort comparisons avoid comparing strings.
        .groupBy("cost", "vendor", "items", session_window.alias("run"))
        .agg(
            first_month.alias("first"),
            count("*").alias("row_count"),
            F.sum("total_cost").alias("total_spend"),
        )
        .select(
            "vendor",
            "items",
            "cost",
            month_label("first").alias("first_month"),
            month_label(add_months("first", month_count - 1)).alias("last_month"),
            month_count.alias("month_count"),
            "row_count",
            "total_spend",
        )
        .filter(col("month_count") >= min_months)
    )


def compute_cost_baselines(silver: DataFrame) -> DataFrame:
    """Compute each item's mean cost per report year, keyed by the following year as that year's baseline."""
    return (
        silver.filter(_YEARLY_CHARGE_FILTER)
        .groupBy("items", try_add(YEAR, lit(1)).alias(YEAR))
        .agg(divide_to_cents(F.sum("cost"), count("cost")).alias("baseline_cost"))
    )


def generate_price_alerts(
    silver: DataFrame, baselines: Stored, factor: Decimal = Decimal("1.5")
) -> DataFrame:
    """Return rows whose cost exceeds ``factor`` times the item's baseline."""
    return (
        lookup_join(silver.filter(_YEARLY_CHARGE_FILTER), baselines, ["items", YEAR])
        .filter(col("cost") > col("baseline_cost") * lit(factor))
        .select(*ALERT_COLUMNS, "baseline_cost")
    )
