"""Handle corrections, restatements and duplicate loads of raw expenses.

The latest row per id is selected with an aggregation rather than a window, so partial aggregation
reduces a skewed id to one row per task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from outlay.columns import BRONZE_COLUMNS, EXPENSE_FIELDS, YEAR
from outlay.config import CleaningRules
from outlay.functions.money import sum_or_zero
from outlay.operators.cleaning import DEFAULT_RULES, line_amount
from outlay.scale.joins import lookup_join
from outlay.scale.ordering import ordered_scan
from outlay.scale.scratch import Stored

CORRECTIONS_SOURCE = "corrections"


def filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Keep corrections with an expense id and a valid change type, converting the type to ``is_deleted``."""
    is_upsert = col("change_type") == "upsert"
    return corrections.filter(
        "expenseid IS NOT NULL AND change_type IN ('upsert', 'delete')"
    ).select(
        "expenseid",
        "change_id",
        "changed_at",
        (~is_upsert).alias("is_deleted"),
        *(when(is_upsert, col(name)).alias(name) for name in (*EXPENSE_FIELDS, YEAR)),
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each expense, ordered by ``changed_at``, then ``change_id``.

    Applying this incrementally to its own output plus new changes matches a full recompute,
    so arrival order and redelivery do not affect the result.
    """
    order_columns = ("changed_at", "change_id")
    value_columns = [
        name for name in changes.columns if name not in ("expenseid", *order_columns)
    ]
    latest = changes.groupBy("expenseid").agg(
        F.max(struct(*order_columns, *value_columns)).alias("latest")
    )
    return latest.select("expenseid", "latest.*").select(*changes.columns)


def upserts_to_bronze_rows(latest_changes: DataFrame) -> DataFrame:
    """Convert the upserts in ``latest_changes`` to the bronze schema."""
    lineage = {
        "source_file": lit(CORRECTIONS_SOURCE),
        "ingestion_timestamp": col("changed_at"),
    }
    return (
        latest_changes.filter("NOT is_deleted")
        .withColumns(lineage)
        .select(*BRONZE_COLUMNS)
    )


def apply_changes(bronze: DataFrame, latest_changes: Stored) -> DataFrame:
    """Apply each expense's latest delete or upsert to the bronze rows."""
    changed_ids = latest_changes.narrowed(latest_changes.rows.select("expenseid"))
    unchanged = lookup_join(bronze, changed_ids, ["expenseid"], "left_anti")
    return unchanged.unionByName(
        upserts_to_bronze_rows(latest_changes.rows), allowMissingColumns=True
    )


def build_version_history(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per upsert, valid from its timestamp until the expense's next correction."""
    value_columns = ("category", "cost", "quanitity", "vendor")
    upsert_flag = (~col("is_deleted")).cast("int").alias("upserts")
    changes = filter_valid_corrections(corrections).select(
        "expenseid", "changed_at", "change_id", upsert_flag, *value_columns
    )
    return (
        ordered_scan(
            changes.distinct(),
            ["expenseid"],
            ["changed_at", "change_id"],
            ["upserts"],
            ["changed_at"],
        )
        .filter("upserts = 1")
        .select(
            "expenseid",
            col("running_upserts").cast("int").alias("version"),
            "change_id",
            col("changed_at").alias("valid_from"),
            col("next_changed_at").alias("valid_to"),
            col("next_changed_at").isNull().alias("is_current"),
            *value_columns,
        )
    )


def deduplicate_by_latest_load(bronze: DataFrame) -> DataFrame:
    """Keep the most recently loaded row for each id, with the id's original row count in ``copies``.

    Ties within a load go to the row that sorts first. Rows with a null id cannot be matched and are all kept.
    """
    age = lit("1970-01-01").cast("timestamp_ntz") - col("ingestion_timestamp")
    latest_row = F.min(struct(age.alias("age"), *BRONZE_COLUMNS[1:]))
    deduplicated = (
        bronze.filter(col("expenseid").isNotNull())
        .groupBy("expenseid")
        .agg(latest_row.alias("row"), count("*").alias("copies"))
        .select("expenseid", "row.*", "copies")
        .drop("age")
    )
    null_id_rows = bronze.filter(col("expenseid").isNull()).select(
        *BRONZE_COLUMNS, lit(1).alias("copies")
    )
    return deduplicated.unionByName(null_id_rows)


def compare_reports(
    old_df: DataFrame, new_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the expenses added, removed or changed between two versions of the reports."""
    key_columns = (YEAR, "expenseid")
    compared_columns = (YEAR, "expenseid", *EXPENSE_FIELDS)
    versions = (
        old_df.select(*compared_columns, lit(False).alias("is_new"))
        .union(new_df.select(*compared_columns, lit(True)))
        .groupBy(*compared_columns)
        .agg(
            count_if(~col("is_new")).alias("old_rows"),
            count_if("is_new").alias("new_rows"),
        )
    )
    count_diff = col("new_rows") - col("old_rows")
    status = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return (
        versions.groupBy(*key_columns)
        .agg(
            bool_or(count_diff != 0).alias("differs"),
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
            sum_or_zero(
                when(count_diff != 0, count_diff * line_amount(versions, rules))
            ).alias("spend_change"),
        )
        .filter("differs")
        .select(
            *key_columns, status.alias("status"), "old_rows", "new_rows", "spend_change"
        )
    )
