"""Column names and schemas for the lake layers."""

YEAR = "report_year"
# The last partition column of a table that a stream appends to.
BATCH = "stream_batch"
# All source columns under their original header names, retained for reports loaded by explicit path.
DELIVERED = "delivered"
OPTIONAL_COLUMNS = {DELIVERED}

# Expense attributes in the source reports. The "quanitity" typo matches the source header.
EXPENSE_FIELDS = ("category", "items", "cost", "quanitity", "date", "remarks", "vendor")
RAW_COLUMNS = ("expenseid", *EXPENSE_FIELDS)
LINEAGE_COLUMNS = ("source_file", YEAR, "ingestion_timestamp")

BRONZE_COLUMNS = (*RAW_COLUMNS, *LINEAGE_COLUMNS)
RAW_BRONZE_SCHEMA = (
    "".join(f"{name} string, " for name in RAW_COLUMNS)
    + f"source_file string, {YEAR} int, ingestion_timestamp timestamp_ntz"
)
SILVER_COLUMNS = (
    "expenseid",
    "items",
    "category",
    "cost",
    "quantity",
    "total_cost",
    "date",
    "remarks",
    "vendor",
    *LINEAGE_COLUMNS,
)
