"""DuckDB SQL fragments shared across queries."""

RAW_FIELDS_SQL = "category, items, cost, quanitity, date, remarks, vendor"
BRONZE_FIELDS_SQL = (
    f"expenseid, {RAW_FIELDS_SQL}, source_file, report_year, ingestion_timestamp"
)
SILVER_FIELDS_SQL = """
    expenseid, items, category, cost::DOUBLE AS cost, quantity, total_cost::DOUBLE AS total_cost,
    date, remarks, vendor, source_file, report_year, ingestion_timestamp
"""


def divide_to_cents_sql(amount: str, count: str) -> str:
    """Build SQL that divides an amount (up to four decimals) by a count, rounding half away from zero to cents."""
    scaled_amount = f"(abs({amount}) * 10000)::HUGEINT"
    return f"(sign({amount}) * (({scaled_amount} + 50 * {count}) // (100 * {count})))::DECIMAL(30, 0) * 0.01"


def iso_date_sql(text: str) -> str:
    """Build SQL that parses a yyyy-MM-dd string as a date, yielding null if it is invalid."""
    return f"""
        CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} NOT LIKE '0000%'
             THEN try_cast({text} AS DATE) END"""


SPEND_METRICS_SQL = f"""
    sum(total_cost)::DOUBLE AS total_spend, count(expenseid) AS transaction_count,
    ({divide_to_cents_sql("sum(cost)", "count(cost)")})::DOUBLE AS avg_cost_per_item
"""

_STRIPPED_COST_SQL = "trim(replace(replace(cost, '$', ''), ',', ''), ' ')"
PARSED_COST_SQL = f"""
    CASE WHEN regexp_full_match({_STRIPPED_COST_SQL}, '[+-]?(0*[0-9]{{1,12}}([.][0-9]*)?|[.][0-9]+)')
         THEN {_STRIPPED_COST_SQL}::DECIMAL(24, 4) END"""
PARSED_QUANTITY_SQL = """
    CASE WHEN regexp_full_match(quanitity, ' *[+-]?[0-9]+ *') THEN try_cast(quanitity AS INTEGER) END"""
PARSED_DATE_SQL = iso_date_sql("trim(date, ' ')")
NORMALIZED_CATEGORY_SQL = """
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(category, ' ')), ' ')], ' ')"""
REJECT_FLAGS_SQL = f"""
    cost IS NOT NULL AND {PARSED_COST_SQL} IS NULL AS bad_cost,
    quanitity IS NOT NULL AND {PARSED_QUANTITY_SQL} IS NULL AS bad_quantity,
    date IS NOT NULL AND {PARSED_DATE_SQL} IS NULL AS bad_date
"""


def cleaned_sql(bronze_relation: str) -> str:
    """Build a subquery that cleans a bronze relation's raw fields and passes other columns through."""
    return f"""(
        SELECT * EXCLUDE (quanitity) REPLACE (
                   {NORMALIZED_CATEGORY_SQL} AS category, {PARSED_COST_SQL} AS cost,
                   {PARSED_DATE_SQL} AS date, coalesce(remarks, 'N/A') AS remarks),
               {PARSED_QUANTITY_SQL} AS quantity,
               round({PARSED_COST_SQL} * {PARSED_QUANTITY_SQL}, 2) AS total_cost
        FROM {bronze_relation})"""


def ranked_categories_sql(silver_relation: str) -> str:
    """Build a subquery that computes spend metrics and spend rank per report year and category."""
    return f"""(
        SELECT report_year, category, {SPEND_METRICS_SQL},
               rank() OVER (PARTITION BY report_year ORDER BY sum(total_cost) DESC NULLS LAST)::INTEGER AS spend_rank
        FROM {silver_relation} GROUP BY report_year, category)"""


def combined_summary_sql(silver_relation: str) -> str:
    """Build a query that joins category metrics to the top categories of the same report year."""
    return f"""
        WITH ranked AS {ranked_categories_sql(silver_relation)}
        SELECT own.* EXCLUDE (spend_rank), top.category AS top_category, top.total_spend AS top_category_spend
        FROM ranked own LEFT JOIN ranked top ON own.report_year = top.report_year AND top.spend_rank = 1
    """


SPLIT_LINES_SQL = """
    placed AS (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header FROM report_lines),
    split AS (
        SELECT *, [
            CASE WHEN regexp_full_match(field, '".*"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(
                ',' || CASE WHEN is_header THEN ltrim(line_text, chr(65279)) ELSE line_text END,
                ',((?:[^,"]|"[^"]*"?)*)', 1)] AS fields
        FROM placed),
    headers AS (
        SELECT file_path, fields AS names, [lower(name) FOR name IN fields] AS lowered FROM split WHERE is_header),
    records AS (SELECT * FROM split WHERE NOT is_header AND trim(line_text, ' ') <> '')
"""


def _cell_sql(column_name: str) -> str:
    return f"nullif(fields[list_position(lowered, '{column_name}')], '')"


REPORTS_WITH_FIELD_COUNTS_SQL = f"""
    WITH {SPLIT_LINES_SQL}
    SELECT {_cell_sql("expenseid")} AS expenseid, {_cell_sql("category")} AS category,
           {_cell_sql("items")} AS items, {_cell_sql("cost")} AS cost,
           coalesce({_cell_sql("quanitity")}, {_cell_sql("quantity")}) AS quanitity,
           {_cell_sql("date")} AS date, {_cell_sql("remarks")} AS remarks, {_cell_sql("vendor")} AS vendor,
           string_split(file_path, '/')[-1] AS source_file,
           try_cast(regexp_extract(source_file, '[0-9]{{4}}') AS INTEGER) AS report_year,
           len([field FOR field IN fields[:len(names)] IF field <> '']) AS filled_fields
    FROM records JOIN headers USING (file_path)
"""
LOADED_REPORTS_SQL = (
    f"SELECT * EXCLUDE (filled_fields) FROM ({REPORTS_WITH_FIELD_COUNTS_SQL})"
)
BRONZE_LATE_UNION_SQL = """(
    SELECT *, false AS is_late FROM bronze_expenses UNION ALL BY NAME SELECT *, true AS is_late FROM late_expenses)"""

VALID_CORRECTIONS_SQL = """(
    SELECT DISTINCT * FROM expense_corrections
    WHERE expenseid IS NOT NULL AND change_type IN ('upsert', 'delete'))"""
DEDUPLICATED_CORRECTIONS_SQL = f"""(
    SELECT * FROM {VALID_CORRECTIONS_SQL}
    QUALIFY row_number() OVER (PARTITION BY expenseid ORDER BY changed_at DESC, change_id DESC) = 1)"""
