"""Fuzzy matching queries that find spelling variants of categories, vendors and items."""

from pyspark.sql import DataFrame, SparkSession

from outlay.functions.money import cast_decimals_to_double
from outlay.operators import spellings
from outlay.queries.inputs import SILVER, load


def _edit_distance_sql(left: str, right: str) -> str:
    """Build SQL for the character-level Levenshtein distance between two strings.

    DuckDB counts edits in bytes, so non-ASCII input is first re-encoded as one byte per character.
    """

    def encode_single_byte(text: str) -> str:
        return f"""coalesce(array_to_string(
            [chr(instr({left} || {right}, {text}[place])::INTEGER)
             FOR place IN range(1, length({text}) + 1)], ''), '')"""

    return f"""CASE WHEN strlen({left} || {right}) = length({left} || {right}) THEN levenshtein({left}, {right})
                    ELSE levenshtein({encode_single_byte(left)}, {encode_single_byte(right)}) END"""


def category_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical spelling for each category so that variants can be aggregated together.

    The suggestion is the most frequent category within a case-insensitive edit distance of two.
    """
    return cast_decimals_to_double(
        spellings.suggest_category_spellings(load(spark, data_dir, SILVER))
    )


CATEGORY_SUGGESTIONS_SQL = f"""
    WITH categories AS (
        SELECT category, lower(category) AS text, count(*) AS row_count, sum(total_cost)::DOUBLE AS total_spend
        FROM silver_expenses WHERE category IS NOT NULL GROUP BY category)
    SELECT own.category, own.row_count, own.total_spend, other.category AS suggested_category,
           ({_edit_distance_sql("own.text", "other.text")})::INTEGER AS distance
    FROM categories own JOIN categories other ON abs(length(own.text) - length(other.text)) <= 2
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY own.category ORDER BY other.row_count DESC, other.category) = 1
"""


def vendor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendor name variants under a canonical name, following fuzzy matches transitively."""
    return cast_decimals_to_double(
        spellings.cluster_vendor_names(load(spark, data_dir, SILVER))
    )


# Block on the first and last four characters: one edit cannot change both in a normalized name of length >= 8.
VENDOR_CLUSTERS_SQL = rf"""
    WITH RECURSIVE vendors AS (
        SELECT vendor, count(*) AS row_count, sum(total_cost) AS spend,
               regexp_replace(lower(vendor), '[^\p{{L}}\p{{Nd}}]', '', 'g') AS form
        FROM silver_expenses WHERE vendor IS NOT NULL GROUP BY vendor),
    ends AS (SELECT DISTINCT form, unnest([form[:4], '*' || form[-4:]]) AS piece FROM vendors WHERE length(form) >= 8),
    links AS MATERIALIZED (
        SELECT DISTINCT one.form AS here, other.form AS there FROM ends one JOIN ends other USING (piece)
        WHERE CASE WHEN abs(length(one.form) - length(other.form)) <= 1 AND levenshtein(one.form, other.form) <= 4
                   THEN {_edit_distance_sql("one.form", "other.form")} = 1 END),
    reach AS (
        SELECT vendor, coalesce(nullif(form, ''), vendor) AS reached FROM vendors
        UNION SELECT vendor, there FROM reach JOIN links ON reached = here)
    SELECT vendor, row_count,
           first(vendor) OVER (PARTITION BY cluster ORDER BY row_count DESC, vendor) AS canonical_vendor,
           count(*) OVER (PARTITION BY cluster) AS cluster_size,
           (sum(spend) OVER (PARTITION BY cluster))::DOUBLE AS cluster_spend
    FROM vendors JOIN (SELECT vendor, min(reached) AS cluster FROM reach GROUP BY vendor) USING (vendor)
"""


def similar_item_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of item descriptions with a word-level Jaccard similarity of at least 0.8.

    These descriptions likely refer to the same item, so their prices can be compared.
    """
    return spellings.find_similar_items(load(spark, data_dir, SILVER))


SIMILAR_ITEMS_SQL = r"""
    WITH texts AS (
        SELECT items, list_distinct([lower(word) FOR word IN regexp_extract_all(items, '[\p{L}\p{Nd}]+')]) AS words
        FROM (SELECT DISTINCT items FROM silver_expenses)),
    uses AS (SELECT items, len(words) AS size, unnest(words) AS word FROM texts)
    SELECT one.items AS first_item, other.items AS second_item,
           count(*) / (one.size + other.size - count(*)) AS similarity
    FROM uses one JOIN uses other ON one.word = other.word AND one.items < other.items
    GROUP BY one.items, other.items, one.size, other.size
    HAVING count(*) * 5 >= (one.size + other.size - count(*)) * 4
"""
