"""Predefined queries that run the corpus operators on a directory of tables, with reference SQL for some of them."""

from dataclasses import astuple
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, sha2, size

from outlay.llm.chunk_reuse import encode_documents
from outlay.llm.decision_lists import apply_quality_rules, train_quality_rules
from outlay.llm.decontamination import flag_contaminated
from outlay.llm.documents import in_fold
from outlay.llm.inputs import (
    BENCHMARK,
    BYTE_BPE,
    DOCUMENTS,
    PAGES,
    WORD_BPE,
    read_labels,
    tokenizer_path,
)
from outlay.llm.near_duplicates import find_near_duplicate_groups
from outlay.llm.quality_model import score_quality, train_quality_model
from outlay.llm.text_statistics import text_statistics
from outlay.llm.token_counts import count_tokens
from outlay.llm.token_files import read_token_files, with_checksums, write_token_files
from outlay.llm.toxicity import THRESHOLD, learn_insults, score_toxicity
from outlay.llm.url_filter import SOFT_TERMS, STRICT_TERMS, Rule, classify_urls
from outlay.llm.warc import read_archive, write_archive
from outlay.queries.inputs import load
from outlay.scale.scratch import materialize, create_scratch_folder

CONTEXT_TOKENS = 512
EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.7
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _select_predictions(
    scores: DataFrame, num_folds: int, holdout_fold: int, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        in_fold(num_folds, holdout_fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    folder = create_scratch_folder(spark, "warc")
    write_archive(load(spark, data_dir, PAGES), folder)
    records = read_archive(spark, folder, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
    WITH digested AS (
        SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
               min(page_id) OVER (PARTITION BY payload) AS first_page
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
    SELECT page_id, payload_bytes,
           array_to_string([
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, first_bit, 5))::INTEGER]
               FOR first_bit IN range(1, 161, 5)], '') AS payload_digest,
           if(page_id = first_page, 'response', 'revisit') AS record_type, nullif(first_page, page_id) AS refers_to
    FROM digested
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(load(spark, data_dir, DOCUMENTS), tokenizer_path(BYTE_BPE))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, then hash its token ids and decoded text."""
    return encode_documents(
        load(spark, data_dir, DOCUMENTS), tokenizer_path(BYTE_BPE), with_decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an additive model trained with a quarter of the labels held out."""
    num_folds, holdout_fold = 4, 2
    statistics = materialize(text_statistics(load(spark, data_dir, DOCUMENTS))).rows
    model = train_quality_model(
        statistics,
        read_labels(spark, data_dir, "quality").filter(
            ~in_fold(num_folds, holdout_fold)
        ),
    )
    return _select_predictions(
        score_quality(statistics, model), num_folds, holdout_fold, QUALITY_THRESHOLD
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus as ORC, read it back and return each document's token range and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        load(spark, data_dir, DOCUMENTS), folder, tokenizer_path(WORD_BPE), EOS_TOKEN_ID
    )
    return with_checksums(read_token_files(spark, folder))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or at a five-word shingle similarity threshold of 0.8.

    An item under 49 words that shares no shingles with other items is missed if one word in its middle is changed.
    """
    return flag_contaminated(
        load(spark, data_dir, DOCUMENTS), load(spark, data_dir, BENCHMARK)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and a learned decision list."""
    statistics = materialize(text_statistics(load(spark, data_dir, DOCUMENTS))).rows
    rules = train_quality_rules(statistics, read_labels(spark, data_dir, "quality"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using host and path rules, falling back to the terms in its URL."""
    return classify_urls(load(spark, data_dir, PAGES), URL_RULES)


URL_VERDICTS_SQL = rf"""
    WITH rules (rule_verdict, rule_host, rule_path) AS (VALUES {", ".join(str(astuple(rule)) for rule in URL_RULES)}),
    soft (term, weight) AS (VALUES {", ".join(map(str, SOFT_TERMS.items()))}),
    parsed AS (
        SELECT page_id, regexp_extract_all(lower(url_decode(url)), '\p{{L}}+') AS words,
               translate(regexp_extract(url, '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host,
               regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
        FROM (SELECT page_id, coalesce(url, '') AS url FROM pages)),
    judged AS (
        SELECT *, len(list_intersect(words, {STRICT_TERMS}))::INTEGER AS strict_hits,
               (SELECT count(*)::INTEGER FROM soft WHERE list_contains(words, term)) AS soft_hits,
               (SELECT coalesce(sum(weight), 0)::DOUBLE FROM soft WHERE list_contains(words, term)) AS soft_weight,
               (SELECT arg_max([rule_host || rule_path, rule_verdict], len(rule_host || rule_path)) FROM rules
                WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS fit
        FROM parsed)
    SELECT page_id, host, path, fit[1] AS rule,
           coalesce(fit[2], if(strict_hits > 0 OR soft_hits >= 2 AND soft_weight >= 2, 'block', 'allow')) AS verdict,
           strict_hits, soft_hits, soft_weight
    FROM judged
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load(spark, data_dir, DOCUMENTS))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a grammar whose lexicon is learned with a fifth of the labels held out."""
    num_folds, holdout_fold = 5, 0
    docs = load(spark, data_dir, DOCUMENTS)
    insults = learn_insults(
        docs,
        read_labels(spark, data_dir, "toxic").filter(~in_fold(num_folds, holdout_fold)),
    )
    return _select_predictions(
        score_toxicity(docs, insults), num_folds, holdout_fold, THRESHOLD
    )
