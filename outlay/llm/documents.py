"""Helpers for sampling labelled training documents and filtering documents by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    crc32,
    struct,
    xxhash64,
)

from outlay.scale.joins import Lookup, join_lookups
from outlay.scale.scratch import Stored, materialize

MAX_TRAINING_ROWS = 50_000
# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_by_hash(
    df: DataFrame, key: str, sample_size: int, key_count: int
) -> DataFrame:
    """Deterministically sample the ``sample_size`` rows with the lowest key hashes.

    Keys must be unique, and ``key_count`` is their approximate number. Hashes far above the expected cutoff
    are filtered out first; otherwise every partition would send ``sample_size`` rows to the single task
    that applies the limit.
    """
    max_hash = min(
        -(2**63) + 2**64 * (2 * sample_size + 100) // max(key_count, 1), 2**63 - 1
    )
    return (
        df.filter(xxhash64(key) <= max_hash)
        .orderBy(xxhash64(key), key)
        .limit(sample_size)
    )


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        _filter_valid_labels(labels)
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Sample at most ``max_rows`` ids labelled 0 or 1 and return their rows joined with the ``label``.

    The ids with the lowest hashes are selected, so the sample is deterministic. Other labels and null ids
    are ignored, and an id that has both labels resolves to 1.
    """
    (id_count,) = (
        _filter_valid_labels(labels).agg(approx_count_distinct("doc_id")).first()
    )
    return df.join(
        broadcast(
            sample_by_hash(_deduplicate_labels(labels), "doc_id", max_rows, id_count)
        ),
        "doc_id",
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Sample at most ``max_rows`` distinct (``text_hash``, ``text``, ``label``) rows.

    Labels are resolved as in ``sample_labelled_rows``. Rows are deduplicated by text and label before
    sampling, so that a heavily duplicated text is not overweighted and does not displace other texts.
    """
    texts = select_keyed_texts(docs)
    labelled = texts.select(*ROW_KEY).join(_deduplicate_labels(labels), "doc_id")
    deduplicated = materialize(
        labelled.groupBy("text_hash", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    examples = deduplicated.rows.withColumn("example", struct("text_hash", "label"))
    sampled = sample_by_hash(examples, "example", max_rows, deduplicated.row_count)
    return (
        texts.join(broadcast(sampled), ROW_KEY)
        .select("text_hash", "text", "label")
        .distinct()
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text`` of each document."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return the ``select_keyed_texts`` columns plus the full row as a ``document`` struct to avoid name collisions."""
    return docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        "text",
        struct("*").alias("document"),
    )


def filter_by_row_keys(docs: DataFrame, keys: Stored, how: str) -> DataFrame:
    """Keep documents whose ``ROW_KEY`` is (left_semi) or is not (left_anti) in ``keys``, preserving all columns."""
    packed = pack_documents(docs).drop("text")
    return join_lookups(packed, Lookup(keys, ROW_KEY, how, bulky_rows=True)).select(
        "document.*"
    )
