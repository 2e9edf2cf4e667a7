"""Pipeline stages that turn raw documents into training tokens, each a function of (spark, docs, data_dir).

Models are trained on the labelled documents in ``data_dir`` and applied to all of ``docs``. Filters preserve
the input columns, regardless of name. All stages accept null ids and return empty output for empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from outlay.files import TemporaryFolder, list_child_names, move
from outlay.llm.chunk_reuse import encode_documents
from outlay.llm.decision_lists import drop_poor_quality, train_quality_rules
from outlay.llm.decontamination import drop_contaminated
from outlay.llm.documents import in_fold, sample_labelled_rows
from outlay.llm.inputs import (
    BENCHMARK,
    BYTE_BPE,
    DOCUMENTS,
    read_labels,
    tokenizer_path,
)
from outlay.llm.near_duplicates import drop_near_duplicates
from outlay.llm.text_statistics import text_statistics
from outlay.llm.toxicity import drop_toxic, learn_insults
from outlay.queries.inputs import load
from outlay.scale.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, keeping null and empty texts. A fifth of the labels is held out for evaluation."""
    labels = read_labels(spark, data_dir, "toxic").filter(~in_fold(5, 0))
    return drop_toxic(docs, learn_insults(load(spark, data_dir, DOCUMENTS), labels))


def remove_poor_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the base or learned quality rules, including null and empty texts."""
    labels = read_labels(spark, data_dir, "quality")
    training_docs = sample_labelled_rows(
        load(spark, data_dir, DOCUMENTS).select("doc_id", "text"), labels
    )
    return drop_poor_quality(
        docs, train_quality_rules(text_statistics(training_docs), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group. Texts with no words share a group, as do copies of the same row."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, keeping null and empty texts."""
    return drop_contaminated(docs, load(spark, data_dir, BENCHMARK))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded_sha256`` (the decoded text's hash) per document.

    Null or empty text produces no tokens and decodes to an empty string.
    """
    encoded = encode_documents(docs, tokenizer_path(BYTE_BPE), with_decoded=True)
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Run the named stages in order, checkpointing each one's output as Parquet under ``checkpoint_dir``.

    Stages with an existing checkpoint are skipped, so an interrupted run can be resumed.
    """
    docs = load(spark, data_dir, DOCUMENTS)
    for stage_number, (name, stage) in enumerate(stages, 1):
        checkpoint_name = f"{stage_number}_{name}"
        if checkpoint_name not in list_child_names(spark, checkpoint_dir):
            staging_dir = TemporaryFolder(spark, checkpoint_dir, f"_{checkpoint_name}")
            with scratch_scope():
                stage(spark, docs, data_dir).write.parquet(f"{staging_dir.path}/rows")
            move(
                spark, f"{staging_dir.path}/rows", f"{checkpoint_dir}/{checkpoint_name}"
            )
            staging_dir.remove()
        docs = spark.read.parquet(f"{checkpoint_dir}/{checkpoint_name}")
    return docs
