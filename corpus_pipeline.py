"""Corpus preprocessing pipeline: four filtering stages followed by BPE tokenization."""

from pyspark.sql import DataFrame, SparkSession

from outlay.llm import stages
from outlay.scale.scratch import create_scratch_folder

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("quality_rules", stages.remove_poor_quality),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("bpe_encoding", stages.encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Return the token IDs of the documents in ``sf_dir`` that pass all filters.

    Each stage's output is checkpointed under ``folder`` so an interrupted run can resume.
    If ``folder`` is omitted, a scratch folder is used.
    """
    return stages.run_stages(
        spark, STAGES, sf_dir, folder or create_scratch_folder(spark, "corpus")
    )
