"""Input tables and tokenizer files for the corpus queries and stages."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outlay.queries.inputs import load

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
LABELS = "labels"
TABLES = (DOCUMENTS, PAGES, BENCHMARK, LABELS)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the labels table as (``doc_id``, ``label``)."""
    return load(spark, data_dir, LABELS).select("doc_id", col(column).alias("label"))


def tokenizer_path(filename: str) -> str:
    """Return the URI of a file in ``TOKENIZER_DIR``, which may be a URI or a local directory."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return (
        f"{tokenizer_dir}/{filename}"
        if "://" in tokenizer_dir
        else f"file://{Path(tokenizer_dir, filename).absolute()}"
    )
