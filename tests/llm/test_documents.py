"""Test sampling of labelled documents for model training."""

import pytest
from pyspark.sql.functions import xxhash64

from outlay.llm.documents import sample_labelled_rows
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("max_rows", [1, 300, 9_000])
def test_samples_labelled_ids_with_smallest_hashes(spark, max_rows):
    docs_df = spark.range(6_000).toDF("doc_id")
    # Skew the labels: the last labelled id accounts for 90% of the rows.
    labels_df = spark.range(50_000).selectExpr(
        "least(id, 4999) AS doc_id", "1 AS label"
    )
    expected_df = labels_df.distinct().orderBy(xxhash64("doc_id")).limit(max_rows)
    assert_same_rows(sample_labelled_rows(docs_df, labels_df, max_rows), expected_df)
