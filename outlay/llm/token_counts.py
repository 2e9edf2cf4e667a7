"""Per-document token counts, for budgeting a training run and finding texts that exceed a context length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, zeroifnull

from outlay.llm.arrays import build_string_array, flatten_strings, segment_sums
from outlay.llm.encoding import Encoder, get_encoder, broadcast_tokenizer
from outlay.llm.workers import balanced_spans, map_texts

BATCH_BYTES = 2**23


def count_in_segments(
    encoder: Encoder, texts: pa.StringArray, batch_bytes: int
) -> np.ndarray:
    """Count tokens about ``batch_bytes`` at a time, splitting longer texts at safe boundaries and summing the counts."""
    content, offsets = flatten_strings(texts)
    if np.diff(offsets).max(initial=0) <= batch_bytes:
        return encoder.count(texts)
    boundaries = encoder.boundaries(content, offsets)
    splits = np.union1d(
        offsets,
        boundaries[
            np.searchsorted(boundaries, np.arange(0, len(content), batch_bytes))
        ],
    )
    segments = build_string_array(content, splits)
    counts = [
        encoder.count(segments[start:stop])
        for start, stop in balanced_spans(np.diff(splits), batch_bytes)
    ]
    return segment_sums(np.concatenate(counts), np.searchsorted(splits, offsets))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row, without a shuffle.

    Counts match the tokenizer's output for the full text, with no special tokens added. Null text counts as
    empty, null and duplicate ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: pa.StringArray) -> dict[str, np.ndarray]:
        return {
            "n_tokens": count_in_segments(
                get_encoder(tokenizer_broadcast.value), texts, batch_bytes
            )
        }

    docs_with_size = docs.select(
        "doc_id", zeroifnull(octet_length("text")).cast("long").alias("n_bytes"), "text"
    )
    return map_texts(docs_with_size, count_batch_tokens, "n_tokens long", batch_bytes)
