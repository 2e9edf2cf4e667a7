"""Per-document text statistics and the ratio features derived from them for quality scoring.

A word is a run of characters other than ASCII whitespace. Lines are delimited by line feeds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from outlay.llm.arrays import (
    segment_counts,
    build_string_array,
    flatten_strings,
    lengths_to_offsets,
)
from outlay.llm.documents import select_keyed_texts, sample_labelled_rows
from outlay.llm.workers import measure_texts

REPEAT_WINDOW = 8
# Measure lexical diversity in windows of this many words, since the type-token ratio falls as a text gets longer.
DIVERSITY_WINDOW = 50
_BATCH_BYTES = 2**18
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_stops": b".!?",
}
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_fresh_words",
    "n_doubled_words",
    "n_repeat_words",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHARACTER_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Feature name -> (numerator column, denominator column).
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "fresh_word_share": ("n_fresh_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}
FEATURES = ("n_words", *_RATIOS)


def _in_repeated_window(word_keys: np.ndarray) -> np.ndarray:
    """Flag words in an n-gram that repeats within its text. The high 32 bits of each key hold the text index."""
    covered = np.zeros(len(word_keys), bool)
    if len(word_keys) < REPEAT_WINDOW:
        return covered
    windows = sliding_window_view(word_keys, REPEAT_WINDOW)
    # Use hashes only to find a small set of candidates, then compare those exactly.
    hashes = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        hashes = (hashes + column) * _ODD_MULTIPLIER
    sorted_hashes = np.sort(hashes)
    is_candidate = pc.is_in(
        pa.array(hashes),
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    candidates = np.flatnonzero(
        is_candidate.to_numpy(zero_copy_only=False)
        & (windows[:, 0] >> 32 == windows[:, -1] >> 32)
    )
    ngrams = build_string_array(
        windows[candidates].ravel(),
        np.arange(len(candidates) + 1) * 8 * REPEAT_WINDOW,
        pa.binary(),
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    repeat_starts = candidates[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered


def _word_counts(content: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    in_word = (content != 0x20) & (content - 0x09 > 0x0D - 0x09)
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    inclusive_ends = np.flatnonzero(in_word & is_boundary[1:])
    text_bounds = np.searchsorted(starts, offsets)
    word_offsets = lengths_to_offsets(inclusive_ends + 1 - starts)
    word_ids = (
        build_string_array(content[in_word], word_offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    text_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(text_bounds)
    )
    word_keys = text_indices << 32 | word_ids.astype(np.uint64)
    positions = np.arange(len(word_keys))
    window_starts = (
        positions - (positions - text_bounds[text_indices]) % DIVERSITY_WINDOW
    )

    def count_adjacent_duplicates(values: np.ndarray) -> np.ndarray:
        return segment_counts(np.append(False, values[1:] == values[:-1]), text_bounds)

    return {
        "n_words": np.diff(text_bounds),
        "word_chars": np.diff(word_offsets[text_bounds])
        - segment_counts(content & 0xC0 == 0x80, offsets),
        "n_fresh_words": np.diff(text_bounds)
        - count_adjacent_duplicates(np.sort(window_starts << 32 | word_ids)),
        "n_doubled_words": count_adjacent_duplicates(word_keys),
        "n_repeat_words": segment_counts(_in_repeated_window(word_keys), text_bounds),
    }


def count_batch(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Compute all count columns for a batch of texts."""
    content, offsets = flatten_strings(texts)
    counts = _word_counts(content, offsets)
    byte_classes = np.frombuffer(content.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    for class_id, name in enumerate(_CHARACTER_CLASSES, 1):
        counts[name] = segment_counts(byte_classes == class_id, offsets)
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    counts["n_lines"] = np.array([len(lines) for lines in lines_per_text], np.int64)
    counts["n_dup_lines"] = np.array(
        [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
    )
    return {name: counts[name] for name in _COUNT_COLUMNS}


def with_counts(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the count columns described in ``text_statistics``."""
    return measure_texts(
        df,
        count_batch,
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
        _BATCH_BYTES,
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and exact counts for each input row, without a shuffle.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_fresh_words`` sums the distinct word counts of non-overlapping 50-word
    windows. ``n_doubled_words`` counts words equal to the previous word, and ``n_repeat_words`` words in an
    8-gram that occurs more than once in the text. All counts are zero for null or empty text.
    """
    return with_counts(select_keyed_texts(docs))


def feature(name: str) -> Column:
    """Build the expression for one of ``FEATURES`` from the count columns. A zero denominator gives zero."""
    if name not in _RATIOS:
        return col(name).cast("double")
    numerator, denominator = _RATIOS[name]
    return col(numerator) / greatest(denominator, lit(1))


def build_training_matrix(
    statistics: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``FEATURES`` matrix and labels for at most ``max_rows`` labelled texts, in deterministic order.

    Examples are deduplicated by text and label so that a heavily duplicated text cannot dominate the model.
    """
    examples = (
        sample_labelled_rows(statistics, labels, max_rows)
        .select("text_hash", "label", *(feature(name).alias(name) for name in FEATURES))
        .distinct()
        .orderBy("text_hash", "label")
        .limit(max_rows)
        .toArrow()
    )
    return (
        np.column_stack([examples[name].to_numpy() for name in FEATURES]),
        examples["label"].to_numpy(),
    )
