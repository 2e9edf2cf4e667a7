"""Toxicity scoring with the clause grammar, and lexicon expansion from labelled documents."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from outlay.llm.documents import (
    MAX_TRAINING_ROWS,
    sample_labelled_texts,
    pack_documents,
)
from outlay.llm.toxic_grammar import (
    SUFFIX_LENGTHS,
    INSULT_WEIGHT,
    INSULTS,
    MIN_STEM_LENGTH,
    MILD_INSULT_WEIGHT,
    STEM_MARK,
    WORD_PATTERN,
    ClauseScorer,
)
from outlay.llm.workers import measure_texts
from outlay.scale.joins import Lookup, join_lookups
from outlay.scale.scratch import Stored, materialize, scratch_scope

THRESHOLD = 0.5
_MIN_PRECISION = 0.6
_EXPECTED_FALSE_POSITIVES = 0.1
_FAMILY_PREFIX_LENGTH = 3
# Spark and Python may round a logarithm differently.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _WordStats:
    """The hashes of the toxic texts and the count of the clean texts that contain a word."""

    word: str
    texts: list[int]
    clean: int


def _log_likelihood_ratio(
    toxic: Column | int, clean: Column | int, base_rate: Column | float
) -> Column | float:
    """Return the log-likelihood ratio of a word's observed toxic rate against the base rate."""
    log = F.log if isinstance(toxic, Column) else math.log
    toxic_rate = (toxic + 1e-9) / (toxic + clean + 2e-9)
    return toxic * log(toxic_rate / base_rate) + clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )


def _significance_threshold(doc_freq: Column | int, vocab_size: int) -> Column | float:
    """Return the minimum significant log-likelihood ratio for ``doc_freq``, corrected for multiple testing."""
    # By Zipf's law, about one word in n (n + 1) occurs in n texts.
    num_tests = vocab_size / (doc_freq * (doc_freq + 1))
    if isinstance(doc_freq, Column):
        return F.log(greatest(num_tests, lit(1.0)) / _EXPECTED_FALSE_POSITIVES)
    return math.log(max(num_tests, 1) / _EXPECTED_FALSE_POSITIVES)


def _iter_candidate_words(
    words_df: DataFrame, counts: Stored, base_rate: float
) -> Iterator[_WordStats]:
    """Stream candidate words to the driver one partition at a time, by descending log-likelihood ratio.

    Discounting near-duplicates only lowers a word's ratio and raises its threshold, so a word that is
    not significant on its raw counts can safely be pruned.
    """
    toxic, clean = col("toxic"), col("clean")
    llr = _log_likelihood_ratio(toxic, clean, base_rate)
    is_precise = (toxic > 1) & (
        toxic / (toxic + clean) >= max(_MIN_PRECISION, base_rate)
    )
    is_significant = llr + _ROUNDING_TOLERANCE >= _significance_threshold(
        toxic + clean, counts.row_count
    )
    candidates = materialize(
        counts.rows.filter(is_precise & is_significant).select("word", "toxic", "clean")
    )
    stats_df = (
        join_lookups(
            words_df.filter("label = 1"), Lookup(candidates, ["word"], bulky_rows=True)
        )
        .groupBy("word", "toxic", "clean")
        .agg(collect_set("text_hash").alias("texts"))
        .orderBy(desc(llr), "word")
        .select("word", "texts", "clean")
    )
    return starmap(_WordStats, stats_df.toLocalIterator())


def _filter_significant_words(
    candidates: Iterable[_WordStats], base_rate: float, vocab_size: int
) -> Iterator[_WordStats]:
    """Yield the candidates that remain significant after discounting near-duplicate texts.

    ``candidates`` must be sorted by descending log-likelihood ratio. Every rare word in a heavily duplicated
    toxic text looks toxic. The duplicates all contain the same insults, so texts covered by previously
    accepted words count once per distinct combination of those words.
    """
    group_by_text, id_counter = {}, count()
    for stats in candidates:
        covered_groups = [
            group_by_text[text_hash]
            for text_hash in stats.texts
            if text_hash in group_by_text
        ]
        toxic = len(stats.texts) - len(covered_groups) + len(set(covered_groups))
        doc_freq = toxic + stats.clean
        is_precise = toxic / doc_freq >= max(_MIN_PRECISION, base_rate)
        if is_precise and _log_likelihood_ratio(
            toxic, stats.clean, base_rate
        ) >= _significance_threshold(doc_freq, vocab_size):
            new_group_ids = {
                group_id: next(id_counter) for group_id in {None, *covered_groups}
            }
            group_by_text |= {
                text_hash: new_group_ids[group_by_text.get(text_hash)]
                for text_hash in stats.texts
            }
            yield stats


def _weights(word_stats: list[_WordStats]) -> dict[str, float]:
    """Weight each word by the odds that a text containing it and no other insult is toxic.

    Such texts are too sparse per word, so each word's counts are pooled with those of the whole lexicon.
    Weights are floored so that any two words are enough to flag a text.
    """
    insults_per_text = Counter(
        text_hash for stats in word_stats for text_hash in stats.texts
    )
    single_insult_rate = (Counter(insults_per_text.values())[1] + 1) / (
        insults_per_text.total() + 1
    )
    mean_clean = sum(stats.clean for stats in word_stats) / max(len(word_stats), 1)

    def compute_weight(stats: _WordStats) -> float:
        smoothed_clean = (stats.clean + mean_clean) / 2
        odds = (
            len(stats.texts) * single_insult_rate / smoothed_clean
            if smoothed_clean
            else math.inf
        )
        return min(max(math.log1p(odds), MILD_INSULT_WEIGHT), INSULT_WEIGHT)

    return {
        stats.word: max(compute_weight(stats), INSULTS.get(stats.word, 0))
        for stats in word_stats
    }


def _find_toxic_stems(
    counts: Stored, known_words: Iterable[str], base_rate: float
) -> list[str]:
    """Find stems whose word forms are too rare to be in ``known_words`` but significantly toxic when pooled.

    Each form counts once regardless of how many toxic texts contain it, so duplicates add no evidence. A stem
    is also tested against its family (words with the same prefix). Otherwise, a language that appears mostly
    in toxic texts would be flagged as abusive.
    """
    word, toxic, clean, forms = map(col, ("word", "toxic", "clean", "forms"))
    unknown_df = counts.rows.filter(~word.isin(*known_words)).withColumn(
        "family", left(word, lit(_FAMILY_PREFIX_LENGTH))
    )
    stems = array(
        *(left(word, length(word) - suffix_length) for suffix_length in SUFFIX_LENGTHS)
    )
    sample_size = forms + clean
    candidates_df = (
        unknown_df.withColumn("stem", explode(stems))
        .filter(length("stem") >= MIN_STEM_LENGTH)
        .groupBy("family", "stem")
        .agg(
            count_if(toxic > 0).alias("forms"),
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            (F.min("first_toxic_text") < F.max("first_toxic_text")).alias(
                "in_several_texts"
            ),
        )
        .filter(
            col("in_several_texts")
            & (forms >= max(_MIN_PRECISION, base_rate) * sample_size)
        )
    )
    families_df = unknown_df.groupBy("family").agg(
        F.sum(toxic).alias("family_toxic"), F.sum(toxic + clean).alias("uses")
    )
    expected_rate = greatest(
        lit(base_rate),
        (col("family_toxic") - toxic + 1) / (col("uses") - toxic - clean + 2),
    )
    min_llr = _significance_threshold(sample_size, counts.row_count)
    is_significant = (forms > expected_rate * sample_size) & (
        _log_likelihood_ratio(forms, clean, expected_rate) >= min_llr
    )
    toxic_stems_df = (
        families_df.join(candidates_df, "family").filter(is_significant).select("stem")
    )
    return sorted(stem + STEM_MARK for (stem,) in toxic_stems_df.collect())


def learn_insults(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> dict[str, float]:
    """Return weights for the built-in insults plus those learned from ``labels`` (``doc_id``, ``label``).

    Spark counts the words in up to ``max_rows`` distinct labelled texts, and every word is tested. A word is
    added if its toxic rate is significant after correcting for the number of words with the same frequency.
    The remaining words are grouped by stem and tested the same way; significant stems become mild insults.
    Duplicate texts with the same label count once. Nothing is added unless both labels are present.
    """
    distinct_words = array_distinct(
        regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    )
    label, toxic, clean = map(col, ("label", "toxic", "clean"))
    with scratch_scope():
        texts_df = sample_labelled_texts(docs, labels, max_rows)
        words_df = texts_df.select(
            "text_hash", "label", explode(distinct_words).alias("word")
        )
        counts = materialize(
            words_df.groupBy("word").agg(
                F.sum(label).alias("toxic"),
                F.sum(1 - label).alias("clean"),
                F.min(when(label == 1, col("text_hash"))).alias("first_toxic_text"),
            ),
            toxic=F.sum(toxic),
            clean=F.sum(clean),
        )
        if not all(counts.metrics.values()):
            return dict(INSULTS)
        base_rate = counts.metrics["toxic"] / sum(counts.metrics.values())
        candidates = _iter_candidate_words(words_df, counts, base_rate)
        insults = INSULTS | _weights(
            list(_filter_significant_words(candidates, base_rate, counts.row_count))
        )
        return insults | dict.fromkeys(
            _find_toxic_stems(counts, insults, base_rate), MILD_INSULT_WEIGHT
        )


def _score_texts(df: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    scorer = ClauseScorer(insults)

    def score_batch(texts: pa.StringArray) -> dict[str, pa.Array]:
        scores, clause_counts = zip(*map(scorer.score, texts.to_pylist()))
        return {
            "score": pa.array(scores, pa.float64()),
            "clauses": pa.array(clause_counts, pa.int64()),
        }

    return measure_texts(df, score_batch, "score double, clauses long")


def score_toxicity(
    docs: DataFrame, insults: Mapping[str, float] = INSULTS
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and the number of matched ``clauses`` for each row.

    The score depends only on the text. Texts with no matched clause, including null and empty ones, score 0.
    Null and duplicate ids are preserved, other columns are ignored, and empty input gives empty output.
    No shuffle is required.
    """
    return _score_texts(docs.select("doc_id", "text"), insults)


def drop_toxic(
    docs: DataFrame,
    insults: Mapping[str, float] = INSULTS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the documents that score below ``threshold``, with all columns, in one pass without a shuffle."""
    return (
        _score_texts(pack_documents(docs), insults)
        .filter(col("score") < threshold)
        .select("document.*")
    )
