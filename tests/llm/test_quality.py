"""Test text statistics against a pure-Python reference, and both quality classifiers against held-out rows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from outlay.llm.decision_lists import (
    Threshold,
    apply_quality_rules,
    drop_poor_quality,
    learn_decision_list,
    train_quality_rules,
)
from outlay.llm.documents import sample_labelled_rows
from outlay.llm.quality_model import (
    BoostingConfig,
    fit_additive_model,
    score_quality,
    train_quality_model,
)
from outlay.llm.text_statistics import FEATURES, count_batch, text_statistics
from outlay.scale.scratch import materialize
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples, values
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    "a ",
    "a b c d ",
    "B",
    "é",
    "\n",
    "\n",
    "\r",
    "\x0b",
    "\x1c",
    "\xa0",
    "#",
    "|",
    "7.",
    " ",
]


def compute_text_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_stops": len(re.findall("[.!?]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_fresh_words": len(
            {(position // 50, word) for position, word in enumerate(words)}
        ),
        "n_doubled_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_repeat_words": len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
    }


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
@examples(deadline=None)
def test_batch_counts_match_python_reference(texts):
    texts = [*texts, *(text * 3 for text in texts)]
    assert pa.table(count_batch(pa.array(texts))).to_pylist() == list(
        map(compute_text_counts, texts)
    )


def test_statistics_scores_and_rules_handle_edge_case_rows(spark):
    rows = make_edge_case_rows()
    stats_df = materialize(text_statistics(make_documents_df(spark, rows))).rows
    assert_same_rows(
        stats_df.drop("text_hash"),
        [(doc_id, *compute_text_counts(text or "").values()) for doc_id, text in rows],
    )

    invalid_labels_df = make_labels_df(spark, [(None, 1), (1, None), (2, 7), (999, 0)])
    scores_df = score_quality(
        stats_df, train_quality_model(stats_df, invalid_labels_df)
    )
    assert_same_rows(scores_df, [(doc_id, 0.5) for doc_id, _ in rows])
    assert train_quality_rules(stats_df, invalid_labels_df) == []
    assert set(values(apply_quality_rules(stats_df, []).filter("kept"), "doc_id")) == {
        doc_id for doc_id, _ in rows[-8:]
    }


def test_empty_input_returns_no_rows(spark):
    stats_df = text_statistics(make_documents_df(spark, []))
    empty_labels_df = make_labels_df(spark, [])
    assert score_quality(
        stats_df, train_quality_model(stats_df, empty_labels_df)
    ).isEmpty()
    assert drop_poor_quality(
        make_documents_df(spark, []), train_quality_rules(stats_df, empty_labels_df)
    ).isEmpty()


def test_training_sample_is_limited_to_max_rows(spark):
    labels_df = make_labels_df(spark, [(n % 50, n % 2) for n in range(100)])
    assert (
        sample_labelled_rows(
            spark.range(80).toDF("doc_id"), labels_df, max_rows=20
        ).count()
        == 20
    )


def generate_random_features(seed, num_rows=3000):
    return np.random.default_rng(seed).random((num_rows, len(FEATURES)))


def test_pairwise_term_learns_feature_interaction():
    def is_good(features):
        return (features[:, 2] > 0.5) ^ (features[:, 7] > 0.5)

    x_train = generate_random_features(1)
    x_test = generate_random_features(2)
    pairwise_model, baseline_model = (
        fit_additive_model(
            x_train, is_good(x_train) * 1, BoostingConfig(pairs=num_pairs)
        )
        for num_pairs in (1, 0)
    )
    assert pairwise_model.terms[-1].columns == (2, 7)
    assert (
        np.mean((pairwise_model.probabilities(x_test) > 0.5) == is_good(x_test)) > 0.95
    )
    assert (
        np.mean((baseline_model.probabilities(x_test) > 0.5) == is_good(x_test)) < 0.6
    )


@pytest.mark.parametrize("label", [0, 1])
def test_training_handles_single_class_and_constant_features(label):
    features = np.ones((30, len(FEATURES)))
    labels = np.full(30, label)
    assert fit_additive_model(features, labels).probabilities(
        features
    ) == pytest.approx(labels, abs=0.05)
    assert (
        learn_decision_list(features, labels == 0)
        == learn_decision_list(features, np.arange(30) < 9)
        == []
    )


def test_sequential_covering_finds_conjunctions_and_prunes_noise():
    features = generate_random_features(3)
    is_bad = (features[:, 1] > 0.6) & (features[:, 4] <= 0.5) | (features[:, 8] > 0.93)
    noisy_labels = is_bad ^ (np.random.default_rng(4).random(len(features)) < 0.03)
    rules = learn_decision_list(features, noisy_labels)
    assert {
        frozenset(
            (condition.feature, condition.above, round(condition.limit, 1))
            for condition in rule
        )
        for rule in rules
    } == {
        frozenset({(FEATURES[1], True, 0.6), (FEATURES[4], False, 0.5)}),
        frozenset({(FEATURES[8], True, 0.9)}),
    }


def test_rules_apply_in_order_after_exact_base_thresholds(spark):
    def make_repetitive_text(num_words):
        return f"{generate_text(9, 15)} {generate_text(8, num_words - 30)} {generate_text(9, 15)}"

    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        make_repetitive_text(100),
        make_repetitive_text(99),
        "A# " + generate_text(1, 30),
        "A " + generate_text(1, 30),
    ]
    rules = [
        (Threshold("symbols_per_word", True, 0.0),),
        (Threshold("capital_share", True, 0.0),),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    result_df = apply_quality_rules(materialize(text_statistics(docs_df)).rows, rules)
    assert collect_tuples(
        result_df.orderBy("doc_id").select("base_failed", "rule", "kept")
    ) == [
        (True, None, False),
        (False, None, True),
        (False, None, True),
        (True, None, False),
        (False, "symbols_per_word > 0", False),
        (False, "capital_share > 0", False),
    ]
    assert "CASE WHEN" in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    assert_same_rows(
        drop_poor_quality(docs_df, rules), docs_df.filter("doc_id IN (1, 2)")
    )
