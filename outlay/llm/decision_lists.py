"""Interpretable quality rules: an ordered list of threshold conjunctions, learned from labels.

Sequential covering learns one rule at a time. A rule is grown on two thirds of the texts that are still
uncovered, by adding the threshold with the highest information gain, and is pruned to the prefix that
scores best on the remaining third (Fürnkranz and Widmer, "Incremental Reduced Error Pruning", 1994). The
final list compiles to a single Spark ``CASE`` expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from outlay.llm.documents import MAX_TRAINING_ROWS, pack_documents
from outlay.llm.text_statistics import (
    FEATURES,
    feature,
    build_training_matrix,
    with_counts,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Threshold:
    """A condition on one feature: ``value > limit`` if ``above``, otherwise ``value <= limit``."""

    feature: str
    above: bool
    limit: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.limit if self.above else values <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Threshold, ...]


def _coverage_mask(rule: Rule, matrix: np.ndarray) -> np.ndarray:
    return np.all(
        [
            condition.holds(matrix[:, FEATURES.index(condition.feature)])
            for condition in rule
        ],
        axis=0,
    )


def _find_best_threshold(matrix: np.ndarray, is_bad: np.ndarray) -> Threshold | None:
    """Return the threshold with the highest FOIL gain among the midpoints of adjacent feature values.

    Ties go to the threshold with the widest relative margin, which generalizes best to unseen texts.
    """
    scores = {}
    for name, values in zip(FEATURES, matrix.T):
        order = np.argsort(values)
        values = values[order]
        splits = np.flatnonzero(values[1:] > values[:-1])
        rows_below = splits + 1
        bad_below = np.cumsum(is_bad[order])[splits]
        sides = {
            False: (rows_below, bad_below),
            True: (len(values) - rows_below, is_bad.sum() - bad_below),
        }
        for above, (row_counts, bad_counts) in sides.items():
            gains = bad_counts * np.log(
                np.maximum(bad_counts, 1) / row_counts / is_bad.mean()
            )
            if gains.max(initial=0) > 0:
                low, high = values[splits[gains.argmax()] :][:2]
                scores[Threshold(name, above, float(low + high) / 2)] = gains.max(), (
                    high - low
                ) / (high + low)
    return max(scores, key=scores.get, default=None)


def _grow_rule(matrix: np.ndarray, is_bad: np.ndarray) -> Rule:
    rule = ()
    while (
        is_bad.any()
        and (condition := _find_best_threshold(matrix, is_bad))
        and condition not in rule
    ):
        covered = _coverage_mask((condition,), matrix)
        rule = (*rule, condition)
        matrix = matrix[covered]
        is_bad = is_bad[covered]
    return rule


def _prune_rule(
    rule: Rule, matrix: np.ndarray, is_bad: np.ndarray, min_precision: float
) -> Rule:
    """Return the shortest prefix with the best score. A rule at exactly ``min_precision`` scores zero."""

    def score_prefix(prefix: Rule) -> float:
        covered = _coverage_mask(prefix, matrix)
        return is_bad[covered].sum() - min_precision * covered.sum()

    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix
    )
    # Keep the last condition per feature and direction, since it is the strictest.
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in best_prefix
        }.values()
    )


def learn_decision_list(
    matrix: np.ndarray,
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_coverage: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rejection rules from a matrix whose columns are ``FEATURES``.

    Training stops at the first rule that covers fewer than ``min_coverage`` additional bad texts or whose
    precision is below ``min_precision``.
    """
    rules = []
    while True:
        # Stratified split: hold out every third text of each class so that a rare class appears in both sets.
        holdout = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        unpruned_rule = _grow_rule(matrix[~holdout], is_bad[~holdout])
        if not unpruned_rule:
            return rules
        rule = _prune_rule(
            unpruned_rule, matrix[holdout], is_bad[holdout], min_precision
        )
        covered = _coverage_mask(rule, matrix)
        if is_bad[covered].sum() < max(min_coverage, min_precision * covered.sum(), 1):
            return rules
        rules.append(rule)
        matrix = matrix[~covered]
        is_bad = is_bad[~covered]


def train_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules from ``text_statistics`` and (``doc_id``, ``label``), on at most ``max_rows`` labelled texts.

    Label 0 marks a bad text. If either class is missing, no rules are learned and only the base rules apply.
    """
    matrix, targets = build_training_matrix(statistics, labels, max_rows)
    return learn_decision_list(matrix, targets == 0)


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the description of the first rule that matches a ``text_statistics`` row, or null if none does."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        predicate = reduce(
            and_, (condition.holds(feature(condition.feature)) for condition in rule)
        )
        case_expr = case_expr.when(predicate, " and ".join(map(str, rule)))
    return case_expr


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the columns ``base_failed``, ``rule`` (the learned rule that rejects the text, if any) and ``kept``.

    The base rules reject texts with fewer than 20 words, including null and empty ones, and texts with over 30
    percent of their words in repeated runs. Rows are evaluated independently, so null and duplicate ids pass through.
    """
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    flagged = statistics.withColumns(
        {"base_failed": base_failed, "rule": first_matching_rule(rules)}
    )
    return flagged.withColumn("kept", ~col("base_failed") & isnull("rule"))


def drop_poor_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the documents that pass every rule, preserving all columns. Runs in one pass without a shuffle."""
    return (
        apply_quality_rules(with_counts(pack_documents(docs)), rules)
        .filter("kept")
        .select("document.*")
    )
