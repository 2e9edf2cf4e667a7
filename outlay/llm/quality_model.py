"""Interpretable quality scoring with a generalised additive model (GAM) with pairwise interactions.

The log odds of good quality are an intercept plus one lookup table entry per feature and per selected
feature pair. The tables are trained by cyclic gradient boosting of shallow trees, one term at a time (Lou,
Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from outlay.llm.documents import MAX_TRAINING_ROWS
from outlay.llm.text_statistics import FEATURES, feature, build_training_matrix
from outlay.llm.workers import map_partitions

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for feature binning, interaction selection and boosting."""

    bins: int = 128
    pair_bins: int = 16
    pairs: int = 4
    cycles: int = 40
    learning_rate: float = 0.15


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds over the bins of one or two features, identified by column index."""

    columns: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, matrix[:, column])
            for column, edges in zip(self.columns, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted GAM: an intercept and lookup tables totalling a few kilobytes."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        log_odds = np.full(len(matrix), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(matrix))
        return _logistic(log_odds)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values, at the quantiles and the largest relative gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    low, high = distinct[:-1], distinct[1:]
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, bins) * len(values) / bins
    )
    gap_indices = np.argsort(
        (low - high) / (np.abs(low) + np.abs(high)), kind="stable"
    )[: bins // 8]
    edge_indices = np.union1d(quantile_indices, gap_indices)
    return ((low + high) / 2)[edge_indices[edge_indices < len(low)]]


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's loss reduction from its residual and Hessian sums, stacked along the first axis."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _find_best_splits(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the best binary split index along the last axis and the total gain of its two leaves."""
    left = np.cumsum(histogram, axis=-1)
    gains = _leaf_gain(left) + _leaf_gain(left[..., -1:] - left)
    return gains.argmax(axis=-1) + 1, gains.max(axis=-1)


def _fit_feature_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    bins = histogram.shape[1]
    if not depth or bins < 2:
        return np.full(bins, histogram[0].sum() / (histogram[1].sum() + _L2_PENALTY))
    split, _ = _find_best_splits(histogram)
    return np.concatenate(
        [
            _fit_feature_tree(child, depth - 1)
            for child in (histogram[:, :split], histogram[:, split:])
        ]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree that splits on one feature, then each child on the other. Return its Newton steps and gain."""

    def split_rows_first(grid: np.ndarray) -> tuple[np.ndarray, float]:
        upper = np.cumsum(grid, axis=1)
        lower = upper[:, -1:] - upper
        gains = _find_best_splits(upper)[1] + _find_best_splits(lower)[1]
        row = int(gains.argmax())
        child_steps = [
            _fit_feature_tree(child[:, row], depth=1) for child in (upper, lower)
        ]
        return (
            np.repeat(child_steps, [row + 1, len(gains) - row - 1], axis=0),
            gains[row],
        )

    (steps, gain), (transposed_steps, transposed_gain) = split_rows_first(
        histogram
    ), split_rows_first(histogram.transpose(0, 2, 1))
    return (
        (steps, gain)
        if gain >= transposed_gain
        else (transposed_steps.T, transposed_gain)
    )


def _gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    predicted = _logistic(log_odds)
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - predicted, predicted * (1 - predicted))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def fit_additive_model(
    matrix: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a main effect for every feature, then the pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    columns = range(matrix.shape[1])

    def init_terms(groups: Iterable[tuple[int, ...]], bins: int) -> list[Term]:
        edges = [_bin_edges(values, bins) for values in matrix.T]
        return [
            Term(
                group,
                tuple(edges[column] for column in group),
                np.zeros([len(edges[i]) + 1 for i in group]),
            )
            for group in groups
        ]

    def boost(terms: list[Term]) -> list[Term]:
        term_cells = [(term, term.cells(matrix)) for term in terms]
        for term, cells in term_cells * config.cycles:
            histogram = _gradient_histogram(term, cells, labels, log_odds)
            steps = (
                _fit_feature_tree(histogram)
                if len(term.columns) == 1
                else _fit_interaction_tree(histogram)[0]
            )
            term.table[...] += config.learning_rate * steps
            log_odds[...] += config.learning_rate * steps.take(cells)
        return terms

    def interaction_gain(term: Term) -> float:
        return _fit_interaction_tree(
            _gradient_histogram(term, term.cells(matrix), labels, log_odds)
        )[1]

    main_effects = boost(init_terms(combinations(columns, 1), config.bins))
    ranked_pairs = sorted(
        init_terms(combinations(columns, 2), config.pair_bins),
        key=interaction_gain,
        reverse=True,
    )
    return AdditiveModel(
        intercept, (*main_effects, *boost(ranked_pairs[: config.pairs]))
    )


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on ``text_statistics`` output and (``doc_id``, ``label``) rows, using at most ``max_rows`` labelled texts.

    If there are no usable labels, the model scores every text 0.5.
    """
    return fit_additive_model(
        *build_training_matrix(statistics, labels, max_rows), config
    )


def score_quality(statistics: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row of ``text_statistics``, without a shuffle.

    Each score depends only on that text's counts, and null text is scored as empty. Null and duplicate
    ids are preserved, other columns are ignored, and empty input produces empty output.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack([batch[name].to_numpy() for name in FEATURES])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.probabilities(matrix)}
            )

    features = statistics.select(
        col("doc_id").cast("long"), *(feature(name).alias(name) for name in FEATURES)
    )
    return map_partitions(features, score_partition, "doc_id long, score double")
