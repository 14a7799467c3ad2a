"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Each feature is binned. Cyclic boosting fits a shallow tree to one feature at a time, and each
feature's trees are summed into a lookup table. The feature pairs that best explain the residuals
then get their own tables in the same way. A score is a sum of table entries, so every prediction
can be attributed to its features.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from slottrace.llm.arrays import sigmoid

_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for model size and training."""

    bins: int = 128
    rounds: int = 40
    pairs: int = 6
    pair_bins: int = 16
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """A lookup table of per-bin log-odds contributions for one or two ``features``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        """Create a zero-initialized term; ``edges`` holds the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are the ``intercept`` plus the sum of its ``terms``."""

    intercept: float
    terms: list[Term]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each feature row."""
        logits = np.full(len(rows), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(rows)]
        return sigmoid(logits)


def fit(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to feature rows and binary (0/1) labels.

    Unless both classes are present, returns an intercept-only model of the smoothed positive rate.
    """
    num_positives = int(labels.sum())
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, [])
    logits = np.full(len(labels), intercept)

    def build_histograms(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the gradients and Hessians in each cell of the term."""
        probs = sigmoid(logits)
        derivatives = labels - probs, probs * (1 - probs)
        summed = [
            np.bincount(cells, derivative, term.table.size)
            for derivative in derivatives
        ]
        return np.reshape(summed, (2, *term.table.shape))

    def boost(terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]) -> None:
        cells = [term.cells(rows) for term in terms]
        for _ in range(config.rounds):
            for term, term_cells in zip(terms, cells):
                step = config.learning_rate * fit_tree(
                    build_histograms(term, term_cells)
                )
                term.table[...] += step
                logits[...] += step.ravel()[term_cells]

    def score_interaction(term: Term) -> float:
        return _pair_split_gains(build_histograms(term, term.cells(rows))).max()

    features = [i for i, column in enumerate(rows.T) if column.min() < column.max()]
    main_edges = [_compute_bin_edges(column, config.bins) for column in rows.T]
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    boost(main_effects, lambda summed: _fit_single_feature_tree(summed, depth=2))

    pair_edges = [_compute_bin_edges(column, config.pair_bins) for column in rows.T]
    candidates = (Term.blank(pair, pair_edges) for pair in combinations(features, 2))
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : config.pairs
    ]
    boost(interactions, _fit_pair_tree)
    return AdditiveModel(intercept, main_effects + interactions)


def _compute_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return roughly equal-frequency bin edges, each at the midpoint of the widest nearby gap."""
    values = np.sort(column)
    gaps = np.diff(values)
    chunks = np.array_split(np.arange(len(gaps)), min(max_bins - 1, len(gaps)))
    widest = np.array([chunk[gaps[chunk].argmax()] for chunk in chunks])
    widest = widest[gaps[widest] > 0]
    return values[widest] + gaps[widest] / 2


def _leaf_score(summed: np.ndarray) -> np.ndarray:
    return summed[0] ** 2 / (summed[1] + _L2_REGULARIZATION)


def _split_gains(summed: np.ndarray) -> np.ndarray:
    """Return the combined score of both leaves for each split point along the last axis."""
    cumulative = summed.cumsum(axis=-1)
    return (_leaf_score(cumulative) + _leaf_score(cumulative[..., -1:] - cumulative))[
        ..., :-1
    ]


def _fit_single_feature_tree(summed: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature, and return the leaf value for each bin."""
    if depth and summed.shape[1] > 1:
        children = np.split(summed, [_split_gains(summed).argmax() + 1], axis=1)
        return np.concatenate(
            [_fit_single_feature_tree(child, depth - 1) for child in children]
        )
    gradient, hessian = summed.sum(axis=1)
    return np.full(summed.shape[1], gradient / (hessian + _L2_REGULARIZATION))


def _pair_split_gains(summed: np.ndarray) -> np.ndarray:
    """Score each split on the first feature, with both children split optimally on the second."""
    cumulative = summed.cumsum(axis=1)
    children = cumulative[:, :-1], cumulative[:, -1:] - cumulative[:, :-1]
    return sum(_split_gains(child).max(axis=-1) for child in children)


def _fit_pair_tree(summed: np.ndarray) -> np.ndarray:
    """Fit the best four-leaf tree on two features, and return the leaf value for each cell."""
    children = np.split(summed, [_pair_split_gains(summed).argmax() + 1], axis=1)
    return np.concatenate(
        [
            np.broadcast_to(
                _fit_single_feature_tree(child.sum(axis=1), depth=1), child.shape[1:]
            )
            for child in children
        ]
    )
