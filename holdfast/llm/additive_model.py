"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). The log-odds are summed from lookup tables: one per feature, plus a few for feature pairs.
Cyclic boosting adds a shallow tree to each table in round-robin order.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CyclicBoosting:
    """Boosting hyperparameters. Split gain must exceed ``least_gain`` to avoid fitting noise."""

    rounds: int = 200
    learning_rate: float = 0.1
    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8
    least_gain: float = 8.0
    ridge: float = 1.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two features, with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(bin_edges, values[:, idx])
            for idx, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        config: CyclicBoosting = CyclicBoosting(),
    ) -> "AdditiveModel":
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        The model predicts 0.5 if the input is empty, and the smoothed class prior if it contains
        only one class.
        """
        intercept = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        if len(np.unique(labels)) < 2:
            return cls(intercept, [])
        features = range(values.shape[1])
        main_edges = [_compute_bin_edges(column, config.bins) for column in values.T]
        pair_edges = [
            _compute_bin_edges(column, config.pair_bins) for column in values.T
        ]

        main_effects = [Term.blank((feature,), main_edges) for feature in features]
        margins = _boost(
            main_effects, values, labels, np.full(len(labels), intercept), config
        )

        def score_interaction(pair: Term) -> float:
            return _fit_interaction_tree(
                _compute_gradient_histogram(pair, pair.cells(values), labels, margins),
                config,
            )[0]

        candidates = [
            Term.blank(pair, pair_edges) for pair in itertools.combinations(features, 2)
        ]
        interactions = sorted(candidates, key=score_interaction, reverse=True)[
            : config.pairs
        ]
        _boost(interactions, values, labels, margins, config)
        return cls(
            intercept,
            [term for term in main_effects + interactions if term.table.any()],
        )

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        margins = np.full(len(values), self.intercept)
        for term in self.terms:
            margins += term.table.ravel()[term.cells(values)]
        return _sigmoid(margins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.arange(1, num_bins) / num_bins, method="lower")
    lower_idx = np.unique(np.searchsorted(distinct, quantiles))
    lower_idx = lower_idx[lower_idx + 1 < len(distinct)]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    config: CyclicBoosting,
) -> np.ndarray:
    """Fit the lookup tables of ``terms`` in place and return the updated margins."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(config.rounds):
        has_split = False
        for term, cell_indices in zip(terms, cells_by_term):
            histogram = _compute_gradient_histogram(term, cell_indices, labels, margins)
            if len(term.features) == 1:
                step = _fit_main_effect_tree(histogram, config)
            else:
                step = _fit_interaction_tree(histogram, config)[1]
            has_split |= bool(np.ptp(step))
            term.table[...] += config.learning_rate * step
            margins = margins + config.learning_rate * step.ravel()[cell_indices]
        if not has_split:
            break
    return margins


def _compute_gradient_histogram(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Sum the negative gradient and Hessian of the log loss for each table cell."""
    probabilities = _sigmoid(margins)
    derivatives = labels - probabilities, probabilities * (1 - probabilities)
    sums = [
        np.bincount(cell_indices, derivative, term.table.size)
        for derivative in derivatives
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _newton_step(sums: np.ndarray, config: CyclicBoosting) -> np.ndarray:
    return sums[0] / (sums[1] + config.ridge)


def _split_gain(
    parent: np.ndarray, leaves: list[np.ndarray], config: CyclicBoosting
) -> np.ndarray:
    """Return twice the loss reduction from a Newton step per leaf instead of one for the parent."""
    scores = [sums[0] * _newton_step(sums, config) for sums in [parent, *leaves]]
    return sum(scores[1:]) - scores[0]


def _fit_main_effect_tree(
    histogram: np.ndarray, config: CyclicBoosting, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    total = histogram.sum(axis=1, keepdims=True)
    left = histogram.cumsum(axis=1)[:, :-1]
    gain = _split_gain(total, [left, total - left], config)
    if not depth or gain.max(initial=0) <= config.least_gain:
        return np.repeat(_newton_step(total, config), histogram.shape[1])
    children = np.split(histogram, [gain.argmax() + 1], axis=1)
    return np.concatenate(
        [_fit_main_effect_tree(child, config, depth - 1) for child in children]
    )


def _fit_interaction_tree(
    histogram: np.ndarray, config: CyclicBoosting
) -> tuple[float, np.ndarray]:
    """Find the best joint split on two features and return its gain and per-cell Newton steps."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = [
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    ]
    gain = _split_gain(total, quadrants, config)
    if gain.max() <= config.least_gain:
        return gain.max(), np.zeros(gain.shape)
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    steps = np.array(
        [_newton_step(quadrant[:, row, column], config) for quadrant in quadrants]
    )
    rows, columns = np.indices(gain.shape)
    return gain.max(), steps[2 * (rows > row) + (columns > column)]
