"""Generalised additive model with pairwise interactions (GA2M), stored as lookup tables over binned features.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions", 2013.
"""

from itertools import combinations

import numpy as np

# Feature indices of a lookup table: one for a main effect, two for an interaction.
Term = tuple[int, ...]

_BINS = 256
_PAIR_BINS = 32
_TREE_DEPTH = 2
_LEAF_PENALTY = 2.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return up to `n_bins - 1` approximate quantile edges, each midway between two observed values."""
    unique_values, counts = np.unique(values, return_counts=True)
    lower_idx = np.arange(len(unique_values))
    if len(unique_values) > n_bins:
        lower_idx = np.unique(
            np.searchsorted(
                np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins
            )
        )
    lower_idx = lower_idx[lower_idx < len(unique_values) - 1]
    return (unique_values[lower_idx] + unique_values[lower_idx + 1]) / 2


def _fit_shallow_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int = _TREE_DEPTH
) -> np.ndarray:
    """Fit a regression tree to residual and Hessian histograms and return its Newton step in the same shape."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _LEAF_PENALTY)
    best_split = None
    for axis in range(residuals.ndim if depth else 0):
        other_axes = tuple(other for other in range(residuals.ndim) if other != axis)
        left_residual = residuals.sum(other_axes).cumsum()[:-1]
        left_hessian = hessians.sum(other_axes).cumsum()[:-1]
        gains = left_residual**2 / (left_hessian + _LEAF_PENALTY)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + _LEAF_PENALTY
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(residuals.shape, residual_sum / (hessian_sum + _LEAF_PENALTY))
    children = zip(
        np.split(residuals, *best_split), np.split(hessians, *best_split), strict=True
    )
    return np.concatenate(
        [_fit_shallow_tree(*child, depth - 1) for child in children], axis=best_split[1]
    )


class AdditiveModel:
    """Binary classifier whose log-odds are `intercept` plus one entry from each lookup table in `tables`.

    Training uses cyclic boosting with a small learning rate, so feature order has little effect. Main effects are
    fitted first, followed by the `n_pairs` interactions that best explain the residuals.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        n_pairs: int,
        n_cycles: int,
        learning_rate: float,
    ):
        self.edges = [compute_bin_edges(column, _BINS) for column in features.T]
        self.intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        self.tables: dict[Term, np.ndarray] = {}
        bins = self._bins(features)
        logits = np.full(len(labels), self.intercept)

        def fit_term(term: Term) -> tuple[np.ndarray, np.ndarray]:
            (cells, shape), probs = self._cells(bins, term), sigmoid(logits)
            stats = labels - probs, probs * (1 - probs)
            return (
                _fit_shallow_tree(
                    *(
                        np.bincount(cells, stat, np.prod(shape)).reshape(shape)
                        for stat in stats
                    )
                ),
                cells,
            )

        def boost(terms: list[Term]) -> None:
            for term in terms * n_cycles:
                step, cells = fit_term(term)
                self.tables[term] = self.tables.get(term, 0) + learning_rate * step
                logits[:] += learning_rate * step.ravel()[cells]

        def estimate_gain(term: Term) -> float:
            step, cells = fit_term(term)
            return (step.ravel()[cells] * (labels - sigmoid(logits))).sum()

        boost([(feature,) for feature in range(len(bins))])
        boost(
            sorted(combinations(range(len(bins)), 2), key=estimate_gain, reverse=True)[
                :n_pairs
            ]
        )

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T, strict=True)
        ]

    def _cells(
        self, bins: list[np.ndarray], term: Term
    ) -> tuple[np.ndarray, tuple[int, ...]]:
        """Return each row's flat index into the term's table, and the table's shape. Interactions use coarser bins."""
        if len(term) == 1:
            return bins[term[0]], (len(self.edges[term[0]]) + 1,)
        row, column = (
            bins[feature] * _PAIR_BINS // (len(self.edges[feature]) + 1)
            for feature in term
        )
        return row * _PAIR_BINS + column, (_PAIR_BINS, _PAIR_BINS)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self._bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.ravel()[self._cells(bins, term)[0]]
        return sigmoid(logits)
