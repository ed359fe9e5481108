"""Gradient-boosted trees for binary classification."""

import numpy as np

from chatsieve.llm.additive_model import compute_bin_edges, sigmoid

_BINS = 32
_LEAF_PENALTY = 1.0
# Rows with an absolute residual below this are sampled for split finding with probability proportional to it.
_FULL_RESIDUAL = 0.1


class BoostedTrees:
    """Ensemble of oblivious trees: each level shares one split, so a leaf index is a bitmask of comparison results.

    `features` has shape (n_features, n_samples).
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float,
    ):
        edges = [compute_bin_edges(values, _BINS) for values in features]
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, features, strict=True)],
            np.uint8,
        )
        rng = np.random.default_rng(0)
        logits = np.zeros(len(labels))
        self.trees: list[tuple[list[tuple[int, float]], np.ndarray]] = []
        for _ in range(n_trees):
            probs = sigmoid(logits)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            sample_rates = np.clip(np.abs(residuals) / _FULL_RESIDUAL, 0.02, 1)
            sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_rates)
            sample = (
                bins[:, sample_idx],
                (residuals / sample_rates)[sample_idx],
                (hessians / sample_rates)[sample_idx],
            )
            splits = []
            leaves = np.zeros(len(labels), np.int64)
            for level in range(depth):
                feature, split_bin = _find_best_split(
                    *sample, leaves[sample_idx], 2**level
                )
                splits.append(
                    (feature, np.append(edges[feature], [np.inf] * _BINS)[split_bin])
                )
                leaves += (bins[feature] > split_bin) << level
            values = np.bincount(leaves, residuals, 2**depth) / (
                np.bincount(leaves, hessians, 2**depth) + _LEAF_PENALTY
            )
            self.trees.append((splits, learning_rate * values))
            logits += learning_rate * values[leaves]

    def logits(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(features.shape[1])
        for splits, values in self.trees:
            split_bits = (
                (features[feature] > threshold).view(np.uint8)
                for feature, threshold in splits
            )
            total += values[
                sum(bit * np.uint16(2**level) for level, bit in enumerate(split_bits))
            ]
        return total


def _find_best_split(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    leaves: np.ndarray,
    n_leaves: int,
) -> tuple[int, int]:
    """Return the feature and last left-side bin of the split that most reduces the loss across all leaves."""
    cells = bins + leaves * _BINS
    left_residual, left_hessian = (
        np.array([np.bincount(row, stat, n_leaves * _BINS) for row in cells])
        .reshape(-1, n_leaves, _BINS)
        .cumsum(2)
        for stat in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_residual**2 / (
        left_hessian + _LEAF_PENALTY
    ) + right_residual**2 / (right_hessian + _LEAF_PENALTY)
    return divmod(int(gains.sum(axis=1).argmax()), _BINS)
