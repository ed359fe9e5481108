"""A word-level support vector machine with a gap-weighted subsequence kernel and Nyström landmarks.

Word similarity is based on shared three-character subsequences, each decayed for every character it skips
(Lodhi et al., "Text classification using string kernels", 2002). Inserting a character therefore down-weights a
word's subsequences but removes few of them.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DECAY = 0.8
MAX_SKIPPED = 2
# The normalised kernel is raised to this power to suppress weak similarities.
DEGREE = 2

_WORDS_PER_BATCH = 256
_SUBSEQUENCE_OFFSETS = np.array(
    [(0, *offsets) for offsets in combinations(range(1, 3 + MAX_SKIPPED), 2)]
)


def _encode_subsequences(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode non-empty, equal-length words as sparse unit vectors: (word indices, subsequence codes, weights).

    Each word is padded with a space on both sides to mark its boundaries.
    """
    chars = np.frombuffer(
        f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    chars = chars.reshape(len(words), -1)
    positions = (
        np.arange(chars.shape[1])[:, None, None] + _SUBSEQUENCE_OFFSETS
    ).reshape(-1, 3)
    first, second, third = positions[positions[:, 2] < chars.shape[1]].T
    codes = (chars << 42)[:, first] | (chars << 21)[:, second] | chars[:, third]
    order = codes.argsort(axis=1)
    codes = np.take_along_axis(codes, order, axis=1)
    starts = np.flatnonzero(np.diff(codes, axis=1, prepend=-1))
    weights = np.add.reduceat((DECAY ** (third - first - 2))[order].ravel(), starts)
    word_ids = starts // len(first)
    return (
        word_ids,
        codes.ravel()[starts],
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


def _batch_by_length(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the input indices and `_encode_subsequences` output for each batch of equal-length words."""
    lengths = np.fromiter(map(len, words), int, len(words))
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for rows in np.split(
            indices, range(_WORDS_PER_BATCH, len(indices), _WORDS_PER_BATCH)
        ):
            yield rows, *_encode_subsequences([words[row] for row in rows.tolist()])


class LandmarkIndex:
    """Inverted index of the landmark words' subsequences, used to evaluate the kernel against other words."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        batches = [
            (rows[word_ids], codes, weights)
            for rows, word_ids, codes, weights in _batch_by_length(words)
        ]
        word_ids, codes, weights = map(np.concatenate, zip(*batches, strict=True))
        order = codes.argsort()
        self._owners = word_ids[order]
        self._weights = weights[order]
        self._codes, self._starts, self._sizes = np.unique(
            codes[order], return_index=True, return_counts=True
        )

    def _kernel_rows(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, word_ids, codes, weights in _batch_by_length(words):
            posting_list_ids = np.asarray(
                pc.index_in(codes, pa.array(self._codes)).fill_null(-1)
            )
            matched = np.flatnonzero(posting_list_ids >= 0)
            starts = self._starts[posting_list_ids[matched]]
            sizes = self._sizes[posting_list_ids[matched]]
            postings = np.arange(sizes.sum()) + (
                starts - np.cumsum(sizes) + sizes
            ).repeat(sizes)
            flat_indices = (word_ids[matched] * len(self.words)).repeat(
                sizes
            ) + self._owners[postings]
            products = weights[matched].repeat(sizes) * self._weights[postings]
            yield rows, np.bincount(
                flat_indices, products, len(rows) * len(self.words)
            ).reshape(len(rows), -1) ** DEGREE

    def kernel_times(self, words: Sequence[str], factor: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by a vector or matrix without materialising the full kernel."""
        product = np.empty((len(words), *factor.shape[1:]), factor.dtype)
        for rows, kernel in self._kernel_rows(words):
            product[rows] = kernel @ factor
        return product


class StringKernelSvm:
    """Binary SVM that separates `positives` from `negatives` in the feature space spanned by the landmarks."""

    def __init__(
        self,
        landmarks: Sequence[str],
        positives: Sequence[str],
        negatives: Sequence[str],
        cost: np.ndarray,
    ):
        """Fit the model. `cost` is the per-sample margin violation penalty, positives first, then negatives."""
        self._landmarks = LandmarkIndex(landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._landmarks.kernel_times(landmarks, np.eye(len(landmarks)))
        )
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = self._landmarks.kernel_times(
            [*positives, *negatives], np.pad(whitening, [(0, 0), (0, 1)])
        )
        features[:, -1] = 1
        solution = _fit_squared_hinge(
            features, np.repeat([1.0, -1.0], [len(positives), len(negatives)]), cost
        )
        self._coefficients = whitening @ solution[:-1]
        self.bias = solution[-1] - 1

    def margins(self, words: Sequence[str]) -> np.ndarray:
        return self._landmarks.kernel_times(words, self._coefficients) + self.bias


def _fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Fit linear SVM weights with Newton's method. Margins are offset by -1 so unknown words default to negative."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost @ np.maximum(1 - labels * (features @ weights - 1), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        support = labels * (features @ weights - 1) < 1
        weighted = features[support].T * cost[support]
        target = np.linalg.solve(
            weighted @ features[support] + np.eye(len(weights)),
            weighted @ (labels[support] + 1),
        )
        prev_loss, weights = loss(weights), min(
            (weights + (target - weights) / 2**i for i in range(8)), key=loss
        )
        if loss(weights) > prev_loss * (1 - 1e-5):
            break
    return weights
