"""Plan sequence packing from a length histogram alone, so plan size depends on capacity rather than data volume.

Based on Krell et al., "Efficient sequence packing without cross-contamination", 2021.
"""

from bisect import bisect_left, insort
from collections import Counter
from math import ceil
from typing import NamedTuple

import numpy as np

_MAX_PATTERNS = 500_000
_SWEEPS = 30
_STEPS_PER_SWEEP = 100


class SequenceLayout(NamedTuple):
    """A layout shared by `repeats` sequences, with `contents` given as (piece length, piece count) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return combinations of up to three observed lengths that exactly fill a sequence, longest first and zero-padded.

    Capacities above about 2,400 yield more than `_MAX_PATTERNS` patterns, which are then evenly subsampled.
    """
    capacity = len(histogram) - 1
    lengths = np.append(0, np.flatnonzero(histogram))
    is_available = np.isin(np.arange(capacity + 1), lengths)
    stride = ceil(len(lengths) ** 2 / 12 / _MAX_PATTERNS)
    patterns = [np.empty((0, 3), np.int64)]
    for longest in lengths[3 * lengths >= capacity]:
        free_space = capacity - longest
        middle = lengths[
            (2 * lengths >= free_space) & (lengths <= min(longest, free_space))
        ]
        middle = middle[is_available[free_space - middle]][::-stride]
        patterns.append(
            np.column_stack(
                [np.full(len(middle), longest), middle, free_space - middle]
            )
        )
    return np.concatenate(patterns)


def _count_pieces_used(
    patterns: np.ndarray, repeats: np.ndarray, n_lengths: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), repeats.repeat(3), n_lengths)


def _sum_per_pattern(by_length: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    return (
        by_length[patterns[:, 0]]
        + by_length[patterns[:, 1]]
        + by_length[patterns[:, 2]]
    )


def _run_projected_gradient(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent on the weighted squared error against the histogram."""
    curvature = _sum_per_pattern(
        weights * _count_pieces_used(patterns, np.ones(len(patterns)), len(histogram)),
        patterns,
    )
    lookahead = repeats
    for step in range(_STEPS_PER_SWEEP):
        residual = weights * (
            histogram - _count_pieces_used(patterns, lookahead, len(histogram))
        )
        previous = repeats
        repeats = np.maximum(
            lookahead + _sum_per_pattern(residual, patterns) / curvature, 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the patterns' repeat counts to the histogram using non-negative least squares.

    For every length, each sweep adds the pattern that would reduce the error most to the active set, then solves for
    the active patterns only. This keeps the solution sparse, which limits rounding loss.
    """
    weights = np.append(0, 1 / np.maximum(histogram[1:], 1))
    repeats = np.zeros(len(patterns))
    # Break ties, which would otherwise activate thousands of patterns at once.
    jitter = 1 + 1e-6 * np.random.default_rng(0).random(len(patterns))
    for _ in range(_SWEEPS):
        active = repeats > 0
        residual = weights * (
            histogram
            - _count_pieces_used(patterns[active], repeats[active], len(histogram))
        )
        gains = np.where(active, 0, _sum_per_pattern(residual, patterns) * jitter)
        for lengths in patterns.T:
            max_gains = np.full(len(histogram), 1e-9)
            np.maximum.at(max_gains, lengths, gains)
            active |= gains == max_gains[lengths]
        repeats[active] = _run_projected_gradient(
            patterns[active], repeats[active], histogram, weights
        )
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[SequenceLayout], list[int]]:
    """Round the repeat counts, capped by the available pieces, and return the layouts and the remaining histogram."""
    layouts, remaining = [], histogram.tolist()
    for i in np.flatnonzero(repeats > 0.5)[::-1]:
        contents = tuple(Counter(filter(None, patterns[i].tolist())).items())
        if n_repeats := min(
            round(repeats[i]),
            *(remaining[length] // copies for length, copies in contents),
        ):
            layouts.append(SequenceLayout(contents, n_repeats))
            for length, copies in contents:
                remaining[length] -= n_repeats * copies
    return layouts, remaining


def best_fit_decreasing(histogram: list[int]) -> list[SequenceLayout]:
    """Run best-fit decreasing bin packing, processing sequences with identical contents as one batch."""
    capacity, bins = len(histogram) - 1, []
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            i = bisect_left(bins, (length,))
            free_space, layout = (
                bins.pop(i)
                if i < len(bins)
                else (capacity, SequenceLayout((), remaining))
            )
            copies = min(free_space // length, remaining)
            n_filled = min(layout.repeats, remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    SequenceLayout((*layout.contents, (length, copies)), n_filled),
                ),
            )
            if layout.contents and n_filled < layout.repeats:
                insort(
                    bins,
                    (
                        free_space,
                        SequenceLayout(layout.contents, layout.repeats - n_filled),
                    ),
                )
            remaining -= copies * n_filled
    return [layout for _, layout in bins]


def plan_sequences(counts: list[int]) -> list[SequenceLayout]:
    """Return layouts that pack exactly `counts[n]` pieces of each length n from 1 to the capacity `len(counts) - 1`."""
    histogram = np.array(counts, np.int64)
    patterns = enumerate_exact_patterns(histogram)
    layouts, remaining = _round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return layouts + best_fit_decreasing(remaining)
