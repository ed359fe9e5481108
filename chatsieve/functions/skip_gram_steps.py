"""NumPy routines for training skip-gram with negative sampling on a single task's pairs and vectors."""

import sys
from itertools import pairwise
from math import log, sqrt

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Skip-gram hyperparameters.
WINDOW = 5
NEGATIVES = 5

# Context vectors are randomly initialized to about this norm, so a word gets a useful gradient from its first pair.
_CONTEXT_LENGTH = 2.5
# Logits are offset by the log odds of a negative sample. Otherwise all vectors would use one direction for that bias.
_NOISE_LOG_ODDS = log(NEGATIVES)

# Pairs with the same word form runs, runs in a group share negative samples, and each step processes several groups.
_RUN_PAIRS = 4
_GROUP_RUNS = 8
_MAX_GROUPS = 8
# If a vector averages more pairs per step than this, its gradient is scaled down to this many to avoid overshooting.
_PAIRS_PER_BATCH = 4
# A task shuffles and trains on this many pairs at a time to bound memory usage.
_PAIRS_PER_CHUNK = 1_000_000
_VECTORS_PER_BATCH = 512

# In a task with multiple chunks, up to this many duplicate pairs are computed once and weighted by their count.
_MAX_REPEATS = 8
# Such a task also sets the number of groups per step so that their context vectors total about this many values.
_STEP_VALUES = 1 << 16
_MAX_WIDE_GROUPS = 64

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def _hash_to_int32(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to signed 32-bit values."""
    mixed = values * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 29) * _HASH_MULTIPLIER >> 32


def compute_context_windows(
    ids: np.ndarray,
    n_replicas: np.ndarray,
    text_lengths: np.ndarray,
    row_hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's replica ID and the number of context tokens before and after it.

    A hash of the token's row and position selects both its window size, from 1 to `WINDOW`, and its replica.
    """
    before = np.arange(len(ids)) - (np.cumsum(text_lengths) - text_lengths).repeat(
        text_lengths
    )
    after = text_lengths.repeat(text_lengths) - before - 1
    replica_hash, reduction = np.divmod(
        _hash_to_int32(row_hashes.repeat(text_lengths) + before), WINDOW
    )
    window_sizes = (
        np.minimum(n_available, WINDOW - reduction).astype(np.int8)
        for n_available in (before, after)
    )
    return ids + replica_hash % n_replicas, *window_sizes


def window_pairs(
    before: np.ndarray, after: np.ndarray, as_word: np.ndarray, as_context: np.ndarray
) -> np.ndarray:
    """Encode every (token, context) pair within a window as `as_word[token] + as_context[context]`."""
    pairs = np.empty(before.sum() + after.sum(), np.int64)
    n_written = 0
    for distance in range(1, WINDOW + 1):
        for window_sizes, offset in ((before, -distance), (after, distance)):
            positions = np.flatnonzero(window_sizes >= distance)
            pairs[n_written : n_written + len(positions)] = (
                as_word[positions] + as_context[positions + offset]
            )
            n_written += len(positions)
    return pairs


def init_vectors(
    word_hashes: np.ndarray, dimension: int, *, as_contexts: bool
) -> np.ndarray:
    """Initialize pseudorandom vectors from the word hashes alone, so all replicas of a word start out identical."""
    vectors = np.empty((len(word_hashes), dimension), np.float32)
    for start in range(0, len(vectors), _VECTORS_PER_BATCH):
        batch = slice(start, start + _VECTORS_PER_BATCH)
        vectors[batch] = _hash_to_int32(word_hashes[batch, None] + np.arange(dimension))
    vectors *= (
        _CONTEXT_LENGTH * sqrt(12 / dimension) if as_contexts else 1 / dimension
    ) / 2**32
    return vectors


def _add_weighted_rows(
    matrix: np.ndarray, rows: np.ndarray, weights: np.ndarray, vectors: np.ndarray
) -> None:
    """Add `weights[i, j] * vectors[i]` to `matrix[rows[i, j]]` using a single matrix product."""
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    flat_indices = inverse * len(vectors) + np.arange(len(vectors))[:, None]
    coefficients = np.bincount(
        flat_indices.ravel(), weights.ravel(), len(unique_rows) * len(vectors)
    )
    matrix[unique_rows] += (
        coefficients.astype(np.float32).reshape(len(unique_rows), -1) @ vectors
    )


def _scatter_add_rows(
    matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Add each update to its row. Unlike `_add_weighted_rows`, the cost is linear in the number of updates."""
    # View pairs of floats as complex numbers to add two values at a time.
    dtype = np.float32 if matrix.shape[1] % 2 else np.complex64
    width = matrix.view(dtype).shape[1]
    flat_indices = rows.reshape(-1, 1) * np.int64(width) + np.arange(width)
    np.add.at(
        matrix.view(dtype).reshape(-1, copy=False),
        flat_indices.ravel(),
        updates.ravel().view(dtype),
    )


def _merged(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode sorted pairs as (pairs, counts), with at most `_MAX_REPEATS` duplicates per entry."""
    values, counts = [], []
    for chunk in np.array_split(pairs, -(-len(pairs) // _PAIRS_PER_CHUNK)):
        positions = np.arange(len(chunk))
        first_positions = np.maximum.accumulate(
            positions * np.append(True, chunk[1:] != chunk[:-1])
        )
        starts = np.flatnonzero((positions - first_positions) % _MAX_REPEATS == 0)
        values.append(chunk[starts])
        counts.append(np.diff(starts, append=len(chunk)).astype(np.uint8))
    return np.concatenate(values), np.concatenate(counts)


def _build_shuffled_runs(
    pairs: np.ndarray, counts: np.ndarray, n_contexts: int, random: np.random.Generator
) -> np.ndarray:
    """Shuffle the pairs into runs: rows containing a word, `_RUN_PAIRS` of its contexts and their counts.

    An incomplete run is padded with its first context and a count of zero.
    """
    word_rows = pairs // n_contexts
    order = np.argsort(word_rows + random.random(len(pairs)))
    slots = (
        np.arange(len(pairs))
        - word_rows.searchsorted(np.arange(word_rows[-1] + 1))[word_rows]
    ) % _RUN_PAIRS
    run_ids = np.cumsum(slots == 0, dtype=np.int32) - 1
    context_rows = (pairs[order] % n_contexts).astype(np.int32)
    runs = np.zeros((run_ids[-1] + 1, 1 + 2 * _RUN_PAIRS), np.int32)
    runs[:, 0], runs[:, 1 : 1 + _RUN_PAIRS] = (
        word_rows[slots == 0],
        context_rows[slots == 0, None],
    )
    runs[run_ids, 1 + slots], runs[run_ids, 1 + _RUN_PAIRS + slots] = (
        context_rows,
        counts[order],
    )
    return runs[random.permutation(len(runs))]


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * scores)


def train_pairs(
    words: np.ndarray,
    contexts: np.ndarray,
    pairs: np.ndarray,
    noise_weights: np.ndarray,
    rates: tuple[float, float],
    random: np.random.Generator,
) -> None:
    """Run one SGD pass over the pairs in random order, updating `words` and `contexts` in place.

    `pairs` must be sorted and encoded as `word_row * len(contexts) + context_row`. The learning rate changes
    linearly from `rates[0]` to `rates[1]`. Large inputs are split round-robin into chunks.
    """
    n_groups = _MAX_GROUPS
    counts = np.ones(len(pairs), np.uint8)
    if len(pairs) > _PAIRS_PER_CHUNK:
        target_groups = _STEP_VALUES // (_GROUP_RUNS * _RUN_PAIRS * words.shape[1])
        n_groups, (pairs, counts) = min(
            max(2 * _MAX_GROUPS, target_groups), _MAX_WIDE_GROUPS
        ), _merged(pairs)
    n_groups = min(n_groups, 1 + len(contexts) // 32)
    n_chunks = -(-len(pairs) // _PAIRS_PER_CHUNK)
    for chunk_idx, chunk_rates in enumerate(
        pairwise(np.linspace(*rates, n_chunks + 1))
    ):
        runs = _build_shuffled_runs(
            pairs[chunk_idx::n_chunks],
            counts[chunk_idx::n_chunks],
            len(contexts),
            random,
        )
        _train_runs(words, contexts, runs, n_groups, noise_weights, chunk_rates, random)


def _train_runs(
    words: np.ndarray,
    contexts: np.ndarray,
    runs: np.ndarray,
    n_groups: int,
    noise_weights: np.ndarray,
    rates: tuple[float, float],
    random: np.random.Generator,
) -> None:
    # The last mini-batch is padded by wrapping around to the first runs.
    shape = (
        -(-len(runs) // (n_groups * _GROUP_RUNS)),
        n_groups * _GROUP_RUNS,
        runs.shape[1],
    )
    cum_weights = np.cumsum(noise_weights)
    negatives = cum_weights.searchsorted(
        cum_weights[-1] * random.random((shape[0], n_groups, NEGATIVES))
    )
    word_freq = np.bincount(runs[:, 0], runs[:, -_RUN_PAIRS:].sum(axis=1), len(words))
    ctx_freq = np.bincount(
        runs[:, 1:-_RUN_PAIRS].ravel(), runs[:, -_RUN_PAIRS:].ravel(), len(contexts)
    )
    word_scale, ctx_scale = (
        1 / np.maximum(1, n / (_PAIRS_PER_BATCH * shape[0]))
        for n in (word_freq, ctx_freq)
    )
    if use_scatter_add := n_groups > _MAX_GROUPS:
        word_scale = word_scale.astype(np.float32)
        ctx_scale = ctx_scale.astype(np.float32)
    steps = zip(
        np.resize(runs, shape),
        negatives,
        np.linspace(*rates, shape[0]).tolist(),
        strict=True,
    )
    for batch, neg_rows, learning_rate in steps:
        word_rows = batch[:, 0]
        pos_rows = batch[:, 1:-_RUN_PAIRS]
        step_sizes = learning_rate * batch[:, -_RUN_PAIRS:].astype(np.float32)
        word_vecs = words.take(word_rows, 0)
        pos_vecs = contexts.take(pos_rows, 0)
        neg_vecs = contexts.take(neg_rows, 0)
        grouped_vecs = word_vecs.reshape(n_groups, _GROUP_RUNS, -1)
        pos_grad = step_sizes * _sigmoid(
            _NOISE_LOG_ODDS - np.vecdot(word_vecs[:, None], pos_vecs)
        )
        neg_grad = _sigmoid(grouped_vecs @ neg_vecs.mT - _NOISE_LOG_ODDS)
        neg_grad *= -step_sizes.sum(axis=1).reshape(n_groups, -1, 1)
        word_updates = (pos_grad[:, None] @ pos_vecs).reshape(word_vecs.shape) + (
            neg_grad @ neg_vecs
        ).reshape(word_vecs.shape)
        if use_scatter_add:
            _scatter_add_rows(
                words, word_rows, word_scale[word_rows, None] * word_updates
            )
            _scatter_add_rows(
                contexts,
                pos_rows,
                np.einsum("ij,ik->ijk", ctx_scale[pos_rows] * pos_grad, word_vecs),
            )
            _scatter_add_rows(
                contexts,
                neg_rows,
                (ctx_scale[neg_rows, None] * neg_grad.mT) @ grouped_vecs,
            )
        else:
            _add_weighted_rows(
                words, word_rows[:, None], word_scale[word_rows], word_updates
            )
            rows = np.hstack([pos_rows, neg_rows.repeat(_GROUP_RUNS, axis=0)])
            _add_weighted_rows(
                contexts,
                rows,
                ctx_scale[rows]
                * np.hstack([pos_grad, neg_grad.reshape(-1, NEGATIVES)]),
                word_vecs,
            )
