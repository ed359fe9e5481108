"""Vectorized arithmetic on Arrow batches, avoiding Spark's interpreted, per-element array functions."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Vectors are gathered in slices of this many values to bound memory usage regardless of text length.
_SLICE_VALUES = 1 << 16


def _batch_slices(n_rows: int, dimension: int) -> list[slice]:
    step = max(1, _SLICE_VALUES // dimension)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int, dtype: type = np.float64
) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), dtype=dtype).reshape(-1, dimension)


def as_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def get_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * 1e6 + 0.5).astype(np.int64)


def _accumulate_segment_sums(
    sums: np.ndarray, segment_ids: np.ndarray, matrix: np.ndarray, rows: np.ndarray
) -> None:
    for batch in _batch_slices(len(rows), matrix.shape[1]):
        unique_ids, starts = np.unique(segment_ids[batch], return_index=True)
        sums[unique_ids] += np.add.reduceat(
            matrix[rows[batch]].astype(np.float64), starts
        )


def sum_token_vectors(
    texts: pa.Array, vocabulary: pa.Array, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector sum and the count of each text's in-vocabulary tokens."""
    tokens = pc.split_pattern(texts, " ")
    rows = np.asarray(pc.index_in(tokens.flatten(), vocabulary).fill_null(-1))
    text_indices = get_parent_indices(tokens)[rows >= 0]
    rows = rows[rows >= 0]
    sums = np.zeros((len(texts), matrix.shape[1]))
    _accumulate_segment_sums(sums, text_indices, matrix, rows)
    return sums, np.bincount(text_indices, minlength=len(texts))


def add_vectors(sums: np.ndarray, values: pa.Array) -> None:
    """Add the concatenated vectors in each list of `values` to the corresponding row of `sums`, in place."""
    segment_ids = np.arange(len(values)).repeat(
        np.asarray(pc.list_value_length(values)) // sums.shape[1]
    )
    _accumulate_segment_sums(
        sums,
        segment_ids,
        as_matrix(values, sums.shape[1], np.float32),
        np.arange(len(segment_ids)),
    )


def rowwise_dot(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the dot product of `left[left_rows[i]]` and `right[right_rows[i]]` for each `i`."""
    dots = np.empty(len(left_rows))
    for batch in _batch_slices(len(dots), left.shape[1]):
        dots[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return dots


def top_k_per_group(group_ids: np.ndarray, cosines: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each group's top `k` cosines at six decimals, highest first; ties keep input order."""
    order = np.argsort(group_ids * 4_000_000 - quantize_scores(cosines), kind="stable")
    sorted_groups = group_ids[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


def top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` scores, in arbitrary order."""
    return np.argpartition(scores, -k, axis=1)[:, -k:]
