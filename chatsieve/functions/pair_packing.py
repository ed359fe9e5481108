"""Compress pairs of 64-bit word IDs to 1-2 bytes each. Order is not preserved, since training shuffles them anyway."""

import struct
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header fields: word count, context count, pair count and bytes per delta.
_HEADER_FORMAT = "<4q"


def rebatch_texts(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.Table]:
    """Yield tables of about `target_tokens` token IDs each, without splitting any text."""
    buffer, n_tokens = [], 0
    for batch in filter(len, batches):
        cum_tokens = n_tokens + np.cumsum(
            np.asarray(pc.list_value_length(batch["ids"]), np.int64)
        )
        split_points = [
            0,
            *(np.flatnonzero(np.diff(cum_tokens // target_tokens, prepend=0)) + 1),
        ]
        for start, end in pairwise(split_points):
            yield pa.Table.from_batches([*buffer, batch[start:end]])
            buffer = []
        buffer.append(batch[split_points[-1] :])
        n_tokens = cum_tokens[-1] % target_tokens
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _compact_ids(ids: np.ndarray, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs referenced by `indices`, and the indices remapped to that subset."""
    is_used = np.zeros(len(ids), bool)
    is_used[indices] = True
    return ids[is_used], (np.cumsum(is_used) - 1)[indices]


def _pack_pairs(
    word_ids: np.ndarray,
    word_idx: np.ndarray,
    context_ids: np.ndarray,
    context_idx: np.ndarray,
) -> bytes:
    """Serialize sorted pairs as two ID dictionaries plus compressed, delta-encoded indices into their cross product."""
    deltas = np.diff(word_idx * len(context_ids) + context_idx, prepend=0)
    deltas = deltas.astype(np.min_scalar_type(deltas.max()))
    compressed = pa.compress(
        deltas.view(np.uint8).reshape(len(deltas), -1).T.tobytes(), "zstd", asbytes=True
    )
    header = struct.pack(
        _HEADER_FORMAT, len(word_ids), len(context_ids), len(deltas), deltas.itemsize
    )
    return b"".join([header, word_ids.tobytes(), context_ids.tobytes(), compressed])


def pack_pairs_by_block(
    ids: np.ndarray, n_blocks: int, build_pairs: Callable
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (word block, context block, packed pairs) for each combination of blocks that has pairs.

    `build_pairs` takes per-token word keys and context keys, and returns the sum of the two keys for every pair.
    """
    unique_ids, tokens = np.unique(ids, return_inverse=True)
    blocks = unique_ids % n_blocks
    order = blocks.argsort(kind="stable")
    sizes = np.bincount(blocks, minlength=n_blocks)
    members = np.split(unique_ids[order], np.cumsum(sizes))
    width = int(sizes.max())
    offsets = order.argsort() - (np.cumsum(sizes) - sizes)[blocks]
    pairs = build_pairs(
        (blocks * n_blocks * width**2 + offsets * width)[tokens],
        (blocks * width**2 + offsets)[tokens],
    )
    pairs.sort()
    for block in np.flatnonzero(sizes).tolist():
        bounds = (block * n_blocks + np.arange(n_blocks + 1)) * width**2
        for ctx_block, (start, end) in enumerate(
            pairwise(pairs.searchsorted(bounds).tolist())
        ):
            if start < end:
                words, contexts = np.divmod(pairs[start:end] - bounds[ctx_block], width)
                yield block, ctx_block, _pack_pairs(
                    *_compact_ids(members[block], words),
                    *_compact_ids(members[ctx_block], contexts),
                )


def unpack_pairs(
    payload: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Decode a payload into word IDs, context IDs and each pair's indices into those two arrays."""
    n_words, n_contexts, n_pairs, itemsize = struct.unpack_from(_HEADER_FORMAT, payload)
    body = memoryview(payload)[struct.calcsize(_HEADER_FORMAT) :]
    ids = np.frombuffer(body, np.int64, n_words + n_contexts)
    byte_planes = pa.decompress(body[ids.nbytes :], n_pairs * itemsize, "zstd")
    deltas = np.column_stack(
        list(np.frombuffer(byte_planes, np.uint8).reshape(itemsize, -1))
    ).view(f"u{itemsize}")
    return (
        ids[:n_words],
        ids[n_words:],
        *np.divmod(np.cumsum(deltas, dtype=np.int64), n_contexts),
    )


def unpack_and_sort_pairs(
    payloads: list[bytes], word_ids: pa.ChunkedArray, context_ids: pa.ChunkedArray
) -> np.ndarray:
    """Decode payloads into the format `train_pairs` expects. Sorting makes the result independent of arrival order."""
    word_vocab = pd.Index(np.asarray(word_ids))
    context_vocab = pd.Index(np.asarray(context_ids))
    dtype = np.min_scalar_type(len(word_ids) * len(context_ids))
    chunks = [np.empty(0, dtype)]
    for payload in payloads:
        word_dict, ctx_dict, word_idx, ctx_idx = unpack_pairs(payload)
        words = word_vocab.get_indexer(word_dict)[word_idx]
        contexts = context_vocab.get_indexer(ctx_dict)[ctx_idx]
        # Drop pairs with a token that is too rare to be in the vocabulary, since it has no vector row.
        chunks.append(
            (words * len(context_ids) + contexts)[
                (words >= 0) & (contexts >= 0)
            ].astype(dtype)
        )
    pairs = np.concatenate(chunks)
    pairs.sort()
    return pairs
