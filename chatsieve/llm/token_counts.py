"""Exact token counts for every prefix of a text, and column expressions to query them without re-encoding.

Truncating a text changes the tokens before the cut, so prefix counts cannot be derived from the full text's encoding
and are not monotonic. They are computed from the prefix tables of the pre-tokenized pieces.
"""

import json
import re
from array import array
from itertools import pairwise, zip_longest
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    least,
    lit,
    nullif,
    reverse,
    size,
    transform,
)
from tokenizers.pre_tokenizers import ByteLevel

from chatsieve.llm.batches import MemoCache, cache_per_worker, map_text_table
from chatsieve.llm.bpe import MergeRules
from chatsieve.llm.chunks import WHITE_SPACE, map_chunks
from chatsieve.llm.tokenizer import read_tokenizer

# The pre-tokenizer treats these as a single piece only when they are complete.
_CONTRACTIONS = ("'re", "'ve", "'ll")


def _is_utf8_start_byte(byte):
    return byte & 0xC0 != 0x80


class PrefixCounter:
    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._merges = MergeRules(config["model"]["merges"])
        self._by_chunk = MemoCache(self._chunk_steps)

    def _ordinary_counts(self, chunk: str, base_count: int) -> list[int]:
        """Return the token count of each non-empty prefix of `chunk`, offset by `base_count`."""
        counts = [base_count]
        for _, (start, end) in self._splitter.pre_tokenize_str(chunk):
            piece = chunk[start:end].encode()
            by_byte = zip(
                self._merges.prefix_counts(piece)[1:], piece[1:] + b" ", strict=True
            )
            counts += [
                counts[start] + count
                for count, next_byte in by_byte
                if _is_utf8_start_byte(next_byte)
            ]
            if chunk[start:end] in _CONTRACTIONS:
                counts[-2] = counts[start] + 2
        # The last whitespace character before a word is split from its run, except in the prefix that ends there.
        if (n_spaces := len(chunk) - len(chunk.lstrip(WHITE_SPACE))) > 1:
            counts[n_spaces] = (
                base_count + self._merges.prefix_counts(chunk[:n_spaces].encode())[-1]
            )
        return counts[1:]

    def _chunk_steps(self, chunk: str) -> bytes:
        """Return the token count delta for each character. Incomplete special tokens count as ordinary text."""
        counts, parts = [0], self._special.split(chunk)
        for ordinary, special in zip_longest(parts[::2], parts[1::2], fillvalue=""):
            counts += self._ordinary_counts(ordinary + special[:-1], counts[-1])
            if special:
                counts.append(counts[-len(special)] + 1)
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _piece_steps(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, counts = self._merges.prefix_tables(data, boundaries)
        char_ends = np.flatnonzero(_is_utf8_start_byte(np.roll(data, -1)))
        deltas = np.diff(counts[char_ends], prepend=np.int16(0))
        piece_starts = char_ends.searchsorted(boundaries[:-1])
        deltas[piece_starts] = counts[char_ends[piece_starts]]
        return char_ends, deltas

    def counts(self, texts: list[bytes]) -> pa.Array:
        """Return one list per text, where element n is the token count of the first n characters."""
        deltas, offsets = map_chunks(
            texts, self._piece_steps, self._by_chunk.__getitem__
        )
        counts = [
            np.cumulative_sum(deltas[a:b], dtype=np.int32, include_initial=True)
            for a, b in pairwise(offsets)
        ]
        return pa.array(counts, pa.list_(pa.int32()))


def count_prefix_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `prefix_tokens`, where element n is the token count of the first n code points.

    Null or empty text yields [0]. Each input row produces one output row, including duplicates and null ids. Other
    columns are ignored, and no shuffle is needed. Persist the result and query it with the expressions below.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, PrefixCounter, read_tokenizer(docs.sparkSession, tokenizer)
    )
    return map_text_table(
        lambda texts: get_counter().counts(texts), "prefix_tokens", "ARRAY<INT>", docs
    )


def total_tokens(prefix_tokens: Column | str = "prefix_tokens") -> Column:
    return element_at(prefix_tokens, -1)


def tokens_in_prefix(
    n_chars: Column | int, prefix_tokens: Column | str = "prefix_tokens"
) -> Column:
    """Return the token count of the text truncated to at most `n_chars` code points."""
    return get(prefix_tokens, least(lit(n_chars), size(prefix_tokens) - 1).cast("int"))


def chars_within_budget(
    budget: Column | int, prefix_tokens: Column | str = "prefix_tokens"
) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens. A shorter prefix may exceed the budget."""
    within_budget = transform(prefix_tokens, lambda count: count <= budget)
    return size(prefix_tokens) - nullif(
        array_position(reverse(within_budget), True), lit(0)
    )
