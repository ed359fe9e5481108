"""Byte-pair encoding (BPE) by dynamic programming: compute the last token and token count of every prefix.

Dropping the last token of an encoding gives the encoding of the remaining text, so each prefix has one more token
than the prefix preceding its last token. That token is found by repeatedly merging the last byte leftwards with the
last tokens of shorter prefixes. A single pass fills the whole table.
"""

from math import inf

import numpy as np

from chatsieve.llm.batches import MemoCache

# Tokenizer files map these bytes to the same code points, and the remaining bytes to U+0100 onwards, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_PAIR_CACHE_SIZE = 1_048_573


class MergeRules:
    """BPE merge rules. Tokens are numbered by rank: the 256 byte tokens first, then one token per merge."""

    def __init__(self, merges: list):
        unprintable = enumerate(
            (byte for byte in range(256) if byte not in _PRINTABLE), start=0x100
        )
        self.numbers = {chr(byte): byte for byte in _PRINTABLE} | {
            chr(code): byte for code, byte in unprintable
        }
        self._sizes = [1] * 256
        self._right_halves = [None] * 256
        self._merged = {}
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in self.numbers
                or right not in self.numbers
                or left + right in self.numbers
            ):
                raise ValueError(
                    "every token must be made by one merge, of tokens that were made before it"
                )
            self.numbers[left + right] = self._merged[
                self.numbers[left], self.numbers[right]
            ] = len(self._sizes)
            self._sizes.append(len(left + right))
            self._right_halves.append(self.numbers[right])
        self.sizes, self._grown = np.array(self._sizes), MemoCache(self._merge_across)
        self._recent = np.full(_PAIR_CACHE_SIZE, -1)

    def _merge_across(self, pair: int) -> int:
        """Return the token produced by merging across a token boundary, or 0 if no merge applies.

        `pair` packs a prefix's last token and the following token into one integer. The latter can merge with any
        intermediate last token of the prefix, provided that merge ranks before the one that consumed that token.
        """
        suffix, token = divmod(pair, len(self._sizes))
        best_merge, rank_limit = 0, inf
        while suffix is not None:
            if (merged := self._merged.get((suffix, token), inf)) < rank_limit:
                best_merge = merged
            suffix, rank_limit = self._right_halves[suffix], suffix
        return best_merge

    def _merge_all_across(self, pairs: np.ndarray) -> np.ndarray:
        """Apply `_merge_across` to an array of pairs, using a direct-mapped cache of recent pairs and results."""
        n_tokens = len(self._sizes)
        merged = self._recent[pairs % _PAIR_CACHE_SIZE] - pairs * n_tokens
        misses = np.flatnonzero((merged < 0) | (merged >= n_tokens))
        new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
        results = np.fromiter(
            map(self._grown.__getitem__, new_pairs.tolist()), np.int64
        )
        self._recent[new_pairs % _PAIR_CACHE_SIZE], merged[misses] = (
            new_pairs * n_tokens + results,
            results[inverse],
        )
        return merged

    def prefix_counts(self, piece: bytes) -> list[int]:
        """Return a list whose element n is the token count of the first n bytes of `piece`."""
        last_tokens, counts = [], [0]
        for position, token in enumerate(piece):
            size = 1
            while size <= position and (
                merged := self._grown[last_tokens[-size] * len(self._sizes) + token]
            ):
                token, size = merged, self._sizes[merged]
            last_tokens.append(token)
            counts.append(counts[-size] + 1)
        return counts

    def prefix_tables(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token and token count of the prefix ending at each byte, for a batch of short pieces."""
        last_tokens = data.astype(np.int64)
        counts = np.ones(len(data), np.int16)
        cursors = boundaries[:-1] + 1
        ends = boundaries[1:]
        position = 1
        while (unfinished := cursors < ends).any():
            cursors = cursors[unfinished]
            ends = ends[unfinished]
            active = cursors
            tokens = last_tokens[cursors]
            sizes = np.ones(len(cursors), np.int64)
            while len(active):
                merged = self._merge_all_across(
                    last_tokens[active - sizes] * len(self._sizes) + tokens
                )
                merged_idx = np.flatnonzero(merged)
                last_tokens[active[merged_idx]] = merged[merged_idx]
                merged_idx = merged_idx[self.sizes[merged[merged_idx]] <= position]
                active = active[merged_idx]
                tokens = merged[merged_idx]
                sizes = self.sizes[merged[merged_idx]]
            sizes = self.sizes[last_tokens[cursors]]
            counts[cursors] += counts[cursors - sizes] * (sizes <= position)
            cursors, position = cursors + 1, position + 1
        return last_tokens, counts
