"""Link similar texts within a single task by weighted word overlap.

Each text has a `node` ID, a total `weight`, and parallel lists of ascending word IDs (`words`), `weights` and `listed`
flags. Only enough links to preserve the connected components are returned, so there are fewer links than texts.
"""

import sys
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from chatsieve.functions import dense
from chatsieve.functions.scores import BOUND_MARGIN

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_SIZE = 1 << 16
# Indexing a text by one more word costs about as much as comparing this many pairs.
_PAIRS_PER_WORD = 3


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def _split_into_batches(indices: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Split `indices` into consecutive batches so that `sizes[batch]` sums to about `_BATCH_SIZE`."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes[indices]) // _BATCH_SIZE)) + 1
    return np.split(indices, split_points) if len(indices) else []


def _find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return starts, np.diff(starts, append=len(keys))


class _FlattenedTexts:
    """Texts sorted by ascending weight, with their words in flat arrays and their union-find roots in `group`."""

    def __init__(self, rows: pa.Table, threshold: float):
        self.rows = rows.sort_by([("weight", "ascending"), ("node", "ascending")])
        self.threshold = threshold
        self.nodes, self.totals = np.asarray(self.rows["node"]), np.asarray(
            self.rows["weight"]
        )
        self.lengths = np.asarray(pc.list_value_length(self.rows["words"]), np.int64)
        self.starts, self.owners = np.cumsum(
            self.lengths
        ) - self.lengths, dense.get_parent_indices(self.rows["words"])
        vocabulary, self.words = np.unique(
            np.asarray(pc.list_flatten(self.rows["words"])), return_inverse=True
        )
        self.weights, self.listed = (
            np.asarray(pc.list_flatten(self.rows[name]))
            for name in ("weights", "listed")
        )
        self.n_words, self.group = len(vocabulary), np.repeat(
            *_find_key_runs(self.nodes)
        )
        # Lower bound on overlap * ln(shared word count) for a pair to meet the threshold.
        self.needed = (
            -log(1 - threshold + BOUND_MARGIN, 3)
            if threshold < 1 + BOUND_MARGIN / 2
            else inf
        )

    def link(
        self,
        left: np.ndarray,
        right: np.ndarray,
        pair_ids: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        """Merge the components of text pairs that share a listed word and meet the similarity threshold.

        Pair `pair_ids[i]` shares the word at `positions[i]`.
        """
        shared_weight, n_shared = (
            np.bincount(pair_ids, w, len(left)) for w in (self.weights[positions], None)
        )
        eligible = np.flatnonzero(np.bincount(pair_ids[self.listed[positions]]))
        left, right, shared_weight = (
            left[eligible],
            right[eligible],
            shared_weight[eligible],
        )
        overlap = shared_weight / (
            self.totals[left] + self.totals[right] - shared_weight
        )
        linked = dense.quantize_scores(
            1 - 3 ** (-overlap * np.log(n_shared[eligible]))
        ) >= round(self.threshold * 1e6)
        left, right = left[linked], right[linked]
        while (unmerged := self.group[left] != self.group[right]).any():
            left, right = self.group[left[unmerged]], self.group[right[unmerged]]
            np.minimum.at(self.group, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots := self.group[self.group], self.group):
                self.group = roots

    def links(self) -> pa.Table:
        """Return a link from each non-root `node` to the lowest-weight node in its component (`other`)."""
        node_starts = _find_key_runs(self.nodes)[0]
        non_roots = node_starts[self.group[node_starts] != node_starts]
        return pa.table(
            {"node": self.nodes[non_roots], "other": self.nodes[self.group[non_roots]]}
        )


class _CellSearch(_FlattenedTexts):
    """Recursive similarity search over cells, which are buckets of texts that share a set of words.

    Within a cell, each text is identified by the position of the last of those words in the flat arrays.
    """

    def __init__(self, rows: pa.Table, threshold: float):
        super().__init__(rows, threshold)
        last_pos = (self.starts + self.lengths - 1)[self.owners]
        cum_weights = np.cumsum(self.weights)
        self.n_after = last_pos - np.arange(len(last_pos))
        self.weight_after = cum_weights[last_pos] - cum_weights
        # Each word flips one of 64 bits, so the Hamming distance is a lower bound on the number of differing words.
        bitmaps = np.bitwise_xor.accumulate(
            np.uint64(1) << (self.words % 64).astype(np.uint64)
        )
        self.bits_after, self.lightest_word = (
            bitmaps[last_pos] ^ bitmaps,
            self.weights.min(),
        )
        hashes = np.bitwise_xor.accumulate(
            np.random.default_rng(0).integers(0, 2**63, self.n_words)[self.words]
        )
        self.hash_after = hashes[last_pos] ^ hashes
        self.uses = self.owners * self.n_words + self.words

    def _compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        shared_weight: np.ndarray,
        n_shared: int,
    ) -> None:
        """Score the pairs in a cell that could still meet the threshold, given the words after these positions."""
        n_diff = np.bitwise_count(self.bits_after[left] ^ self.bits_after[right])
        max_count = n_shared + (self.n_after[left] + self.n_after[right] - n_diff >> 1)
        max_weight = (
            shared_weight
            + (
                self.weight_after[left]
                + self.weight_after[right]
                - n_diff * self.lightest_word
            )
            / 2
        )
        left = self.owners[left]
        right = self.owners[right]
        can_match = max_weight * np.log(max_count) >= self.needed * (
            self.totals[left] + self.totals[right] - max_weight
        )
        left, right = left[can_match], right[can_match]
        for batch in _split_into_batches(np.arange(len(left)), self.lengths[left]):
            batch = batch[self.group[left[batch]] != self.group[right[batch]]]
            src, dst = left[batch], right[batch]
            pair_ids = np.arange(len(src)).repeat(self.lengths[src])
            pos = _concat_ranges(self.starts[src], self.lengths[src])
            lookup_keys = dst[pair_ids] * self.n_words + self.words[pos]
            is_shared = (
                self.uses.take(self.uses.searchsorted(lookup_keys), mode="clip")
                == lookup_keys
            )
            self.link(src, dst, pair_ids[is_shared], pos[is_shared])

    def _facing(
        self, cells: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an array of candidate positions, and the start and length of each text's candidate range in it.

        The array begins with all texts sorted by cell and component. A text's candidates come from later components
        in its cell. Among texts with the same suffix, the lowest-weight one has every link that the others have and
        serves as their representative, so a pair is a candidate only if it includes a representative.
        """
        keys = cells * len(self.group) + self.group[self.owners[positions]]
        order = keys.argsort(kind="stable")
        group_ends, cell_ends = (
            (start + n).repeat(n)
            for start, n in (_find_key_runs(keys[order]), _find_key_runs(cells))
        )
        positions = positions[order]
        suffix_keys = self.hash_after[positions] ^ cells
        by_suffix = suffix_keys.argsort()
        is_rep = np.empty(len(positions), bool)
        starts, sizes = _find_key_runs(suffix_keys[by_suffix])
        is_rep[by_suffix] = positions[by_suffix] == np.minimum.reduceat(
            positions[by_suffix], starts
        ).repeat(sizes)
        rep_offsets = len(positions) + np.append(0, np.cumsum(is_rep))
        range_starts, range_ends = (
            np.where(is_rep, ends, rep_offsets[ends])
            for ends in (group_ends, cell_ends)
        )
        return (
            np.append(positions, positions[is_rep]),
            range_starts,
            range_ends - range_starts,
        )

    def search(
        self,
        cells: np.ndarray,
        positions: np.ndarray,
        shared_weight: np.ndarray,
        n_shared: int,
    ) -> None:
        """Link similar texts whose first `n_shared` shared words, totalling `shared_weight`, define their cell.

        Two texts that match on the cell's words alone also match its lowest-weight text. Any other match shares an
        additional word, so a large cell is split on that word if doing so at least halves its candidate pairs.
        """
        starts, sizes = _find_key_runs(cells)
        cells = np.arange(len(starts)).repeat(sizes)
        self._compare(
            positions,
            np.minimum.reduceat(positions, starts)[cells],
            shared_weight,
            n_shared,
        )
        candidates, offsets, n_candidates = self._facing(cells, positions)
        positions = candidates[: len(positions)]
        n_pairs = np.bincount(cells, n_candidates)
        n_suffix_words = np.bincount(cells, self.n_after[positions])
        should_split = n_pairs > _PAIRS_PER_WORD * n_suffix_words

        for batch in _split_into_batches(np.flatnonzero(should_split), n_suffix_words):
            members = _concat_ranges(starts[batch], sizes[batch])
            suffix_lengths = self.n_after[positions[members]]
            members, next_pos = members.repeat(suffix_lengths), _concat_ranges(
                positions[members] + 1, suffix_lengths
            )
            next_weight = shared_weight[members] + self.weights[next_pos]
            max_overlap = (next_weight + self.weight_after[next_pos]) / self.totals[
                self.owners[next_pos]
            ]
            viable = np.flatnonzero(
                max_overlap * np.log(n_shared + 1 + self.n_after[next_pos])
                >= self.needed
            )
            parents = batch.searchsorted(cells[members])
            subcells = parents * self.n_words + self.words[next_pos]
            viable = viable[subcells[viable].argsort(kind="stable")]
            parents = parents[viable]
            subcells = subcells[viable]
            next_pos = next_pos[viable]
            next_weight = next_weight[viable]
            # Near-duplicates share many subcells. Compare adjacent texts to merge them before counting pairs.
            adjacent = np.flatnonzero(subcells[1:] == subcells[:-1])
            self._compare(
                next_pos[adjacent],
                next_pos[adjacent + 1],
                next_weight[adjacent],
                n_shared + 1,
            )
            n_remaining = self._facing(subcells, next_pos)[2]
            should_split[batch] = (
                2 * np.bincount(parents, n_remaining, len(batch)) <= n_pairs[batch]
            )
            if (
                viable := should_split[batch][parents]
                & np.isin(subcells, subcells[n_remaining > 0])
            ).any():
                self.search(
                    subcells[viable],
                    next_pos[viable],
                    next_weight[viable],
                    n_shared + 1,
                )

        for batch in _split_into_batches(
            np.flatnonzero(~should_split[cells] & (n_candidates > 0)), n_candidates
        ):
            left = batch.repeat(n_candidates[batch])
            right = _concat_ranges(offsets[batch], n_candidates[batch])
            self._compare(
                positions[left], candidates[right], shared_weight[left], n_shared
            )


def find_links_by_first_word(rows: pa.Table, threshold: float) -> pa.Table:
    """Link similar texts whose word lists start with the same word. A text may appear with several list suffixes."""
    texts = _CellSearch(rows, threshold)
    positions = texts.starts[texts.words[texts.starts].argsort()]
    texts.search(texts.words[positions], positions, texts.weights[positions], 1)
    return texts.links()


def find_heavy_text_links(
    rows: pa.Table, threshold: float, weight_cutoff: float
) -> pa.Table:
    """Link each text above `weight_cutoff` to similar lower-weight texts. Given two tiles, compare only across them."""
    texts = _FlattenedTexts(rows, threshold)
    tiles, tile_indices = np.unique(np.asarray(texts.rows["tile"]), return_inverse=True)
    postings = np.sort(
        (tile_indices[texts.owners] * texts.n_words + texts.words) * len(rows)
        + texts.owners
    )
    posting_texts = postings % len(rows)
    for text in np.flatnonzero(texts.totals > weight_cutoff):
        first = min(
            text,
            texts.totals.searchsorted(
                texts.totals[text] * texts.needed / log(1 + texts.lengths[text])
            ),
        )
        positions = texts.starts[text] + np.arange(texts.lengths[text])
        keys = (
            (len(tiles) - 1 - tile_indices[text]) * texts.n_words
            + texts.words[positions]
        ) * len(rows)
        starts = postings.searchsorted(keys + first)
        ends = postings.searchsorted(keys + text)
        pair_ids = posting_texts[_concat_ranges(starts, ends - starts)] - first
        texts.link(
            np.full(text - first, text),
            np.arange(first, text),
            pair_ids,
            positions.repeat(ends - starts),
        )
    return texts.links()
