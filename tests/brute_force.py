"""Brute-force Python implementations of the matching formulas, as a reference for jobs that SQL cannot express."""

from collections import Counter
from functools import cached_property
from math import isfinite, log, log10
from pathlib import Path
from typing import NamedTuple

import numpy as np

from tests.support import read_rows


class Match(NamedTuple):
    label: str
    words: str
    n_shared: int
    sim: float


def tokens(words: str) -> list[str]:
    return [token for token in words.split(" ") if token]


def _is_well_formed(*values: str | None) -> bool:
    return (
        None not in values
        and values[-1] != ""
        and not set("\t\r\n") & set("".join(values))
    )


def direction(words: str, vectors: dict[str, np.ndarray]) -> np.ndarray | None:
    """Return the L2-normalized sum of a text's word vectors, or None if the sum is zero."""
    vector_sum = sum(vectors[token] for token in tokens(words) if token in vectors)
    return vector_sum / np.linalg.norm(vector_sum) if np.any(vector_sum) else None


class ReferenceTables:
    """Well-formed rows from an input folder and the reference values derived from them."""

    def __init__(self, folder: Path | str):
        self._folder = folder
        self.rows = [
            row for row in read_rows(folder, "messages") if _is_well_formed(*row[:3])
        ]
        self.messages = {row[:3] for row in self.rows}
        self.exemplars = [
            row[:2]
            for row in read_rows(folder, "exemplars")
            if _is_well_formed(*row[:2])
        ]
        self.lexicon = {
            word for (word,) in read_rows(folder, "lexicon") if _is_well_formed(word)
        }
        self.obvious = {
            row[1]
            for row in read_rows(folder, "obvious_words")
            if _is_well_formed(*row)
        }
        online_labels = {
            label
            for (label,) in read_rows(folder, "online_types")
            if _is_well_formed(label)
        }
        self.online_exemplars = {
            row for row in self.exemplars if row[0] in online_labels
        }
        self.corpus_tf = Counter(token for row in self.rows for token in tokens(row[2]))
        self.exemplar_tf = Counter(
            token for _, words in self.exemplars for token in tokens(words)
        )
        self.suspicious = {
            message
            for message in self.messages
            if self.lexicon.intersection(tokens(message[2]))
        }

    def vocabulary(self, frequency_cap: int = 30_000) -> set[str]:
        return {
            word
            for word in self.exemplar_tf
            if 1 <= self.corpus_tf[word] < frequency_cap
        }

    @cached_property
    def verdicts(self) -> dict[tuple[str, str], str]:
        reviews = [
            row
            for row in read_rows(self._folder, "reviews")
            if _is_well_formed(*row[1:4])
        ]
        return {
            row[1:3]: row[3]
            for row in sorted(reviews, key=lambda row: (row[4], row[0]))
        }

    @cached_property
    def vectors(self) -> dict[str, np.ndarray]:
        return {
            word: np.array(vector)
            for word, vector in read_rows(self._folder, "pretrained_vectors")
            if vector
            and len(vector) == 32
            and all(value is not None and isfinite(value) for value in vector)
        }

    @cached_property
    def unit_weights(self) -> dict[str, float]:
        max_tf = max(self.exemplar_tf[word] for word in self.lexicon)
        weights = {}
        for word in self.lexicon & self.exemplar_tf.keys() & self.corpus_tf.keys():
            inverse_frequency = max(
                1, (len(self.rows) + 1) // (self.corpus_tf[word] + 1)
            )
            weights[word] = 0.6 + 0.4 * self.exemplar_tf[word] / max_tf * log10(
                inverse_frequency
            )
        min_weight = min(weights.values())
        return {word: weight / min_weight for word, weight in weights.items()}

    def _weight(self, words: set[str]) -> float:
        return sum(self.unit_weights.get(word, 1) for word in words)

    def best_match(
        self, words: str, exemplars: set[tuple[str, str]] | None = None
    ) -> Match | None:
        """Return the best lexical match, if any, among `exemplars` (default: the online exemplars)."""
        message_tokens, matches = set(tokens(words)), []
        for label, exemplar_words in (
            self.online_exemplars if exemplars is None else exemplars
        ):
            exemplar_tokens = set(tokens(exemplar_words))
            if (shared_tokens := message_tokens & exemplar_tokens) & self.lexicon:
                weighted_jaccard = self._weight(shared_tokens) / self._weight(
                    message_tokens | exemplar_tokens
                )
                matches.append(
                    Match(
                        label,
                        exemplar_words,
                        len(shared_tokens),
                        1 - 3 ** (-weighted_jaccard * log(len(shared_tokens))),
                    )
                )
        return min(
            matches,
            key=lambda m: (-round(m.sim, 6), -m.n_shared, m.label, m.words),
            default=None,
        )
