"""An interpretable quality classifier built from small lookup tables over simple text statistics."""

import string
from collections import Counter
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from chatsieve.functions.dense import as_matrix
from chatsieve.llm.additive_model import AdditiveModel
from chatsieve.llm.batches import map_text_column

MIN_QUALITY = 0.3

# Each class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "letters": string.ascii_letters.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_ends": b".!?",
    "commas": b",;:",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "white_space": string.whitespace.encode(),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)


def compute_text_features(text: bytes) -> dict[str, float]:
    """Compute named statistics, mostly ratios, over the full text. No word list is needed; empty text gives zeros."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_counts = Counter(words)
    length_ratios = (
        np.bincount(
            np.minimum(np.fromiter(map(len, words), int, len(words)), 20), minlength=21
        )
        / n_words
    )
    class_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    return {
        "n_words": len(words),
        "bytes_per_word": len(text) / n_words,
        "one_byte_words": length_ratios[1],
        "short_words": length_ratios[2] + length_ratios[3],
        "overlong_words": length_ratios[20],
        "distinct_words": len(word_counts) / n_words,
        "commonest_word": max(word_counts.values(), default=0) / n_words,
        "doubled_words": sum(map(eq, words, islice(words, 1, None))) / n_words,
        "words_per_line": len(words) / n_lines,
        "repeated_lines": (len(lines) - len(set(lines))) / n_lines,
        "finished_lines": sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines)
        / n_lines,
        **dict(zip(_BYTE_CLASSES, class_ratios, strict=True)),
    }


FEATURE_NAMES = tuple(compute_text_features(b""))


def _build_feature_matrix(texts: list[bytes]) -> np.ndarray:
    return np.array(
        [list(compute_text_features(text).values()) for text in texts]
    ).reshape(-1, len(FEATURE_NAMES))


def _build_feature_lists(texts: list[bytes]) -> pa.Array:
    return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))


class QualityClassifier:
    """An `AdditiveModel` over `compute_text_features`, fitted on a bounded sample (see `sample_training_examples`).

    Features are computed on the executors, so no text is collected to the driver. If the sample has only one class,
    every text gets the smoothed class prior. If it is empty, every text scores 0.5.
    """

    def __init__(
        self,
        examples: DataFrame,
        *,
        n_pairs: int = 8,
        n_cycles: int = 60,
        learning_rate: float = 0.05
    ):
        feature_col, label_col = (
            examples.select(
                map_text_column(_build_feature_lists, "ARRAY<DOUBLE>", "text"), "label"
            )
            .toArrow()
            .columns
        )
        features = as_matrix(feature_col, len(FEATURE_NAMES))
        labels = np.asarray(label_col, dtype=float)
        # Sort deterministically so that floating-point sums do not depend on the input row order.
        order = np.lexsort([labels, *features.T])
        self.model = AdditiveModel(
            features[order], labels[order], n_pairs, n_cycles, learning_rate
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is of good quality. Null text is scored as empty."""
        model = self.model
        return map_text_column(
            lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
            "DOUBLE",
            text,
        )

    def keep_good(self, docs: DataFrame, threshold: float = MIN_QUALITY) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns and duplicate rows."""
        return docs.where(self.score() >= threshold)

    def tables(self) -> dict[tuple[str, ...], np.ndarray]:
        """Return the per-bin log-odds contributions of each feature or feature pair."""
        return {
            tuple(FEATURE_NAMES[feature] for feature in term): table
            for term, table in self.model.tables.items()
        }
