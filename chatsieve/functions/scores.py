"""Column expressions for word weights, similarity scores and threshold checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    endswith,
    floor,
    greatest,
    lit,
    ln,
    log10,
    when,
)

# Label suffix for hard negatives: benign texts that resemble the abuse type named by the rest of the label.
LOOK_ALIKE_SUFFIX = "_NEG"

# Minimum similarity for a best match to count as a finding.
LEXICAL_THRESHOLD = 0.5
VECTOR_THRESHOLD = 0.85

# Scores are compared at six decimals, so pruning bounds need a safety margin larger than that precision.
BOUND_MARGIN = 1e-5


def _inverse_frequency(n_rows: Column, corpus_tf: Column) -> Column:
    """Return a word's smoothed inverse frequency. Integer division makes it 0 when `corpus_tf` exceeds `n_rows`."""
    return call_function("div", n_rows + 1, corpus_tf + 1)


def importance_score(relative_tf: Column, corpus_tf: Column, n_rows: Column) -> Column:
    """Return a word's TF-IDF-style score for a label, to four decimals, or -inf if `corpus_tf` exceeds `n_rows`.

    `relative_tf` is the word's count in the label's exemplars divided by that of the label's most frequent word.
    """
    idf = _inverse_frequency(n_rows, corpus_tf)
    return when(idf == 0, float("-inf")).otherwise(
        F.round((0.5 + 0.5 * relative_tf) * log10(idf), 4)
    )


def lexicon_weight(relative_tf: Column, corpus_tf: Column, n_rows: Column) -> Column:
    """Return a word's weight: 0.6 for common words, increasing with frequency in exemplars and rarity in messages."""
    return 0.6 + 0.4 * relative_tf * log10(
        greatest(lit(1), _inverse_frequency(n_rows, corpus_tf))
    )


def overlap_similarity(overlap: Column, n_shared: Column) -> Column:
    """Map a weighted Jaccard overlap to a score in [0, 1) that increases with the number of shared words."""
    return 1 - F.pow(3, -overlap * ln(n_shared))


def quantize_score(score_col: str) -> Column:
    """Round a score to integer millionths so that floating-point error does not affect ordering or thresholds."""
    return floor(col(score_col) * 1e6 + 0.5)


def meets_threshold(score_col: str, threshold: float) -> Column:
    return quantize_score(score_col) >= round(threshold * 1e6)


def is_below_threshold_or_null(score_col: str, threshold: float) -> Column:
    """Return whether the score is below the threshold or null."""
    return col(score_col).isNull() | ~meets_threshold(score_col, threshold)


def is_abusive(label_col: str = "label") -> Column:
    return ~endswith(label_col, lit(LOOK_ALIKE_SUFFIX))
