"""Evaluation of a matcher's best matches against moderator verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    when,
)

from chatsieve.functions.scores import is_abusive, quantize_score
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.lexical import LexicalIndex, build_full_corpus_index
from chatsieve.operators.reviews import build_reviewed_corpus
from chatsieve.sources.inputs import Inputs


def build_evaluation_inputs(inputs: Inputs) -> tuple[Corpus, LexicalIndex]:
    """Build the corpus of reviewed messages and an index of online exemplars, with weights from the full corpus."""
    return run_concurrently(
        inputs.spark,
        lambda: build_reviewed_corpus(inputs),
        lambda: build_full_corpus_index(inputs, inputs.online_exemplars),
    )


def _count_outcomes(reviewed: Corpus, best_matches: DataFrame) -> DataFrame:
    """Count reviewed messages under both their actual and predicted `label`, bucketed by whole-percent score.

    `score_pct` is null for an actual label that was not predicted. `actual` is false for an incorrect prediction.
    """
    scored = best_matches.withColumn("score_pct", floor(quantize_score("sim") / 10_000))
    counts = (
        reviewed.attach(scored, "left")
        .groupBy("review.verdict", "label", "score_pct")
        .count()
    )
    actual_struct = "struct(verdict AS label, true AS actual, if(label = verdict, score_pct, NULL) AS score_pct)"
    predicted_struct = (
        "struct(if(label <> verdict, label, NULL) AS label, false AS actual, score_pct)"
    )
    return counts.select(
        "count", inline(array(expr(actual_struct), expr(predicted_struct)))
    )


def _count_messages_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def compute_precision_recall(
    reviewed: Corpus,
    best_matches: DataFrame,
    online_types: DataFrame,
    thresholds_pct: range,
) -> DataFrame:
    """Compute `tp`, `fp`, `fn`, precision and recall for each online abuse type and `threshold_pct`.

    `best_matches` has the `label` and `sim` of each reviewed text's best match. A rate is null if its
    denominator is zero.
    """
    actual = col("actual")
    predicted = coalesce(col("score_pct") >= col("threshold_pct"), lit(False))
    return (
        online_types.where(is_abusive())
        .distinct()
        .join(_count_outcomes(reviewed, best_matches), "label", "left")
        .withColumn("threshold_pct", explode(lit(list(thresholds_pct))))
        .groupBy("label", "threshold_pct")
        .agg(
            _count_messages_where(actual & predicted).alias("tp"),
            _count_messages_where(~actual & predicted).alias("fp"),
            _count_messages_where(actual & ~predicted).alias("fn"),
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS precision_rate",
            "try_divide(tp, tp + fn) AS recall_rate",
        )
    )
