"""Metrics for tuning thresholds and deciding which labels to enable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, percentile_approx, when

from chatsieve.functions.scores import LEXICAL_THRESHOLD, is_abusive
from chatsieve.jobs import job
from chatsieve.operators.corpus import aggregate_by_message, n_accounts
from chatsieve.operators.evaluation import (
    build_evaluation_inputs,
    compute_precision_recall,
)
from chatsieve.operators.lexical import LexicalIndex, LexicalMatchContext
from chatsieve.sources.inputs import Inputs, Source

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


@job("messages", "exemplars", "lexicon", "online_types", "reviews")
def threshold_precision_recall(
    spark: SparkSession, source: Source, *, step_pct: int = 10
) -> DataFrame:
    """Compute precision and recall against moderator verdicts, per abuse type, over a range of thresholds.

    Only reviewed messages are scored, using word weights from the full corpus.
    """
    inputs = Inputs(spark, source)
    reviewed, index = build_evaluation_inputs(inputs)
    return compute_precision_recall(
        reviewed,
        index.best(reviewed.texts()),
        inputs.online_types,
        range(step_pct, 100, step_pct),
    )


@job("messages", "exemplars", "lexicon", "online_types", "reviews")
def label_confusion(
    spark: SparkSession, source: Source, *, threshold: float = LEXICAL_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix of moderator verdicts against predicted labels.

    Unflagged messages have an empty `label`. `verdict_share` is the fraction of all messages with that verdict.
    """
    reviewed, index = build_evaluation_inputs(Inputs(spark, source))
    return (
        reviewed.attach(index.flagged(reviewed.texts(), threshold), "left")
        .fillna({"label": ""})
        .groupBy("review.verdict", "label")
        .agg(count("*").alias("n_messages"))
        .withColumn(
            "verdict_share",
            col("n_messages") / F.sum("n_messages").over(Window.partitionBy("verdict")),
        )
    )


@job("messages", "exemplars", "lexicon", "online_types")
def label_launch_impact(
    spark: SparkSession, source: Source, *, threshold: float = LEXICAL_THRESHOLD
) -> DataFrame:
    """Report how flags would change if every exemplar label were enabled.

    Texts are scored once against all exemplars, and the current label comes from the best `online` match.
    Unflagged messages have an empty label.
    """
    inputs = Inputs(spark, source)
    context = LexicalMatchContext(inputs)
    abusive_label = when(is_abusive(), col("label"))
    flags = (
        LexicalIndex(context.exemplars, context.weights)
        .pairs(context.texts, threshold)
        .groupBy("text_id")
        .agg(
            min_by(abusive_label, when(col("online"), col("match_rank"))).alias(
                "label_now"
            ),
            min_by(abusive_label, "match_rank").alias("label_then"),
        )
    )
    return (
        context.corpus.attach(flags, "left")
        .unionByName(
            aggregate_by_message(context.lexicon.lacking(inputs.messages)),
            allowMissingColumns=True,
        )
        .fillna("", ["label_now", "label_then"])
        .groupBy("label_now", "label_then")
        .agg(count("*").alias("n_messages"), n_accounts())
    )


@job("messages", "exemplars", "lexicon", "online_types")
def approx_score_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 best-match scores per label for moderator capacity planning."""
    context = LexicalMatchContext(Inputs(spark, source))
    quantiles = percentile_approx("sim", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        context.corpus.attach(context.index.best(context.texts))
        .groupBy("label")
        .agg(count("*").alias("n_messages"), quantiles.alias("quantiles"))
        .selectExpr(
            "label",
            "n_messages",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )
