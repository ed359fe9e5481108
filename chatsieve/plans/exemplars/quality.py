"""Exemplar usage and quality reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from chatsieve.functions.scores import LEXICAL_THRESHOLD, meets_threshold
from chatsieve.jobs import job
from chatsieve.operators.lexical import (
    LexicalMatchContext,
    rank_by_overlap,
    build_full_corpus_index,
)
from chatsieve.operators.ranking import filter_top_matches
from chatsieve.operators.reviews import is_cleared, with_review
from chatsieve.sources.inputs import Inputs, Source


def _sum_where(condition: Column, column_name: str) -> Column:
    return F.sum(when(condition, col(column_name)))


@job("messages", "exemplars", "lexicon", "online_types", "reviews")
def exemplar_usage(
    spark: SparkSession, source: Source, *, threshold: float = LEXICAL_THRESHOLD
) -> DataFrame:
    """Report match and false positive counts for each online exemplar, including unused ones.

    The counts form a funnel: messages for which the exemplar is a candidate, is the best match and
    meets the threshold, then those that were reviewed, and finally those that were cleared.
    """
    inputs = Inputs(spark, source)
    context = LexicalMatchContext(inputs)
    message_counts = (
        with_review(
            context.corpus.messages, inputs.reviews, "left", context.corpus.size
        )
        .groupBy("text_id")
        .agg(
            count("*").alias("sent"),
            count("review").alias("judged"),
            count_if(is_cleared()).alias("cleared"),
        )
    )
    is_best = col("match_rank") == 1
    is_strong = is_best & meets_threshold("sim", threshold)
    count_exprs = {
        "n_pairs": F.sum("sent"),
        "n_best": _sum_where(is_best, "sent"),
        "n_strong": _sum_where(is_strong, "sent"),
        "n_judged": _sum_where(is_strong, "judged"),
        "n_clean": _sum_where(is_strong, "cleared"),
    }
    usage = (
        context.index.pairs(context.texts)
        .join(message_counts, "text_id")
        .groupBy("exemplar_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max("sim").alias("max_sim")
        )
    )
    return (
        context.index.exemplars.rows.join(usage, "exemplar_id", "left")
        .fillna(0, list(count_exprs))
        .select("label", "exemplar_words", *count_exprs, "max_sim")
    )


@job("exemplars", "messages", "lexicon")
def exemplar_leave_one_out(spark: SparkSession, source: Source) -> DataFrame:
    """Match each exemplar against all the others to find mislabelled, redundant and isolated ones.

    A mislabelled exemplar has a different label from its nearest neighbour, a redundant one is a
    near-duplicate of it, and an isolated one has no neighbour.
    """
    inputs = Inputs(spark, source)
    index = build_full_corpus_index(inputs, inputs.exemplars)
    query_texts = index.exemplars.rows.selectExpr(
        "exemplar_id AS text_id", "label", "exemplar_words AS words"
    )
    best_matches = filter_top_matches(
        rank_by_overlap(index.scores(query_texts).where("text_id <> exemplar_id")), 1
    )
    nearest = best_matches.selectExpr(
        "text_id", "label AS nearest_label", "exemplar_words AS nearest_words", "sim"
    )
    comparison = query_texts.join(nearest, "text_id", "left").drop("text_id")
    return comparison.withColumn("agrees", col("nearest_label") == col("label"))
