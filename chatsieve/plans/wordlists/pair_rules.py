"""Word-pair association rules mined from moderator verdicts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    posexplode,
    sort_array,
)

from chatsieve.functions.text import distinct_tokens, explode_words
from chatsieve.jobs import job
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.reviews import CLEAN, build_reviewed_corpus
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.workspace import checkpoint

_PAIR_COLUMNS = ["word_a", "word_b"]


def _count_cooccurrences_by_label(postings: DataFrame) -> DataFrame:
    """Count the messages in which each word pair co-occurs, per `label`, as `n_label`."""
    texts = postings.groupBy("text_id", "label", "n_messages").agg(
        sort_array(collect_list("word")).alias("held")
    )
    exploded = texts.select("*", posexplode("held").alias("place", "word_a"))
    pairs = exploded.selectExpr(
        "label",
        "n_messages",
        "word_a",
        "explode(slice(held, place + 2, size(held))) AS word_b",
    )
    return pairs.groupBy("label", *_PAIR_COLUMNS).agg(
        F.sum("n_messages").alias("n_label")
    )


def _count_messages_with_pair(
    pairs: DataFrame, texts: DataFrame, count_col: str
) -> DataFrame:
    """Add `count_col`, the number of messages containing both words of each pair. Pairs with no matches are dropped."""
    pair_lookup = SideTable.of(
        pairs.groupBy("word_a").agg(collect_set("word_b").alias("partners"))
    )
    postings = texts.select("n_messages", distinct_tokens().alias("held")).withColumn(
        "word_a", explode_outer("held")
    )
    matches = pair_lookup.join_onto(postings, "word_a").withColumn(
        "word_b", explode(array_intersect("partners", "held"))
    )
    return pairs.join(
        matches.groupBy(*_PAIR_COLUMNS).agg(F.sum("n_messages").alias(count_col)),
        _PAIR_COLUMNS,
    )


@job("messages", "reviews")
def word_pair_rules(
    spark: SparkSession, source: Source, *, min_support: int = 5, min_pct: int = 90
) -> DataFrame:
    """Find word pairs that predict an abuse type when neither word does alone, and count each pair's matches.

    A word or pair predicts a type if at least `min_support` of the reviewed messages containing it, and at least
    `min_pct` percent of them, have that verdict. Only words that meet the minimum support individually are paired.
    `n_unjudged` counts the unreviewed messages that contain both words.
    """
    inputs = Inputs(spark, source)
    reviewed = build_reviewed_corpus(inputs)
    meets_support = col("n_label") >= min_support
    meets_precision = 100 * col("n_label") >= min_pct * col("n_judged")

    texts = reviewed.messages.groupBy(
        "text_id", "words", col("review.verdict").alias("label")
    ).count()
    postings = texts.select(
        "text_id",
        "label",
        col("count").alias("n_messages"),
        explode_words(distinct_tokens()),
    )
    ambiguous_words = SideTable.of(
        postings.groupBy("word", "label")
        .agg(F.sum("n_messages").alias("n_label"))
        .withColumn("n_judged", F.sum("n_label").over(Window.partitionBy("word")))
        .where(meets_support & ~meets_precision & (col("label") != CLEAN))
        .groupBy("word")
        .agg(collect_list("label").alias("labels"))
    )
    pairs = _count_cooccurrences_by_label(
        ambiguous_words.join_onto(postings, "word").where(
            "array_contains(labels, label)"
        )
    )
    rules = checkpoint(
        _count_messages_with_pair(
            checkpoint(pairs.where(meets_support)), reviewed.texts(), "n_judged"
        ).where(meets_precision)
    )

    rule_words = WordList(rules.select(explode_words(array(*_PAIR_COLUMNS))).distinct())
    candidate_corpus = Corpus(rule_words.holding(inputs.messages, at_least=2), None)
    return _count_messages_with_pair(
        rules, candidate_corpus.texts(), "n_holders"
    ).selectExpr(
        "label",
        *_PAIR_COLUMNS,
        "n_label",
        "n_judged",
        "n_label / n_judged AS precision_rate",
        "n_holders - n_judged AS n_unjudged",
    )
