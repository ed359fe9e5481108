"""Lexical similarity search over the full corpus, without the lexicon prefilter."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc

from chatsieve.functions.scores import (
    BOUND_MARGIN,
    LEXICAL_THRESHOLD,
    overlap_similarity,
)
from chatsieve.functions.text import distinct_tokens, explode_words
from chatsieve.jobs import job
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.exemplars import assign_exemplar_ids
from chatsieve.operators.frequencies import compute_exemplar_word_frequencies
from chatsieve.operators.lexical import LexicalIndex, with_unit_weight
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.schemas import MESSAGE_KEY


def _index_by_rare_words(
    exemplars: DataFrame, frequencies: SideTable, weights: SideTable, threshold: float
) -> SideTable:
    """Index each exemplar by the fewest rare words such that a strong match must contain one (prefix filtering).

    Words are accumulated in descending frequency order. While the similarity upper bound stays below the
    threshold, a text sharing only those words cannot be a strong match, so they are left out of the index.
    """
    exemplar_window = Window.partitionBy("label", "words")
    running_window = exemplar_window.orderBy(desc("corpus_tf"), "word")
    weight = F.sum("unit_weight")
    upper_bound = overlap_similarity(
        weight.over(running_window) / weight.over(exemplar_window),
        count("*").over(running_window),
    )
    words = (
        exemplars.select("label", "words")
        .distinct()
        .select("*", explode_words(distinct_tokens()))
    )
    return assign_exemplar_ids(
        with_unit_weight(words.join(frequencies.for_join(), "word"), weights)
        .withColumn("best_possible", upper_bound)
        .where(col("best_possible") >= threshold - BOUND_MARGIN)
        .groupBy("label", "words")
        .agg(collect_list("word").alias("index_words"))
    )


@job("messages", "exemplars", "lexicon", "online_types")
def approx_lexical_matches(
    spark: SparkSession, source: Source, *, threshold: float = LEXICAL_THRESHOLD
) -> DataFrame:
    """Find strong matches for all messages, even when the message and exemplar share no lexicon word.

    Only messages that contain one of an exemplar's rarer words are scored. Those words are chosen using
    an upper bound on the score, so the pruning is lossless.
    """
    inputs = Inputs(spark, source)
    frequencies = compute_exemplar_word_frequencies(inputs.messages, inputs.exemplars)
    weights = frequencies.narrowed_to(WordList(inputs.lexicon)).weights()
    exemplars = _index_by_rare_words(
        inputs.online_exemplars, frequencies.table, weights, threshold
    )
    corpus = Corpus(
        inputs.messages,
        WordList(exemplars.rows.select(explode_words("index_words")).distinct()),
    )
    strong_matches = LexicalIndex(exemplars, weights).pairs(corpus.texts(), threshold)
    return corpus.attach(strong_matches).select(
        *MESSAGE_KEY, "label", "exemplar_words", "n_shared", "sim"
    )
