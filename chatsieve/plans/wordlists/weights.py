"""Weights measuring how strongly each exemplar word indicates abuse, given its corpus frequency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from chatsieve.functions.scores import is_abusive
from chatsieve.jobs import job
from chatsieve.operators.corpus import deduplicate_messages
from chatsieve.operators.frequencies import (
    with_unit_counts,
    compute_keyword_weights,
    word_weights,
)
from chatsieve.operators.ranking import top_k_rows_per_group
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_table, write_tsv
from chatsieve.sources.workspace import checkpoint, resolve_new_output_folder


@job("exemplars", "messages")
def keyword_importance(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Weight each label's words by their frequency in its exemplars and their rarity in the messages.

    Analysts choose the lexicon and the obvious words from this list. The output is written as TSV.
    """
    folder = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    return write_tsv(
        compute_keyword_weights(inputs.exemplars, inputs.messages),
        folder,
        formats={"weight": "%.4f"},
    )


@job("messages", "exemplars", "lexicon")
def lexicon_weights(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the word weights that lexical matching would use for these messages."""
    folder = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    return write_table(
        word_weights(
            with_unit_counts(inputs.messages),
            inputs.exemplars,
            WordList(inputs.lexicon),
        ).rows,
        folder,
    )


@job("exemplars", "messages", "lexicon")
def lexicon_candidates(
    spark: SparkSession, source: Source, *, per_label: int = 30
) -> DataFrame:
    """Return each abuse type's highest-weighted words that are not in the lexicon.

    `n_new_messages` is the cost of adding a word: the number of additional messages it would select for matching.
    """
    inputs = Inputs(spark, source)
    lexicon = WordList(inputs.lexicon)
    unlisted = lexicon.unlisted(
        compute_keyword_weights(inputs.exemplars, inputs.messages)
    )
    eligible = unlisted.where(is_abusive()).where("corpus_tf >= 1 AND weight > 0")
    sort_order = [desc("weight"), desc("exemplar_tf"), "word"]
    candidates = checkpoint(
        top_k_rows_per_group(
            eligible, per_label, ["label"], sort_order, "candidate_rank"
        )
    )

    candidate_words = WordList(candidates)
    new_messages = deduplicate_messages(
        lexicon.lacking(candidate_words.holding(inputs.messages))
    )
    new_message_counts = (
        candidate_words.postings(new_messages)
        .groupBy("word")
        .agg(count("*").alias("n_new_messages"))
    )
    return (
        candidates.join(new_message_counts, "word", "left")
        .fillna({"n_new_messages": 0})
        .select(
            "label",
            "candidate_rank",
            "word",
            "exemplar_tf",
            "corpus_tf",
            "weight",
            "n_new_messages",
        )
    )
