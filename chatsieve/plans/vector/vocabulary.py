"""Reports on the vector index vocabulary and the impact of the frequency cap."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_distinct,
    count_if,
    inline_outer,
    lit,
    struct,
    zeroifnull,
)

from chatsieve.functions.text import distinct_tokens, explode_words
from chatsieve.jobs import job
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.exemplars import deduplicate_exemplars, assign_exemplar_ids
from chatsieve.operators.frequencies import (
    compute_exemplar_word_frequencies,
    is_under_cap,
)
from chatsieve.operators.vector import FREQUENCY_CAP
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source

SWEEP_FREQUENCY_CAPS = (100, 300, 1_000, 3_000, 10_000, 30_000)


@job("messages", "exemplars")
def capped_vocabulary(
    spark: SparkSession, source: Source, *, cap: int = FREQUENCY_CAP
) -> DataFrame:
    """List all exemplar words, marking as `kept` those with a nonzero corpus frequency below `cap`."""
    inputs = Inputs(spark, source)
    return (
        inputs.exemplars.select("label", explode_words(distinct_tokens()))
        .groupBy("word")
        .agg(count_distinct("label").cast("int").alias("n_labels"))
        .join(
            compute_exemplar_word_frequencies(
                inputs.messages, inputs.exemplars
            ).table.for_join(),
            "word",
        )
        .select(
            "word",
            "exemplar_tf",
            "n_labels",
            "corpus_tf",
            is_under_cap(cap).alias("kept"),
        )
    )


def _count_under_each_cap(df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
    """For each group and `cap`, count the rows with `corpus_tf` below the cap and return the count as `count_col`."""
    counts = (
        struct(lit(cap).alias("cap"), count_if(is_under_cap(cap)).alias(count_col))
        for cap in SWEEP_FREQUENCY_CAPS
    )
    return (
        df.groupBy(*group_cols)
        .agg(array(*counts).alias("counts"))
        .select(*group_cols, inline_outer("counts"))
    )


@job("messages", "exemplars")
def vocabulary_cap_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Report vector matching coverage and comparison counts across a range of frequency caps.

    A word, message, exemplar or pair is included at every cap above the frequency of its rarest
    word, so a single join at the highest cap covers the whole sweep.
    """
    inputs = Inputs(spark, source)
    frequencies, exemplars = run_concurrently(
        spark,
        lambda: compute_exemplar_word_frequencies(
            inputs.messages, inputs.exemplars
        ).table,
        lambda: assign_exemplar_ids(deduplicate_exemplars(inputs.exemplars)),
    )
    words = frequencies.where(is_under_cap(max(SWEEP_FREQUENCY_CAPS))).select(
        "word", "corpus_tf"
    )
    vocabulary = WordList(words.rows)
    min_corpus_tf = F.min("corpus_tf").alias("corpus_tf")
    exemplar_postings = exemplars.rows.select(
        "exemplar_id", explode_words("tokens")
    ).join(words.for_join(), "word")
    text_postings = vocabulary.postings(Corpus(inputs.messages, vocabulary).texts())
    shared_words = exemplars.reshaped(exemplar_postings).join_onto(
        text_postings, "word"
    )
    pairs = shared_words.groupBy("text_id", "n_messages", "exemplar_id").agg(
        min_corpus_tf
    )

    counts = (
        _count_under_each_cap(words.rows, "n_words"),
        _count_under_each_cap(
            exemplar_postings.groupBy("exemplar_id").agg(min_corpus_tf), "n_exemplars"
        ),
        _count_under_each_cap(
            pairs, "n_candidates", "text_id", "n_messages"
        ).selectExpr(
            "cap",
            "if(n_candidates > 0, n_messages, 0) AS n_messages",
            "n_candidates * n_messages AS n_pairs",
        ),
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_words", "n_messages", "n_exemplars", "n_pairs")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
        .groupBy("cap")
        .agg(*totals)
    )
