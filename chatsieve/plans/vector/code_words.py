"""Embedding-based detection of code words that senders substitute for known abuse keywords (`obvious_words`)."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, pmod, when

from chatsieve.jobs import job
from chatsieve.operators.concurrency import parallel_map, run_concurrently
from chatsieve.operators.frequencies import (
    compute_corpus_frequencies,
    build_exemplar_vocabulary,
)
from chatsieve.operators.nearest import nearest_words
from chatsieve.operators.obvious_words import ObviousWords
from chatsieve.operators.skip_gram import center_vectors, learn_word_vectors
from chatsieve.operators.word_list import WordList
from chatsieve.operators.word_vectors import PRETRAINED_DIMENSION, WordVectors
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_table
from chatsieve.sources.schemas import empty_dataframe
from chatsieve.sources.workspace import (
    checkpoint,
    scratch_folder,
    eager_shuffle_cleanup,
)

_SIMILARITY_SCHEMA = "log_day DATE, word STRING, n_occurrences BIGINT, obvious_word STRING, sim DOUBLE, half_sim DOUBLE"


@job("obvious_words", "lexicon", "pretrained_vectors", "messages")
def obvious_word_neighbours(
    spark: SparkSession,
    source: Source,
    *,
    per_word: int = 10,
    dimension: int = PRETRAINED_DIMENSION,
) -> DataFrame:
    """Suggest substitutes for each abuse keyword: its nearest corpus words, excluding keywords and lexicon words."""
    inputs = Inputs(spark, source)
    vectors, frequencies, keywords, known_words = run_concurrently(
        spark,
        lambda: WordVectors.pretrained(inputs.pretrained_vectors, dimension).table,
        lambda: checkpoint(compute_corpus_frequencies(inputs.messages)),
        lambda: WordList(inputs.obvious_words),
        lambda: WordList(inputs.lexicon.union(inputs.obvious_words.select("word"))),
    )
    candidates = known_words.unlisted(frequencies).join(vectors.rows, "word")
    neighbours = nearest_words(keywords.listed(vectors.rows), candidates, per_word)
    return neighbours.join(
        frequencies.toDF("neighbour", "corpus_tf"), "neighbour"
    ).select(*neighbours.columns, "corpus_tf")


@job("messages", "exemplars", "obvious_words")
def word_meaning_shift(
    spark: SparkSession,
    source: Source,
    *,
    min_sim: float = 0.6,
    min_shift: float = 0.25,
    dimension: int = 32,
    passes: int = 5,
    training_width: int = 1,
    seed: int = 0,
    days_at_once: int = 4,
) -> DataFrame:
    """Detect emerging code words by their daily semantic drift towards abuse keywords.

    Word vectors are trained on each day's distinct texts plus the exemplars. Each day has its own embedding
    space, so days are compared on a metric that needs no alignment: a word's cosine similarity (`sim`) to its
    nearest keyword. Words outside the exemplars and the keyword list are reported on days when `sim` reaches
    `min_sim` and exceeds its mean over previous days (`sim_before`) by at least `min_shift`.

    To control for training noise, each day's texts are also split in half and each half is trained separately
    with its own seed. A row is `reliable` only if both splits show the shift.
    """
    inputs = Inputs(spark, source)
    keywords, exemplar_words, days = run_concurrently(
        spark,
        lambda: ObviousWords(inputs.obvious_words),
        lambda: build_exemplar_vocabulary(inputs.exemplars),
        inputs.days,
    )

    def compute_similarities(texts: DataFrame, training_seed: int) -> DataFrame:
        texts = texts.union(inputs.exemplars.select("words").distinct())
        vectors = center_vectors(
            learn_word_vectors(
                texts,
                dimension,
                width=training_width,
                seed=training_seed,
                passes=passes,
            )
        )
        candidates = exemplar_words.unlisted(keywords.words.unlisted(vectors))
        return nearest_words(candidates, keywords.words.listed(vectors), 1).join(
            vectors, "word"
        )

    def compute_daily_similarities(day: date) -> DataFrame:
        with scratch_folder(spark) as scratch_path:
            texts = write_table(
                inputs.messages_on(day).select("words").distinct(),
                f"{scratch_path}/texts",
            )
            split_id = pmod(F.hash("words"), 2)
            split_a, split_b = (
                compute_similarities(texts.where(split_id == i), seed + 1 + i)
                for i in (0, 1)
            )
            full_sims = compute_similarities(texts, seed)
        min_split_sims = (
            split_a.union(split_b)
            .groupBy("word")
            .agg(when(count("*") == 2, F.min("sim")).alias("half_sim"))
        )
        full_sims = full_sims.join(min_split_sims, "word", "left")
        return checkpoint(
            full_sims.select(
                lit(day), "word", "n_occurrences", "neighbour", "sim", "half_sim"
            )
        )

    with eager_shuffle_cleanup(spark):
        daily_sims = list(
            parallel_map(spark, compute_daily_similarities, days, days_at_once)
        )

    prior_days_window = (
        Window.partitionBy("word")
        .orderBy("log_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shifted_words = (
        reduce(DataFrame.union, daily_sims, empty_dataframe(spark, _SIMILARITY_SCHEMA))
        .withColumn("sim_before", avg("sim").over(prior_days_window))
        .withColumn("shift", col("sim") - col("sim_before"))
        .where((col("sim") >= min_sim) & (col("shift") >= min_shift))
        .withColumn(
            "reliable",
            coalesce(col("half_sim") - col("sim_before") >= min_shift, lit(False)),
        )
    )
    labelled = keywords.labels.select(
        col("word").alias("obvious_word"), "label"
    ).join_onto(shifted_words, "obvious_word")
    return labelled.select(
        "log_day",
        "word",
        "n_occurrences",
        "obvious_word",
        "label",
        "sim_before",
        "sim",
        "shift",
        "reliable",
    )
