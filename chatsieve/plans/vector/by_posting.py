"""Posting-level vector matching, where duplicate matches and blank padding entries are included in the ranking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    get,
    greatest,
    lit,
    when,
    zeroifnull,
)

from chatsieve.functions.scores import meets_threshold
from chatsieve.functions.text import explode_words, count_equal_pairs, tokens
from chatsieve.jobs import job
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.ranking import N_SLOTS, collect_ranked_matches, replicate_pairs
from chatsieve.operators.skip_gram import LEARNED_DIMENSION, TRAINING_PARALLELISM
from chatsieve.operators.vector import (
    FREQUENCY_CAP,
    VectorIndex,
    build_capped_vocabulary,
    prepare_learned_match,
    embed_pretrained_exemplars,
    to_vector_slots,
)
from chatsieve.operators.word_list import WordList
from chatsieve.operators.word_vectors import PRETRAINED_DIMENSION
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_tsv
from chatsieve.sources.workspace import resolve_new_output_folder


def _rank_posting_matches(texts: DataFrame, index: VectorIndex) -> DataFrame:
    """Return each text's top `matches`, repeating an exemplar once per matching pair of postings.

    `n_ahead` counts the matches that rank above the padding. Duplicates can only displace lower-ranked
    exemplars, so they are counted for the top three only.
    """
    top_matches = index.pairs(index.with_candidates(texts), best=N_SLOTS).join(
        texts, "text_id"
    )
    top_matches = index.exemplars.select("exemplar_id", "exemplar_rows").join_onto(
        top_matches, "exemplar_id"
    )
    n_pairs = col("exemplar_rows") * count_equal_pairs("index_words", "tokens")
    return (
        replicate_pairs(
            top_matches.withColumn("tokens", tokens("exemplar_words")), n_pairs
        )
        .groupBy("text_id")
        .agg(
            collect_ranked_matches("sim", "label"),
            count_if(meets_threshold("sim", 0.0)).alias("n_ahead"),
        )
    )


def _count_padding_entries(texts: DataFrame, index: VectorIndex) -> DataFrame:
    """Compute `n_blanks` per text: the entries needed to pad each index word occurrence to three exemplar postings."""
    postings = index.exemplars.rows.select(
        "exemplar_rows", explode_words(tokens("exemplar_words"))
    )
    posting_counts = index.exemplars.reshaped(
        postings.groupBy("word").agg(F.sum("exemplar_rows").alias("n_postings"))
    )
    occurrences = posting_counts.join_onto(
        texts.select("text_id", explode_words("index_words")), "word", "left"
    )
    n_padding = greatest(lit(0), N_SLOTS - zeroifnull("n_postings"))
    return occurrences.groupBy("text_id").agg(F.sum(n_padding).alias("n_blanks"))


def _match_in_slot(slot: int) -> Column:
    """Return a message's match at `slot`, or null for padding. Each entry of its text repeats once per delivery."""
    entry_index = floor(slot / col("n_rows"))
    n_ahead = col("n_ahead")
    n_blanks = col("n_blanks")
    match_index = when(entry_index < n_ahead, entry_index).when(
        entry_index >= n_ahead + n_blanks, entry_index - n_blanks
    )
    return get("matches", match_index.cast("int"))


def _build_slots_by_posting(corpus: Corpus, index: VectorIndex) -> DataFrame:
    texts = index.vocabulary.find(corpus.texts(), "index_words")
    messages = corpus.attach(
        _rank_posting_matches(texts, index).join(
            _count_padding_entries(texts, index), "text_id"
        ),
        "left",
    )
    return to_vector_slots(
        messages.withColumn("matches", array(*map(_match_in_slot, range(N_SLOTS))))
    )


def _get_single_word_exemplars(inputs: Inputs, cap: int) -> WordList:
    """Return the words below the frequency cap that are also single-word exemplars."""
    return WordList(
        build_capped_vocabulary(inputs, cap).intersect(inputs.exemplars.select("words"))
    )


@job("messages", "exemplars", "pretrained_vectors")
def vector_match_as_written(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cap: int = FREQUENCY_CAP,
    dimension: int = PRETRAINED_DIMENSION,
) -> DataFrame:
    """Run a variant of `pretrained_vector_top3` that takes index words from single-word exemplars and ranks postings.

    Each occurrence of an index word in a message contributes that word's top three exemplar postings,
    padded with blanks. An exemplar can therefore fill several slots, and padding outranks negative cosine
    similarities. Use this job when output must be compatible with results produced by this method.
    """
    output_path = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    embeddings, vocabulary = run_concurrently(
        spark,
        lambda: embed_pretrained_exemplars(inputs, dimension),
        lambda: _get_single_word_exemplars(inputs, cap),
    )
    return write_tsv(
        _build_slots_by_posting(
            Corpus(inputs.messages, vocabulary), VectorIndex(*embeddings, vocabulary)
        ),
        output_path,
    )


@job("messages", "exemplars")
def vector_top3_as_written(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cap: int = FREQUENCY_CAP,
    dimension: int = LEARNED_DIMENSION,
    training_width: int = TRAINING_PARALLELISM,
    seed: int = 0,
) -> DataFrame:
    """Run a variant of `vector_match_as_written` with vectors trained on the rows that contain an index word."""
    output_path = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    corpus, index = prepare_learned_match(
        inputs,
        _get_single_word_exemplars(inputs, cap),
        dimension,
        width=training_width,
        seed=seed,
    )
    return write_tsv(_build_slots_by_posting(corpus, index), output_path)
