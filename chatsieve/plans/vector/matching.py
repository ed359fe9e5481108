"""Vector matching with corpus-trained or pretrained word vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, size

from chatsieve.functions.text import tokens
from chatsieve.jobs import job
from chatsieve.operators.cells import find_nearest_exemplars
from chatsieve.operators.corpus import Corpus, deduplicate_messages
from chatsieve.operators.ranking import N_SLOTS
from chatsieve.operators.skip_gram import LEARNED_DIMENSION, TRAINING_PARALLELISM
from chatsieve.operators.vector import (
    FREQUENCY_CAP,
    build_capped_vocabulary,
    embedded_exemplars,
    prepare_learned_match,
    build_pretrained_index,
)
from chatsieve.operators.word_list import WordList
from chatsieve.operators.word_vectors import PRETRAINED_DIMENSION, WordVectors
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_tsv
from chatsieve.sources.schemas import MESSAGE_KEY, empty_dataframe
from chatsieve.sources.workspace import resolve_new_output_folder

_NEAREST_SCHEMA = "uin STRING, msgid STRING, words STRING, label STRING, exemplar_words STRING, sim DOUBLE, match_rank INT"


@job("messages", "exemplars")
def vector_top3(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cap: int = FREQUENCY_CAP,
    dimension: int = LEARNED_DIMENSION,
    training_width: int = TRAINING_PARALLELISM,
    seed: int = 0,
) -> DataFrame:
    """Train word vectors on the corpus and find each message's top three exemplars by cosine similarity.

    Candidates are all exemplars, online or not, that share a word below the frequency cap with the
    message. Unused trailing slots are left blank. Writes a nine-column TSV.
    """
    output_path = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    corpus, index = prepare_learned_match(
        inputs,
        WordList(build_capped_vocabulary(inputs, cap)),
        dimension,
        width=training_width,
        seed=seed,
    )
    return write_tsv(index.top_three(corpus), output_path)


@job("messages", "exemplars", "pretrained_vectors")
def pretrained_vector_top3(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cap: int = FREQUENCY_CAP,
    dimension: int = PRETRAINED_DIMENSION,
) -> DataFrame:
    """Run a variant of `vector_top3` with pretrained vectors, so results are reproducible and comparable across runs."""
    output_path = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    index = build_pretrained_index(inputs, dimension, cap)
    return write_tsv(
        index.top_three(Corpus(inputs.messages, index.vocabulary)), output_path
    )


@job("messages", "exemplars", "pretrained_vectors")
def vector_pairs(
    spark: SparkSession,
    source: Source,
    *,
    min_sim: float = 0.8,
    cap: int = FREQUENCY_CAP,
    dimension: int = PRETRAINED_DIMENSION,
) -> DataFrame:
    """Return all candidate message-exemplar pairs that meet `min_sim`, with their number of shared index words."""
    inputs = Inputs(spark, source)
    index = build_pretrained_index(inputs, dimension, cap)
    corpus = Corpus(inputs.messages, index.vocabulary)
    pairs = index.pairs(index.with_candidates(corpus.texts()), min_sim).select(
        "text_id", "exemplar_id", "sim"
    )

    # Join the exemplar text last to avoid shuffling it with the pairs.
    exemplar_texts = index.exemplars.rows.selectExpr(
        "exemplar_id", "label", "exemplar_words", "exemplar_words AS words"
    )
    exemplars = index.exemplars.reshaped(
        index.vocabulary.find(exemplar_texts, "index_words").drop("words")
    )
    n_index_words = size(array_intersect("index_words", tokens())).alias(
        "n_index_words"
    )
    enriched_pairs = exemplars.join_onto(corpus.attach(pairs), "exemplar_id")
    return enriched_pairs.select(
        *MESSAGE_KEY, "label", "exemplar_words", "sim", n_index_words
    )


@job("messages", "exemplars", "pretrained_vectors")
def approx_vector_top3(
    spark: SparkSession,
    source: Source,
    *,
    search_share: float = 0.3,
    dimension: int = PRETRAINED_DIMENSION,
) -> DataFrame:
    """Find each message's top three exemplars by approximate nearest neighbour search, with no shared word required.

    Exemplars are clustered into cells, and each message probes the nearest `search_share` fraction of cells.
    A value of 1 gives an exact search. The reported cosine similarities are always exact.
    """
    inputs = Inputs(spark, source)
    vectors = WordVectors.pretrained(inputs.pretrained_vectors, dimension)
    exemplars = embedded_exemplars(inputs.exemplars, vectors)
    if not exemplars.n_rows:
        return empty_dataframe(spark, _NEAREST_SCHEMA)
    matches = find_nearest_exemplars(
        deduplicate_messages(inputs.messages), exemplars, vectors, N_SLOTS, search_share
    )
    enriched_matches = exemplars.join_onto(matches, "exemplar_id")
    return enriched_matches.select(
        *MESSAGE_KEY, "label", "exemplar_words", "sim", "match_rank"
    )
