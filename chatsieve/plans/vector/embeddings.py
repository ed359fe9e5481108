"""Jobs that compute and write word and message embeddings."""

from pyspark.sql import DataFrame, SparkSession

from chatsieve.jobs import job
from chatsieve.operators.corpus import Corpus, deduplicate_messages
from chatsieve.operators.skip_gram import (
    LEARNED_DIMENSION,
    TRAINING_PARALLELISM,
    learn_word_vectors,
)
from chatsieve.operators.vector import (
    FREQUENCY_CAP,
    build_capped_vocabulary,
    build_training_texts,
)
from chatsieve.operators.word_list import WordList
from chatsieve.operators.word_vectors import PRETRAINED_DIMENSION, WordVectors
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_table
from chatsieve.sources.workspace import checkpoint, resolve_new_output_folder


@job("messages", "exemplars")
def train_word_vectors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cap: int = FREQUENCY_CAP,
    dimension: int = LEARNED_DIMENSION,
    training_width: int = TRAINING_PARALLELISM,
    seed: int = 0,
) -> DataFrame:
    """Train skip-gram word vectors on the messages and exemplars that contain a word from the capped vocabulary.

    The output table has `word`, `n_occurrences` and `vec` columns, so any job can use it as its
    `pretrained_vectors` input when given the same `dimension`.
    """
    output_path = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    vocabulary = WordList(build_capped_vocabulary(inputs, cap))
    texts = build_training_texts(
        Corpus(inputs.messages, vocabulary), inputs.exemplars, vocabulary
    )
    vectors = learn_word_vectors(texts, dimension, width=training_width, seed=seed)
    saved_vectors = write_table(
        vectors.selectExpr(
            "word", "n_occurrences", "CAST(vector AS ARRAY<FLOAT>) AS vec"
        ),
        output_path,
    )
    return saved_vectors.selectExpr(
        "word", "n_occurrences", "CAST(vec AS ARRAY<DOUBLE>) AS vector"
    )


@job("messages", "pretrained_vectors")
def message_vectors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    dimension: int = PRETRAINED_DIMENSION,
) -> DataFrame:
    """Write the mean word vector of each message, treating out-of-vocabulary words as zero vectors."""
    output_path = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    vectors = WordVectors.pretrained(inputs.pretrained_vectors, dimension)
    messages = deduplicate_messages(inputs.messages)
    if not vectors.table.small:
        # Checkpoint because the messages are scanned four times: two joins, plus hot key detection for each.
        messages = checkpoint(messages)
    return write_table(vectors.embed(messages), output_path)
