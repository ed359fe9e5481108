"""Evaluation of vector matching against lexical matching and moderator verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chatsieve.functions.scores import (
    LEXICAL_THRESHOLD,
    VECTOR_THRESHOLD,
    is_below_threshold_or_null,
    is_abusive,
)
from chatsieve.jobs import job
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.evaluation import compute_precision_recall
from chatsieve.operators.exemplars import with_online_flag
from chatsieve.operators.frequencies import compute_exemplar_word_frequencies
from chatsieve.operators.lexical import LexicalIndex, prepare_exemplars
from chatsieve.operators.reviews import build_reviewed_corpus
from chatsieve.operators.vector import (
    FREQUENCY_CAP,
    VectorIndex,
    embed_pretrained_exemplars,
    build_pretrained_index,
)
from chatsieve.operators.word_list import WordList
from chatsieve.operators.word_vectors import PRETRAINED_DIMENSION
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint


def _build_lexical_and_vector_indexes(
    inputs: Inputs, dimension: int, cap: int
) -> tuple[LexicalIndex, VectorIndex]:
    """Build both indexes, computing exemplar word frequencies once for the lexical weights and vector vocabulary."""
    lexicon = WordList(inputs.lexicon)
    frequencies, online_exemplars, embeddings = run_concurrently(
        inputs.spark,
        lambda: compute_exemplar_word_frequencies(inputs.messages, inputs.exemplars),
        lambda: prepare_exemplars(inputs, lexicon).where("online"),
        lambda: embed_pretrained_exemplars(inputs, dimension),
    )
    lexical_index = LexicalIndex(
        online_exemplars, frequencies.narrowed_to(lexicon).weights()
    )
    return lexical_index, VectorIndex(*embeddings, WordList(frequencies.under_cap(cap)))


def _prefix_match_columns(matches: DataFrame, prefix: str) -> DataFrame:
    return matches.select(
        "text_id",
        col("label").alias(f"{prefix}_label"),
        col("sim").alias(f"{prefix}_sim"),
    )


@job("messages", "exemplars", "lexicon", "online_types", "pretrained_vectors")
def lexical_vector_agreement(
    spark: SparkSession,
    source: Source,
    *,
    cap: int = FREQUENCY_CAP,
    dimension: int = PRETRAINED_DIMENSION,
) -> DataFrame:
    """Cross-tabulate the top lexical and vector labels. Unmatched messages get an empty label and a score of 0."""
    inputs = Inputs(spark, source)
    lexical_index, vector_index = _build_lexical_and_vector_indexes(
        inputs, dimension, cap
    )
    texts = Corpus(inputs.messages, None).texts()
    return (
        texts.join(
            _prefix_match_columns(
                lexical_index.best(WordList(inputs.lexicon).holding(texts)), "lexical"
            ),
            "text_id",
            "left",
        )
        .join(
            _prefix_match_columns(vector_index.best(texts), "vector"), "text_id", "left"
        )
        .fillna(
            {
                "lexical_label": "",
                "vector_label": "",
                "lexical_sim": 0.0,
                "vector_sim": 0.0,
            }
        )
        .groupBy("lexical_label", "vector_label")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            expr("sum(n_messages * lexical_sim) / sum(n_messages)").alias(
                "mean_lexical_sim"
            ),
            expr("sum(n_messages * vector_sim) / sum(n_messages)").alias(
                "mean_vector_sim"
            ),
        )
    )


@job("messages", "exemplars", "lexicon", "online_types", "pretrained_vectors")
def vector_only_suspects(
    spark: SparkSession,
    source: Source,
    *,
    vector_threshold: float = VECTOR_THRESHOLD,
    lexical_threshold: float = LEXICAL_THRESHOLD,
    cap: int = FREQUENCY_CAP,
    dimension: int = PRETRAINED_DIMENSION,
) -> DataFrame:
    """Find reworded abuse: messages that match an abusive exemplar by cosine similarity but have no lexical match."""
    inputs = Inputs(spark, source)
    lexical_index, vector_index = _build_lexical_and_vector_indexes(
        inputs, dimension, cap
    )
    corpus = Corpus(inputs.messages, vector_index.vocabulary)
    texts = corpus.texts()
    best_matches = with_online_flag(
        vector_index.best(texts, vector_threshold), inputs.online_types
    )
    abusive = best_matches.where(col("online") & is_abusive())
    candidates = checkpoint(
        texts.join(abusive, "text_id").selectExpr(
            "text_id", "words", "label", "sim AS vector_sim"
        )
    )
    scored = candidates.join(
        _prefix_match_columns(lexical_index.best(candidates), "lexical"),
        "text_id",
        "left",
    )
    suspects = corpus.attach(
        scored.where(is_below_threshold_or_null("lexical_sim", lexical_threshold))
    )
    return suspects.select(
        *MESSAGE_KEY, "label", "vector_sim", "lexical_label", "lexical_sim"
    )


@job("messages", "exemplars", "online_types", "pretrained_vectors", "reviews")
def vector_precision_recall(
    spark: SparkSession,
    source: Source,
    *,
    from_pct: int = 50,
    step_pct: int = 5,
    cap: int = FREQUENCY_CAP,
    dimension: int = PRETRAINED_DIMENSION,
) -> DataFrame:
    """Compute the `threshold_precision_recall` metrics for vector matching, to tune its cosine alert threshold.

    Only reviewed messages are scored, using the vocabulary of the full corpus.
    """
    inputs = Inputs(spark, source)
    reviewed, index = run_concurrently(
        spark,
        lambda: build_reviewed_corpus(inputs),
        lambda: build_pretrained_index(inputs, dimension, cap),
    )
    return compute_precision_recall(
        reviewed,
        index.best(reviewed.texts()),
        inputs.online_types,
        range(from_pct, 100, step_pct),
    )
