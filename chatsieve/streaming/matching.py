"""Streaming message matching against exemplars and weights that are snapshotted on the first run."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatsieve.functions.scores import VECTOR_THRESHOLD, is_abusive
from chatsieve.jobs import job
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.frequencies import with_unit_counts, word_weights
from chatsieve.operators.lexical import LexicalIndex, prepare_exemplars
from chatsieve.operators.obvious_words import ObviousWords
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.top_three import TOP_THREE_SCHEMA, slots_by_exemplar
from chatsieve.operators.vector import (
    FREQUENCY_CAP,
    VectorIndex,
    build_capped_vocabulary,
    embedded_exemplars,
)
from chatsieve.operators.word_list import WordList
from chatsieve.operators.word_vectors import PRETRAINED_DIMENSION, WordVectors
from chatsieve.sources.inputs import Inputs, Source, drop_malformed_rows
from chatsieve.sources.outputs import read_or_materialize
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.workspace import resolve_output_folder
from chatsieve.streaming.runtime import (
    FILES_PER_BATCH,
    build_append_writer,
    deduplicate_stream,
    read_batches,
    run_stream,
    run_streams,
    stream_batches,
)

ALERT_SCHEMA = "uin STRING, msgid STRING, words STRING, label STRING, exemplar_words STRING, sim DOUBLE"


def _load_or_create_snapshot(
    spark: SparkSession, folder: str, build_table: Callable[[], SideTable]
) -> SideTable:
    """Load a table snapshot, creating it on the first run, so that scoring is consistent across restarts."""
    return SideTable.of(read_or_materialize(spark, folder, lambda: build_table().rows))


def _with_history(inputs: Inputs, history: str) -> Inputs:
    """Return the inputs used to compute word counts on the first run."""
    return (
        Inputs(
            inputs.spark, {"messages": history, "exemplars": inputs.raw("exemplars")}
        )
        if history
        else inputs
    )


def _stream_distinct_messages(
    inputs: Inputs, word_list: WordList, files_per_batch: int
) -> DataFrame:
    """Return a deduplicated stream of the messages that contain a word from `word_list`."""
    messages_df = drop_malformed_rows(inputs.stream("messages", files_per_batch))
    return deduplicate_stream(
        word_list.sightings(messages_df, "found").select(*MESSAGE_KEY)
    )


@job("messages", "exemplars", "lexicon", "online_types", "obvious_words")
def stream_lexical_top3(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    history: str = "",
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int = 0,
) -> DataFrame:
    """Compute the `lexical_top3` columns once for each incoming message that contains a lexicon word.

    The first run snapshots the word lists, `exemplars` and `weights` under `output`. Weights are computed
    from the messages at the `history` path if given, otherwise from the messages available at that time.
    Results are appended to the Parquet table `matches`.
    """
    folder = resolve_output_folder(spark, output)
    inputs = Inputs(spark, source)
    lexicon = WordList(
        read_or_materialize(spark, f"{folder}/lexicon", lambda: inputs.lexicon)
    )

    def compute_weights() -> SideTable:
        return word_weights(
            with_unit_counts(_with_history(inputs, history).messages),
            inputs.exemplars,
            lexicon,
        )

    weights, exemplars, obvious_words = run_concurrently(
        spark,
        lambda: _load_or_create_snapshot(spark, f"{folder}/weights", compute_weights),
        lambda: _load_or_create_snapshot(
            spark,
            f"{folder}/exemplars",
            lambda: prepare_exemplars(inputs, lexicon).where("online"),
        ),
        lambda: ObviousWords(
            read_or_materialize(
                spark, f"{folder}/obvious_words", lambda: inputs.obvious_words
            )
        ),
    )
    index = LexicalIndex(exemplars, weights)

    def match_batch(batch_df: DataFrame) -> DataFrame:
        return slots_by_exemplar(Corpus(batch_df, None), index, obvious_words)

    writer = build_append_writer(
        f"{folder}/matches",
        _stream_distinct_messages(inputs, lexicon, files_per_batch),
        match_batch,
    )
    run_stream(spark, writer, folder, every_seconds)
    return read_batches(spark, f"{folder}/matches", TOP_THREE_SCHEMA)


@job("messages", "exemplars", "pretrained_vectors")
def stream_vector_match(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    history: str = "",
    threshold: float = VECTOR_THRESHOLD,
    cap: int = FREQUENCY_CAP,
    dimension: int = PRETRAINED_DIMENSION,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int = 0,
) -> DataFrame:
    """Emit one alert per incoming message whose best cosine match passes the threshold and is abusive.

    The first run snapshots the `vocabulary`, `word_vectors` and embedded `exemplars` under `output`.
    The vocabulary is built from the messages at the `history` path if given, otherwise from the messages
    available at that time. Alerts are appended to the Parquet table `alerts`.

    Nearly every message contains a vocabulary word, but few trigger an alert. To keep state small, a stateless
    query scores every row, including duplicates, and a second query deduplicates the alerts.
    """
    folder = resolve_output_folder(spark, output)
    inputs = Inputs(spark, source)

    def embed_exemplars() -> tuple[SideTable, WordVectors]:
        pretrained_df = read_or_materialize(
            spark, f"{folder}/word_vectors", lambda: inputs.pretrained_vectors
        )
        vectors = WordVectors.pretrained(pretrained_df, dimension)
        return (
            _load_or_create_snapshot(
                spark,
                f"{folder}/exemplars",
                lambda: embedded_exemplars(inputs.exemplars, vectors),
            ),
            vectors,
        )

    def load_or_build_vocabulary() -> WordList:
        words_df = read_or_materialize(
            spark,
            f"{folder}/vocabulary",
            lambda: build_capped_vocabulary(_with_history(inputs, history), cap),
        )
        return WordList(words_df)

    exemplars_and_vectors, vocabulary = run_concurrently(
        spark, embed_exemplars, load_or_build_vocabulary
    )
    index = VectorIndex(*exemplars_and_vectors, vocabulary)

    def detect_alerts(batch_df: DataFrame) -> DataFrame:
        corpus = Corpus(batch_df, vocabulary)
        abusive_matches_df = index.best(corpus.texts(), threshold).where(is_abusive())
        return corpus.attach(abusive_matches_df).select(
            *MESSAGE_KEY, "label", "exemplar_words", "sim"
        )

    staging_folder = f"{folder}/scoring/close"
    scoring_writer = build_append_writer(
        staging_folder,
        drop_malformed_rows(inputs.stream("messages", files_per_batch)),
        detect_alerts,
    )
    new_alerts_df = deduplicate_stream(
        stream_batches(spark, staging_folder, ALERT_SCHEMA)
    )
    alert_writer = build_append_writer(
        f"{folder}/alerts", new_alerts_df, lambda batch_df: batch_df
    )
    run_streams(
        spark,
        {f"{folder}/scoring": scoring_writer, folder: alert_writer},
        every_seconds,
    )
    return read_batches(spark, f"{folder}/alerts", ALERT_SCHEMA)
