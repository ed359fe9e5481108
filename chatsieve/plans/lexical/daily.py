"""Resumable daily lexical matching jobs that use per-day word weights and write to versioned tables."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    struct,
    when,
)

from chatsieve.jobs import job
from chatsieve.operators.concurrency import parallel_map, run_concurrently
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.frequencies import word_weights
from chatsieve.operators.lexical import LexicalIndex, prepare_exemplars
from chatsieve.operators.obvious_words import ObviousWords
from chatsieve.operators.ranking import top_k_rows_per_group
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.top_three import (
    TOP_THREE_SCHEMA,
    scan_with_offline_exemplars,
    slots_by_exemplar,
)
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.schemas import MESSAGE_ID, empty_dataframe
from chatsieve.sources.versioned import Changes, VersionedTable
from chatsieve.sources.workspace import resolve_output_folder

DAILY_MATCH_SCHEMA = f"log_day DATE, {TOP_THREE_SCHEMA}"

# A row with null `words` is a tombstone: the message's current version is not suspicious.
CURRENT_MATCH_SCHEMA = "uin STRING, msgid STRING, words STRING, log_day DATE, label STRING, sim DOUBLE, n_shared INT, sent_at TIMESTAMP"


@job("messages", "exemplars", "lexicon", "online_types", "obvious_words")
def daily_lexical_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_day: date = date.min,
    last_day: date = date.max,
    redo: bool = False,
    days_at_once: int = 4,
) -> DataFrame:
    """Run `lexical_top3` separately for each day, writing one partition of a versioned table per day.

    A day is complete once its partition is committed. Completed days are skipped unless `redo` is set,
    which overwrites those in the date range. Returns all stored days.
    """
    inputs = Inputs(spark, source)
    table = VersionedTable(
        spark, resolve_output_folder(spark, output), DAILY_MATCH_SCHEMA
    )
    lexicon = WordList(inputs.lexicon)
    days, exemplars, obvious_words = run_concurrently(
        spark,
        lambda: inputs.days(excluding=() if redo else table.parts),
        lambda: prepare_exemplars(inputs, lexicon).where("online"),
        lambda: ObviousWords(inputs.obvious_words),
    )

    def write_day(day: date) -> Changes:
        corpus, weights = scan_with_offline_exemplars(
            inputs.messages_on(day), inputs, lexicon
        )
        if not corpus.n_rows:
            # All rows are malformed. Complete the day with an empty partition, omitting the offline exemplars too.
            return table.write(empty_dataframe(spark, DAILY_MATCH_SCHEMA), str(day))
        top_matches = slots_by_exemplar(
            corpus, LexicalIndex(exemplars, weights), obvious_words
        )
        return table.write(top_matches.select(lit(day).alias("log_day"), "*"), str(day))

    for changes in parallel_map(
        spark,
        write_day,
        [day for day in days if first_day <= day <= last_day],
        days_at_once,
    ):
        table.publish(changes)
    return table.read()


def _match_daily_messages(
    day: date, inputs: Inputs, lexicon: WordList, exemplars: SideTable
) -> DataFrame:
    """Return the day's latest version of each message id, with its best match using that day's word weights."""
    messages = inputs.messages_on(day).drop("log_day")
    corpus = Corpus(messages, lexicon, F.max("sent_at").alias("sent_at"))
    index = LexicalIndex(
        exemplars, word_weights(corpus.counts, inputs.exemplars, lexicon)
    )
    suspicious = corpus.attach(index.best(corpus.texts()), "left").fillna(
        {"label": "", "sim": 0.0, "n_shared": 0}
    )
    return (
        suspicious.unionByName(lexicon.lacking(messages), allowMissingColumns=True)
        .groupBy(*MESSAGE_ID)
        .agg(
            F.max(struct("sent_at", "words", "label", "sim", "n_shared")).alias(
                "newest"
            )
        )
        .select(*MESSAGE_ID, "newest.*")
        .withColumns(
            {"words": when(isnotnull("label"), col("words")), "log_day": lit(day)}
        )
    )


def _keep_latest_versions(versions: DataFrame) -> DataFrame:
    newest_first = [desc_nulls_last("sent_at"), desc("log_day")]
    return top_k_rows_per_group(versions, 1, MESSAGE_ID, newest_first, "recency").drop(
        "recency"
    )


def _write_and_count(
    table: VersionedTable, df: DataFrame, partition: str
) -> tuple[Changes, int]:
    observation = Observation()
    return (
        table.write(df.observe(observation, count("*").alias("n_rows")), partition),
        observation.get["n_rows"],
    )


def _merge_day(table: VersionedTable, day: date, changes: Changes, n_rows: int) -> None:
    """Commit a day's message versions without reading the rows they supersede (merge-on-read).

    Compaction removes superseded rows only once the stored row count has doubled, so its total cost is at most
    twice the number of rows written.
    """
    n_stored = table.progress.get("n_stored", 0) + n_rows
    n_compacted = table.progress.get("n_after_sweep", n_rows)
    days = [*table.progress.get("days", []), str(day)]
    table.publish(changes, days=days, n_stored=n_stored, n_after_sweep=n_compacted)
    if n_stored > 2 * n_compacted:
        compaction_changes, n_stored = _write_and_count(
            table, _keep_latest_versions(table.read()), "swept"
        )
        table.publish(
            dict.fromkeys(table.parts) | compaction_changes,
            n_stored=n_stored,
            n_after_sweep=n_stored,
        )


def read_current_matches(table: VersionedTable) -> DataFrame:
    """Read the latest match for each message from the `upsert_match_results` table, excluding tombstones."""
    versions = (
        _keep_latest_versions(table.read()) if len(table.parts) > 1 else table.read()
    )
    return versions.where("words IS NOT NULL").drop("sent_at")


@job("messages", "exemplars", "lexicon", "online_types")
def upsert_match_results(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    days_at_once: int = 4,
) -> DataFrame:
    """Upsert all unprocessed days into a versioned table of each message's current best match.

    A message's current version is the one with the latest `sent_at`. If it contains no lexicon word, a
    timestamped tombstone replaces the match, so a late-arriving older version cannot restore it.
    Days are matched concurrently, `days_at_once` at a time, and merged in order; each merge commits atomically.
    Amortized merge cost depends on the day's size, not the history. Read the table with `read_current_matches`.
    """
    inputs = Inputs(spark, source)
    table = VersionedTable(
        spark, resolve_output_folder(spark, output), CURRENT_MATCH_SCHEMA
    )
    lexicon = WordList(inputs.lexicon)
    days, exemplars = run_concurrently(
        spark,
        lambda: inputs.days(excluding=table.progress.get("days", [])),
        lambda: prepare_exemplars(inputs, lexicon).where("online"),
    )

    def write_day(day: date) -> tuple[Changes, int]:
        return _write_and_count(
            table, _match_daily_messages(day, inputs, lexicon, exemplars), str(day)
        )

    for day, write_result in zip(
        days, parallel_map(spark, write_day, days, days_at_once), strict=True
    ):
        _merge_day(table, day, *write_result)
    return read_current_matches(table)
