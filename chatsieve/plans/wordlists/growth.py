"""Lexicon expansion based on word co-occurrence."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from chatsieve.functions.text import distinct_tokens, explode_words, is_row_sentinel
from chatsieve.jobs import job
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.corpus import deduplicate_messages
from chatsieve.operators.obvious_words import ObviousWords
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.schemas import MESSAGE_KEY, empty_dataframe
from chatsieve.sources.workspace import checkpoint, checkpoint_with_count

# Minimum number of distinct words from the current lexicon for a message to count as suspect.
_MIN_SUSPECT_WORDS = 2

_ADDITION_SCHEMA = "word STRING, round_no INT, n_messages BIGINT, n_suspect BIGINT"


def _count_messages_per_word(
    messages: DataFrame, count_col: str, *group_cols: str
) -> DataFrame:
    """Count the messages containing each word, per group. The sentinel row holds the group's total message count."""
    words = messages.select(
        *group_cols, explode_words(distinct_tokens(), and_row_mark=True)
    )
    return words.groupBy(*group_cols, "word").agg(F.count("*").alias(count_col))


@job("messages", "obvious_words", "lexicon")
def obvious_word_companions(
    spark: SparkSession, source: Source, *, min_messages: int = 3, min_lift: float = 5.0
) -> DataFrame:
    """Suggest new lexicon words that co-occur unusually often with an abuse type's keywords (`obvious_words`).

    `lift` is the word's relative frequency in messages containing such a keyword, divided by its relative
    frequency in all messages. A word counts once per message.
    """
    inputs = Inputs(spark, source)

    def count_overall() -> DataFrame:
        counts = _count_messages_per_word(
            deduplicate_messages(inputs.messages), "n_word"
        )
        return checkpoint(counts.where(col("n_word") >= min_messages))

    def count_by_label() -> tuple[DataFrame, SideTable]:
        labelled = (
            ObviousWords(inputs.obvious_words)
            .hits(inputs.messages)
            .select(*MESSAGE_KEY, "label")
            .distinct()
        )
        counts = checkpoint(
            _count_messages_per_word(labelled, "n_both", "label").where(
                col("n_both") >= min_messages
            )
        )
        return counts, SideTable.of(
            counts.where(is_row_sentinel()).selectExpr("label", "n_both AS n_label")
        )

    overall_counts, (counts_by_label, label_sizes) = run_concurrently(
        spark, count_overall, count_by_label
    )
    known_words = WordList(inputs.lexicon.union(inputs.obvious_words.select("word")))
    return (
        label_sizes.join_onto(
            known_words.unlisted(counts_by_label.where(~is_row_sentinel())), "label"
        )
        .join(overall_counts, "word")
        .withColumn(
            "n_all", overall_counts.where(is_row_sentinel()).select("n_word").scalar()
        )
        .withColumn("lift", expr("double(n_both) * n_all / (double(n_label) * n_word)"))
        .where(col("lift") >= min_lift)
        .select("label", "word", "n_both", "n_label", "n_word", "lift")
    )


@job("messages", "obvious_words")
def lexicon_bootstrap(
    spark: SparkSession,
    source: Source,
    *,
    min_messages: int = 5,
    min_suspect_pct: int = 80
) -> DataFrame:
    """Bootstrap a lexicon from the abuse keywords by adding tokens that occur almost only in suspect messages.

    A message is suspect if it contains at least two distinct words from the current lexicon. Each iteration
    (`round_no`) adds all qualifying tokens, until none remain. The corpus is shuffled once; each iteration
    scans the checkpointed texts and shuffles only the word counts of suspect messages.
    """
    inputs = Inputs(spark, source)
    messages = checkpoint(deduplicate_messages(inputs.messages).select("words"))
    totals = _count_messages_per_word(messages, "n_messages")
    totals = SideTable.of(
        totals.where(~is_row_sentinel() & (col("n_messages") >= min_messages))
    )

    additions = empty_dataframe(spark, _ADDITION_SCHEMA)
    for round_no in count(1):
        lexicon = WordList(
            inputs.obvious_words.select("word").union(additions.select("word"))
        )
        suspect_counts = _count_messages_per_word(
            lexicon.holding(messages, _MIN_SUSPECT_WORDS), "n_suspect"
        )
        new_words, n_new_words = checkpoint_with_count(
            lexicon.unlisted(suspect_counts)
            .join(totals.for_join(), "word")
            .where(100 * col("n_suspect") >= min_suspect_pct * col("n_messages"))
            .select("word", lit(round_no).alias("round_no"), "n_messages", "n_suspect")
        )
        if not n_new_words:
            break
        additions = additions.union(new_words)
    return additions
