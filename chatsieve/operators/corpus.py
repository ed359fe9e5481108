"""Deduplicate input rows into messages and texts, and join per-text results back to the messages."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    size,
    when,
)

from chatsieve.functions.text import digest
from chatsieve.operators.skew import SaltedJoin, get_shuffle_partitions
from chatsieve.operators.word_list import WordList
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint_with_metrics

_SKEW_THRESHOLD_ROWS = 100_000


def first_day() -> Column:
    """Return the `first_day` aggregate: a message's earliest `log_day`, regardless of redeliveries."""
    return F.min("log_day").alias("first_day")


def n_accounts() -> Column:
    return count_distinct("uin").alias("n_accounts")


def deduplicate_messages(rows: DataFrame) -> DataFrame:
    return rows.select(*MESSAGE_KEY).distinct()


def aggregate_by_message(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Return `uin`, `n_rows` and the aggregates per distinct message, grouping by hash to avoid shuffling text."""
    hashed = rows.withColumn("content_id", digest("msgid", "words"))
    return (
        hashed.groupBy("uin", "content_id")
        .agg(count("*").alias("n_rows"), *aggregates)
        .drop("content_id")
    )


def with_text_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("text_id", digest("words"))


def get_text_senders(rows: DataFrame) -> DataFrame:
    """Return the distinct pairs of `text_id` and `uin`."""
    return with_text_id(rows).select("text_id", "uin").distinct()


class Corpus:
    """Deduplicated messages, optionally filtered to those containing a listed word, checkpointed in one scan.

    Scores depend only on the text and most abusive messages are duplicates, so matchers run on `texts`, and
    `attach` joins their results back to the messages.

    Attributes:
        messages: the message key, `text_id`, `n_rows` and the given aggregates over each message's rows.
        counts: `words` and `n_rows` per message, plus one row with null `words` that counts the rows
            filtered out by the word list. This allows computing word weights without a second scan.
        size: the number of rows in `counts`.
        n_rows: the number of input rows that `counts` represents.
    """

    def __init__(
        self,
        rows: DataFrame,
        words: WordList | None,
        *aggregates: Column,
        counted: Column | None = None,
    ):
        """Build the corpus. If `counted` is given, only rows matching that predicate count towards `n_rows`."""
        keys = list(MESSAGE_KEY)
        if words is not None:
            rows, has_match = words.find(rows, "found"), size("found") > 0
            keys = [when(has_match, rows[key]).alias(key) for key in keys]
        n_rows = count("*") if counted is None else count_if(counted)
        grouped = rows.groupBy(*keys).agg(n_rows.alias("n_rows"), *aggregates)
        checkpointed, metrics = checkpoint_with_metrics(
            with_text_id(grouped), size="count(*)", n_rows="sum(n_rows)"
        )
        self.size = metrics["size"]
        self.n_rows = metrics["n_rows"] or 0
        self.counts = checkpointed.select("words", "n_rows")
        self.messages = checkpointed.where("words IS NOT NULL")

    def texts(self, *aggregates: Column) -> DataFrame:
        """Apply `aggregate_by_text` to all messages."""
        return aggregate_by_text(self.messages, *aggregates)

    def delivered_texts(self) -> DataFrame:
        """Repeat each message's `words` `n_rows` times, with a `copy` hash that identifies each duplicate.

        Heavily duplicated messages are split into chunks and repartitioned before exploding, to avoid skew.
        """
        counts = self.messages.selectExpr(
            "words", "xxhash64(uin, msgid) AS sender", "n_rows"
        )
        is_skewed = col("n_rows") > _SKEW_THRESHOLD_ROWS
        chunk_end = expr(f"explode(sequence(n_rows, 1, -{_SKEW_THRESHOLD_ROWS}))")
        chunks = counts.where(is_skewed).withColumn("n_rows", chunk_end)
        rebalanced = counts.where(~is_skewed).union(
            chunks.repartition(get_shuffle_partitions(counts), "sender", "n_rows")
        )
        numbered = rebalanced.selectExpr(
            "*",
            f"explode(sequence(greatest(n_rows - {_SKEW_THRESHOLD_ROWS}, 0) + 1, n_rows)) AS number",
        )
        return numbered.selectExpr("words", "xxhash64(sender, number) AS copy")

    @cached_property
    def _by_text(self) -> SaltedJoin:
        return SaltedJoin(self.messages, ["text_id"], self.size)

    def attach(self, text_results: DataFrame, how: str = "inner") -> DataFrame:
        """Join per-text results to the messages on `text_id`."""
        return self._by_text.join(text_results.drop("words"), how)


def aggregate_by_text(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per text with `text_id`, `words`, `n_messages` and the aggregates over its messages.

    The result is partitioned by `text_id` alone, so scoring and ranking it need no further shuffle.
    """
    words = first("words").alias("words")
    n_messages = count("*").alias("n_messages")
    return messages.groupBy("text_id").agg(words, n_messages, *aggregates)
