"""Exact word counts for the corpus."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    sort_array,
    unix_date,
    zeroifnull,
)

from chatsieve.functions.text import (
    distinct_tokens,
    explode_words,
    is_row_sentinel,
    tokens,
)
from chatsieve.jobs import job
from chatsieve.operators.concurrency import parallel_map
from chatsieve.operators.corpus import first_day
from chatsieve.operators.frequencies import compute_corpus_frequencies
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_table
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.versioned import VersionedTable
from chatsieve.sources.workspace import (
    checkpoint,
    resolve_new_output_folder,
    resolve_output_folder,
)

WORD_COUNTS_SCHEMA = (
    "word STRING, corpus_tf BIGINT, n_days INT, first_day DATE, last_day DATE"
)


@job("messages", "lexicon")
def token_frequency(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each word's term frequency and row count, which determine weights, frequency caps and skew."""
    folder = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    # Tokens are sorted within each row, so a token that differs from the previous one is a first occurrence.
    is_first_occurrence = ~col("word").eqNullSafe(get("tokens", col("position") - 1))
    counts = (
        inputs.messages.select(sort_array(tokens()).alias("tokens"))
        .select("tokens", posexplode_outer("tokens").alias("position", "word"))
        .where("word IS NOT NULL")
        .groupBy("word")
        .agg(
            count("*").alias("corpus_tf"), count_if(is_first_occurrence).alias("n_rows")
        )
    )
    return write_table(WordList(inputs.lexicon).mark(counts, "in_lexicon"), folder)


@job("messages")
def incremental_word_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    days_at_once: int = 4
) -> DataFrame:
    """Incrementally update a versioned word count table by merging in each unprocessed day.

    A day's counts and its progress marker are committed atomically, so no day is lost or double-counted
    after a restart. Only supply complete days: late-arriving rows for an already merged day are skipped.
    """
    inputs = Inputs(spark, source)
    table = VersionedTable(
        spark, resolve_output_folder(spark, output), WORD_COUNTS_SCHEMA
    )
    merged_days = table.progress.get("days", [])
    aggregates = (
        F.sum("corpus_tf").alias("corpus_tf"),
        F.sum("n_days").cast("int").alias("n_days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )

    def count_words_for_day(day: date) -> DataFrame:
        day_columns = {"n_days": lit(1), "first_day": lit(day), "last_day": lit(day)}
        return checkpoint(
            compute_corpus_frequencies(inputs.messages_on(day))
        ).withColumns(day_columns)

    pending_days = inputs.days(excluding=merged_days)
    for day, counts in zip(
        pending_days,
        parallel_map(spark, count_words_for_day, pending_days, days_at_once),
        strict=True,
    ):
        merged_days = [*merged_days, str(day)]
        table.publish(
            table.write(
                table.read().unionByName(counts).groupBy("word").agg(*aggregates)
            ),
            days=merged_days,
        )
    return table.read()


@job("messages", "lexicon")
def rising_words(
    spark: SparkSession,
    source: Source,
    *,
    min_messages: int = 5,
    min_ratio: float = 3.0
) -> DataFrame:
    """Detect words whose share of new messages spikes day over day, an early sign of a campaign.

    `ratio` compares the two days' shares, using add-one smoothing so that it is also defined for new words.
    """
    inputs = Inputs(spark, source)
    previous_day_window = (
        Window.partitionBy("word").orderBy(unix_date("log_day")).rangeBetween(-1, -1)
    )
    counts = checkpoint(
        inputs.messages.groupBy(*MESSAGE_KEY)
        .agg(first_day())
        .select(
            col("first_day").alias("log_day"),
            explode_words(distinct_tokens(), and_row_mark=True),
        )
        .groupBy("log_day", "word")
        .agg(count("*").alias("n_today"))
        .withColumn("n_before", zeroifnull(F.max("n_today").over(previous_day_window)))
        .where(col("n_today") >= min_messages)
    )
    totals = counts.where(is_row_sentinel()).where("n_before > 0")
    daily_totals = SideTable.of(
        totals.selectExpr("log_day", "n_today AS all_today", "n_before AS all_before")
    )
    ratio_expr = "((n_today + 1D) * (all_before + 1D)) / ((n_before + 1D) * (all_today + 1D)) AS ratio"
    trending_words = (
        daily_totals.join_onto(counts.where(~is_row_sentinel()), "log_day")
        .selectExpr("log_day", "word", "n_today", "n_before", ratio_expr)
        .where(col("ratio") >= min_ratio)
    )
    return WordList(inputs.lexicon).mark(trending_words, "in_lexicon")
