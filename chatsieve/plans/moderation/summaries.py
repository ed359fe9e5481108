"""Aggregations of flagged messages by day, sender and advertised contact number."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    first,
    lit,
    regexp_extract_all,
    size,
    struct,
)

from chatsieve.functions.scores import LEXICAL_THRESHOLD
from chatsieve.jobs import job
from chatsieve.operators.corpus import first_day, aggregate_by_message, n_accounts
from chatsieve.operators.lexical import LexicalMatchContext
from chatsieve.sources.inputs import Inputs, Source


def _get_flagged_messages(inputs: Inputs, threshold: float) -> DataFrame:
    context = LexicalMatchContext(inputs, per_message=[first_day()])
    return context.corpus.attach(context.index.flagged(context.texts, threshold))


def _most_flagged_label() -> Column:
    """Return an aggregate that selects the label with the highest `n_flagged`, breaking ties by ascending label."""
    return F.min(struct(-col("n_flagged"), "label"))["label"].alias("main_label")


def _flagged_share() -> Column:
    return (col("n_flagged") / col("n_messages")).alias("flagged_share")


@job("messages", "exemplars", "lexicon", "online_types")
def daily_label_summary(
    spark: SparkSession, source: Source, *, threshold: float = LEXICAL_THRESHOLD
) -> DataFrame:
    """Count flagged messages and accounts by abuse type and first delivery date.

    The denominator of `flagged_share` is all messages first delivered that day, suspicious or not.
    """
    inputs = Inputs(spark, source)
    totals = (
        aggregate_by_message(inputs.messages, first_day())
        .groupBy("first_day")
        .agg(count("*").alias("n_messages"))
    )
    return (
        _get_flagged_messages(inputs, threshold)
        .groupBy("first_day", "label")
        .agg(count("*").alias("n_flagged"), n_accounts(), avg("sim").alias("mean_sim"))
        .join(totals, "first_day")
        .select(
            col("first_day").alias("log_day"),
            "label",
            "n_flagged",
            "n_accounts",
            "mean_sim",
            _flagged_share(),
        )
    )


@job("messages", "exemplars", "lexicon", "online_types")
def account_risk_summary(
    spark: SparkSession, source: Source, *, threshold: float = LEXICAL_THRESHOLD
) -> DataFrame:
    """Aggregate flagged messages by sender to identify accounts that need action.

    The denominator of `flagged_share` is all of the account's messages, which distinguishes spammers from
    high-volume relays.
    """
    inputs = Inputs(spark, source)
    totals = (
        aggregate_by_message(inputs.messages)
        .groupBy("uin")
        .agg(count("*").alias("n_messages"))
    )
    min_day = F.min("first_day").alias("first_day")
    return (
        _get_flagged_messages(inputs, threshold)
        .groupBy("uin", "label")
        .agg(count("*").alias("n_flagged"), F.max("sim").alias("max_sim"), min_day)
        .groupBy("uin")
        .agg(
            F.sum("n_flagged").alias("n_flagged"),
            _most_flagged_label(),
            F.max("max_sim").alias("max_sim"),
            min_day,
        )
        .join(totals, "uin")
        .select(
            "uin",
            "n_messages",
            "n_flagged",
            _flagged_share(),
            "main_label",
            "max_sim",
            "first_day",
        )
    )


@job("messages", "exemplars", "lexicon", "online_types")
def advertised_numbers(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = LEXICAL_THRESHOLD,
    min_digits: int = 5,
    min_flagged: int = 2,
) -> DataFrame:
    """Extract contact numbers from flagged messages to build a blocklist that is robust to rewording.

    A number is a token of at least `min_digits` digits. `n_messages`, `n_accounts` and `first_day` cover all
    messages containing it, so blocking it would catch `n_messages - n_flagged` additional messages.
    """
    inputs = Inputs(spark, source)
    numbers = array_distinct(
        regexp_extract_all("words", lit(f"(?<![^ ])[0-9]{{{min_digits},}}+(?![^ ])"), 0)
    )
    totals = (
        aggregate_by_message(
            inputs.messages.where(size(numbers) > 0),
            first_day(),
            first(numbers).alias("numbers"),
        )
        .withColumn("number", explode("numbers"))
        .groupBy("number")
        .agg(
            count("*").alias("n_messages"),
            n_accounts(),
            F.min("first_day").alias("first_day"),
        )
    )
    return (
        _get_flagged_messages(inputs, threshold)
        .withColumn("number", explode(numbers))
        .groupBy("number", "label")
        .agg(count("*").alias("n_flagged"))
        .groupBy("number")
        .agg(_most_flagged_label(), F.sum("n_flagged").alias("n_flagged"))
        .where(col("n_flagged") >= min_flagged)
        .join(totals, "number")
    )
