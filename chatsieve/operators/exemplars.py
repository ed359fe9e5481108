"""Transformations that prepare exemplars (labelled example texts) for the matchers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, monotonically_increasing_id

from chatsieve.functions.text import distinct_tokens
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_list import WordList
from chatsieve.sources.schemas import MESSAGE_KEY


def with_online_flag(df: DataFrame, online_types: DataFrame) -> DataFrame:
    """Add a boolean `online` column indicating whether the row's label is in `online_types`."""
    return WordList(online_types, "label").mark(df, "online", "label")


def deduplicate_exemplars(exemplars: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate on `label` and `words`, recording each group's row count in `exemplar_rows`."""
    return exemplars.groupBy("label", "words").agg(
        count("*").alias("exemplar_rows"), *aggregates
    )


def assign_exemplar_ids(
    exemplars: DataFrame, enrich: Callable[[DataFrame], DataFrame] = lambda df: df
) -> SideTable:
    """Materialize distinct exemplars with their `tokens` and an `exemplar_id` ordered by label, then by words.

    Score ties are broken in that order, so pairs can be sorted by id instead of by text.
    `enrich` is applied after sorting, because a sort evaluates its input twice.
    """
    with_ids = exemplars.orderBy("label", "words").withColumn(
        "exemplar_id", monotonically_increasing_id()
    )
    enriched = enrich(with_ids).withColumn("tokens", distinct_tokens())
    return SideTable.of(enriched.withColumnRenamed("words", "exemplar_words"))


def union_messages_and_exemplars(
    messages: DataFrame, exemplars: DataFrame, *exemplar_columns: str
) -> DataFrame:
    """Union both tables under one schema, tagged by `source`. An exemplar's label is used as its `uin`."""
    aligned = exemplars.selectExpr(
        "'exemplar' AS source",
        "label AS uin",
        "'' AS msgid",
        "words",
        *exemplar_columns
    )
    return messages.selectExpr("'message' AS source", *MESSAGE_KEY).unionByName(
        aligned, allowMissingColumns=True
    )
