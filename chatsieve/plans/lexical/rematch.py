"""Incremental matching of historical messages against newly added exemplars."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
    xxhash64,
)

from chatsieve.jobs import job
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.lexical import (
    BEST_MATCH_COLUMNS,
    LexicalIndex,
    LexicalMatchContext,
    overlap_sort_key,
)
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.versioned import VersionedTable
from chatsieve.sources.workspace import resolve_output_folder

# `rematched_on` is the date of the exemplar batch that upserted the row; the `old_` columns hold the previous match.
BEST_MATCH_SCHEMA = (
    "uin STRING, msgid STRING, words STRING, label STRING, exemplar_words STRING, n_shared INT, sim DOUBLE, "
    "old_label STRING, old_sim DOUBLE, rematched_on DATE"
)


def merge_best_matches(
    stored: DataFrame, new_matches: DataFrame, added_on: Column
) -> DataFrame:
    """Upsert matches. Only a strictly better match replaces a stored one, so the merge is idempotent."""
    is_better = isnotnull("new.sim") & (
        isnull("old.sim") | (overlap_sort_key("new.") < overlap_sort_key("old."))
    )
    updates = {name: col(f"new.{name}") for name in BEST_MATCH_COLUMNS}
    updates |= {
        "old_label": col("old.label"),
        "old_sim": col("old.sim"),
        "rematched_on": added_on,
    }
    columns = [
        when(is_better, value).otherwise(col(f"old.{name}")).alias(name)
        for name, value in updates.items()
    ]
    return (
        stored.alias("old")
        .join(new_matches.alias("new"), list(MESSAGE_KEY), "full")
        .select(*MESSAGE_KEY, *columns)
    )


def _fingerprint(rows: DataFrame) -> list[int]:
    """Return an order-independent fingerprint (row count and XOR of row hashes) for a set of distinct rows."""
    return list(rows.select(count("*"), bit_xor(xxhash64("*"))).first())


@job("messages", "exemplars", "lexicon", "online_types")
def rematch_new_exemplars(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update a versioned table of best matches with the latest exemplar batch, and return the rows it upserted.

    The batch consists of exemplars whose rows all have the latest `added_on`. The table is first rebuilt from
    the earlier exemplars, unless its messages, exemplars and weights are unchanged. Rescoring only the stored
    matches is not enough: new exemplars change the word weights, which can reorder the earlier exemplars.
    """
    inputs = Inputs(spark, source)
    table = VersionedTable(
        spark, resolve_output_folder(spark, output), BEST_MATCH_SCHEMA
    )
    (batch_date,) = inputs.exemplars.select(F.max("added_on")).first()
    added_on = lit(batch_date).cast("date")
    is_new = count_if(col("added_on") == added_on) == count("*")
    context = LexicalMatchContext(inputs, per_exemplar=[is_new.alias("is_new")])

    def find_best_matches(exemplar_filter: str) -> DataFrame:
        index = LexicalIndex(
            context.index.exemplars.where(exemplar_filter), context.weights
        )
        return context.corpus.attach(index.best(context.texts)).select(
            *MESSAGE_KEY, *BEST_MATCH_COLUMNS
        )

    exemplars = context.index.exemplars.rows.select(
        "label", "exemplar_words", sort_array("index_words"), "is_new"
    )
    input_dfs = (
        context.corpus.messages.select(*MESSAGE_KEY),
        exemplars,
        context.weights.rows.select("word", "unit_weight"),
    )
    input_fingerprint = [
        str(batch_date),
        *run_concurrently(spark, *(partial(_fingerprint, df) for df in input_dfs)),
    ]
    if table.progress.get("basis") != input_fingerprint:
        table.publish(
            table.write(find_best_matches("NOT is_new")), basis=input_fingerprint
        )
    table.publish(
        table.write(
            merge_best_matches(table.read(), find_best_matches("is_new"), added_on)
        )
    )
    return (
        table.read()
        .where(col("rematched_on") == added_on)
        .drop("n_shared", "rematched_on")
    )
