"""Labelled training examples for the classifiers, and the holdout split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    min_by,
    xxhash64,
)

MAX_EXAMPLES = 20_000


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set. Null ids have no label and are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return `text` and a boolean `label` for up to `max_examples` labelled, non-holdout ids, sampled by hash.

    Null labels and ids with conflicting labels are dropped. Null texts are also dropped, since the text that was
    labelled is missing. Texts are deduplicated by id, keeping the one with the smallest hash.
    """
    train_labels = labels.where(
        isnotnull("doc_id") & isnotnull(label_col) & ~held_out()
    )
    positive_rates = train_labels.groupBy("doc_id").agg(
        avg((col(label_col).cast("int") == 1).cast("int")).alias("share")
    )
    consistent_labels = positive_rates.where("share IN (0, 1)").select(
        "doc_id", (col("share") == 1).alias("label")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        docs.select("doc_id", "text")
        .where(isnotnull("text"))
        .join(broadcast(sampled_labels), "doc_id")
    )
    deduplicated = examples.groupBy("doc_id", "label").agg(
        min_by("text", xxhash64("text")).alias("text")
    )
    return deduplicated.select("text", "label")
