"""Approximate word statistics that trade a bounded error for a much smaller shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    xxhash64,
)

from chatsieve.functions.text import (
    ROW_SENTINEL,
    explode_words,
    is_row_sentinel,
    tokens,
)
from chatsieve.jobs import job
from chatsieve.session import settings
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.workspace import checkpoint

# By default a task falls back to sort-based aggregation after 128 sketches, which takes four times as long.
_SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "250000"
}


@job("messages")
def approx_word_reach(
    spark: SparkSession, source: Source, *, sketch_bits: int = 12
) -> DataFrame:
    """Estimate distinct accounts per word, to distinguish widespread words from those repeated by a few accounts.

    HyperLogLog sketches take only a few bytes for rare words. With 12 bits they grow to at most 4 KB, with a
    standard error of 1.6%, so a common word shuffles one sketch per task instead of one row per account.
    """
    occurrences = Inputs(spark, source).messages.select(
        xxhash64("uin").alias("account"), explode_words(tokens())
    )
    n_occurrences = count("*")
    approx_accounts = hll_sketch_estimate(hll_sketch_agg("account", sketch_bits))
    word_reach = occurrences.groupBy("word").agg(
        n_occurrences.alias("corpus_tf"),
        least(n_occurrences, approx_accounts).alias("approx_accounts"),
    )
    with settings(spark, _SKETCH_AGGREGATION_SETTINGS):
        return checkpoint(word_reach)


@job("messages")
def approx_frequent_words(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Find words too frequent to index (at least `1 / one_in` of all tokens) without counting the whole vocabulary.

    Uses single-pass lossy counting. Each batch emits only the words that reach half the threshold within that
    batch, so a word is undercounted by less than `total_tokens / (2 * one_in)`. Every word that reaches the
    threshold is therefore returned, and none below half of it.
    """
    inverse_error_rate = 2 * one_in

    def count_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_tokens = pc.split_pattern(batch["words"], " ").flatten()
            batch_tokens = raw_tokens.filter(pc.not_equal(raw_tokens, ""))
            words, counts = batch_tokens.value_counts().flatten()
            is_frequent = pc.greater_equal(
                pc.multiply(counts, inverse_error_rate), len(batch_tokens)
            )
            yield pa.record_batch({"word": words, "count": counts}).filter(is_frequent)
            yield pa.record_batch(
                {
                    "word": pa.array([ROW_SENTINEL], words.type),
                    "count": [len(batch_tokens)],
                }
            )

    batch_counts = (
        Inputs(spark, source)
        .messages.select("words")
        .mapInArrow(count_frequent_words, "word STRING, count BIGINT")
    )
    merged_counts = checkpoint(
        batch_counts.groupBy("word").agg(F.sum("count").alias("approx_tf"))
    )
    total_tokens = merged_counts.where(is_row_sentinel()).select("approx_tf").scalar()
    word_counts = merged_counts.where(~is_row_sentinel()).withColumn(
        "total_tokens", total_tokens
    )
    return word_counts.where(
        col("approx_tf") * inverse_error_rate >= col("total_tokens")
    )
