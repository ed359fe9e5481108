"""Sessionization of suspicious messages into bursts. No watermark is used, so late data is never dropped."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    lit,
    posexplode_outer,
    size,
    when,
)

from chatsieve.functions.clock import (
    time_bucket,
    add_seconds,
    utc_date,
    is_within_seconds,
)
from chatsieve.functions.text import tokens
from chatsieve.jobs import job
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source, drop_malformed_rows
from chatsieve.sources.schemas import MESSAGE_ID
from chatsieve.sources.versioned import Changes, VersionedTable, list_partitions
from chatsieve.sources.workspace import checkpoint, resolve_output_folder
from chatsieve.streaming.runtime import (
    FILES_PER_BATCH,
    deduplicate_stream,
    run_stream,
    build_update_writer,
)

BURST_SCHEMA = "uin STRING, burst_start TIMESTAMP, burst_end TIMESTAMP, n_events BIGINT, lexicon_words ARRAY<STRING>"


def _to_point_intervals(messages: DataFrame, lexicon: WordList) -> DataFrame:
    """Convert incoming messages that match the lexicon into deduplicated, zero-length intervals.

    Each message emits an event row, which is counted once, and a separate row for its words, since an edit may add more.
    """
    event_and_words = explode(array(lit(""), array_join("found", " "))).alias("words")
    matches = lexicon.sightings(messages.where("sent_at IS NOT NULL"), "found")
    return deduplicate_stream(
        matches.select(*MESSAGE_ID, "sent_at", event_and_words)
    ).select(
        "uin",
        col("sent_at").alias("burst_start"),
        col("sent_at").alias("burst_end"),
        (col("words") == "").cast("long").alias("n_events"),
        tokens().alias("lexicon_words"),
    )


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Merge the intervals into one per account and group key."""
    return (
        intervals.withColumn("span_group", group_key)
        .select("*", posexplode_outer("lexicon_words").alias("position", "word"))
        .groupBy("uin", "span_group")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum(when(col("position") > 0, 0).otherwise(col("n_events"))).alias(
                "n_events"
            ),
            collect_set("word").alias("lexicon_words"),
        )
        .drop("span_group")
    )


def _sessionize(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each account's intervals that overlap or are at most `gap_seconds` apart."""
    account_window = Window.partitionBy("uin").orderBy("burst_start", "burst_end")
    max_previous_end = F.max("burst_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_session_starts = intervals.withColumn(
        "opens", ~is_within_seconds(gap_seconds, max_previous_end, "burst_start")
    )
    return _merge_intervals(with_session_starts, count_if("opens").over(account_window))


def _date_range_partition(margin_seconds: int = 0) -> Column:
    """Build the table's partition key from an interval's first and last UTC dates, e.g. 2024-03-04_2024-03-05."""
    start = add_seconds("burst_start", -margin_seconds)
    end = add_seconds("burst_end", margin_seconds)
    return concat_ws("_", utc_date(start), utc_date(end))


def _date_ranges_overlap(left: str, right: str) -> bool:
    (left_start, left_end), (right_start, right_end) = left.split("_"), right.split("_")
    return left_start <= right_end and right_start <= left_end


@job("messages", "lexicon")
def stream_account_bursts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    gap_seconds: int = 600,
    min_events: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int = 0,
) -> DataFrame:
    """Detect bursts of suspicious messages from one account with no gap longer than `gap_seconds`.

    The versioned table `bursts` under `output` also retains sessions below `min_events`, since late data
    may extend or merge them. Each micro-batch rewrites only the affected partitions. Events are
    pre-aggregated into time buckets of `gap_seconds`, so even the busiest account contributes at most one
    row per bucket to its window partition.
    """
    folder = resolve_output_folder(spark, output)
    inputs = Inputs(spark, source)
    table = VersionedTable(spark, f"{folder}/bursts", BURST_SCHEMA)
    point_intervals = _to_point_intervals(
        drop_malformed_rows(inputs.stream("messages", files_per_batch)),
        WordList(inputs.lexicon),
    )

    def upsert_bursts(batch: DataFrame) -> Changes:
        intervals = checkpoint(
            _merge_intervals(batch, time_bucket("burst_start", gap_seconds))
        )
        padded_ranges = list_partitions(intervals, _date_range_partition(gap_seconds))
        affected_partitions = [
            name
            for name in table.parts
            if any(
                _date_ranges_overlap(name, date_range) for date_range in padded_ranges
            )
        ]
        return table.write(
            _sessionize(table.read(affected_partitions).union(intervals), gap_seconds),
            _date_range_partition(),
            replacing=affected_partitions,
        )

    run_stream(
        spark,
        build_update_writer(table, point_intervals, upsert_bursts),
        folder,
        every_seconds,
    )
    bursts = table.read().where(col("n_events") >= min_events)
    return bursts.withColumn("n_words", size("lexicon_words")).drop("lexicon_words")
