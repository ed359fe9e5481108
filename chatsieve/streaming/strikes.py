"""Streaming alerts for accounts that repeatedly use words from `obvious_words`.

A strike is a message ID with an obvious word, timestamped at its earliest send time. Event time is split into
tumbling periods as long as the alert window. A period that reaches the strike limit triggers the alert by that
strike at the latest, so only an account's first `strike_limit` strikes per period are needed to detect it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lag,
    pmod,
    struct,
    when,
    xxhash64,
)

from chatsieve.functions.clock import HOUR_SECONDS, time_bucket, is_within_seconds
from chatsieve.jobs import job
from chatsieve.operators.ranking import top_k_rows_per_group
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source, drop_malformed_rows
from chatsieve.sources.schemas import MESSAGE_ID
from chatsieve.sources.versioned import Changes, VersionedTable, list_partitions
from chatsieve.sources.workspace import checkpoint, resolve_output_folder
from chatsieve.streaming.runtime import FILES_PER_BATCH, run_stream, build_update_writer

STRIKE_SCHEMA = "uin STRING, msgid STRING, sent_at TIMESTAMP"
FIRST_STRIKES_SCHEMA = f"{STRIKE_SCHEMA}, place INT, n_in_period BIGINT"
ALERT_SCHEMA = "uin STRING, alert_at TIMESTAMP, msgid STRING, n_strikes BIGINT"

_SORT_COLUMNS = ("sent_at", "msgid")


def _first_strikes_per_period(
    strikes_df: DataFrame, period: Column, limit: int
) -> DataFrame:
    """Return the first `limit` strikes per account and period, with their rank (`place`) and the group's count."""
    strikes_df = strikes_df.withColumn("period", period)
    group_keys = ["uin", "period"]
    counts_df = strikes_df.groupBy(*group_keys).agg(count("*").alias("n_in_period"))
    return (
        top_k_rows_per_group(strikes_df, limit, group_keys, _SORT_COLUMNS, "place")
        .join(counts_df, group_keys)
        .drop("period")
    )


def _detect_alerts(
    first_strikes_df: DataFrame, limit: int, window_seconds: int
) -> DataFrame:
    """Return the first strike at which each account reaches `limit` strikes within `window_seconds`."""
    window_start = lag("sent_at", limit - 1).over(
        Window.partitionBy("uin").orderBy(*_SORT_COLUMNS)
    )
    return (
        first_strikes_df.withColumn(
            "completes", is_within_seconds(window_seconds, window_start, "sent_at")
        )
        .groupBy("uin")
        .agg(
            F.min(when(col("completes"), struct(*_SORT_COLUMNS))).alias("alert"),
            F.sum(when(col("place") == 1, col("n_in_period"))).alias("n_strikes"),
        )
        .where("alert IS NOT NULL")
        .selectExpr("uin", "alert.sent_at AS alert_at", "alert.msgid", "n_strikes")
    )


@job("messages", "obvious_words")
def stream_account_strikes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strike_limit: int = 3,
    within_hours: int = 24,
    buckets: int = 8,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int = 0,
) -> DataFrame:
    """Alert when an account sends `strike_limit` messages with an obvious word within `within_hours` hours.

    The versioned table `alerts` under `output` has one row per account. Late data can move a strike to an
    earlier period, which can update or retract an alert. Streaming state tracks the periods of each message ID,
    so a batch rewrites only those periods in the `strikes` and `openings` tables. It then recomputes alerts for
    the affected accounts from `openings` alone, which holds the first strikes of each period.

    All three tables are hash-partitioned by account into `buckets` buckets, and a batch touches only the
    buckets of its accounts. Use more buckets for larger numbers of accounts.
    """
    folder = resolve_output_folder(spark, output)
    window_seconds = within_hours * HOUR_SECONDS
    inputs = Inputs(spark, source)
    strikes_table = VersionedTable(spark, f"{folder}/strikes", STRIKE_SCHEMA)
    first_strikes_table = VersionedTable(
        spark, f"{folder}/openings", FIRST_STRIKES_SCHEMA
    )
    alerts_table = VersionedTable(spark, f"{folder}/alerts", ALERT_SCHEMA)

    period = time_bucket("sent_at", window_seconds)
    min_sent_at = F.min("sent_at").alias("sent_at")
    messages_df = drop_malformed_rows(inputs.stream("messages", files_per_batch)).where(
        "sent_at IS NOT NULL"
    )
    matched_df = WordList(inputs.obvious_words).sightings(messages_df, "found")
    strike_updates_df = matched_df.groupBy(*MESSAGE_ID).agg(
        min_sent_at, collect_set(period).alias("periods")
    )
    bucket = pmod(xxhash64("uin"), buckets)

    def build_partition_key(period: Column) -> Column:
        return concat_ws("_", bucket, period)

    def update_alerts(batch_df: DataFrame) -> Changes:
        changed_df = checkpoint(batch_df)
        affected_partitions = list_partitions(
            changed_df.select("uin", explode("periods").alias("period")),
            build_partition_key(col("period")),
        )
        # Both table updates are idempotent, so replaying the batch after a restart is safe.
        merged_df = (
            strikes_table.read(affected_partitions)
            .union(changed_df.drop("periods"))
            .groupBy(*MESSAGE_ID)
            .agg(min_sent_at)
        )
        strikes_table.publish(
            strikes_table.write(
                merged_df, build_partition_key(period), replacing=affected_partitions
            )
        )
        first_strikes_df = _first_strikes_per_period(
            strikes_table.read(affected_partitions), period, strike_limit
        )
        first_strikes_table.publish(
            first_strikes_table.write(
                first_strikes_df,
                build_partition_key(period),
                replacing=affected_partitions,
            )
        )

        affected_buckets = {key.partition("_")[0] for key in affected_partitions}
        bucket_strikes_df = first_strikes_table.read(
            key
            for key in first_strikes_table.parts
            if key.partition("_")[0] in affected_buckets
        )
        accounts_df = SideTable.of(changed_df.select("uin").distinct()).for_join()
        updated_alerts_df = _detect_alerts(
            bucket_strikes_df.join(accounts_df, "uin", "semi"),
            strike_limit,
            window_seconds,
        )
        unchanged_alerts_df = alerts_table.read(affected_buckets).join(
            accounts_df, "uin", "anti"
        )
        return alerts_table.write(
            unchanged_alerts_df.union(updated_alerts_df),
            bucket,
            replacing=affected_buckets,
        )

    run_stream(
        spark,
        build_update_writer(alerts_table, strike_updates_df, update_alerts).outputMode(
            "update"
        ),
        folder,
        every_seconds,
    )
    return alerts_table.read()
