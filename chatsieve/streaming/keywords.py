"""Incrementally updated keyword statistics. Each micro-batch rewrites only the affected daily partitions."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    isnull,
    lit,
)

from chatsieve.functions.clock import utc_date, utc_hour
from chatsieve.functions.text import digest, explode_words, is_row_sentinel
from chatsieve.jobs import job
from chatsieve.operators.frequencies import (
    build_exemplar_vocabulary,
    compute_label_frequencies,
    with_importance,
)
from chatsieve.operators.obvious_words import ObviousWords
from chatsieve.sources.inputs import Inputs, Source, drop_malformed_rows
from chatsieve.sources.outputs import read_or_materialize
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.versioned import Changes, VersionedTable, list_partitions
from chatsieve.sources.workspace import checkpoint, resolve_output_folder
from chatsieve.streaming.runtime import (
    FILES_PER_BATCH,
    deduplicate_stream,
    run_stream,
    build_update_writer,
)

DAILY_WEIGHTS_SCHEMA = "log_day DATE, label STRING, word STRING, exemplar_tf BIGINT, corpus_tf BIGINT, weight DOUBLE, n_rows BIGINT"
HOURLY_HITS_SCHEMA = (
    "hour_start TIMESTAMP, label STRING, n_messages BIGINT, n_accounts BIGINT"
)


@job("messages", "exemplars")
def stream_keyword_importance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int = 0,
) -> DataFrame:
    """Incrementally update each day's `keyword_importance` as messages arrive, including arbitrarily late data.

    The versioned table `weights` under `output` also stores the running counts, so the stream needs no
    other state. The exemplars are snapshotted alongside it on the first run, because only their words are counted.
    """
    folder = resolve_output_folder(spark, output)
    inputs = Inputs(spark, source)
    exemplars = read_or_materialize(
        spark, f"{folder}/exemplars", lambda: inputs.exemplars
    )
    vocabulary = build_exemplar_vocabulary(exemplars)
    table = VersionedTable(spark, f"{folder}/weights", DAILY_WEIGHTS_SCHEMA)

    def upsert_weights(batch: DataFrame) -> Changes:
        words = vocabulary.find(batch, "found").select(
            "log_day", explode_words("found", and_row_mark=True)
        )
        batch_counts = checkpoint(
            words.groupBy("log_day", "word").agg(count("*").alias("added_tf"))
        )
        rows_per_day = dict(
            batch_counts.where(is_row_sentinel()).drop("word").collect()
        )
        if not rows_per_day:
            return {}
        exploded_day_counts = explode(
            create_map(*map(lit, chain(*rows_per_day.items())))
        ).alias("log_day", "added_rows")
        existing_weights = table.read(map(str, rows_per_day))
        updated_counts = (
            compute_label_frequencies(exemplars)
            .select("*", exploded_day_counts)
            .join(batch_counts, ["log_day", "word"], "left")
            .join(
                existing_weights.drop("exemplar_tf"),
                ["log_day", "label", "word"],
                "left",
            )
            .fillna(0, ["added_tf", "corpus_tf", "n_rows"])
            .withColumns(
                {
                    "corpus_tf": expr("corpus_tf + added_tf"),
                    "n_rows": expr("n_rows + added_rows"),
                }
            )
        )
        return table.write(
            with_importance(updated_counts, col("n_rows")).select(
                *existing_weights.columns
            ),
            col("log_day"),
        )

    messages = drop_malformed_rows(inputs.stream("messages", files_per_batch)).select(
        "log_day", "words"
    )
    run_stream(
        spark,
        build_update_writer(table, messages, upsert_weights),
        folder,
        every_seconds,
    )
    return table.read().drop("n_rows")


@job("messages", "obvious_words")
def stream_keyword_hits_hourly(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int = 0,
) -> DataFrame:
    """Count the distinct messages and accounts that use obvious words, per abuse type and UTC hour of `sent_at`.

    Each hit emits one marker row for its message and one for its account in that hour. Deduplicating the markers
    makes the distinct counts additive, so late data can still update them in the versioned table `hours`.
    """
    folder = resolve_output_folder(spark, output)
    inputs = Inputs(spark, source)
    table = VersionedTable(spark, f"{folder}/hours", HOURLY_HITS_SCHEMA)
    timestamped_messages = drop_malformed_rows(
        inputs.stream("messages", files_per_batch)
    ).where("sent_at IS NOT NULL")
    hits = ObviousWords(inputs.obvious_words).hits(timestamped_messages)
    # A null `message` identifies the account marker.
    message_or_null = explode(array(digest(*MESSAGE_KEY), lit(None))).alias("message")
    markers = deduplicate_stream(
        hits.select(
            utc_hour("sent_at").alias("hour_start"), "label", "uin", message_or_null
        )
    )

    def upsert_hourly_counts(batch: DataFrame) -> Changes:
        group_cols = ("hour_start", "label")
        day = utc_date("hour_start")
        count_exprs = count("message").alias("n_messages"), count_if(
            isnull("message")
        ).alias("n_accounts")
        batch_counts = checkpoint(batch.groupBy(*group_cols).agg(*count_exprs))
        sum_exprs = F.sum("n_messages").alias("n_messages"), F.sum("n_accounts").alias(
            "n_accounts"
        )
        return table.write(
            table.read(list_partitions(batch_counts, day))
            .union(batch_counts)
            .groupBy(*group_cols)
            .agg(*sum_exprs),
            day,
        )

    run_stream(
        spark,
        build_update_writer(table, markers, upsert_hourly_counts),
        folder,
        every_seconds,
    )
    return table.read()
