"""Shared streaming utilities: triggers, deduplication and exactly-once micro-batch writes."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import DataStreamWriter

from chatsieve.functions.text import digest
from chatsieve.session import settings
from chatsieve.sources import files
from chatsieve.sources.outputs import read_or_materialize
from chatsieve.sources.schemas import empty_dataframe, schema_of
from chatsieve.sources.versioned import Changes, VersionedTable

FILES_PER_BATCH = 1_000

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

# Duplicates can arrive arbitrarily late, so state is never evicted. RocksDB keeps it on disk instead of the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream. The state store keeps only a 16-byte digest per distinct row."""

    # Streaming deduplication has no map-side combine, so a heavily duplicated row would skew a single task.
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    digest_columns = [
        unix_micros(name) if dtype == "timestamp" else name
        for name, dtype in stream_df.dtypes
    ]
    locally_deduped_df = stream_df.mapInArrow(
        deduplicate_arrow_batches, schema_of(stream_df)
    )
    return (
        locally_deduped_df.withColumn("row_id", digest(*digest_columns))
        .dropDuplicates(["row_id"])
        .drop("row_id")
    )


def run_streams(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter], every_seconds: int
) -> None:
    """Run chained queries, keyed by folder, where each reads the previous one's output. See `run_stream`."""
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    missing_settings = {
        key: value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    queries = []
    try:
        for folder, writer in writers.items():
            with settings(spark, missing_settings):
                queries.append(
                    writer.trigger(**trigger)
                    .option("checkpointLocation", f"{folder}/checkpoint")
                    .start()
                )
            if not every_seconds:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every_seconds: int
) -> None:
    """Process all available data and return, or poll for new files until stopped if `every_seconds` is set."""
    run_streams(spark, {folder: writer}, every_seconds)


def _for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that restores the session's adaptive query execution (AQE) setting.

    Structured Streaming disables AQE to preserve state partitioning. The callback runs ordinary batch
    queries, which need AQE to coalesce small partitions and split skewed ones.
    """
    aqe_settings = {
        _ADAPTIVE_SETTING: stream_df.sparkSession.conf.get(_ADAPTIVE_SETTING)
    }

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with settings(batch_df.sparkSession, aqe_settings):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_with_aqe)


def _drain_batch(batch_df: DataFrame) -> None:
    """Consume an already written batch, because Spark only commits streaming state as the rows are read."""
    batch_df.write.format("noop").mode("append").save()


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all rows written so far by `build_append_writer`."""
    if not files.exists(spark, folder):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(folder).drop("batch")


def stream_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows written by `build_append_writer` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{folder}/batch=*")
    )


def build_append_writer(
    folder: str, stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Build a writer that appends each transformed micro-batch to a Parquet table partitioned by batch ID.

    Spark may replay the last batch after a restart. Skipping existing partitions makes the write idempotent.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_folder = f"{folder}/batch={batch_id}"
        if files.exists(batch_df.sparkSession, batch_folder):
            _drain_batch(batch_df)
        else:
            read_or_materialize(
                batch_df.sparkSession, batch_folder, lambda: transform(batch_df)
            )

    return _for_each_batch(stream_df, append_batch)


def build_update_writer(
    table: VersionedTable,
    stream_df: DataFrame,
    write_changes: Callable[[DataFrame], Changes],
) -> DataStreamWriter:
    """Build a writer that calls `write_changes` on each micro-batch and commits the changes to `table`.

    The batch ID is committed with the data, so a replayed batch that was already applied is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.progress.get("batch", -1):
            _drain_batch(batch_df)
        else:
            table.publish(write_changes(batch_df), batch=batch_id)

    return _for_each_batch(stream_df, commit_batch)
