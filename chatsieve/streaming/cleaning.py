"""Streaming job that cleans raw chat lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from chatsieve.functions.cleaning import cleaned
from chatsieve.jobs import job
from chatsieve.operators.chat import parse_lines
from chatsieve.session import settings
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.line_ids import FIXED_SPLIT_SETTINGS
from chatsieve.sources.workspace import resolve_output_folder
from chatsieve.streaming.runtime import FILES_PER_BATCH, run_stream


@job("chat_lines")
def stream_clean_messages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int = 0,
) -> DataFrame:
    """Apply the `clean_messages` logic to a stream of chat lines, writing each line exactly once.

    Lines are appended to the Parquet table `lines` under `output`. Valid lines go to the `outcome=cleaned`
    partition; rejected lines go to `outcome=quarantine`, unchanged and with their field count. A single sink
    commits both partitions in one pass.
    """
    folder = resolve_output_folder(spark, output)
    lines = (
        parse_lines(Inputs(spark, source).stream("chat_lines", files_per_batch))
        .withColumn("cleaned", cleaned("text"))
        .withColumn("line", when(~col("accepted"), col("line")))
        .withColumn("outcome", when(col("accepted"), "cleaned").otherwise("quarantine"))
        .drop("text", "accepted")
    )
    writer = (
        lines.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{folder}/lines")
    )
    with settings(spark, FIXED_SPLIT_SETTINGS):
        run_stream(spark, writer, folder, every_seconds)
    stored = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
    return stored.where("outcome = 'cleaned'").drop("line", "n_fields", "outcome")
