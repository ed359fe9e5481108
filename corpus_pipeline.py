"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the folder containing the labels and benchmark
tables. Every stage except the last filters rows and leaves the columns unchanged.
All stages treat null text as empty, accept extra columns with any name, and return empty output for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from chatsieve.llm.decontamination import drop_contaminated
from chatsieve.llm.packing import pack_pieces, split_token_pieces
from chatsieve.llm.quality import QualityClassifier
from chatsieve.llm.queries import load_training_examples, read_table
from chatsieve.llm.simhash import drop_near_duplicates
from chatsieve.llm.toxicity import ToxicityClassifier
from chatsieve.sources.outputs import read_or_materialize
from chatsieve.sources.workspace import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Empty texts and duplicate rows are preserved."""
    return ToxicityClassifier(
        load_training_examples(spark, sf_dir, "toxic")
    ).keep_harmless(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Empty texts are scored normally and duplicate rows are preserved."""
    return QualityClassifier(
        load_training_examples(spark, sf_dir, "quality")
    ).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest ID. Texts without words form a single group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Clean texts with the same ID or a null ID are preserved."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each input text, with its token IDs, their checksum and its sequence position."""
    return pack_pieces(split_token_pieces(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet under the stage's name.

    `output_dir` defaults to a new folder under `spark.checkpoint.dir`. Rerunning with the same `output_dir` resumes
    after the last completed stage.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_or_materialize(
            spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
