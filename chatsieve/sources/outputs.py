"""Write-once outputs. Writers never modify an existing folder, and each returns the stored data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    concat_ws,
    contains,
    format_string,
    lit,
    split,
)

from chatsieve.sources import files

# Spark's readers skip folders whose name starts with an underscore.
MULTILINE_ROWS_FOLDER = "_line_breaks"


def write_table(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_partitioned_table(
    df: DataFrame, folder: str, partition_col: str
) -> DataFrame:
    """Write a Parquet table partitioned by `partition_col`.

    Each task writes its own files, so a large partition is not bottlenecked on a single task.
    """
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def read_or_materialize(
    spark: SparkSession, folder: str, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table in `folder`, computing and writing it first if it does not exist.

    The table is staged and renamed only when complete, so the folder's existence marks the step as done.
    """
    if files.exists(spark, folder):
        return spark.read.parquet(folder)
    df = compute_fn()
    staging_path = files.make_staging_path(folder)
    df.write.parquet(staging_path)
    files.finish_draft(spark, staging_path, folder)
    return spark.read.schema(df.schema).parquet(folder)


def write_tsv(
    df: DataFrame, folder: str, formats: dict[str, str] | None = None
) -> DataFrame:
    """Write tab-free, non-null values as unquoted tab-separated text.

    `formats` maps column names to printf patterns. A row with an embedded line break would be read back
    as two rows, so such rows are written separately, as Parquet, under `MULTILINE_ROWS_FOLDER`.
    """
    formats = formats or {}
    fields = [
        format_string(formats[name], name) if name in formats else name
        for name in df.columns
    ]
    lines = df.select(concat_ws("\t", *fields).alias("value"))
    is_multiline = contains("value", lit("\n")) | contains("value", lit("\r"))

    observation = Observation()
    lines.observe(observation, bool_or(is_multiline).alias("any_broken")).where(
        ~is_multiline
    ).write.mode("errorifexists").text(folder)
    stored = df.sparkSession.read.text(folder)
    if observation.get["any_broken"]:
        stored = stored.union(
            write_table(
                lines.where(is_multiline), f"{folder}/{MULTILINE_ROWS_FOLDER}/lines"
            )
        )

    cast_exprs = [
        f"CAST(fields[{position}] AS {dtype}) AS {name}"
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    return stored.select(split("value", "\t").alias("fields")).selectExpr(*cast_exprs)
