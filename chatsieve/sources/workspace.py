"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from chatsieve.session import settings
from chatsieve.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may leave it unset; they get a temporary one."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="chatsieve-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary folder under the shared folder. It is deleted on exit, so nothing may read from it later."""
    return files.temporary_folder(spark, shared_folder(spark))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files as soon as a query ends instead of waiting for garbage collection.

    The setting is session-wide, so enter this context before starting threads that also enter it.
    """
    return settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to reliable storage and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and return it with the named SQL aggregates, computed in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        )
    )
    return checkpointed, observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, metrics = checkpoint_with_metrics(df, n_rows="count(*)")
    return checkpointed, metrics["n_rows"]


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder: `output` if given, otherwise a unique path under the shared folder."""
    return (
        str(output).rstrip("/")
        if output
        else f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def resolve_new_output_folder(spark: SparkSession, output: str | None) -> str:
    """Like `resolve_output_folder`, but fail fast if the folder exists. Used by jobs that do not resume."""
    folder = resolve_output_folder(spark, output)
    if files.exists(spark, folder):
        raise FileExistsError(f"output folder {folder} already exists")
    return folder
