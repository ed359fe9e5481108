"""SparkSession configuration for the CLI. The jobs themselves run on any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints once no DataFrame references them, so long-running streams do not accumulate them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job compiles more query fragments than the default codegen cache holds, and the daily jobs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str) -> SparkSession.Builder:
    """Return a session builder with the project defaults.

    Master, memory, shuffle partitions and `spark.checkpoint.dir` are left to spark-submit and the cluster.
    """
    return SparkSession.builder.appName(f"chatsieve {name}").config(map=SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
