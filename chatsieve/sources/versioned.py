"""Versioned Parquet tables for incremental, resumable jobs.

Plain Parquet cannot atomically replace files and record a job's progress, which is required to resume
after an interruption. Each change is therefore written to a new folder under `data/`, and a numbered
manifest under `versions/` then lists the folders that make up the table, along with the progress. Readers
see the previous version until that manifest is committed. Nothing is overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from chatsieve.sources import files
from chatsieve.sources.schemas import empty_dataframe

# Maps each changed partition to its new folder, or to None if the partition is dropped.
Changes = dict[str, str | None]

_DEFAULT_PARTITION = "all"


class VersionedTable:
    """A single-writer table made up of named partitions, such as days.

    `schema` is needed only until the first version is published.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark, self.path = spark, path
        if manifest_files := files.list_names(spark, f"{path}/versions"):
            self._version = json.loads(
                files.read_bytes(spark, f"{path}/versions/{manifest_files[-1]}")
            )
        elif schema:
            self._version = {"number": 0, "schema": schema, "parts": {}, "progress": {}}
        else:
            raise FileNotFoundError(f"{path} holds no published table")

    @property
    def published(self) -> bool:
        return self._version["number"] > 0

    @property
    def parts(self) -> list[str]:
        return sorted(self._version["parts"])

    @property
    def progress(self) -> dict:
        """The progress metadata committed with the current version."""
        return self._version["progress"]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version of the given partitions (all by default), skipping any that do not exist."""
        folders = self._version["parts"]
        paths = [
            f"{self.path}/{folders[name]}"
            for name in (folders if partitions is None else partitions)
            if name in folders
        ]
        if not paths:
            return empty_dataframe(self.spark, self._version["schema"])
        return self.spark.read.schema(self._version["schema"]).parquet(*paths)

    def write(
        self,
        df: DataFrame,
        partition: Column | str = _DEFAULT_PARTITION,
        replacing: Iterable[str] = (),
    ) -> Changes:
        """Stage rows as one named partition or partitioned by an expression, without exposing them to readers.

        Once published, they replace the partitions with the same names and those listed in `replacing`.
        Partition names must be path-safe values, such as dates or numbers.
        """
        folder = f"data/{uuid.uuid4().hex}"
        if isinstance(partition, str):
            df.write.parquet(f"{self.path}/{folder}/part={partition}")
        else:
            df.withColumn("part", partition).write.partitionBy("part").parquet(
                f"{self.path}/{folder}"
            )
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return dict.fromkeys(replacing) | {
            name.removeprefix("part="): f"{folder}/{name}" for name in names
        }

    def publish(self, changes: Changes, **progress) -> None:
        """Atomically commit the changes and the job's progress as a new version."""
        manifest = self._version | {
            "number": self._version["number"] + 1,
            "parts": {
                partition: folder
                for partition, folder in (self._version["parts"] | changes).items()
                if folder
            },
            "progress": self.progress | progress,
        }
        files.write_text_file(
            self.spark,
            f"{self.path}/versions/{manifest['number']:010}.json",
            json.dumps(manifest),
        )
        self._version = manifest

    def superseded(self) -> list[str]:
        """List the data folders that the current version does not reference, for a retention job to expire."""
        referenced = {
            folder.split("/")[1] for folder in self._version["parts"].values()
        }
        names = files.list_names(self.spark, f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]


def list_partitions(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the sorted, distinct partition names for the rows in `df`, typically one per day."""
    return sorted(
        name
        for (name,) in df.select(partition_expr.cast("string")).distinct().collect()
    )
