"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _get_file_system_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_file_system_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-hidden file at or under a path or glob pattern, or None if there is none."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    for match in file_system.globStatus(hadoop_path) or ():
        root = match.getPath().toString()
        statuses = file_system.listFiles(match.getPath(), True)
        while statuses.hasNext():
            file_path = statuses.next().getPath().toString()
            if not any(
                part.startswith(("_", "."))
                for part in file_path.removeprefix(root).split("/")
            ):
                return file_path
    return None


def read_bytes(spark: SparkSession, path: str, at_most: int | None = None) -> bytes:
    """Read a small file in full, or the first `at_most` bytes of a file of any size."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(
            stream.readAllBytes() if at_most is None else stream.readNBytes(at_most)
        )


def make_staging_path(path: str) -> str:
    """Return a unique staging path next to `path`. Spark's readers skip it because of the leading underscore."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def finish_draft(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically commit a staged file or folder by renaming it to `path`, which must not exist."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _get_file_system_and_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} already exists")


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file to `path`, which must not exist."""
    staging_path = make_staging_path(path)
    file_system, hadoop_path = _get_file_system_and_path(spark, staging_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content.encode())
    finish_draft(spark, staging_path, path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it recursively on exit."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_file_system_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)
