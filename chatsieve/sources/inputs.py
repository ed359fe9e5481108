"""Named inputs, read from Parquet tables, tab-separated text or DataFrames."""

import re
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import cached_property, partial, reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size

from chatsieve.functions.barrier import with_pushdown_barrier
from chatsieve.functions.text import is_well_formed, split_tab_fields
from chatsieve.sources import files
from chatsieve.sources.line_ids import with_line_id
from chatsieve.sources.schemas import TABLE_SCHEMAS, TEXT_FIELDS, column_names

# Either a folder containing NAME.parquet for each input, or a mapping of input name to a DataFrame or comma-separated paths.
Source = str | Mapping[str, str | DataFrame]

_PARQUET_MAGIC = b"PAR1"

# A comma inside braces is part of a glob pattern, such as day-{04,05}.txt.
_PATH_SEPARATOR = re.compile(r",(?![^{]*})")


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def drop_malformed_rows(df: DataFrame) -> DataFrame:
    """Drop rows that cannot round-trip as a single TSV line."""
    return df.where(
        is_well_formed(*(name for name, dtype in df.dtypes if dtype == "string"))
    )


def _is_text(spark: SparkSession, name: str, path: str) -> bool:
    """Detect text versus Parquet by the path's extension, falling back to the first file's extension or magic bytes."""
    extension = PurePosixPath(path).suffix
    if name not in TEXT_FIELDS or extension == ".parquet":
        return False
    if extension in (".txt", ".tsv"):
        return True
    first_file = files.first_data_file(spark, path)
    if first_file is None:
        raise FileNotFoundError(
            f"{path} has no files, and no ending (.parquet, .txt, .tsv) that tells its format"
        )
    if first_file.endswith(".parquet"):
        return False
    return files.read_bytes(spark, first_file, len(_PARQUET_MAGIC)) != _PARQUET_MAGIC


def _parse_text(lines: DataFrame, name: str) -> DataFrame:
    """Split lines into an input's fields. Folder columns, such as log_day=2024-03-04, are kept."""
    field_names = TEXT_FIELDS[name]
    if "line_id" in column_names(name):
        lines = with_line_id(lines)
    if len(field_names) == 1:
        return lines.withColumnRenamed("value", field_names[0])
    split_lines = lines.withColumn(
        "fields", with_pushdown_barrier(split_tab_fields(col("value")))
    )
    field_exprs = {
        field: get("fields", position) for position, field in enumerate(field_names)
    }
    return split_lines.where(size("fields") == len(field_names)).withColumns(
        field_exprs
    )


def _read_files(spark: SparkSession, name: str, path: str) -> DataFrame:
    if not _is_text(spark, name, path):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return _parse_text(spark.read.text(path), name)


def _stream_files(
    spark: SparkSession, name: str, path: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    is_text = _is_text(spark, name, path)
    if files.is_file(spark, path):
        # The streaming file source only accepts folders and globs, so wrap a single file name in a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return (
        _parse_text(reader.text(path), name)
        if is_text
        else reader.schema(TABLE_SCHEMAS[name]).parquet(path)
    )


def _select_schema_columns(df: DataFrame, name: str) -> DataFrame:
    """Select only declared columns, in schema order, so that extra columns cannot make a row malformed."""
    return df.select(*(column for column in column_names(name) if column in df.columns))


class Inputs:
    """The inputs of one job. The properties return well-formed rows only; `raw` skips that filter."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source

    def _rows(self, name: str, read_fn: Callable[[str], DataFrame]) -> DataFrame:
        if not isinstance(self._source, Mapping):
            dfs = [read_fn(table_path(self._source, name))]
        elif isinstance(df_or_paths := self._source[name], DataFrame):
            dfs = [df_or_paths]
        else:
            dfs = map(read_fn, _PATH_SEPARATOR.split(str(df_or_paths)))
        projected_dfs = (_select_schema_columns(df, name) for df in dfs)
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), projected_dfs
        )

    def raw(self, name: str) -> DataFrame:
        return self._rows(name, partial(_read_files, self.spark, name))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read an input's raw rows as a file stream, or directly from a supplied streaming DataFrame."""
        return self._rows(
            name,
            partial(_stream_files, self.spark, name, files_per_batch=files_per_batch),
        )

    def days(self, excluding: Collection[str] = ()) -> list[date]:
        """Return the messages' distinct `log_day` values, sorted. Partitions for the excluded ISO dates are pruned."""
        days = self.raw("messages").select("log_day")
        if excluding:
            days = days.where(
                ~col("log_day").isin([date.fromisoformat(day) for day in excluding])
            )
        return sorted(day for (day,) in days.distinct().collect())

    def messages_on(self, day: date) -> DataFrame:
        return self.messages.where(col("log_day") == day)

    @cached_property
    def messages(self) -> DataFrame:
        return drop_malformed_rows(self.raw("messages"))

    @cached_property
    def reviews(self) -> DataFrame:
        return drop_malformed_rows(self.raw("reviews"))

    @cached_property
    def exemplars(self) -> DataFrame:
        return drop_malformed_rows(self.raw("exemplars"))

    @cached_property
    def lexicon(self) -> DataFrame:
        return drop_malformed_rows(self.raw("lexicon"))

    @cached_property
    def obvious_words(self) -> DataFrame:
        return drop_malformed_rows(self.raw("obvious_words"))

    @cached_property
    def online_types(self) -> DataFrame:
        return drop_malformed_rows(self.raw("online_types"))

    @cached_property
    def online_exemplars(self) -> DataFrame:
        """The exemplars whose label is enabled in `online_types`."""
        return self.exemplars.join(self.online_types, "label", "semi")

    @cached_property
    def pretrained_vectors(self) -> DataFrame:
        return drop_malformed_rows(self.raw("pretrained_vectors"))
