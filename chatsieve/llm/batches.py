"""Helpers for applying Python functions to whole texts on executors, in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Maps a batch of UTF-8 encoded texts to one value per text.
TextFunction = Callable[[list[bytes]], pa.Array]

_SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size() -> None:
    """Lower the Arrow batch size if unset, as each task holds several off-heap copies of a batch (default 64 MB)."""
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(2 * _SLICE_BYTES))


def _as_bytes(text: Column | str) -> Column:
    return coalesce(text, lit("")).cast("binary")


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive texts that start in the same `_SLICE_BYTES` block. Texts are never split."""
    sizes = np.asarray(pc.binary_length(texts), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_text_column(
    function: TextFunction, return_type: str, text: Column | str
) -> Column:
    """Apply `function` to a text column as an Arrow UDF of SQL type `return_type`. Nulls are treated as empty."""
    _limit_arrow_batch_size()

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[row_slice].to_pylist())
                for row_slice in _iter_slices(texts)
            ]
        )

    return process_batch(_as_bytes(text))


def map_text_table(
    function: TextFunction, output_col: str, return_type: str, docs: DataFrame
) -> DataFrame:
    """Apply `function` to each document and return `doc_id`, `n_bytes` and the result as `output_col`.

    Use this when results are larger than their texts: unlike `map_text_column`, it streams one slice at a time.
    """
    _limit_arrow_batch_size()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch["text"]):
                ids, texts = batch[row_slice].columns
                sizes = pc.binary_length(texts).cast(pa.int64())
                yield pa.record_batch(
                    [ids, sizes, function(texts.to_pylist())],
                    ["doc_id", "n_bytes", output_col],
                )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes BIGINT, {output_col} {return_type}"
    return docs.select("doc_id", _as_bytes("text").alias("text")).mapInArrow(
        process_batches, schema
    )


def cache_per_worker(spark: SparkSession, factory: Callable, argument) -> Callable:
    """Return a getter for use in tasks that lazily evaluates `factory(argument)` once per Python worker.

    The argument is broadcast, and the result is cached alongside it for as long as the worker retains the broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"argument": argument})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["argument"])
        return cache["built"]

    return get_or_create


class MemoCache(dict):
    """Bounded memoisation cache. It is cleared when full, so a hit costs only one dictionary lookup."""

    def __init__(self, function: Callable, capacity: int = 340_000):
        self._function = function
        self._capacity = capacity

    def __missing__(self, key):
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._function(key)
        return value
