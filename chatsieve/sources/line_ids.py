"""Deterministic line IDs for text files, stable across runs and read modes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, shiftrightunsigned, xxhash64

# By default, Spark's file split size depends on the total input size. Jobs that store line IDs use a fixed split size.
FIXED_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.minPartitionNum": "1",
}


def with_line_id(lines: DataFrame) -> DataFrame:
    """Add `line_id` to a text file scan: a hash of the file path plus a monotonically increasing offset.

    The offset is the starting byte of the line's split plus the line's index within that split, so no task needs
    the line counts of other tasks.
    """

    @arrow_udf("BIGINT")
    def assign_line_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        next_ids = {}
        for base_ids in map(np.asarray, batches):
            ids = base_ids.copy()
            for base_id, n_lines in zip(
                *np.unique(base_ids, return_counts=True), strict=True
            ):
                next_ids[base_id] = next_ids.get(base_id, base_id) + n_lines
                ids[base_ids == base_id] = (
                    next_ids[base_id] - n_lines + np.arange(n_lines)
                )
            yield pa.array(ids)

    # A split contains the lines that start after its first byte, up to and including the next split's first byte.
    split_start = col("_metadata.file_block_start")
    split_base_id = (
        shiftrightunsigned(xxhash64("_metadata.file_path"), 1)
        + split_start
        + (split_start > 0).cast("int")
    )
    # Mark the UDF as nondeterministic to block predicate pushdown, which would change the numbering.
    return lines.withColumn(
        "line_id", assign_line_ids.asNondeterministic()(split_base_id)
    )
