"""Salted joins for skewed data, where one key, such as a mass-copied advert, has a large share of the rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

HOT_KEY_ROWS_SETTING = "spark.chatsieve.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_BUCKETS = 1 << 16
_SALTS_PER_TASK = 4
_STREAM_SALTS = 16


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class SaltedJoin:
    """Joins a skewed table to one with few rows per key, spreading each hot key over several tasks.

    Hot keys are detected by counting rows in a fixed number of hash buckets. This takes one pass, shuffles
    only counts, and gives a result of bounded size. Keys in oversized buckets are salted, and only their
    right-side rows are replicated. Detection is skipped if `n_rows` is too low for any key to be hot.
    A streaming DataFrame cannot be counted up front, so all its keys get a small, fixed number of salts.
    """

    def __init__(
        self, rows: DataFrame, join_keys: Sequence[str], n_rows: int | None = None
    ):
        self._rows, self._keys = rows, list(join_keys)
        hot_key_threshold = int(
            rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        skip_detection = rows.isStreaming or (
            n_rows is not None and n_rows <= hot_key_threshold
        )
        self.salts = {} if skip_detection else self._salts_by_bucket(hot_key_threshold)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._keys), _BUCKETS)

    def _salts_by_bucket(self, hot_key_threshold: int) -> dict[int, int]:
        bucket_sizes = (
            self._rows.groupBy(self._bucket().alias("bucket"))
            .count()
            .toArrow()
            .to_pydict()
        )
        n_tasks = min(get_shuffle_partitions(self._rows), _BUCKETS // 8)
        target_rows_per_task = max(
            sum(bucket_sizes["count"]) / n_tasks, hot_key_threshold
        )
        return {
            bucket: ceil(_SALTS_PER_TASK * size / target_rows_per_task)
            for bucket, size in zip(
                bucket_sizes["bucket"], bucket_sizes["count"], strict=True
            )
            if size > target_rows_per_task
        }

    def join(
        self, right: DataFrame, how: str = "inner", rows: DataFrame | None = None
    ) -> DataFrame:
        """Join the skewed table, or `rows` taken from it, to `right`. Supports inner, left, semi and anti joins."""
        rows = self._rows if rows is None else rows
        if rows.isStreaming:
            n_salts = lit(_STREAM_SALTS)
        elif self.salts:
            salts_by_bucket = map_from_arrays(
                lit(list(self.salts)), lit(list(self.salts.values()))
            )
            n_salts = coalesce(try_element_at(salts_by_bucket, self._bucket()), lit(1))
        else:
            return rows.join(right, self._keys, how)
        # The salt is deterministic so task retries route rows identically. The partition id spreads exact duplicates.
        salted = rows.withColumn(
            "salt", pmod(F.hash(spark_partition_id(), *rows.columns), n_salts)
        )
        replicated = right.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [*self._keys, "salt"], how).drop("salt")
