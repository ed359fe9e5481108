"""Row numbering within a few large groups, without shuffling an entire group to a single task."""

from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit, pmod, row_number, split

_CELLS_PER_TASK = 8
_MAX_CELLS = 1 << 18


def lookup_literal(values: Iterable[int], position: Column) -> Column:
    """Look up `values[position]` in a plan literal, passed as a single string to avoid one JVM call per value."""
    lookup_array = split(lit(",".join(str(int(value)) for value in values)), ",").cast(
        "array<bigint>"
    )
    return get(lookup_array, position.cast("int"))


def totals(
    df: DataFrame, key: Column, n_keys: int, amount: Column | None = None
) -> list[int]:
    """Collect the sum of `amount`, or the row count if omitted, for each `key` from 0 to `n_keys` - 1."""
    totals_by_key = dict(
        df.groupBy(key).agg(count("*") if amount is None else F.sum(amount)).collect()
    )
    return [totals_by_key.get(value, 0) for value in range(n_keys)]


def row_number_in_group(
    df: DataFrame, group: Column, group_sizes: Sequence[int], row_hash: Column
) -> Column:
    """Return an expression for consecutive, zero-based row numbers per group. Group g has `group_sizes[g]` rows.

    Each group is bucketed by `row_hash` into a number of cells proportional to its size. Rows per cell are counted
    eagerly, so a task needs only its own cells and their offsets. The number of counts collected is at most the
    number of groups plus `_MAX_CELLS`.
    """
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_cell = max(
        1, sum(group_sizes) / min(_CELLS_PER_TASK * n_tasks, _MAX_CELLS)
    )
    cells_per_group = [ceil(size / rows_per_cell) for size in group_sizes]
    first_cells = list(accumulate(cells_per_group, initial=0))
    cell = lookup_literal(first_cells, group) + pmod(
        row_hash, lookup_literal(cells_per_group, group)
    )

    cell_sizes = totals(df, cell, first_cells[-1])
    prefix_sums = list(accumulate(cell_sizes, initial=0))
    offsets = [
        prefix_sums[i] - prefix_sums[start]
        for start, end in pairwise(first_cells)
        for i in range(start, end)
    ]
    return (
        lookup_literal(offsets or [0], cell)
        + row_number().over(Window.partitionBy(cell).orderBy(row_hash))
        - 1
    )
