"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(column: Column | str) -> Column:
    """Return the same value behind a predicate pushdown barrier, so downstream filters do not recompute it.

    Spark pushes a filter down by inlining a column's expression into every predicate that references it.
    It cannot push one through a generator, and this generator yields exactly one row per input row.
    """
    return explode(array(column))
