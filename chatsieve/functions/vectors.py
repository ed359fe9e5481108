"""Column expressions for vectors stored as arrays."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    forall,
    greatest,
    least,
    lit,
    sqrt,
    zip_with,
)


def is_nonzero(vector_col: str = "vector") -> Column:
    return (array_max(vector_col) > 0) | (array_min(vector_col) < 0)


def is_finite(vector_col: str) -> Column:
    """Return whether the vector has no null, infinite or NaN elements."""
    return forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    return _array_sum(zip_with(left, right, lambda x, y: x * y))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two non-zero vectors, clamped to [-1, 1] to guard against rounding error."""
    return greatest(
        lit(-1.0),
        least(lit(1.0), dot(left, right) / sqrt(dot(left, left) * dot(right, right))),
    )


def distance(left: Column | str, right: Column | str) -> Column:
    return sqrt(_array_sum(zip_with(left, right, lambda x, y: (x - y) ** 2)))


def vector_sum(vector_col: str) -> Column:
    """Sum vectors across rows in double precision, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(col(vector_col))))
