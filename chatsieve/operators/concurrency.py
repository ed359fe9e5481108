"""Concurrent submission of independent Spark jobs, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from operator import call

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def parallel_map(
    spark: SparkSession, function: Callable, items: Iterable, max_workers: int
) -> Iterator:
    """Map `function` over `items` in a thread pool, yielding results in order. A failure cancels pending calls."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each call gets its own copy of the caller's job group and other Spark properties.
        yield from pool.map(
            call,
            [
                inheritable_thread_target(spark)(partial(function, item))
                for item in items
            ],
        )


def run_concurrently(spark: SparkSession, *steps: Callable) -> tuple:
    """Run the steps concurrently and return their results in order."""
    return tuple(parallel_map(spark, call, steps, len(steps)))
