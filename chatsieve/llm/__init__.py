"""Text corpus preparation for LLM training: extraction, filtering, deduplication, packing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with task closures and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
