"""Job registry.

A job is a function that takes `(spark, source)` and returns a DataFrame. Jobs that write data also accept
`output`, which defaults to a new folder under `spark.checkpoint.dir`. Keyword arguments configure the job.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("chatsieve.plans", "chatsieve.streaming")
_JOB_INPUTS: dict[Job, tuple[str, ...]] = {}


def job(*inputs: str) -> Callable[[Job], Job]:
    """Register the decorated function as a CLI job that reads the named inputs."""

    def register(job_func: Job) -> Job:
        _JOB_INPUTS[job_func] = inputs
        return job_func

    return register


def get_job_inputs(job_func: Job) -> tuple[str, ...]:
    return _JOB_INPUTS[job_func]


def discover_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs by name, in alphabetical order."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted((job_func.__name__, job_func) for job_func in _JOB_INPUTS))
