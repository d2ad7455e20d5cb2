"""Predefined jobs. Each takes a Spark session and a data folder and returns a DataFrame.

Jobs that write data also take ``output``, the destination folder, which defaults to a new folder
under ``spark.checkpoint.dir``. Most modules have a companion ``*_sql`` module with equivalent
DuckDB queries, which the tests use as the reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from repoweave.plans import (
    changes,
    estimates,
    graph,
    influence,
    network_reports,
    networks,
    requests,
    streams,
)

_MODULES = (
    graph,
    networks,
    network_reports,
    requests,
    influence,
    changes,
    streams,
    estimates,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name. Every public function defined in a job module is a job."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
