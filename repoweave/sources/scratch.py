"""Intermediate results, kept as Parquet in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage and survives the loss of any executor. Unlike ``DataFrame.checkpoint``
it also gives the optimiser true sizes and lets later steps read single columns.
"""

import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, NamedTuple, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from repoweave.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# IDs and names compress much better with zstd than with the default codec.
CODEC = "zstd"

# Spark only deletes shuffle files when the driver runs garbage collection, which is rare on an idle driver.
# A write that takes this long leaves enough shuffle files to justify a GC pause.
_GC_INTERVAL_SECONDS = 15

_Arguments = ParamSpec("_Arguments")
_scope: ContextVar[list["Trail"] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, a temporary one is created in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="repoweave-"))
    return spark.sparkContext.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Configure ``DataFrame.checkpoint`` to use the shared directory, unless it already has one."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/repoweave-{label}-{uuid.uuid4().hex}"


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and the aggregate metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, Any]


class Trail(Folder):
    """Rolling checkpoints for an iterative job, stored in a new directory that is deleted on application exit.

    Each save deletes the previous checkpoint, so disk usage does not grow with the number of iterations.
    An instance only deletes files it wrote itself, and nothing else in the library deletes files.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scratch"))
        self.last_path: str | None = None
        self._saves = 0
        if (scratch_dirs := _scope.get()) is not None:
            scratch_dirs.append(self)

    def save(self, df: DataFrame, **metrics: Column) -> MaterializedResult:
        """Write the next checkpoint, computing the given aggregate metrics in the same pass."""
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        path = f"{self.path}/state-{self._saves}"
        start_time = time.monotonic()
        df.write.parquet(path, compression=CODEC)
        if self.last_path:
            self._fs.delete(self._hadoop_path(self.last_path), True)
        else:
            self._fs.deleteOnExit(self._hadoop_path(self.path))
        self.last_path = path
        self._saves += 1
        result = MaterializedResult(
            self.spark.read.schema(df.schema).parquet(path),
            observation.get if metrics else {},
        )
        if time.monotonic() - start_time >= _GC_INTERVAL_SECONDS:
            self.spark._jvm.System.gc()
        return result

    def discard(self) -> None:
        """Delete the directory immediately. A later save recreates it."""
        self.last_path = None
        self._fs.cancelDeleteOnExit(self._hadoop_path(self.path))
        self._fs.delete(self._hadoop_path(self.path), True)


@contextmanager
def scratch_scope() -> Iterator[list[Trail]]:
    """Delete the block's scratch directories on exit, except those removed from the yielded list."""
    scratch_dirs: list[Trail] = []
    token = _scope.set(scratch_dirs)
    try:
        yield scratch_dirs
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def releases_scratch(
    operator: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate an operator to delete, on return, any of its scratch data that the returned DataFrame does not scan.

    Tables read only by a scalar subquery are not detected, so the result must not depend on one.
    """

    @wraps(operator)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with scratch_scope() as scratch_dirs:
            result = operator(*args, **kwargs)
            input_dir_names = {
                dir_name
                for path in result.inputFiles()
                for dir_name in path.split("/")[:-1]
            }
            referenced_dirs = [
                d for d in scratch_dirs if d.path.rpartition("/")[2] in input_dir_names
            ]
            scratch_dirs[:] = [d for d in scratch_dirs if d not in referenced_dirs]
        if (outer_scope := _scope.get()) is not None:
            outer_scope.extend(referenced_dirs)
        return result

    return wrapper


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize a DataFrame and compute aggregate metrics over it in the same pass."""
    return Trail(df.sparkSession).save(df, **metrics)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to avoid recomputing an expensive result that is read several times."""
    return materialize_with_metrics(df).rows
